"""Corpus operators against brute-force versions on small, made-up tables with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadpulse.llm import (chat, fingerprints, line_dedup, mixing, packing, quality, simhash, suffix_dedup, topk,
                           url_filter)

WORDS = "road lane rain fog crash lorry bridge tunnel exit ring km stop sign light delay queue".split()
# Columns that share names with columns the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, component long, size int"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def odd_texts():
    rng = random.Random(4)
    base = ["\n".join(sentence(rng, rng.randrange(4, 30)) for _ in range(rng.randrange(1, 8))) for _ in range(30)]
    near = [t.replace("road", "roads", 1) for t in base[:6]]
    long_text = " ".join(rng.choice(WORDS) for _ in range(4000))
    return base + base[:5] + near + [None, "", " \n\t ", "é😀ß ñ", "a" * 500, long_text, base[0] + "\n" + base[1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "b", "a", "B"][i % 4 if i % 5 else 1], None, "x", 1, 2)
            for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def find_groups(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def test_simhash_groups_equal_brute_force(docs, none):
    def slow_hash(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow_hash(t) for i, t in texts_of(docs).items()}
    want = find_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    assert simhash.near_duplicate_groups(none).count() == 0


def test_trie_pairs_find_all_close_values():
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values}
    ordered = np.array(sorted(values), np.uint64)
    i, j = simhash.trie_pairs(ordered, 0, 2)
    want = {(a, b) for b in range(len(ordered)) for a in range(b)
            if (int(ordered[a]) ^ int(ordered[b])).bit_count() <= 2}
    assert set(zip(i.tolist(), j.tolist())) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_line_links_equal_brute_force(spark):
    rng = random.Random(5)
    lines = {sentence(rng, 7) for _ in range(12)}
    for line in list(lines) * 4:
        at = rng.randrange(len(line))
        lines.add(line[:at] + rng.choice(["", "é", "xy", "xyz"]) + line[at + rng.randrange(2):])
    # A template shared by more lines than one group may hold.
    lines |= {f"the same long words before the number {i}" for i in range(line_dedup.CROWDED + 12)}
    lines = sorted(x for x in lines if len(x) >= line_dedup.MIN_CHARS)
    table = spark.createDataFrame(list(enumerate(lines)), "line_key long, line string")
    want = {(i, j) for j in range(len(lines)) for i in range(j)
            if abs(len(lines[i]) - len(lines[j])) <= 2 and edits(lines[i], lines[j]) <= 2}
    assert {tuple(r) for r in line_dedup.line_links(table).collect()} == want
    assert len(want) > 50


def test_line_dedup_keeps_the_first_of_each_class(docs, none):
    got = line_dedup.drop_repeated_lines(docs, count_col="gone").collect()
    texts, seen = texts_of(docs), []
    assert len(got) == len(texts)
    for r in sorted(got, key=lambda r: r.doc_id):
        if texts[r.doc_id] is None:
            assert r.text is None and r.gone == 0
            continue
        kept = []
        for line in texts[r.doc_id].split("\n"):
            near = [s for s in seen if s == line or min(len(s), len(line)) >= line_dedup.MIN_CHARS
                    and abs(len(s) - len(line)) <= 2 and edits(s, line) <= 2]
            if not line.strip() or not near:
                kept.append(line)
            if line.strip() and line not in seen:
                seen.append(line)
        assert r.text == "\n".join(kept)
    assert line_dedup.drop_repeated_lines(none).columns == none.columns


def test_passage_removal_equals_brute_force(docs, none):
    got = {r.doc_id: r for r in suffix_dedup.drop_repeated_passages(docs, length=60).collect()}
    seen = set()
    for i, text in sorted(texts_of(docs).items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 59):
            part = raw[at:at + 60]
            if part in seen:
                gone[at:at + 60] = True
            seen.add(part)
        assert (got[i].n_bytes, got[i].n_removed) == (len(raw), int(gone.sum()))
        assert got[i].n_spans == int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert got[i].kept == np.frombuffer(raw, np.uint8)[~gone].tobytes()
    assert suffix_dedup.drop_repeated_passages(none).count() == 0


def removed_by_brute_force(texts, length):
    """The kept bytes of each text, given in order of document id."""
    seen, kept = set(), []
    for raw in texts:
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            part = raw[at:at + length]
            if part in seen:
                gone[at:at + length] = True
            seen.add(part)
        kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return kept


def test_passages_with_zero_characters_are_removed(spark):
    rng = random.Random(6)
    # Text made up for the test: a passage with U+0000 in it, repeated between different sentences.
    passage = sentence(rng, 9) + "\0" + sentence(rng, 9) + "\0\0" + sentence(rng, 9)
    texts = [sentence(rng, 12) + passage + sentence(rng, 12) for _ in range(8)] + [sentence(rng, 40) for _ in range(8)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.kept for r in suffix_dedup.drop_repeated_passages(table, length=60).collect()}
    assert [got[i] for i in range(len(texts))] == removed_by_brute_force([t.encode() for t in texts], 60)
    assert len(got[1]) < len(texts[1])


def test_surroundings_of_a_crowded_anchor_are_divided(spark):
    rng = random.Random(7)
    phrase = "the same phrase stands in all of these texts, "
    texts = [sentence(rng, 12) + phrase + rng.choice(["and goes on alike for a while; ", ""]) + sentence(rng, 12)
             for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    named = table.select("doc_id", F.col("text").cast("binary").alias("text"))
    listed = suffix_dedup._repeats(suffix_dedup._anchor_table(named, 60, 8), 60, 10, 8).collect()
    sorted_together = Counter(k for r in listed for k in np.frombuffer(r["keys"], np.uint64).tolist())
    assert max(sorted_together.values(), default=0) <= 10 and any(r.crowded for r in listed)
    want = removed_by_brute_force([t.encode() for t in texts], 60)
    for crowded in (0, 10):
        got = {r.doc_id: r.kept for r in suffix_dedup.drop_repeated_passages(table, length=60, crowded=crowded).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert sum(map(len, want)) < sum(map(len, texts))


def test_packing_is_an_exact_round_trip(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.ranks_file(folder), shares={"a": 3.0, "b": 1.0}).collect()
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled)))
    assert [n for n in filled.values() if n != packing.WINDOW_TOKENS] == [filled[max(filled)]]
    for i, text in texts_of(docs).items():
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
    assert packing.pack(none, packing.ranks_file(folder)).count() == 0


def test_every_window_holds_all_sources_in_proportion(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, 300), f"s{i % 20}") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(table, packing.ranks_file()).collect()
    held, filled = Counter(), Counter()
    for r in pieces:
        held[f"s{r.doc_id % 20}"] += r.length
        filled[r.sequence_id, f"s{r.doc_id % 20}"] += r.length
    total = sum(held.values())
    for window in range(total // packing.WINDOW_TOKENS):
        for source, tokens in held.items():
            assert abs(filled[window, source] - tokens / total * packing.WINDOW_TOKENS) <= 2


def test_small_sources_keep_their_target_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    rng = random.Random(12)
    sources = ["a"] * 30 + ["b"] * 25 + ["c"] * 12 + ["d"] * 11
    table = spark.createDataFrame([(i, sentence(rng, 300), s) for i, s in enumerate(sources)],
                                  "doc_id long, text string, source string").coalesce(2)
    pieces = packing.pack(table, packing.ranks_file(), shares={"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0, "none": 5.0})
    first = Counter()
    for r in pieces.where("sequence_id < 4").collect():
        first[sources[r.doc_id]] += r.length
    assert set(first) == set("abcd") and max(first.values()) - min(first.values()) <= 4


def test_cached_encoder_handles_wide_space():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.CachedEncoder(packing.ranks_file())
    for text in ("a  b", "a   b", " a ", "a\n  b", "a \n b", "x\n y\n", "it's 's  ", "  ", "a <|endoftext|> b", "\t a"):
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_mix_reaches_its_targets(docs, none):
    rows = mixing.mix_counts(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    total = sum(r.size for r in rows)
    assert all(r.size == len(re.findall(mixing.WORD, t or "")) for t, r in
               ((texts_of(docs)[r.doc_id], r) for r in rows))
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(total)
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size and all(r.taken <= 3 * r.size for r in own)
    taken = mixing.mix_documents(docs).groupBy("doc_id").count().collect()
    sizes = {r.doc_id: r for r in rows}
    assert all(sizes[r.doc_id].taken == r["count"] * sizes[r.doc_id].size for r in taken)
    assert mixing.mix_counts(none).count() == 0


def test_fingerprint_likeness_is_exact(docs, none):
    texts = sorted((i, t or "") for i, t in texts_of(docs).items())

    def likeness(a, b):
        x, y = ({p for p in re.split(r"(?<=[.!?])[ \t\n\x0b\f\r]+|\n+", t) if p} for t in (a, b))
        return len(x & y) / len(x | y) if x | y else 1.0

    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for at, (i, text) in enumerate(texts):
        after = texts[(at + 1) % len(texts)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(likeness(text, edited))
        assert got[i].near_next == pytest.approx(likeness(text, after))
    assert len({got[i].fingerprint for i in (0, 30)}) == 1  # equal texts
    assert fingerprints.compare_with_edits(none).count() == 0


def test_digests_with_equal_cells_are_still_told_apart(spark):
    # Digests made up for the test: they share all three cells of a table of any size.
    keys = spark.createDataFrame([([1 << 24, 1 << 24 | 1 << 33],)], "k array<long>")
    row = keys.select(F.expr(f"transform(k, x -> x | (xxhash64(x) & {fingerprints._CHECK}L))").alias("a"),
                      F.expr("CAST(array() AS array<long>)").alias("b"))
    width = fingerprints.TABLE_WIDTH
    row = row.withColumns({f"{c}_sketch": F.expr(fingerprints.sketch_sql(c, width)) for c in "ab"})
    assert row.select(fingerprints.likeness("a", "b", "a_sketch", "b_sketch")).first()[0] == 0.0


def test_top_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.integers(-9, 9, (300, 6)) / 8
    data[50:80] = data[50]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [None] + [1.0] * 5), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", topk.integer_vector(F.col("embedding"), 8).alias("vector")).where(
        "vector IS NOT NULL")
    got = topk.top_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(data * 8).astype(int)
    want = set()
    for q in range(0, 300, 50):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-int(whole[i] @ whole[q]), i))[:5]
        want |= {(q, n, i, int(whole[i] @ whole[q])) for n, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want
    assert topk.top_by_inner_product(vectors.limit(0), vectors.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    # Invented urls: the model must carry the rules' preference for /fr/ over /de/ to other hosts.
    urls = [f"https://WWW.site{i}.com/{lang}/{i}?q=1" for i in range(150) for lang in ("fr", "de")]
    urls += [f"http://site{i}.net/{lang}/{i}" for i in range(40) for lang in ("fr", "de")]
    urls += ["http://a.example.org/es/1", "http://example.org/en/15", "http://example.org/en/2#x", "http://org", None, "x"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(table, url_filter.RULES).collect()}
    assert len(got) == len(urls)
    named = {u: got[i] for i, u in enumerate(urls)}
    assert named["https://WWW.site3.com/fr/3?q=1"][1:5] == ("www.site3.com", "/fr/3", "com/fr/", "allow")
    assert [named[u].rule for u in urls[-6:-2]] == ["example.org/es/", "example.org/en/1", "org/", None]
    assert (named[None].host, named["x"].path) == ("", "")
    judged = [(r.verdict == "allow") == ("/fr/" in r.path) for r in got.values() if r.host.endswith(".net")]
    assert sum(judged) >= 0.9 * len(judged)


def test_quality_model_separates_held_out_text(spark, none):
    rng = random.Random(8)
    good = [(i, " ".join(sentence(rng, 9) for _ in range(4))) for i in range(200)]
    # Junk made for the test: the same words with their letters shuffled.
    bad = [(1000 + i, "".join(rng.sample(t, len(t)))) for i, t in good[:50]]
    rows = [(i, t, "en", None, None, None, None, None) for i, t in good + bad + [(5000, None), (5001, "")]]
    table = spark.createDataFrame(rows, SCHEMA)
    trusted = spark.range(0, 100).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in quality.judge(table, trusted).where("_judged.keep").collect()}
    assert not kept & {i for i, _ in bad}
    assert {5000, 5001} <= kept and len(kept & {i for i, _ in good}) >= 190
    assert quality.judge(none, trusted).count() == 0


def test_few_trusted_documents_do_not_reject_clean_ones(spark):
    rng = np.random.default_rng(9)

    # Perplexities made up for the test: two languages of the same spread, one with few trusted documents.
    def drawn(level, n):
        return np.exp(rng.normal(level, 0.15, n)).tolist()

    rows = [("en", i % 2, p) for i, p in enumerate(drawn(1.5, 2000))]
    rows += [("es", i % 2, p) for i, p in enumerate(drawn(2.0, 6))] + [("fi", 1, 30.0)]
    limits = {r.lang: r.threshold for r in quality.language_limits(
        spark.createDataFrame(rows, "lang string, held_out int, _perplexity double")).collect()}
    assert set(limits) == {"en", "es"}
    for lang, level in (("en", 1.5), ("es", 2.0)):
        assert np.mean(np.array(drawn(level, 5000)) > limits[lang]) < 0.01
        assert limits[lang] < 2.5 * math.exp(level)


def test_languages_without_trusted_text_are_kept(spark):
    rng = random.Random(10)
    rows = [(i, "en", sentence(rng, 30)) for i in range(60)] + [(100 + i, "el", "ο δρόμος είναι κλειστός " * 3) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    judged = quality.judge(table, spark.range(0, 40).withColumnRenamed("id", "doc_id"))
    assert judged.where("lang = 'el' AND _judged.keep").count() == 5


def test_quality_model_matches_a_direct_computation(spark):
    texts = ["road rain road", "rain lane", "é😀 road", "lane rain road rain"]
    order = 3
    counts = [Counter()] * order
    counts[-1] = Counter(("\x02\x02" + t)[i:i + order] for t in texts for i in range(len(t)))
    for size in range(order - 1, 0, -1):
        counts[size - 1] = Counter(gram[1:] for gram in counts[size])

    def probability(gram):
        if not gram:
            return 1 / 0x110000
        table = counts[len(gram) - 1]
        times = Counter(table.values())
        scale = times[1] / (times[1] + 2 * times[2])
        cut = [max(0, i - (i + 1) * scale * times[i + 1] / times[i]) if times[i] else 0 for i in (1, 2, 3)]
        behind = [n for g, n in table.items() if g[:-1] == gram[:-1]]
        lower = probability(gram[1:])
        if not behind:
            return lower
        own = table[gram] - cut[min(table[gram], 3) - 1] if gram in table else 0
        return (own + sum(cut[min(n, 3) - 1] for n in behind) * lower) / sum(behind)

    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string"), order)
    new = ["road lane", "zürich 😀", "", None, "rain"]
    table = spark.createDataFrame(list(enumerate(new)), "id int, text string")
    for most in (quality.BROADCAST_GRAMS, 0):  # the model in every task, and joined
        got = {r.text: r._perplexity for r in quality.score(table, "id", "text", model, most).collect()}
        assert got[None] is None and got[""] is None
        for text in filter(None, new):
            logs = [math.log(max(probability(("\x02\x02" + text)[i:i + order]), 1e-12)) for i in range(len(text))]
            assert got[text] == pytest.approx(math.exp(-sum(logs) / len(text)))


def test_every_speaker_gets_a_perspective(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 2, "bob", None), (1, 3, None, "hm"),
            (1, 4, "ann", "é😀"), (2, 0, "system", "alone"), (None, 0, "eve", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in chat.rotate_perspectives(table).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve")}
    ann = got[1, "ann"]
    assert [ann.text[s.start:s.end] for s in ann.assistant_spans] == ["Hello<|im_end|>\n", "é😀<|im_end|>\n"]
    assert "<|im_start|>user name=bob\n<|im_end|>\n" in ann.text and ann.text.startswith("<|im_start|>system\nBe kind.")
    parts = chat.rotate_perspectives(table, part_turns=2).where("conv_id = 1 AND perspective = 'ann'")
    assert "".join(r.text for r in parts.orderBy("part").collect()) == ann.text
