"""MinHash groups, conversation repair and the filter audit against brute-force versions on small, made-up rows."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from roadpulse.llm import conversation_repair as repair
from roadpulse.llm import filter_audit, minhash

DOCS = "doc_id long, text string, source string, component_id long, size int, bucket string"
TURNS = "conv_id long, turn long, role string, text string, digest string, cost int"
WORDS = "road lane rain fog crash lorry bridge tunnel exit ring km stop sign light delay queue".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


# --- near-duplicate groups


def similar_texts():
    """Invented texts: a crowd of near copies of one text, chains, copies, short and odd ones."""
    rng = random.Random(3)
    base = sentence(rng, 120).split()
    crowd = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
        crowd.append(" ".join(words))
    plain = [sentence(rng, rng.randrange(1, 60)) for _ in range(60)]
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "One\x0bTwo", "é ß", "É ß", "a b " * 5000, crowd[0].upper()]
    texts = crowd + plain + plain[:10] + odd
    rng.shuffle(texts)
    return texts


def brute_groups(texts, shingle_words, percent=80):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [tuple(words[j:j + shingle_words]) for j in range(len(words) - shingle_words + 1)]
        sets[i] = set(grams or ([tuple(words)] if words else []))
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(texts, 2):
            both = len(sets[a] & sets[b])
            if group[a] != group[b] and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
                changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_similar_documents_match_brute_force(spark, shingle_words):
    texts = dict(enumerate(similar_texts(), 100))
    docs = spark.createDataFrame([(i, t, "s", 1, 2, "b") for i, t in texts.items()], DOCS).repartition(4)
    out = minhash.near_duplicate_groups(docs, shingle_words=shingle_words)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()} == brute_groups(texts, shingle_words)


def test_similar_documents_without_ids_or_rows(spark):
    rows = [(None, "a b c", "s", 1, 2, "b"), (7, "a b c", "s", 1, 2, "b"), (None, "only here", "s", 1, 2, "b"),
            (7, "a b c", "s", 1, 2, "b")]
    out = minhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=2)
    assert sorted(((r.doc_id or 0, r.component_id, r.kept) for r in out.collect()), key=str) == [
        (0, 7, False), (0, None, False), (7, 7, True), (7, 7, True)]
    assert minhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_needed_agreements_miss_few_similar_pairs():
    rng = random.Random(1)
    needed = minhash.needed_agreements(0.8, 1e-5)
    missed = 0
    for _ in range(2000):
        agreed = 0
        for least in needed:
            agreed += sum(rng.random() < 0.8 for _ in range(minhash.BATCH_HASHES))
            if agreed < least:
                missed += 1
                break
    assert missed <= 2
    assert needed == sorted(needed) and needed[-1] > 0.5 * minhash.HASHES


# --- conversation repair


def invented_turns(seed, conversations=40):
    """Made-up dialogues with blank, repeated and cut-off turns and wrong roles."""
    rng = random.Random(seed)
    texts = ["Slow down.", "Is the road open?", "it is clo", "", " \n", "Take exit 4!", "No.", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(c, rng.choice([t, t, t, t + 1, None]), rng.choice(roles), rng.choice(texts), "d", 1)
            for c in range(conversations) for t in range(rng.randrange(1, 9))]


def next_place(role, place):
    return {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((role[:1], place))


def brute_repair(turns):
    """The cheapest edits by Dijkstra's search over (turns read, place)."""
    faults, seen = [], set()
    for _, role, text in turns:
        core = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen
                      else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, place, said = heapq.heappop(heap)
        if i == len(turns) and place in (0, 3):
            break
        if (i, place) in done:
            continue
        done.add((i, place))
        steps = [(2, "I", i, role, role + ":") for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, place, said))
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                steps.append((extra, "K", i + 1, role, f"{role}:{text}"))
                steps += [(2 + extra, "R", i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for more, edit, j, role, line in steps:
            if next_place(role, place):
                heapq.heappush(heap, (cost + more, audit + edit, j, next_place(role, place), (*said, line)))
    numbers = [t for t, _, _ in turns if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(said).encode()).hexdigest())


def in_order(conv_id, turns):
    def digest(role, text):
        return hashlib.md5(f"{conv_id}:{len(role)}:{role}{text}".encode()).digest()

    known = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return sorted(known, key=lambda t: (t[0] is not None, t[0] or 0, t[1], digest(*t[1:])))


def results(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("partitions", [1, 40])
def test_repair_matches_shortest_path(spark, partitions):
    rows = invented_turns(5)
    # One long conversation is cut among several tasks.
    rows += [(99, t, ["user", "assistant"][(t + t // 7) % 2], f"Turn {t % 150}.", "d", 1) for t in range(200)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    try:
        got = results(repair.repair(spark.createDataFrame(rows, TURNS)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    want = {c: brute_repair(in_order(c, [r[1:4] for r in rows if r[0] == c])) for c in {r[0] for r in rows}}
    assert got == want


def test_repair_reports_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hello.", "d", 1)], TURNS)
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = results(repair.repair(turns, ids))
    assert got[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[1][5:7] == (2, "KI")
    assert repair.repair(turns.limit(0)).collect() == []


# --- filter audit


def brute_audit(docs, labels):
    rows, seen = {}, set()
    for doc_id, text, source in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        rows.setdefault(source or "", []).append(({f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    out = {}
    for part, masks in rows.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = masks
            for step, name in enumerate(order, 1):
                gone, kept = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                failing = [m for m in masks if name in m[0]]
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(kept), len(gone), len(failing) - len(gone), sum(m[0] == {name} for m in failing),
                    sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone)]
                left = kept
        for key, counts in out.items():
            if key[0] == part:
                counts.append(removed_by[key[1][key[2] - 1]])
    return out


def test_audit_matches_filters_applied_in_turn(spark):
    rng = random.Random(8)
    texts = [sentence(rng, rng.choice([10, 49, 50, 70])) + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVW"])
             for _ in range(40)]
    texts += [" ".join(f"w{i}" for i in range(60)), None, "", "é" * 30 + "AB", "x y " * 60] + texts[:15]
    docs = [(i * 3 % 61, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 61, 2)}
    out = filter_audit.audit(
        spark.createDataFrame([(*d, 1, 2, "b") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None), (None, 1, 1)],
                              "doc_id long, quality int, toxic int"))
    got = {tuple(r)[:3]: list(r)[3:] for r in out.collect()}
    assert len(got) == 3 * 600
    assert got == brute_audit(docs, labels)


def test_audit_of_repeated_and_missing_ids(spark):
    rows = [(4, "same", "a"), (4, "same", "a"), (9, "same", "a"), (None, "same", "a"), (None, "other", "a")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(*r, 1, 2, "b") for r in rows], DOCS)
    first = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (3, 2)
    assert filter_audit.audit(docs.limit(0), labels).collect() == []


def test_sums_of_packed_outcomes_do_not_overflow():
    many = 2**62
    total = many * filter_audit.packed_outcomes(0, False, False) + filter_audit.packed_outcomes(31, True, True)
    counts = filter_audit.unpack(total)
    assert (counts[:, :, 0] == many).all()
    assert (counts[:, 0, 1] == 1).all() and (counts[:, 1:, 1] == 0).all()


def test_masks_depend_only_on_ascii_capitals():
    assert filter_audit.text_mask("É ".encode() * 60) == 1 << filter_audit.FILTERS.index("B")
