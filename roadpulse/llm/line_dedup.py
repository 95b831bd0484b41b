"""Removal of repeated lines, copies with a few changed characters included.

Two lines match if at most ``max_edits`` characters must be inserted, deleted or
replaced to turn one into the other.  If a line is cut into ``max_edits + 1``
segments, every match contains one of them unchanged, shifted by no more than the
edits before it.  So each line publishes a hash of its own segments and looks up
the substrings that could equal a segment of a line of the same or a slightly
smaller length.  Lines that share a hash are compared by a banded edit distance:
for every number of edits a bit mask holds the diagonals that can be reached,
and one step per character moves all of them at once.

A segment that very many lines share (a template with changing parts) would pair
them all.  Such groups are divided again: of the segments left free for edits,
each is halved, and matches agree on all but ``max_edits`` of the halves as well.
This goes on until groups are small or the free segments are single characters.
Within a group only lines with nearly the same letters are paired.

Of each class of matching lines the first by document id and line number stays.
Everything is a built-in DataFrame function.

Defined results for odd input: a null text stays null; blank lines always stay
and match nothing; lines shorter than ``min_chars`` match only exact copies;
repeated rows keep the same lines; rows without a document id stay as they are;
an empty table gives an empty result; the other columns of the documents are
returned untouched.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.operators.components import connected_components
from roadpulse.sources.storage import cut_lineage

MAX_EDITS = 2
MIN_CHARS = 30
CROWDED = 32


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, line_no, line, line_key) for every line that holds more than white space."""
    split = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
    return split.where(F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line"))


def _shifts(max_edits: int) -> list[tuple[int, tuple[int, ...]]]:
    """(shorter, shifts): how far the text behind each free segment moves if the other line is ``shorter`` characters shorter.

    With up to two edits, a segment that takes both is also free together with the
    one beside it, so every free segment need account for one character only.
    """
    most = 1 if max_edits <= 2 else max_edits
    steps = [s for s in itertools.product(range(-most, most + 1), repeat=max_edits)
             if sum(map(abs, s)) <= max_edits and sum(s) >= 0]
    return [(sum(s), tuple(itertools.accumulate(s))) for s in steps]


def _first_probes(max_edits: int) -> list[tuple[int, tuple[int, ...], tuple[int, ...]]]:
    """(shorter, free, shifts) for ``max_edits + 1`` segments, all but one of them free."""
    found = {}
    for free in itertools.combinations(range(max_edits + 1), max_edits):
        kept = (set(range(max_edits + 1)) - set(free)).pop()
        for shorter, shifts in _shifts(max_edits):
            found.setdefault((shorter, kept, (0, *shifts)[kept]), (shorter, free, shifts))
    return list(found.values())


def _keyed(rows: DataFrame, segments: int, max_edits: int) -> DataFrame:
    """Add ``key``, the hash of all that is not free, and ``own``, whether the line publishes it.

    ``rows`` has rest (UTF-32), chars, shorter, free and shifts, of a line cut into ``segments``.
    """
    target = F.col("chars") - F.col("shorter")

    def edge(segment: Column) -> Column:
        return F.floor(target.cast("long") * segment / segments).cast("int")

    free = [F.col("free")[t] for t in range(max_edits)]
    starts = [F.lit(0), *[edge(x + 1) for x in free]]
    ends = [*[edge(x) for x in free], target]
    moved = [F.lit(0), *[F.col("shifts")[t] for t in range(max_edits)]]
    fixed = [F.substring("rest", (a + m) * 4 + 1, (b - a) * 4) for a, b, m in zip(starts, ends, moved)]
    # A shift in front of nothing moves no text.
    still = [(m == 0) | (a == b) for a, b, m in zip(starts, ends, moved)]
    own = functools.reduce(Column.__and__, still, F.col("shorter") == 0)
    return rows.withColumns({"key": F.xxhash64(*fixed, *free, target, F.lit(segments)), "own": own})


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose key different lines have in common, one of which publishes it."""
    group = Window.partitionBy("key")
    shared = rows.withColumns({"_low": F.min("line_key").over(group), "_high": F.max("line_key").over(group),
                               "_own": F.max("own").over(group)}).where(F.col("_own") & (F.col("_low") != F.col("_high")))
    return shared.drop("_low", "_high", "_own").distinct()


def _halves(max_edits: int) -> Column:
    """Every way to leave ``max_edits`` halves of the free segments free."""
    halves = [F.col("free")[t] * 2 + side for t in range(max_edits) for side in (0, 1)]
    return F.array(*[F.array(*some) for some in itertools.combinations(halves, max_edits)])


def _letter_parity(line: str) -> Column:
    """64 bits that tell which characters occur an odd number of times; an edit changes at most two."""
    return F.expr(f"aggregate(split({line}, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c) % 64))")


def candidate_pairs(lines: DataFrame, max_edits: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (src, dst) of line keys to compare, and the texts (line_key, line) of all lines in them."""
    rest = F.encode("line", "UTF-32").alias("rest")
    length = F.length("line").alias("chars")
    first_ways = _first_probes(max_edits)
    no_cells = F.array().cast("array<int>")

    def cells(numbers: tuple[int, ...]) -> Column:
        return F.array(*map(F.lit, numbers)) if numbers else no_cells

    probes = F.array(*[F.struct(F.lit(i).alias("way"), F.lit(shorter).alias("shorter"), cells(free).alias("free"),
                                cells(shifts).alias("shifts")) for i, (shorter, free, shifts) in enumerate(first_ways)])
    segments = max_edits + 1
    first = _keyed(lines.select("line_key", rest, length, F.explode(probes).alias("p")).select(
        "line_key", "rest", "chars", "p.*"), segments, max_edits)
    free_of = F.element_at(F.array(*[cells(free) for _, free, _ in first_ways]), F.col("way") + 1)
    shorter_of = F.element_at(F.array(*[F.lit(shorter) for shorter, _, _ in first_ways]), F.col("way") + 1)
    rows = cut_lineage(_shared(first.select("line_key", "key", "own", "chars", "way")).select(
        "line_key", "key", "own", "chars", shorter_of.alias("shorter"), free_of.alias("free")))
    texts = cut_lineage(lines.select("line_key", "line").join(rows.select("line_key").distinct(), "line_key", "left_semi")
                        .groupBy("line_key").agg(F.min("line").alias("line")).withColumn("parity", _letter_parity("line")))
    rows = rows.join(texts.select("line_key", "parity"), "line_key")
    shifts_of = F.create_map(*[x for n in range(max_edits + 1) for x in (
        F.lit(n), F.array(*[cells(shifts) for shorter, shifts in _shifts(max_edits) if shorter == n]))])
    pairs = None
    while True:
        sized = cut_lineage(rows.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("sharers")), "key"))
        divisible = (F.col("sharers") > CROWDED) & (F.col("chars") - F.col("shorter") > segments)
        # All rows of a key have the same length to match, so a group is divided as a whole.
        few = sized.where(~divisible)
        close = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 2 * max_edits
        found = (few.where("own").select("key", F.col("line_key").alias("a"), F.col("parity").alias("parity_a"))
                 .join(few.select("key", F.col("line_key").alias("b"), F.col("parity").alias("parity_b")), "key")
                 .where((F.col("a") != F.col("b")) & close)
                 .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")))
        pairs = found if pairs is None else pairs.unionByName(found)
        crowded = sized.where(divisible)
        if crowded.isEmpty():
            return pairs.distinct(), texts
        segments *= 2
        # Only a line's own segments are gathered, however large its groups; its text is fetched once for all.
        narrower = crowded.select("line_key", "chars", "shorter", F.explode(_halves(max_edits)).alias("free")).groupBy(
            "line_key", "chars").agg(F.collect_set(F.struct("shorter", "free")).alias("ways"))
        ways = narrower.join(texts.select("line_key", "parity", rest), "line_key").withColumn("way", F.explode("ways"))
        keyed = _keyed(ways.select("line_key", "chars", "parity", "rest", "way.*").withColumn(
            "shifts", F.explode(shifts_of[F.col("shorter")])), segments, max_edits)
        rows = cut_lineage(_shared(keyed.select("line_key", "key", "own", "chars", "shorter", "free", "parity")))


def within_edits(a: str, b: str, max_edits: int) -> Column:
    """Whether the texts in columns ``a`` and ``b`` are at most ``max_edits`` edits apart.

    After i characters of ``a``, bit t of mask d says that d edits can have used
    up the first i + t - max_edits characters of ``b``.
    """
    k = max_edits

    def step(letters: Column, state: Column, char: Column) -> Column:
        equal = F.lit(0)
        for t in range(2 * k + 1):
            hit = F.get(letters, state["i"] + (t - k)) == char
            equal = equal.bitwiseOR(F.when(hit, 1 << t).otherwise(0))
        masks: list[Column] = []
        for d in range(k + 1):
            mask = state[f"m{d}"].bitwiseAND(equal)
            if d:
                # Replace or delete a character of a; insert a character of b.
                mask = (mask.bitwiseOR(state[f"m{d - 1}"]).bitwiseOR(F.shiftright(state[f"m{d - 1}"], 1))
                        .bitwiseOR(F.shiftleft(masks[-1], 1)))
            masks.append(mask)
        return F.struct((state["i"] + 1).alias("i"), *[m.alias(f"m{d}") for d, m in enumerate(masks)])

    start = F.struct(F.lit(0).alias("i"), *[F.lit(((1 << (d + 1)) - 1) << k).alias(f"m{d}") for d in range(k + 1)])
    # The outer transform binds the letters of b, which are then split once per pair and not once per step.
    last = F.transform(F.array(F.split(b, "")), lambda letters: F.aggregate(
        F.filter(F.split(a, ""), lambda char: char != ""), start, lambda state, char: step(letters, state, char), lambda state: state[f"m{k}"]))[0]
    difference = F.length(b) - F.length(a)
    return (F.abs(difference) <= k) & (F.expr("CAST(0 AS INT)") != last.bitwiseAND(
        F.element_at(F.array(*[F.lit(1 << t) for t in range(2 * k + 1)]),
                     F.greatest(F.lit(1), F.least(F.lit(2 * k + 1), difference + k + 1)))))


def _differing_parts(pairs: DataFrame) -> DataFrame:
    """Cut the common beginning and end off the texts ``a`` and ``b``; neither adds edits.

    Both lengths are found by doubling steps from large to small.
    """
    steps = "array(" + ", ".join(str(1 << i) for i in range(24, -1, -1)) + ")"
    begin = (f"aggregate({steps}, 0, (p, s) -> if(p + s <= shorter AND "
             "substring(a, p + 1, s) = substring(b, p + 1, s), p + s, p))")
    end = (f"aggregate({steps}, 0, (p, s) -> if(p + s <= shorter - begin AND "
           "substring(a, length_a - p - s + 1, s) = substring(b, length_b - p - s + 1, s), p + s, p))")
    middle = ("named_struct('a', substring(a, begin + 1, length_a - begin - end), "
              "'b', substring(b, begin + 1, length_b - begin - end))")
    # Lambda variables hold what is used more than once, so that it is computed once.
    bound = f"transform(array({begin}), begin -> transform(array({end}), end -> {middle})[0])[0]"
    sized = pairs.withColumns({"length_a": F.length("a"), "length_b": F.length("b")}).withColumn(
        "shorter", F.least("length_a", "length_b"))
    return cut_lineage(sized.select("src", "dst", F.expr(bound).alias("m"))).select("src", "dst", "m.a", "m.b")


def _share_a_segment(a: str, b: str, max_edits: int) -> Column:
    """Whether one of ``max_edits + 1`` segments of ``a`` occurs in ``b``, as it must within that many edits."""
    parts = max_edits + 1
    cuts = [f"CAST(length({a}) * {i} DIV {parts} AS INT)" for i in range(parts + 1)]
    return F.expr(" OR ".join(f"contains({b}, substring({a}, {x} + 1, {y} - {x}))" for x, y in zip(cuts, cuts[1:])))


def line_links(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(src, dst): keys of different lines that match within ``max_edits`` edits."""
    pairs, texts = candidate_pairs(lines.where(F.length("line") >= min_chars), max_edits)
    both = (pairs.join(texts.select(F.col("line_key").alias("src"), F.col("line").alias("a")), "src")
            .join(texts.select(F.col("line_key").alias("dst"), F.col("line").alias("b")), "dst"))
    middles = _differing_parts(both.where(F.abs(F.length("a") - F.length("b")) <= max_edits))
    likely = middles.where(_share_a_segment("a", "b", max_edits))
    return likely.where(within_edits("a", "b", max_edits)).select("src", "dst")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS,
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line_no) of all lines that match an earlier one, line numbers from 0."""
    lines = _lines(docs, id_col, text_col)
    marks = cut_lineage(lines.select("doc_id", "line_no", "line_key"))
    links = cut_lineage(line_links(lines, max_edits, min_chars))
    linked = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    classes = connected_components(links, linked).withColumnRenamed("node", "line_key")
    firsts = (marks.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"),
                                            F.count(F.lit(1)).alias("copies"))
              .join(classes, "line_key", "left").where("copies > 1 OR component IS NOT NULL")
              .withColumn("component", F.coalesce("component", "line_key")))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"))
    known = cut_lineage(firsts.join(kept, "component").select("line_key", "kept"))
    return marks.join(known, "line_key").where(F.struct("doc_id", "line_no") != F.col("kept")).select(
        "doc_id", "line_no").distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS,
                        min_chars: int = MIN_CHARS, count_col: str | None = None) -> DataFrame:
    """The documents without their repeated lines; ``count_col`` names a column for the number removed."""
    gone = repeated_lines(docs, id_col, text_col, max_edits, min_chars).groupBy("doc_id").agg(
        F.collect_list("line_no").alias("lines")).select(F.struct("doc_id", "lines").alias("_gone"))
    joined = docs.join(cut_lineage(gone).hint("shuffle_hash"),
                       F.col(id_col).cast("long") == F.col("_gone.doc_id"), "left")
    lines = F.split(text_col, "\n", -1)
    rest = F.filter(lines, lambda line, at: ~F.array_contains(F.col("_gone.lines"), at))
    out = joined.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(rest, "\n")))
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.size("_gone.lines"), F.lit(0)))
    return out.drop("_gone")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated lines, and how many each lost."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_col="removed_lines")
