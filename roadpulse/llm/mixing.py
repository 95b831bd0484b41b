"""Mixing sources to target weights with hash thresholds.

Each source gets a target number of words.  Every document has a fixed random
number, the hash of its id, and a source gives the documents whose number lies
below a threshold.  The threshold comes from histograms: words are summed by
source and leading hash bits, the bucket in which the running sum passes the
budget is found, and only that bucket is divided again, until it holds a single
document.  Nothing is sorted, and a larger budget always keeps the documents of a
smaller one.  Targets above a source's size repeat all its documents and draw the
rest the same way.

Everything is a built-in DataFrame function.

Defined results for odd input: a null or empty text has size 0 and is never
taken; a null source is a source of its own, ordered last; repeated rows have one
hash, so they are taken together; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.operators.sequence import with_sequence
from roadpulse.sources.storage import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
SEED = 20
_HASH_BITS = 60
_LEVEL_BITS = 10


def _draw(doc_id: Column) -> Column:
    """A document's fixed random number, from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id.cast("long")), 64 - _HASH_BITS)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, draw): the words and the random number of each document."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       _draw(F.col(id_col)).alias("draw"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): the sources' shares of all words, each at most ``max_repeats`` times its size.

    Weights go round over the sources in code point order.  A source's target is
    the smaller of its limit and its weight times a level; the level rises until
    the targets add up to all words.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_sequence(totals, [F.col("source").isNull(), F.col("source")], "nth", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.select("source", "source_size", weight.alias("weight"),
                                       (F.col("source_size") * max_repeats).cast("double").alias("limit")))
    level = 0.0
    while True:
        full = F.col("limit") < F.col("weight") * level
        row = ranked.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("limit"))).alias("limited"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        raised = ((row.words or 0) - (row.limited or 0.0)) / row.open if row.open else level
        if raised <= level:
            break
        level = raised
    return ranked.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add (repeats, threshold): all documents are taken ``repeats`` times, those with a lower draw once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("repeats", whole.cast("int")).withColumn(
        "budget", F.col("target") - F.col("repeats") * F.col("source_size"))
    # ``prefix`` is the bucket still open after each level, ``below`` the words under it.
    cuts = cut_lineage(plan.withColumns({"prefix": F.lit(0).cast("long"), "below": F.lit(0).cast("long"),
                                         "held": F.lit(2).cast("long")}))
    for bits in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        open_cuts = cuts.where("held > 1").select(F.col("source").alias("s"), "prefix", "below", "budget")
        rows = sizes.join(open_cuts, F.col("source").eqNullSafe(F.col("s"))).where(
            F.shiftright("draw", _HASH_BITS - bits + _LEVEL_BITS) == F.col("prefix"))
        buckets = rows.where("size > 0").groupBy(
            "s", F.shiftright("draw", _HASH_BITS - bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"), F.first("below").alias("below"),
            F.first("budget").alias("budget"))
        by_bucket = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        passed = buckets.withColumn("under", F.col("below") + F.coalesce(F.sum("words").over(by_bucket), F.lit(0)))
        # The first bucket whose words reach past the budget stays open; a single document is taken if that is nearer.
        edge = passed.where(F.col("under") + F.col("words") > F.col("budget")).groupBy("s").agg(
            F.min(F.struct("bucket", "under", "docs", "words")).alias("edge"))
        narrowed = cuts.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
        nearer = (F.col("edge.docs") == 1) & (F.col("budget") - F.col("edge.under") > F.col("edge.words") / 2)
        after = F.when(F.col("held") > 1, F.coalesce(
            F.col("edge.bucket") + nearer.cast("long"),
            F.shiftleft(F.col("prefix") + 1, _LEVEL_BITS))).otherwise(F.shiftleft("prefix", _LEVEL_BITS))
        cuts = cut_lineage(narrowed.select(
            "source", "source_size", "target", "repeats", "budget", after.alias("prefix"),
            F.coalesce("edge.under", "below").alias("below"),
            F.when(F.col("held") > 1, F.coalesce("edge.docs", F.lit(0))).otherwise(0).alias("held")))
        if cuts.where("held > 1").isEmpty():
            break
    return cuts.select("source", "source_size", "target", "repeats",
                       F.shiftleft("prefix", _HASH_BITS - bits).alias("threshold"))


def _copies(draw: Column) -> Column:
    return F.col("repeats") + (draw < F.col("threshold")).cast("int")


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words that the mix takes of every document."""
    sizes = cut_lineage(document_sizes(docs, id_col, text_col, source_col))
    plan = hash_thresholds(sizes, source_targets(sizes, weights, max_repeats)).withColumnRenamed("source", "s")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("draw"))).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    sizes = cut_lineage(document_sizes(docs, id_col, text_col, source_col))
    plan = hash_thresholds(sizes, source_targets(sizes, weights, max_repeats))
    packed = plan.select(F.struct("source", "repeats", "threshold").alias("_plan"))
    copies = F.col("_plan.repeats") + (_draw(F.col(id_col)) < F.col("_plan.threshold")).cast("int")
    taken = docs.join(packed, F.col(source_col).cast("string").eqNullSafe(F.col("_plan.source")))
    return taken.withColumn("_plan", F.explode(F.array_repeat(F.lit(0), copies))).drop("_plan")


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the production mix takes of every document."""
    return mix_counts(read_table(spark, folder, "documents"))
