"""How five text filters overlap, in every order they could be applied.

Filters run one after the other, so what each removes depends on those before it.
The audit applies them in all 120 orders and reports every one of the 600 steps for
each source: what the step removed and left, what it would have removed had an earlier
step not done so, and how many good and toxic documents it cost.

A document enters only by its mask, the set of filters it fails, and its labels.  A
mask's outcomes at all steps are one wide integer with a 64-bit field for every count,
so adding up integers counts all steps at once.  Spark first counts equal masks, and a
source's sum is each mask's integer times its count: at most 128 rows a source.  A field
would need 2**64 documents to overflow into the next.

Filters (a document fails if): A under 50 words; B under 65% of its words differ; C over
5% capital letters; D any of ``#$%&*|``; E its text belongs to a document with a smaller id.

Defined results for odd input: a null text is an empty one; a null source is the empty
string; rows that repeat the smallest id of a text all pass E; documents without an id
come after all others; missing or null labels count as neither good nor toxic; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.sources.storage import cut_lineage

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5

ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_FIELD = np.dtype("<u8")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))
_LAST_ID = 2**63 - 1


def text_mask(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, one bit each."""
    words = text.split()
    code_points = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (len(words) < MIN_WORDS,
             100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITAL_PERCENT * code_points,
             len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([text_mask(t) for t in texts], pa.int32()),
             pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
            ["doc_id", "part", "mask", "digest"])


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic) for every document; the mask holds all five filters.

    A text's first document is found by grouping digests, and matched again by digest and
    id, so the many copies of one text never meet in one task.
    """
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.col("text").cast("binary").alias("text"))
        .mapInArrow(_mask_batches, "doc_id long, part string, mask int, digest binary")
        .withColumn("place", F.coalesce("doc_id", F.lit(_LAST_ID))))
    firsts = rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.when(F.col("first"), F.lit(0)).otherwise(F.lit(REPEATED))
    return (rows.join(firsts, ["digest", "place"], "left").join(judged, "doc_id", "left")
            .select("part", F.col("mask").bitwiseOR(repeated).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


@cache
def packed_outcomes(mask: int, good: bool, toxic: bool) -> int:
    """What one document adds to every count of every step, as one integer."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(COUNTS)), _FIELD)
    for o, order in enumerate(ORDERS):
        gone = False
        for s, name in enumerate(order):
            bit = 1 << FILTERS.index(name)
            fails = bool(mask & bit)
            removed = fails and not gone
            fields[o, s] = (not gone and not fails, removed, fails and gone, mask == bit,
                            removed and good, removed and toxic)
            gone |= fails
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The counts of a sum of packed outcomes, by order, step and count."""
    shape = (len(ORDERS), len(FILTERS), len(COUNTS))
    raw = total.to_bytes(int(np.prod(shape)) * _FIELD.itemsize, "little")
    return np.frombuffer(raw, _FIELD).reshape(shape).astype(np.int64)


_SCHEMA = ("part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
           + ", shapley long")


def _audit_part(table: pa.Table) -> pa.Table:
    """All steps of one part from its counted masks."""
    total = sum(r["n"] * packed_outcomes(r["mask"], r["good"], r["toxic"]) for r in table.to_pylist())
    counts = unpack(total)
    applied = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    removed = counts[:, :, COUNTS.index("removed")]
    shapley = np.array([removed[applied == i].sum() for i in range(len(FILTERS))])[applied]
    steps = len(ORDERS) * len(FILTERS)
    return pa.table({
        "part": pa.array([table["part"][0].as_py()] * steps, pa.string()),
        "filter_order": pa.array([order for order in ORDERS for _ in FILTERS], pa.string()),
        "step": pa.array(list(range(1, len(FILTERS) + 1)) * len(ORDERS), pa.int32()),
        **{name: pa.array(counts[:, :, i].ravel()) for i, name in enumerate(COUNTS)},
        "shapley": pa.array(shapley.ravel())})


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step (from 1), with the step's counts.

    ``kept`` documents are left after the step and ``removed`` ones fell to it;
    ``redundant`` ones fail its filter but were gone already; ``unique_fails`` fail no
    other filter; ``good_lost`` and ``toxic_lost`` are those among the removed.
    ``shapley`` adds up what the step's filter removes over all orders.
    """
    counted = failed_filters(docs, labels).groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("part").applyInArrow(_audit_part, _SCHEMA)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the documents table with its labels."""
    return audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
