"""Quality classifier: a character n-gram model of trusted text.

An interpolated modified Kneser-Ney model of ``order`` characters is trained on
half of the documents that labels call good.  Its counts stay in Spark tables
that grow with the corpus: no count is sent to the driver but how many n-grams
occur once, twice, three and four times, which gives the discounts.

A model of at most ``BROADCAST_GRAMS`` n-grams is sent to all tasks, 16 bytes for
each, and documents are scored where they are read.  With a larger one, documents are
scored in blocks of about ``BLOCK_CHARS`` characters.  Each block lists its distinct
n-grams; joins with the counts of every order give their probabilities; and each block
gets its own back.  Joins so carry an n-gram once a block, not once a text position,
and a very common n-gram is no heavy key.  Both ways give the same perplexities.

A document is rejected if its perplexity per character lies above the threshold of
its language, a high quantile of trusted documents under a model that was not
trained on them.  For this a second model, of the other half, scores the first
one's documents.  A few documents say little about a high quantile, so thresholds
of languages with few are raised towards what the spread within all languages
suggests, with a margin for the uncertain mean.  A language that the model was not
trained on has no threshold, and its documents are kept.

Defined results for odd input: a null or empty text has no perplexity and is
kept; a null language is a language of its own; repeated rows are judged alike;
labels that are null or name no document are ignored; without any trusted text
every document is kept; other columns are returned untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.sources.storage import cut_lineage

ORDER = 4
KEEP_QUANTILE = 0.997
USUAL_SPREAD = 0.2  # of the logarithm of perplexity within a language; counts as much as SPREAD_WEIGHT documents
SPREAD_WEIGHT = 10
BROADCAST_IDS = 1_000_000
BROADCAST_GRAMS = 4_000_000
BLOCK_CHARS = 8_000_000
SLICE_CHARS = 3_000_000  # characters whose n-grams are listed at once; takes some 30 bytes each
_START = "\x02"  # stands before a text's first character
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: str, order: int) -> np.ndarray:
    """A 64-bit hash of the n-gram that ends at each character."""
    points = np.frombuffer((_START * (order - 1) + text).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = len(text)
    value = points[:size].copy()
    for i in range(1, order):
        value = (value ^ (value >> np.uint64(29))) * _FACTOR + points[i:i + size]
    return value


def _distinct_grams(texts: list[str], order: int) -> tuple[list[str], np.ndarray]:
    """The distinct n-grams of some texts and how often each occurs."""
    padding = _START * (order - 1)
    joined = "".join(padding + t for t in texts)
    ends = np.cumsum([len(t) for t in texts])
    hashes = np.empty(ends[-1], np.uint64)
    for end, text in zip(ends, texts):
        hashes[end - len(text):end] = gram_hashes(text, order)
    places = np.argsort(hashes)
    hashes = hashes[places]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    places = places[starts]
    places += (order - 1) * np.searchsorted(ends, places, "right")  # skip the padding of earlier texts
    return [joined[i:i + order] for i in places.tolist()], np.diff(starts, append=len(hashes))


def gram_counts(docs: DataFrame, text_col: str, order: int) -> DataFrame:
    """(_block, gram, n) over documents with a column ``_block``; an n-gram may have several rows in a block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[str]] = {}
        sizes: dict[int, int] = {}

        def flush(block: int) -> pa.RecordBatch:
            sizes.pop(block)
            grams, times = _distinct_grams(waiting.pop(block), order)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block, np.int64)), pa.array(grams, pa.string()),
                                               pa.array(times, pa.int64())], ["_block", "gram", "n"])

        for batch in batches:
            for block, text in zip(batch.column("_block").to_pylist(), batch.column(text_col)):
                if text := text.as_py():
                    waiting.setdefault(block, []).append(text)
                    sizes[block] = sizes.get(block, 0) + len(text)
                    if sizes[block] >= SLICE_CHARS:
                        yield flush(block)
        for block in list(waiting):
            yield flush(block)

    return docs.mapInArrow(count, "_block long, gram string, n long")


def train(texts: DataFrame, order: int = ORDER) -> list[tuple[DataFrame, DataFrame]]:
    """The model of a table (text): for one character up to ``order``, two tables.

    They are (gram, kept), the counts less their discounts, and (context, total, back),
    the sum of the counts behind a context and the weight it leaves to the next lower order.
    """
    counts = cut_lineage(gram_counts(texts.select("text", F.lit(0).alias("_block")), "text", order)
                         .groupBy("gram").agg(F.sum("n").alias("n")))
    model = []
    for size in range(order, 0, -1):
        of = counts.agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)]).first()
        scale = of.n1 / (of.n1 + 2 * of.n2) if of.n1 else 0.0
        discount = [max(0.0, i - (i + 1) * scale * of[f"n{i + 1}"] / of[f"n{i}"]) if of[f"n{i}"] else 0.0
                    for i in (1, 2, 3)]
        taken = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
        contexts = counts.groupBy(F.substring("gram", 1, size - 1).alias("context")).agg(
            F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("back"))
        model.insert(0, (counts.select("gram", (F.col("n") - taken).alias("kept")), cut_lineage(contexts)))
        if size > 1:  # a shorter n-gram counts as often as different characters precede it
            counts = cut_lineage(counts.groupBy(F.substring("gram", 2, size - 1).alias("gram")).agg(
                F.count(F.lit(1)).alias("n")))
    return model


def probabilities(grams: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(gram, p) for a table (gram) of distinct n-grams of the model's order."""
    order = len(model)
    grams = grams.withColumn("p", F.lit(1 / 0x110000))  # below the lowest order, any code point may follow
    for size, (counts, contexts) in enumerate(model, 1):
        first = order - size + 1
        grams = grams.withColumn("end", F.substring("gram", first, size)).withColumn(
            "context", F.substring("gram", first, size - 1)).join(
            counts.withColumnRenamed("gram", "end"), "end", "left").join(contexts, "context", "left")
        grams = grams.select("gram", (F.coalesce(F.col("kept") / F.col("total"), F.lit(0.0))
                                      + F.coalesce("back", F.lit(1.0)) * F.col("p")).alias("p"))
    # The floor matters only if no n-gram of an order is rare, which leaves the lower orders no weight.
    return grams.select("gram", F.greatest("p", F.lit(1e-12)).alias("p"))


def _by_hash(table: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a table's n-grams in ascending order, and the values that belong to them.

    The table is (n-gram of ``order`` characters, value); one more hash closes the list, so that every search ends in it.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # Of the hashes along the joined n-grams, those at the end of each belong to it alone.
                keys = gram_hashes("".join(batch.column(0).to_pylist()), order)[order - 1::order]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(1)], ["key", "value"])

    rows = table.mapInArrow(hashed, "key long, value double").toArrow()
    keys = np.append(rows.column("key").to_numpy().view(np.uint64), np.uint64(2**64 - 1))
    places = np.argsort(keys, kind="stable")
    return keys[places], np.append(rows.column("value").to_numpy(), 1.0)[places]


def _find(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether the table has it, and the value (any, if it has not)."""
    keys, values = table
    places = np.searchsorted(keys, hashes)
    return keys[places] == hashes, values[places]


def score_in_place(docs: DataFrame, text_col: str, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """As ``score``, with the model in every task: no document is moved.

    An n-gram that the model has seen has its probability in a table; any other one has that of its
    end, one character shorter, times the weight that its context leaves to shorter ones.
    """
    order = len(model)
    seen = [_by_hash(probabilities(counts.select("gram"), model[:size]), size)
            for size, (counts, _) in enumerate(model, 1)]
    left = [_by_hash(contexts.select("context", "back"), size) for size, (_, contexts) in enumerate(model[1:], 1)]
    lowest = model[0][1].select("back").first()
    shared = docs.sparkSession.sparkContext.broadcast((seen, left, lowest.back if lowest else 1.0))

    def perplexity(text: str) -> float:
        seen, left, lowest = shared.value
        found = np.empty(len(text))
        weight = np.ones(len(text))
        places = np.arange(len(text))  # of the characters without a probability so far
        for size in range(order, 0, -1):
            known, values = _find(seen[size - 1], gram_hashes(text, size)[places])
            found[places[known]] = weight[known] * values[known]
            places, weight = places[~known], weight[~known]
            if not len(places):
                break
            if size == 1:
                weight = weight * lowest
            else:  # the context of a character ends just before it
                known, values = _find(left[size - 2], gram_hashes(_START + text, size - 1)[places])
                weight = weight * np.where(known, values, 1.0)
        found[places] = weight / 0x110000
        return float(np.exp(-np.log(np.maximum(found, 1e-12)).mean()))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [perplexity(text) if text else None for text in (t.as_py() for t in batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "_perplexity"])

    return docs.mapInArrow(score_batches, docs.withColumn("_perplexity", F.lit(None).cast("double")).schema)


def score(docs: DataFrame, id_col: str, text_col: str, model: list[tuple[DataFrame, DataFrame]],
          broadcast_grams: int = BROADCAST_GRAMS) -> DataFrame:
    """The documents with ``_perplexity``, per character; null if the text is null or empty."""
    order = len(model)
    if sum(table.count() for tables in model for table in tables) <= broadcast_grams:
        return score_in_place(docs, text_col, model)
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, chars // BLOCK_CHARS + 1)
    # Both uses of the documents read all their columns, and both of the n-grams read the block,
    # so that Spark makes and shuffles each of the two tables once.
    blocked = docs.withColumn("_block", F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks))).repartition(blocks, "_block")
    grams = gram_counts(blocked, text_col, order).select("_block", "gram").repartition("gram")
    distinct = grams.groupBy("gram").agg(F.max("_block").alias("last")).where("last >= 0").select("gram")
    known = grams.join(probabilities(distinct, model), "gram")

    def score_block(texts: pa.Table, known: pa.Table) -> pa.Table:
        strings = known.column("gram").to_pylist()
        # Of the hashes along the joined n-grams, those at the end of each belong to it alone.
        keys = gram_hashes("".join(strings), order)[order - 1::order]
        places = np.argsort(keys)
        keys, logs = keys[places], np.log(known.column("p").to_numpy())[places]
        # Sorted hashes are found faster, and a mean has no order.
        scores = [float(np.exp(-logs[np.searchsorted(keys, np.sort(gram_hashes(text, order)))].mean())) if text else None
                  for text in (t.as_py() for t in texts.column(text_col))]
        return texts.drop_columns(["_block"]).append_column("_perplexity", pa.array(scores, pa.float64()))

    return blocked.groupBy("_block").cogroup(known.groupBy("_block")).applyInArrow(
        score_block, docs.withColumn("_perplexity", F.lit(None).cast("double")).schema)


def _only_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The documents with one of the ids; only a list of at most ``BROADCAST_IDS`` is sent to all tasks."""
    ids = cut_lineage(ids.select(F.col("doc_id").cast("long").alias("_id")).distinct())
    side = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")
    return docs.join(side, F.col(id_col).cast("long") == F.col("_id"), "left_semi")


def language_limits(scores: DataFrame, keep_quantile: float = KEEP_QUANTILE) -> DataFrame:
    """(lang, threshold) from a table (lang, held_out, _perplexity) of trusted documents.

    ``held_out`` is 0 for the documents that the model was trained on, which another one scored.
    """
    logs = scores.select("lang", "held_out", F.log("_perplexity").alias("log"))
    quantile = F.percentile_approx("log", F.lit(keep_quantile), F.lit(10_000))
    trained, held = F.when(F.col("held_out") == 0, F.col("log")), F.when(F.col("held_out") == 1, F.col("log"))
    # The halves differ where one has less text of the language; the higher mean is the safe one.
    own = cut_lineage(logs.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.count(trained).alias("trained"), F.avg("log").alias("mean"),
        F.greatest(F.avg(trained), F.avg(held)).alias("level"), quantile.alias("own")))
    means = own.select(F.col("lang").alias("_lang"), "mean")
    off = logs.join(F.broadcast(means), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        (F.col("log") - F.col("mean")).alias("log"))
    pooled = off.agg(quantile.alias("high"), F.sum(F.col("log") ** 2).alias("squares"), F.count(F.lit(1)).alias("n")).first()
    free = pooled.n - own.count() + SPREAD_WEIGHT
    spread = (((pooled.squares or 0.0) + SPREAD_WEIGHT * USUAL_SPREAD ** 2) / free) ** 0.5
    usual = F.col("level") + max(pooled.high or 0.0, 3 * spread) + 3 * spread / F.sqrt("n")
    # Below 1 / (1 - keep_quantile) documents the quantile is their maximum.
    few = 1 / (1 + F.col("n") * (1 - keep_quantile))
    return own.where("trained > 0").select(
        "lang", F.exp(F.col("own") + few * F.greatest(F.lit(0.0), usual - F.col("own"))).alias("threshold"))


def judge(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", keep_quantile: float = KEEP_QUANTILE) -> DataFrame:
    """The documents with a struct column ``_judged`` (perplexity, threshold, keep)."""
    trusted = cut_lineage(_only_ids(docs, id_col, trusted_ids).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col), F.lit(2)).alias("held_out")))
    halves = [trusted.where(f"held_out = {half}") for half in (0, 1)]
    model, other = (train(half.select("text")) for half in halves)
    scores = cut_lineage(score(halves[1], "id", "text", model).unionByName(score(halves[0], "id", "text", other))
                         .where("_perplexity IS NOT NULL").select("lang", "held_out", "_perplexity"))
    limits = cut_lineage(language_limits(scores, keep_quantile)).select(F.struct("lang", "threshold").alias("_limit"))
    judged = score(docs, id_col, text_col, model).join(
        limits, F.col(lang_col).cast("string").eqNullSafe(F.col("_limit.lang")), "left")
    threshold = F.col("_limit.threshold")
    keep = F.coalesce(F.col("_perplexity") <= threshold, F.lit(True))
    return judged.withColumn("_judged", F.struct(F.col("_perplexity").alias("perplexity"), threshold.alias("threshold"),
                                                 keep.alias("keep"))).drop("_perplexity", "_limit")


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Ids of the documents that labels call good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document, its language's threshold, and whether the document is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = judge(docs, trusted_labels(read_table(spark, folder, "labels")))
    return judged.select("doc_id", "lang", "_judged.*")
