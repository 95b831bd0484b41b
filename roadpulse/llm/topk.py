"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are divided into blocks.  A block keeps one sorted list per dimension.  A
query reads all lists in step, each from the end that its own sign favours, and
scores every vector it meets.  The values at the current depth bound the score of
every vector not met yet; once that bound is below the k-th best score, the
block is done.  Blocks of vectors meet blocks of queries, so a task's memory is
bounded whatever the tables' sizes, and the best of all blocks are merged.

Defined results for odd input: vectors that are null, or hold null or non-finite
components, take no part; vectors of different lengths are not compared; equal
scores go to the smaller id; repeated rows are candidates each, except those with
the query's own id; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table

TOP = 10
SCALE = 1024
QUERY_STEP = 100
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


def integer_vector(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null if any component is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


class SortedLists:
    """The vectors of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors other than the query's own, best first."""
        rows, dims = self.vectors.shape
        used = np.flatnonzero(query)
        met = self.ids == own_id
        best = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth, step = 0, max(16, k)
        while depth < rows:
            end = min(rows, depth + step)
            ranks = np.arange(depth, end)
            if len(used):
                column = np.where(query[used] > 0, rows - 1 - ranks[:, None], ranks[:, None])
                new = np.unique(self.order[column, used])
            else:
                new = ranks
            new = new[~met[new]]
            met[new] = True
            best = np.concatenate((best, new))
            scores = np.concatenate((scores, self.vectors[new] @ query))
            keep = np.lexsort((best, -scores))[:k]
            best, scores = best[keep], scores[keep]
            depth, step = end, step * 2
            if len(used) and len(best) == k and depth < rows:
                at = np.where(query[used] > 0, rows - depth, depth - 1)
                bound = self.vectors[self.order[at, used], used] @ query[used]
                if bound < scores[-1]:
                    break
        return self.ids[best], scores


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best of all vectors but its own.

    Both tables have a long ``vec_id`` and an array of longs ``vector``.
    """
    count, asked = vectors.count(), queries.count()
    vector_blocks, query_blocks = (max(1, math.ceil(n / size)) for n, size in
                                   ((count, VECTOR_BLOCK), (asked, QUERY_BLOCK)))
    dims = F.size("vector").alias("dims")

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    side_a = vectors.select("vec_id", "vector", dims, block(vector_blocks).alias("vb"), every(query_blocks).alias("qb"))
    side_b = queries.select("vec_id", "vector", dims, block(query_blocks).alias("qb"), every(vector_blocks).alias("vb"))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(wanted):
            lists = SortedLists(held.vec_id.to_numpy(np.int64), np.stack(held.vector.to_numpy()).astype(np.int64))
            for query_id, query in zip(wanted.vec_id.tolist(), wanted.vector):
                ids, scores = lists.search(query_id, np.asarray(query, np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pair = ["vb", "qb", "dims"]
    best = side_a.groupBy(*pair).cogroup(side_b.groupBy(*pair)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors to every hundredth one."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                           integer_vector(F.col("embedding"), SCALE).alias("vector")).where(
        "vector IS NOT NULL AND vec_id IS NOT NULL")
    return top_by_inner_product(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
