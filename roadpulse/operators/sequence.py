"""Dense 1-based (or 0-based) positions in a total order, without one big task.

A global ``row_number()`` window moves every row to one task.  Here the rows
are range-partitioned on the order key and sorted inside each partition; the
position of a row is the number of rows in earlier partitions (a table with
one row per partition) plus its index inside its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.sources.storage import cut_lineage


def with_sequence(df: DataFrame, order: list, name: str = "seq", start: int = 1,
                  materialise: bool = True) -> DataFrame:
    """Add ``name`` = start + position of the row in ``order`` (a total order).

    The partitioned, sorted rows are checkpointed (``materialise``) so that the
    partition boundaries used for the offsets are the ones the rows carry,
    even if a task is recomputed after an executor loss.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    ranged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    if materialise:
        ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    pos: Column = F.col("_off") + F.col("_idx") + F.lit(start)
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_idx", "_off")
