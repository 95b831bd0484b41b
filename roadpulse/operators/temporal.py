"""One-dimensional density clustering of event times within groups.

Rules, per group: a row is core when at least ``min_samples`` rows of the
group lie within ``eps`` of its time (both ends included); cores in time
order form one cluster until the gap between consecutive cores exceeds eps;
a non-core row takes the cluster of the latest core at or before it if within
eps, else of the earliest core after it if within eps, else none.

A group can hold a large share of all rows (a busy interchange, or a whole
road once it is one spatial cluster), so windows never run over a whole
group.  Times are cut into (group, time block) partitions; those within twice eps of
a block edge are copied into the neighbouring block as read-only context, so
every window sees exactly what it needs.  The only values carried
across blocks are the cluster starts, through a table with one row per
(group, block).

Rows of one group and time are core together and share their cluster, so they
are one weighted point: with times in whole seconds, a week of the busiest group
is never more than 604,800 points, however many rows it has.

Where a group is busy all the time, even these are not needed: slots of time as long as
eps with ``min_samples`` rows hold only cores.  Unless a sparser slot lies beside it, such a
slot is known by its first and last time, so the work follows the length of time and not
the number of rows.

Clusters of a group never overlap, so each is a span of time.  Rows find their cluster
by looking up these few spans; neither they nor their ids are moved for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import ClusterParams
from roadpulse.operators.lookup import is_small
from roadpulse.sources.incidents import CLEAN_INCIDENTS_SQL
from roadpulse.sources.storage import cut_lineage


def _with_copies(df: DataFrame, eps: int, width: int, before: bool, after: bool) -> DataFrame:
    """Explode each row into its own block (tb = blk) and neighbouring blocks it is near."""
    t, b = F.col("t"), F.col("blk")
    targets = [b]
    if before:
        targets.append(F.when(t - b * width <= eps, b - 1))
    if after:
        targets.append(F.when((b + 1) * width - t <= eps, b + 1))
    return df.withColumn("tb", F.explode(F.filter(F.array(*targets), lambda x: x.isNotNull())))


def time_points(rows: DataFrame, g: list[str], eps: int, few: int, time_col: str = "timestamp") -> DataFrame:
    """(group columns, t, n): times with their number of rows, as far as they can matter to the clusters."""
    slot = F.floor(F.col("t") / max(eps, 1))
    timed = rows.select(*g, F.unix_micros(time_col).alias("t"))
    slots = cut_lineage(timed.groupBy(*g, slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")))
    # Rows of a sparse slot may reach those in the slots beside it, which then count one by one.
    beside = F.explode(F.array(*[F.col("_slot") + i for i in (-1, 0, 1)])).alias("_slot")
    single = cut_lineage(slots.where(F.col("n") < few).select(*g, beside).distinct())
    if not is_small(single):
        return timed.groupBy(*g, "t").agg(F.count(F.lit(1)).alias("n"))
    single = F.broadcast(single)
    ends = slots.join(single, [*g, "_slot"], "left_anti").select(
        *g, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("t"), "n")
    return (timed.withColumn("_slot", slot).join(single, [*g, "_slot"], "left_semi")
            .groupBy(*g, "t").agg(F.count(F.lit(1)).alias("n")).unionByName(ends))


def time_spans(rows: DataFrame, group_cols: list[str], params: ClusterParams = ClusterParams(),
               time_col: str = "timestamp") -> DataFrame:
    """(group columns, lo, hi): the first and the last time, in epoch micros, of every time cluster."""
    eps, few = _eps_micros(params), int(params.min_samples)
    width = max(int(params.block_hours * 3_600_000_000), 2 * eps, 1)
    g = list(group_cols)
    points = time_points(rows, g, eps, few, time_col).withColumn("blk", F.floor(F.col("t") / F.lit(width)).cast("long"))
    points = _with_copies(points, 2 * eps, width, True, True)

    # Every point has a row at least, so the nearest min_samples - 1 on each side decide whether it is core.
    t = F.col("t")
    seq = Window.partitionBy(*g, "tb").orderBy("t")
    around = F.collect_list(F.struct("t", "n")).over(seq.rowsBetween(1 - few, few - 1))
    points = points.withColumn("_around", around).withColumn("_core", F.when(F.aggregate(
        "_around", F.lit(0).cast("long"),
        lambda total, p: total + F.when(F.abs(p["t"] - t) <= eps, p["n"]).otherwise(0)) >= few, t)).drop("_around")
    # The next core is the previous one in reverse order: a running frame both
    # ways keeps the work linear (a frame to the unbounded end is re-evaluated
    # for every row).
    rev = Window.partitionBy(*g, "tb").orderBy(F.desc("t"))
    before = F.last("_core", ignorenulls=True).over(seq.rowsBetween(Window.unboundedPreceding, -1))
    after = F.last("_core", ignorenulls=True).over(rev.rowsBetween(Window.unboundedPreceding, -1))
    points = points.withColumn("_before", before).withColumn("_after", after)

    # A cluster is known by its start: a core whose previous core is more than eps earlier (or absent).
    follows = F.coalesce(t - F.col("_before") <= eps, F.lit(False))
    start = F.when((F.col("tb") == F.col("blk")) & F.col("_core").isNotNull() & ~follows, t)
    latest = F.last(start, ignorenulls=True).over(seq.rowsBetween(Window.unboundedPreceding, 0))
    held = follows | F.col("_core").isNotNull()
    # Without a core shortly before it, a point can only belong to the start that follows.
    pieces = (points.withColumn("_latest", latest).where(F.col("tb") == F.col("blk"))
              .where(held | (F.col("_after") - t <= eps))
              .groupBy(*g, "tb", F.when(held, F.col("_latest")).otherwise(F.col("_after")).alias("start"))
              .agg(F.min("t").alias("lo"), F.max("t").alias("hi")))
    pieces = cut_lineage(pieces)

    # A piece without a start in its block goes on from the last start of earlier blocks.
    own = F.when(F.col("start") < (F.col("tb") + 1) * width, F.col("start"))
    blocks = pieces.groupBy(*g, "tb").agg(F.max(own).alias("_last"))
    earlier = Window.partitionBy(*g).orderBy("tb").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*g, "tb", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (pieces.join(carried, [*g, "tb"]).groupBy(*g, F.coalesce("start", "_carry").alias("start"))
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("start"))


def _eps_micros(params: ClusterParams) -> int:
    return int(round(params.eps_minutes * 60_000_000))


def in_spans(rows: DataFrame, spans: DataFrame, group_cols: list[str], name: str,
             params: ClusterParams = ClusterParams(), time_col: str = "timestamp") -> DataFrame:
    """Add ``name``, the number of the span that holds a row's time, or -1.

    ``spans`` are those of ``time_spans`` with their number.  Rows meet them on slots of time,
    of which each touches a few spans at most.
    """
    width = max(_eps_micros(params), 1)
    t = F.unix_micros(time_col)
    slots = spans.select(*group_cols, "lo", "hi", F.col(name).alias("_number"), F.explode(F.sequence(
        F.floor(F.col("lo") / width), F.floor(F.col("hi") / width))).alias("_slot"))
    slots = F.broadcast(slots) if is_small(slots) else slots
    keyed = rows.withColumn("_slot", F.floor(t / width))
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in [*group_cols, "_slot"]]
    held = keyed.alias("r").join(slots.alias("s"), [*same, t >= F.col("s.lo"), t <= F.col("s.hi")], "left")
    return held.select(*[F.col(f"r.{c}") for c in rows.columns],
                       F.coalesce("_number", F.lit(-1).cast("long")).alias(name))


def temporal_dbscan(rows: DataFrame, group_col: str = "road_segment_id", params: ClusterParams = ClusterParams(),
                    id_col: str = "incident_id", time_col: str = "timestamp") -> DataFrame:
    """Time clusters numbered 0, 1, ... in time order within each group; -1 for none."""
    src = cut_lineage(rows.where(F.col(group_col).isNotNull()).select(id_col, group_col, time_col))
    # One row per cluster reaches this window, not one per incident.
    num = F.row_number().over(Window.partitionBy(group_col).orderBy("lo")) - 1
    spans = cut_lineage(time_spans(src, [group_col], params, time_col).withColumn("time_cluster_id", num.cast("long")))
    return in_spans(src, spans, [group_col], "time_cluster_id", params, time_col).drop(time_col)


# DuckDB SQL of the time clustering of clean incidents per road segment (eps
# 120 minutes, 3 samples), used to test it; ``clean`` is the clean view.
TEMPORAL_DBSCAN_SQL = CLEAN_INCIDENTS_SQL + """
, r AS (SELECT incident_id, road_segment_id, epoch_us(timestamp) AS t FROM clean WHERE road_segment_id IS NOT NULL)
, c AS (
  SELECT *, count(*) OVER (PARTITION BY road_segment_id ORDER BY t
                           RANGE BETWEEN 7200000000 PRECEDING AND 7200000000 FOLLOWING) >= 3 AS core
  FROM r)
, cores AS (
  SELECT *, t - lag(t) OVER (PARTITION BY road_segment_id ORDER BY t, incident_id) AS gap FROM c WHERE core)
, numbered AS (
  SELECT incident_id, road_segment_id, t,
         sum(CASE WHEN gap IS NULL OR gap > 7200000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY road_segment_id ORDER BY t, incident_id ROWS UNBOUNDED PRECEDING) - 1 AS k
  FROM cores)
, loose AS (SELECT incident_id, road_segment_id, t FROM c WHERE NOT core)
, border AS (
  SELECT l.incident_id, l.road_segment_id,
         CASE WHEN p.t IS NOT NULL AND l.t - p.t <= 7200000000 THEN p.k
              WHEN n.t IS NOT NULL AND n.t - l.t <= 7200000000 THEN n.k ELSE -1 END AS k
  FROM loose l
  ASOF LEFT JOIN numbered p ON l.road_segment_id = p.road_segment_id AND l.t >= p.t
  ASOF LEFT JOIN numbered n ON l.road_segment_id = n.road_segment_id AND l.t < n.t)
SELECT incident_id, road_segment_id, CAST(k AS BIGINT) AS time_cluster_id FROM numbered
UNION ALL
SELECT incident_id, road_segment_id, CAST(k AS BIGINT) AS time_cluster_id FROM border"""
