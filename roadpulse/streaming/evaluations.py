"""Re-evaluations of the trailing window after each landed micro-batch.

Each hook below runs inside the landing job's ``foreachBatch`` once a batch
has landed.  It reads the trailing window of the landed table at the
stream's "now" (the largest event time landed through that batch) and writes
its result into its own ``batch_id`` partition, replacing what an earlier
attempt of the same batch wrote.  Cluster ids hold only within one
evaluation; the current result is the latest batch's partition.

Alerts are raised by ``feed_alerts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import ClusterParams, RiskParams
from roadpulse.operators import hotspots as hs
from roadpulse.operators import risk
from roadpulse.sources.schema import HOTSPOT_COLUMNS, HOTSPOT_SCHEMA
from roadpulse.sources.storage import cut_lineage
from roadpulse.streaming import versions as vs
from roadpulse.streaming.landing import LandingStore

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000

RISK_SCHEMA = T.StructType([
    T.StructField("road_segment_id", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("avg_severity", T.DoubleType()),
    T.StructField("latest_weather", T.StringType()),
    T.StructField("highway_id", T.StringType()),
    T.StructField("historical_rate_per_day", T.DoubleType()),
])

SERIES_SCHEMA = T.StructType([
    T.StructField("bucket_start", T.TimestampType()),
    T.StructField("incident_count", T.LongType()),
])

class HotspotHook:
    """Hotspots of the trailing window after every batch."""

    def __init__(self, root: str, minutes: float = 60.0, params: ClusterParams = ClusterParams()):
        self.path, self.minutes, self.params = f"{root}/hotspots", minutes, params

    def __call__(self, spark: SparkSession, store: LandingStore, batch_id: int) -> None:
        now = store.now_micros(spark, batch_id)
        window = cut_lineage(store.window(spark, now, self.minutes, batch_id))
        vs.write_batch(hs.hotspots_of(window, self.params), self.path, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        rows = vs.last_batch(vs.read_batches(spark, self.path, HOTSPOT_SCHEMA))
        return rows.orderBy(F.desc("incident_count"), F.asc("cluster_id")).select(*HOTSPOT_COLUMNS)


class SegmentRiskHook:
    """Segment risk of the trailing window at the stream's now after every batch."""

    def __init__(self, root: str, road_weights: DataFrame, weather_factors: DataFrame,
                 minutes: float = 60.0, params: RiskParams = RiskParams()):
        self.path, self.minutes, self.params = f"{root}/segment_risk", minutes, params
        self.road_weights, self.weather_factors = road_weights, weather_factors

    def __call__(self, spark: SparkSession, store: LandingStore, batch_id: int) -> None:
        now = store.now_micros(spark, batch_id)
        window = store.window(spark, now, self.minutes, batch_id)
        scores = risk.segment_risk(window, self.road_weights, self.weather_factors, now, self.params)
        vs.write_batch(scores, self.path, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        rows = vs.last_batch(vs.read_batches(spark, self.path, RISK_SCHEMA))
        return rows.orderBy(F.desc("risk_score"), F.asc("road_segment_id")).select(*RISK_SCHEMA.names)


class IncidentSeriesHook:
    """Hourly incident counts, updated by the rows each batch lands.

    Each batch upserts the buckets its newly landed rows fall in: the new
    count is the count written by earlier batches plus the batch's own rows.
    A late row updates its old bucket; a repeated delivery was never landed
    twice, so it counts once.  Buckets are aligned to UTC midnight, so the
    width must divide 24 hours.
    """

    def __init__(self, root: str, width_hours: float = 1.0):
        self.width_us = int(width_hours * _HOUR_US)
        if self.width_us <= 0 or _DAY_US % self.width_us:
            raise ValueError("the bucket width must divide 24 hours")
        self.path = f"{root}/incident_series"

    def counts(self, spark: SparkSession) -> DataFrame:
        return vs.read_batches(spark, self.path, SERIES_SCHEMA)

    def __call__(self, spark: SparkSession, store: LandingStore, batch_id: int) -> None:
        new = store.landed_batches(spark).where(F.col(vs.BATCH_COL) == batch_id)
        start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(self.width_us)).cast("long")
                                   * F.lit(self.width_us))
        delta = new.groupBy(start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("_delta"))
        old = vs.latest_rows(vs.before(self.counts(spark), batch_id), ["bucket_start"])
        updated = (delta.join(old, "bucket_start", "left")
                   .select("bucket_start",
                           (F.coalesce("incident_count", F.lit(0).cast("long")) + F.col("_delta"))
                           .alias("incident_count")))
        vs.write_batch(updated, self.path, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """Every bucket from the first to the last non-empty one; empty ones give 0."""
        counts = vs.latest_rows(self.counts(spark), ["bucket_start"])
        b = counts.agg(F.min(F.unix_micros("bucket_start")).alias("lo"),
                       F.max(F.unix_micros("bucket_start")).alias("hi")).first()
        if b["lo"] is None:
            return spark.createDataFrame([], SERIES_SCHEMA)
        spine = spark.range(b["lo"] // self.width_us, b["hi"] // self.width_us + 1).select(
            F.timestamp_micros(F.col("id") * F.lit(self.width_us)).alias("bucket_start"))
        return (spine.join(counts, "bucket_start", "left")
                .select("bucket_start", F.coalesce("incident_count", F.lit(0).cast("long")).alias("incident_count"))
                .orderBy("bucket_start"))
