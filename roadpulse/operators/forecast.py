"""Tomorrow's incidents on every road segment, for planning patrols.

The forecast of a day is the segment's mean daily count over all days before it, in which
a day counts half as much as one ``half_life`` days later.  It follows seasons and works on
the road like a short average does, but a quiet or a busy week does not upset it.

Incidents are counted by segment and day first, so all later steps grow with the road
network and the calendar, not with the incidents.  No segment is a heavy key: after the
count, each has one row for every day that is forecast or averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.times import utc_date
from roadpulse.sources.storage import cut_lineage

HALF_LIFE = 28.0
_SUM = "decimal(28,15)"  # sums of decimals do not depend on the order of the rows


def segment_forecast(clean: DataFrame, days: int = 28, recent_days: int = 7,
                     half_life: float = HALF_LIFE) -> DataFrame:
    """Each of the last ``days`` days forecast from the days before it, beside what happened.

    (day, road_segment_id, actual, baseline, forecast), where ``baseline`` is the mean of the
    ``recent_days`` days before.  Segments without an incident before the first of these days are absent.
    """
    counts = cut_lineage(clean.where(F.col("road_segment_id").isNotNull() & F.col("timestamp").isNotNull())
                         .groupBy("road_segment_id", utc_date(F.col("timestamp")).alias("day"))
                         .agg(F.count(F.lit(1)).alias("n")))
    span = counts.agg(F.min("day").alias("start"), F.max("day").alias("last")).first()
    first = F.date_sub(F.lit(span["last"]).cast("date"), days - 1)
    at = F.datediff("day", first)  # days after the first forecast day
    counts = counts.select("road_segment_id", at.alias("at"), "n")
    weighted = (F.col("n") * F.pow(F.lit(2.0), F.col("at") / half_life)).cast(_SUM)
    segments = counts.groupBy("road_segment_id").agg(
        F.sum(F.when(F.col("at") < -recent_days, weighted)).alias("early"), F.min("at").alias("since")).where("since < 0")

    daily = segments.select("road_segment_id", "early", F.explode(F.sequence(F.lit(-recent_days), F.lit(days - 1))).alias("at"))
    daily = daily.join(counts, ["road_segment_id", "at"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    order = Window.partitionBy("road_segment_id").orderBy("at")
    before = F.coalesce("early", F.lit(0)) + F.sum(weighted).over(order.rowsBetween(Window.unboundedPreceding, -1))
    known_days = F.col("at") - F.datediff(F.lit(span["start"]).cast("date"), first)
    fade = 2.0 ** (-1.0 / half_life)
    weights = fade * (1 - F.pow(F.lit(fade), known_days)) / (1 - fade)  # of all days before this one
    return daily.select(
        F.date_add(first, F.col("at")).alias("day"), "road_segment_id", F.col("n").alias("actual"), "at",
        (F.sum("n").over(order.rowsBetween(-recent_days, -1)) / F.lit(float(recent_days))).alias("baseline"),
        (before.cast("double") * F.pow(F.lit(fade), F.col("at")) / weights).alias("forecast"),
    ).where("at >= 0").drop("at")
