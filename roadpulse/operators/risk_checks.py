"""Is the segment risk going up, and does it say where incidents happen next?

Both work on the daily scores of ``risk.daily_risk``, which have no row for a segment on
a day without incidents.  Such a day counts as a score of 0.0, which is a low risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numeric import round_half_even
from roadpulse.functions.risk_terms import RISK_BANDS
from roadpulse.functions.times import utc_date

LEVELS = [name for name, _, _ in RISK_BANDS] + ["critical"]


def segment_risk_trend(daily: DataFrame, today=None, days: int = 7) -> DataFrame:
    """Today's score of each segment against the mean of the days before, and whether it got worse.

    ``today`` defaults to the latest day; segments without a row in the whole time are absent.
    """
    today = today or daily.agg(F.max("day")).first()[0]
    age = F.datediff(F.lit(today), "day")
    # Scores have few decimals: a decimal sum does not depend on the order of the rows.
    before = F.sum(F.when(age > 0, F.col("risk_score").cast("decimal(18,6)"))).cast("double")
    scores = daily.where(age.between(0, days)).groupBy("road_segment_id").agg(
        F.coalesce(F.max(F.when(age == 0, F.col("risk_score"))), F.lit(0.0)).alias("today_score"),
        F.coalesce(round_half_even(before / days, 2), F.lit(0.0)).alias("baseline_score"))
    return scores.withColumn("is_worsening", F.col("today_score") > F.col("baseline_score"))


def risk_backtest(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """For each risk level, how many incidents the following day brought.

    Every segment counts on every day from the first to the day before the last.  Days
    without a score are not listed: what the scored days leave of the total is theirs.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"),
                     F.count_distinct("road_segment_id").alias("segments"),
                     F.datediff(F.max("day"), F.min("day")).alias("days")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    happened = (clean.where(F.col("road_segment_id").isNotNull() & F.col("severity").isNotNull())
                .groupBy("road_segment_id", F.date_sub(utc_date(F.col("timestamp")), 1).alias("day"))
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("severity") >= 3).alias("_severe")))
    scored = (daily.where(F.col("day") < last).join(happened, ["road_segment_id", "day"], "left")
              .groupBy("risk_level").agg(F.count(F.lit(1)).alias("segment_days"),
                                         F.coalesce(F.sum("_n"), F.lit(0)).alias("next_day_incidents"),
                                         F.coalesce(F.sum("_severe"), F.lit(0)).alias("severe_incidents")))
    names = ["segment_days", "next_day_incidents", "severe_incidents"]
    all_days = happened.where(F.col("day") >= first).agg(
        F.lit((span["segments"] or 0) * (span["days"] or 0)).cast("long").alias("segment_days"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("next_day_incidents"),
        F.coalesce(F.sum("_severe"), F.lit(0)).alias("severe_incidents")).withColumn("risk_level", F.lit("low"))
    without = scored.select(F.lit("low").alias("risk_level"), *[(-F.col(c)).alias(c) for c in names])
    levels = daily.sparkSession.createDataFrame([(i, level) for i, level in enumerate(LEVELS)],
                                                "_order int, risk_level string")
    sums = scored.unionByName(all_days).unionByName(without).groupBy("risk_level").agg(*[F.sum(c).alias(c) for c in names])
    rate = round_half_even(F.try_divide(F.col("next_day_incidents").cast("double"), F.col("segment_days").cast("double")), 3)
    return (levels.join(sums, "risk_level", "left").orderBy("_order")
            .select("risk_level", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in names],
                    rate.alias("incidents_per_day")))
