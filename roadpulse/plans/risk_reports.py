"""Risk jobs over one data folder: scores, top lists, summaries, maps, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import risk, risk_checks
from roadpulse.plans import inputs
from roadpulse.sources import tables
from roadpulse.sources.storage import new_folder


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.latest_clean_micros(spark, folder)
    return risk.segment_risk(inputs.clean(spark, folder), tables.read_road_weights(spark, folder),
                             tables.read_weather_factors(spark, folder), t)


def run_segment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of every segment at the latest incident time."""
    return _scores(spark, folder)


def run_segment_risk_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Risk from the last 24 hours only, at the latest incident time."""
    t = inputs.latest_clean_micros(spark, folder)
    return risk.segment_risk_24h(inputs.clean(spark, folder), tables.read_road_weights(spark, folder),
                                 tables.read_weather_factors(spark, folder), t)


def run_top_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty riskiest segments right now."""
    return risk.top_segments(_scores(spark, folder), 20)


def run_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_summary(_scores(spark, folder))


def run_risk_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_histogram(_scores(spark, folder))


def run_segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return risk.segment_centroids(
        inputs.clean(spark, folder, "road_segment_id", "lat", "lon"))


def run_risk_map(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_map(_scores(spark, folder), risk.segment_centroids(
        inputs.clean(spark, folder, "road_segment_id", "lat", "lon")))


def run_segment_score_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every segment named in the raw feed, valid rows or not."""
    return risk.segment_score_lookup(tables.read_incidents(spark, folder), _scores(spark, folder))


def run_daily_risk_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score every day of the history and store it partitioned by day."""
    daily = risk.daily_risk(inputs.clean(spark, folder), tables.read_road_weights(spark, folder),
                            tables.read_weather_factors(spark, folder))
    target = target or new_folder(spark, "daily_risk")
    risk.write_daily_risk(daily, target)
    back = spark.read.schema(risk.DAILY_RISK_SCHEMA).parquet(target)
    return back.select("day", "road_segment_id", "risk_score", "risk_level", "incident_count")


def run_segment_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Today's daily risk of every segment against the week before."""
    return risk_checks.segment_risk_trend(run_daily_risk_backfill(spark, folder))


def run_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What the day after each risk level brought, over the whole history."""
    return risk_checks.risk_backtest(run_daily_risk_backfill(spark, folder),
                                     inputs.clean(spark, folder, "timestamp", "road_segment_id", "severity"))
