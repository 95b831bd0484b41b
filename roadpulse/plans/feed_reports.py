"""Jobs on what follows from what, over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import followups
from roadpulse.operators import hotspots as hs
from roadpulse.plans import inputs
from roadpulse.sources import tables
from roadpulse.sources.incidents import clean_incidents, latest_micros, micros_literal
from roadpulse.sources.schema import HOTSPOT_SCHEMA
from roadpulse.sources.storage import cut_lineage
from roadpulse.sources.stored_table import StoredTable, state_folder

_DAY_US = 86_400_000_000
_HOTSPOT_INPUTS = ["timestamp", "lat", "lon", "highway_id", "severity", "visibility_km"]


def run_secondary_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that probably followed from an earlier one close by."""
    return followups.secondary_incidents(inputs.clean(spark, folder, "timestamp", "lat", "lon", "highway_id"))


def run_hotspot_persistence(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Which hotspots of the rural history showed again in the last day; new ones are stored apart."""
    clean = cut_lineage(clean_incidents(tables.read_table(spark, folder, "rural_incidents"), _HOTSPOT_INPUTS))
    cut = micros_literal((latest_micros(clean) or 0) - _DAY_US)
    baseline = cut_lineage(hs.hotspots_of(clean.where(F.col("timestamp") < cut)))
    current = cut_lineage(hs.hotspots_of(clean.where(F.col("timestamp") >= cut)))
    recurring, fresh = followups.hotspot_persistence(baseline, current)
    StoredTable(spark, f"{store or state_folder(spark, folder)}/new_hotspots", HOTSPOT_SCHEMA, ["cluster_id"]).replace(fresh)
    return recurring


def run_hotspot_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Every pile-up of the live feed, from its first to its last evaluation."""
    feed = tables.read_table(spark, folder, "incident_feed")
    rows = clean_incidents(feed, ["timestamp", "lat", "lon", "batch_no"]).withColumnRenamed("batch_no", "delivery")
    return followups.track_hotspots(rows, feed.select(F.col("batch_no").alias("delivery")).distinct())
