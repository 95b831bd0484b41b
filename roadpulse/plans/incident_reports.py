"""Incident jobs over one data folder: scan, ingest, write, filters and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import forecast, reports, risk, siting, tiles, traffic, zones
from roadpulse.plans import inputs
from roadpulse.sources import incidents as src
from roadpulse.sources import tables
from roadpulse.sources.csv_files import exchange_incidents
from roadpulse.sources.storage import cut_lineage, new_folder
from roadpulse.sources.stored_table import StoredTable, state_folder


def run_scan_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw incident rows as stored, with the declared schema."""
    return src.scan_incidents(spark, tables.table_path(folder, "incidents"))


def run_incident_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate, quarantine and deduplicate the feed into a date-partitioned table."""
    target = target or new_folder(spark, "incident_ingest")
    raw = tables.read_incidents(spark, folder)
    return src.ingest_incidents(raw, f"{target}/clean", f"{target}/quarantine")


def run_write_incidents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean incidents to a folder (replacing it) and read them back."""
    target = target or new_folder(spark, "incident_copy")
    return src.write_incidents(inputs.clean(spark, folder), target)


def run_incident_csv_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All raw incident rows written as CSV files and read back."""
    return exchange_incidents(tables.read_incidents(spark, folder), target or new_folder(spark, "incidents_csv"))


def run_filter_recent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_recent(inputs.clean(spark, folder), 24.0,
                                 inputs.latest_clean_micros(spark, folder))


def run_filter_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_incidents(inputs.clean(spark, folder),
                                    reference_micros=inputs.latest_clean_micros(spark, folder))


def run_order_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_incidents(inputs.clean(spark, folder, "timestamp", "road_segment_id", "severity"))


def run_sample_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_incidents(
        inputs.clean(spark, folder, "timestamp", "lat", "lon", "severity", "highway_id"), 2000, 42)


def run_incident_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.incident_profile(inputs.clean(spark, folder, "timestamp", "highway_id", "severity"))


def run_distinct_highways(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_highways(inputs.clean(spark, folder, "highway_id"))


def run_highway_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.highway_summary(inputs.clean(spark, folder, "highway_id", "severity", "is_sandstorm", "visibility_km"))


def run_weather_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weather_breakdown(inputs.clean(spark, folder, "weather"))


def run_incident_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.incident_series(inputs.clean(spark, folder, "timestamp"), 1.0)


def run_severity_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.severity_series(inputs.clean(spark, folder, "timestamp", "severity"), 1.0)


def run_nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    return zones.nearest_zone(inputs.clean(spark, folder, "lat", "lon"), tables.read_zones(spark, folder))


def run_zone_incident_load(spark: SparkSession, folder: str) -> DataFrame:
    return zones.zone_incident_load(inputs.clean(spark, folder), tables.read_zones(spark, folder))


def run_map_tiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Incident counts of every map tile, stored by zoom level in place of the earlier ones."""
    table = StoredTable(spark, f"{store or state_folder(spark, folder)}/map_tiles", tiles.TILE_SCHEMA, ["zoom", "x", "y"],
                        ("zoom",))
    table.replace(tiles.map_tiles(inputs.clean(spark, folder, "lat", "lon", "severity")))
    return table.read()


def run_segment_crash_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per 1,000 vehicle positions on every road segment."""
    return traffic.segment_crash_rate(inputs.clean(spark, folder, "lat", "lon", "severity", "road_segment_id"),
                                      tables.read_pings(spark, folder))


def run_segment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the last 28 days forecast for every road segment, beside what happened."""
    return forecast.segment_forecast(inputs.clean(spark, folder, "timestamp", "road_segment_id"))


def run_zone_siting(spark: SparkSession, folder: str) -> DataFrame:
    """Five further response bases among the road segments, closest to severe incidents."""
    clean = cut_lineage(inputs.clean(spark, folder, "lat", "lon", "severity", "road_segment_id"))
    return siting.propose_sites(clean.where("severity >= 3"), tables.read_zones(spark, folder),
                                risk.segment_centroids(clean))
