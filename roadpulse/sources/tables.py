"""Readers for the input tables of one data folder.

Each table is a Parquet dataset named ``<table>.parquet`` inside the folder.
Tables are read with their declared schema, never an inferred one, so a file
with a drifted type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incidents")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_ledger")


def read_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_status_changes")


def read_pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_pings")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "response_zones")


def read_road_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "road_weights")


def read_weather_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_factors")
