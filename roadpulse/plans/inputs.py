"""Inputs of the jobs, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources import tables
from roadpulse.sources.incidents import clean_incidents, latest_micros, valid_incidents


def clean(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Clean incidents of the folder's incident table; only ``incident_id`` and ``columns`` if any are named."""
    return clean_incidents(tables.read_incidents(spark, folder), list(columns) or None)


def latest_clean_micros(spark: SparkSession, folder: str) -> int | None:
    """Latest clean incident time; repeats cannot change a maximum, so no shuffle."""
    return latest_micros(valid_incidents(tables.read_incidents(spark, folder)))
