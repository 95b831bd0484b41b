"""Incident sources and sinks: scan, validation, quarantine, ingest, write.

"Clean incidents" throughout the library are the rows this module keeps:
valid rows, one per incident_id, with the weather word normalised and the
UTC event date added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.times import utc_date
from roadpulse.sources.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA

CLEAN_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
CLEAN_COLUMNS = INCIDENT_COLUMNS + ["event_date"]

# White space trimmed around weather words: space, tab, line feed, carriage return.
_SPACES = " \t\n\r"


def scan_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read raw incident files exactly as stored, with the declared schema."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def invalid_reason(df: DataFrame | None = None) -> Column:
    """Why a raw row is rejected, or null when it is valid.

    Valid: timestamp present, lat in [-90, 90], lon in [-180, 180], not both 0,
    and severity null or 1 to 4.  The first failing rule names the reason.
    """
    lat, lon, sev = F.col("lat"), F.col("lon"), F.col("severity")
    return (F.when(F.col("timestamp").isNull(), F.lit("missing timestamp"))
            .when(lat.isNull() | lon.isNull(), F.lit("missing position"))
            .when(~lat.between(-90.0, 90.0), F.lit("latitude out of range"))
            .when(~lon.between(-180.0, 180.0), F.lit("longitude out of range"))
            .when((lat == 0.0) & (lon == 0.0), F.lit("zero position"))
            .when(sev.isNotNull() & ~sev.between(1, 4), F.lit("severity out of range")))


def normalise_weather(col: str = "weather") -> Column:
    """Weather word trimmed of surrounding white space and lower-cased."""
    return F.lower(F.trim(F.col(col), F.lit(_SPACES)))


def is_valid() -> Column:
    """The rules of ``invalid_reason`` as one conjunction of simple comparisons.

    Written this way, every term is a predicate the Parquet reader can test
    against row-group statistics, so the rules reach the scan as pushed filters.
    """
    lat, lon, sev = F.col("lat"), F.col("lon"), F.col("severity")
    return (F.col("timestamp").isNotNull() & lat.isNotNull() & lon.isNotNull()
            & (lat >= -90.0) & (lat <= 90.0) & (lon >= -180.0) & (lon <= 180.0)
            & ~((lat == 0.0) & (lon == 0.0))
            & (sev.isNull() | ((sev >= 1) & (sev <= 4))))


def valid_incidents(raw: DataFrame) -> DataFrame:
    """Valid rows with normalised weather and event_date; repeats not yet removed.

    Narrow (no shuffle): use it where repeated deliveries cannot change the
    answer, such as the latest event time.
    """
    return (raw.where(is_valid())
            .withColumn("weather", normalise_weather())
            .withColumn("event_date", utc_date(F.col("timestamp")))
            .select(*CLEAN_COLUMNS, *[c for c in raw.columns if c not in CLEAN_COLUMNS]))


def clean_incidents(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per incident_id among valid rows, with all columns or ``incident_id`` and the given ones.

    Name the columns a job needs: the others are then neither read nor shuffled.

    Repeated deliveries are identical rows (rows equal in incident_id are
    copies), so removing whole-row repeats leaves one row per incident_id.
    Grouping on every column keeps the hash aggregate (copies combine on the
    map side before the shuffle, so a key delivered very many times never
    lands whole on one task), and lets Catalyst push later filters on any
    column, such as a time range, below the deduplication into the scan.
    """
    valid = valid_incidents(raw)
    if columns is not None:
        valid = valid.select("incident_id", *[c for c in columns if c != "incident_id"])
    return valid.distinct()


def quarantined_incidents(raw: DataFrame) -> DataFrame:
    """Rejected raw rows with the reason they were rejected."""
    return (raw.withColumn("reason", invalid_reason())
            .where(F.col("reason").isNotNull())
            .select(*INCIDENT_COLUMNS, "reason"))


def latest_micros(df: DataFrame, col: str = "timestamp") -> int | None:
    """Latest value of a timestamp column as epoch microseconds (one scalar)."""
    return df.agg(F.unix_micros(F.max(col)).alias("m")).first()["m"]


def micros_literal(micros: int | None) -> Column:
    """A timestamp literal from epoch microseconds, foldable into pushed filters."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))


def ingest_incidents(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate, quarantine, drop repeats and write the clean table by event_date.

    Both tables are overwritten, so a rerun on the same input leaves the same
    tables.  Returns the clean table as read back from storage.
    """
    spark = raw.sparkSession
    quarantined_incidents(raw).write.mode("overwrite").parquet(quarantine_path)
    # Range partitioning on (event_date, incident_id) gives each task a
    # contiguous slice: few files per date, and a busy date spreads over many
    # tasks instead of one.
    (clean_incidents(raw)
     .repartitionByRange("event_date", "incident_id")
     .write.mode("overwrite").partitionBy("event_date").parquet(clean_path))
    return read_clean_table(spark, clean_path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean incident table written partitioned by event_date."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def write_incidents(df: DataFrame, path: str) -> DataFrame:
    """Replace the folder's contents with the incident rows and read them back.

    Parquet keeps every column type, null and microsecond of each timestamp.
    """
    cols = [c for c in INCIDENT_COLUMNS if c in df.columns]
    df.select(*cols).write.mode("overwrite").parquet(path)
    schema = T.StructType([f for f in INCIDENT_SCHEMA.fields if f.name in cols])
    return df.sparkSession.read.schema(schema).parquet(path)


# DuckDB SQL of the clean incident view, as a common table expression named
# ``clean``; the oracle queries of the library's tests build on it.
CLEAN_INCIDENTS_SQL = """
WITH clean AS (
  SELECT DISTINCT incident_id, timestamp, lat, lon, highway_id, severity, vehicle_count,
         lower(trim(weather, chr(32) || chr(9) || chr(10) || chr(13))) AS weather,
         road_segment_id, is_sandstorm, visibility_km,
         CAST(timezone('UTC', timestamp) AS DATE) AS event_date
  FROM incidents
  WHERE timestamp IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND NOT (lat = 0 AND lon = 0)
    AND (severity IS NULL OR severity BETWEEN 1 AND 4)
)"""

INCIDENT_INGEST_SQL = CLEAN_INCIDENTS_SQL + """
SELECT * FROM clean"""

SCAN_INCIDENTS_SQL = """
SELECT * FROM incidents"""

WRITE_INCIDENTS_SQL = CLEAN_INCIDENTS_SQL + """
SELECT * EXCLUDE (event_date) FROM clean"""


def merge_delivery(delivery: DataFrame, clean_path: str) -> DataFrame:
    """Add a delivery's valid rows to a clean table written by ``ingest_incidents``.

    A row is added when its incident_id is not in the table yet, once.  Copies
    of an incident are identical rows and share an event date, so the check
    reads only the table's partitions of the dates in the delivery.  Merging
    the same delivery again adds nothing.  Returns the merged table.
    """
    spark = delivery.sparkSession
    fresh = clean_incidents(delivery)
    stored = read_clean_table(spark, clean_path)
    # One value per day the delivery spans: a small list that prunes the scan.
    dates = [r[0] for r in fresh.select("event_date").distinct().collect()]
    if dates:
        seen = stored.where(F.col("event_date").isin(dates)).select("incident_id", "event_date")
        new = fresh.join(seen, ["incident_id", "event_date"], "left_anti")
        (new.repartitionByRange("event_date", "incident_id")
         .write.mode("append").partitionBy("event_date").parquet(clean_path))
    return read_clean_table(spark, clean_path)
