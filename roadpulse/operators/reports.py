"""Dashboard reports over clean incidents: filters, profiles, breakdowns, time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numeric import exact_mean, int_mean, round_half_even
from roadpulse.operators.lookup import BROADCAST_ROW_LIMIT
from roadpulse.operators.risk import filter_since
from roadpulse.operators.sequence import with_sequence
from roadpulse.sources.incidents import CLEAN_INCIDENTS_SQL, INCIDENT_COLUMNS, latest_micros

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000

DEFAULT_HIGHWAYS = ("A1", "A2", "N7", "R4", "C9")


def filter_recent(clean: DataFrame, hours: float = 24.0, reference_micros: int | None = None) -> DataFrame:
    """Rows with timestamp >= T - hours, T defaulting to the latest; no upper bound."""
    if reference_micros is None:
        reference_micros = latest_micros(clean)
    return filter_since(clean, reference_micros, hours).select(*INCIDENT_COLUMNS)


def filter_incidents(clean: DataFrame, hours: float = 24.0, severities=(1, 2, 3, 4),
                     highways=DEFAULT_HIGHWAYS, reference_micros: int | None = None) -> DataFrame:
    """The dashboard filter: recent rows at chosen severities and highways.

    T is taken from all rows before the lists apply.  Nulls never match and an
    empty list keeps nothing.
    """
    if reference_micros is None:
        reference_micros = latest_micros(clean)
    recent = filter_since(clean, reference_micros, hours)
    sev = list(severities)
    hw = list(highways)
    keep = (F.col("severity").isin(sev) if sev else F.lit(False)) & (
        F.col("highway_id").isin(hw) if hw else F.lit(False))
    return recent.where(keep).select(*INCIDENT_COLUMNS)


def order_incidents(clean: DataFrame) -> DataFrame:
    """Clean incidents in (timestamp, incident_id) order with their 1-based position."""
    rows = clean.select("incident_id", "timestamp", "road_segment_id", "severity")
    seq = with_sequence(rows, ["timestamp", "incident_id"], "seq", 1)
    return seq.select("seq", "incident_id", "timestamp", "road_segment_id", "severity").orderBy("seq")


def sample_incidents(clean: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) incidents, the same ones for the same seed.

    Rows are ranked by a seeded 64-bit hash of their id, which gives every row
    the same chance; the top n are kept by a distributed top-k (each task keeps
    its own n, one small merge).
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("incident_id"))
    return (clean.select("incident_id", "timestamp", "lat", "lon", "severity", "highway_id")
            .orderBy(key, F.col("incident_id")).limit(n))


def incident_profile(clean: DataFrame) -> DataFrame:
    """One row: count, time range, distinct highways, mean severity (0.0 if none)."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct("highway_id").alias("highways"),
        F.coalesce(round_half_even(int_mean("severity"), 2), F.lit(0.0)).alias("avg_severity"),
    )


def distinct_highways(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("highway_id").isNotNull()).select("highway_id").distinct().orderBy("highway_id")


def highway_summary(clean: DataFrame) -> DataFrame:
    """Per highway: rows, mean severity, sandstorm rows, mean visibility."""
    return (clean.where(F.col("highway_id").isNotNull()).groupBy("highway_id")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 round_half_even(int_mean("severity"), 2).alias("avg_severity"),
                 F.sum(F.col("is_sandstorm").cast("long")).alias("sandstorm_incidents"),
                 round_half_even(exact_mean("visibility_km", 2), 2).alias("avg_visibility"))
            .orderBy(F.desc("incident_count"), F.asc("highway_id")))


def weather_breakdown(clean: DataFrame) -> DataFrame:
    """Count and share of each (normalised) weather value."""
    rows = clean.where(F.col("weather").isNotNull())
    total = rows.count()
    counts = rows.groupBy("weather").agg(F.count(F.lit(1)).alias("count"))
    share = F.lit(100.0) * F.col("count").cast("double") / F.lit(float(max(total, 1)))
    return (counts.withColumn("percentage", round_half_even(share, 1))
            .orderBy(F.desc("count"), F.asc("weather")))


def _bucket_bounds(clean: DataFrame, width_us: int):
    b = clean.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                  F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if b["lo"] is None:
        return None
    origin = (b["lo"] // _DAY_US) * _DAY_US
    return origin, (b["lo"] - origin) // width_us, (b["hi"] - origin) // width_us


def _series(clean: DataFrame, width_us: int, agg_exprs: list, fill: dict) -> DataFrame:
    spark = clean.sparkSession
    bounds = _bucket_bounds(clean, width_us)
    origin, first, last = bounds if bounds is not None else (0, 0, -1)
    k = F.floor((F.unix_micros("timestamp") - F.lit(origin)) / F.lit(width_us)).cast("long")
    grouped = clean.groupBy(k.alias("_k")).agg(*agg_exprs)
    spine = spark.range(first, last + 1).withColumnRenamed("id", "_k")
    side = F.broadcast(grouped) if last + 1 - first <= BROADCAST_ROW_LIMIT else grouped
    out = spine.join(side, "_k", "left")
    out = out.withColumn("bucket_start", F.timestamp_micros(F.lit(origin) + F.col("_k") * F.lit(width_us)))
    for c, v in fill.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out.orderBy("_k").select("bucket_start", *fill.keys())


def incident_series(clean: DataFrame, width_hours: float = 1.0) -> DataFrame:
    """Incident count per bucket from the first to the last non-empty one.

    Buckets are left-closed and anchored at UTC midnight of the first day.
    """
    width = int(width_hours * _HOUR_US)
    return _series(clean, width, [F.count(F.lit(1)).alias("incident_count")],
                   {"incident_count": 0})


def severity_series(clean: DataFrame, width_hours: float = 1.0) -> DataFrame:
    """Mean severity per bucket, 2 decimals; 0.0 for empty buckets."""
    width = int(width_hours * _HOUR_US)
    return _series(clean, width, [round_half_even(int_mean("severity"), 2).alias("avg_severity")],
                   {"avg_severity": 0.0})


# DuckDB SQL of the reports over the ``clean`` view, used to test them.
_CLEAN_COLS = ("incident_id, timestamp, lat, lon, highway_id, severity, vehicle_count, weather, "
               "road_segment_id, is_sandstorm, visibility_km")

FILTER_RECENT_SQL = CLEAN_INCIDENTS_SQL + f"""
, ref AS (SELECT max(epoch_us(timestamp)) AS t FROM clean)
SELECT {_CLEAN_COLS} FROM clean, ref WHERE epoch_us(timestamp) >= t - 24 * 3600000000"""

FILTER_INCIDENTS_SQL = CLEAN_INCIDENTS_SQL + f"""
, ref AS (SELECT max(epoch_us(timestamp)) AS t FROM clean)
SELECT {_CLEAN_COLS} FROM clean, ref
WHERE epoch_us(timestamp) >= t - 24 * 3600000000
  AND severity IN (1, 2, 3, 4) AND highway_id IN ('A1', 'A2', 'N7', 'R4', 'C9')"""

ORDER_INCIDENTS_SQL = CLEAN_INCIDENTS_SQL + """
SELECT row_number() OVER (ORDER BY timestamp, incident_id) AS seq,
       incident_id, timestamp, road_segment_id, severity
FROM clean"""

INCIDENT_PROFILE_SQL = CLEAN_INCIDENTS_SQL + """
SELECT count(*) AS "rows", min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(DISTINCT highway_id) AS highways,
       coalesce(round_even(CAST(sum(severity) AS DOUBLE) / count(severity) * 100, 0) / 100, 0.0) AS avg_severity
FROM clean"""

DISTINCT_HIGHWAYS_SQL = CLEAN_INCIDENTS_SQL + """
SELECT DISTINCT highway_id FROM clean WHERE highway_id IS NOT NULL ORDER BY highway_id"""

HIGHWAY_SUMMARY_SQL = CLEAN_INCIDENTS_SQL + """
SELECT highway_id, count(*) AS incident_count,
       round_even(CAST(sum(severity) AS DOUBLE) / count(severity) * 100, 0) / 100 AS avg_severity,
       CAST(sum(is_sandstorm) AS BIGINT) AS sandstorm_incidents,
       round_even(CAST(sum(CAST(visibility_km AS DECIMAL(18,2))) AS DOUBLE) / count(visibility_km) * 100, 0) / 100
         AS avg_visibility
FROM clean WHERE highway_id IS NOT NULL GROUP BY highway_id
ORDER BY incident_count DESC, highway_id"""

WEATHER_BREAKDOWN_SQL = CLEAN_INCIDENTS_SQL + """
SELECT weather, count(*) AS count,
       round_even(CAST(100.0 AS DOUBLE) * CAST(count(*) AS DOUBLE)
                  / CAST(sum(count(*)) OVER () AS DOUBLE) * 10, 0) / 10 AS percentage
FROM clean WHERE weather IS NOT NULL GROUP BY weather ORDER BY count DESC, weather"""

_SERIES_CTE = """
, bounds AS (SELECT (min(epoch_us(timestamp)) // 86400000000) * 86400000000 AS origin,
                    min(epoch_us(timestamp)) AS lo, max(epoch_us(timestamp)) AS hi FROM clean)
, keyed AS (SELECT (epoch_us(c.timestamp) - b.origin) // 3600000000 AS k, c.severity FROM clean c, bounds b)
, spine AS (SELECT unnest(generate_series((lo - origin) // 3600000000, (hi - origin) // 3600000000)) AS k, origin FROM bounds)"""

INCIDENT_SERIES_SQL = CLEAN_INCIDENTS_SQL + _SERIES_CTE + """
SELECT to_timestamp(0) + to_microseconds(s.origin + s.k * 3600000000) AS bucket_start,
       count(keyed.k) AS incident_count
FROM spine s LEFT JOIN keyed ON s.k = keyed.k GROUP BY s.k, s.origin ORDER BY s.k"""

SEVERITY_SERIES_SQL = CLEAN_INCIDENTS_SQL + _SERIES_CTE + """
SELECT to_timestamp(0) + to_microseconds(s.origin + s.k * 3600000000) AS bucket_start,
       coalesce(round_even(CAST(sum(keyed.severity) AS DOUBLE) / count(keyed.severity) * 100, 0) / 100, 0.0)
         AS avg_severity
FROM spine s LEFT JOIN keyed ON s.k = keyed.k GROUP BY s.k, s.origin ORDER BY s.k"""
