"""Time-decayed segment risk and the reports built on it.

A segment's score sums, over its incidents, 5 * severity^1.5 times weather,
hour-of-day and decay factors; it is scaled by the road weight, gets a bonus
for its long-run daily rate and is capped at 100.  One grouped aggregate
computes every segment at once (map-side partial sums, one shuffle on the
segment key); the per-row factors stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import RiskParams
from roadpulse.functions.numeric import exact_mean, int_mean, round_half_even
from roadpulse.functions.risk_terms import decay_weight, hour_multiplier, risk_level
from roadpulse.functions.times import day_start_micros, utc_date
from roadpulse.operators.lookup import join_small
from roadpulse.sources.incidents import CLEAN_INCIDENTS_SQL, latest_micros, micros_literal
from roadpulse.sources.schema import RISK_COLUMNS

_DAY_US = 86_400_000_000


def _score_segments(rows: DataFrame, road_weights: DataFrame, weather_factors: DataFrame,
                    keys: list[str], params: RiskParams) -> DataFrame:
    """Score rows that carry a per-row reference time ``_ref_us`` (epoch micros).

    Groups by ``keys`` + road_segment_id; ``_ref_us`` is constant per group.
    """
    scored = (rows.where(F.col("road_segment_id").isNotNull() & F.col("severity").isNotNull())
              .select(*keys, "_ref_us", "incident_id", "timestamp", "highway_id", "severity",
                      "weather", "road_segment_id"))
    factors = weather_factors.select("weather", F.col("multiplier").alias("_wmult"))
    scored = join_small(scored, factors, "weather", "left")
    points = (F.lit(params.base_score)
              * F.pow(F.col("severity").cast("double"), params.severity_exponent)
              * F.coalesce(F.col("_wmult"), F.lit(1.0))
              * hour_multiplier("timestamp", params)
              * decay_weight("timestamp", F.col("_ref_us"), params))
    order = F.struct("timestamp", "incident_id")
    agg = (scored.groupBy(*keys, "road_segment_id", "_ref_us")
           .agg(F.sum(points).alias("_points"),
                F.count(F.lit(1)).alias("incident_count"),
                int_mean("severity").alias("_avg_sev"),
                F.min(F.unix_micros("timestamp")).alias("_first_us"),
                F.min_by("highway_id", order).alias("highway_id"),
                F.max_by("weather", order).alias("latest_weather")))
    weights = road_weights.select("highway_id", F.col("road_weight").alias("_rw"))
    agg = join_small(agg, weights, "highway_id", "left")
    days = F.floor((F.col("_ref_us") - F.col("_first_us")) / F.lit(_DAY_US))
    rate = F.col("incident_count").cast("double") / F.greatest(F.lit(1), days).cast("double")
    raw = (F.col("_points") * F.coalesce(F.col("_rw"), F.lit(1.0))
           + F.least(F.lit(params.rate_bonus_factor) * rate, F.lit(params.rate_bonus_cap)))
    score = F.least(round_half_even(raw, 2), F.lit(params.score_cap))
    return (agg.withColumn("risk_score", score)
            .withColumn("risk_level", risk_level("risk_score"))
            .withColumn("avg_severity", round_half_even("_avg_sev", 2))
            .withColumn("historical_rate_per_day", round_half_even(rate, 3))
            .select(*keys, *RISK_COLUMNS))


def segment_risk(clean: DataFrame, road_weights: DataFrame, weather_factors: DataFrame,
                 reference_micros: int | None = None, params: RiskParams = RiskParams()) -> DataFrame:
    """Risk score and level of every segment at reference time T.

    T defaults to the latest timestamp of ``clean``.  Rows need a segment and a
    severity to be scored; rows after T count with full weight.
    """
    if reference_micros is None:
        reference_micros = latest_micros(clean)
    ref = F.lit(reference_micros if reference_micros is not None else 0).cast("long")
    return _score_segments(clean.withColumn("_ref_us", ref), road_weights, weather_factors, [], params)


def filter_since(clean: DataFrame, reference_micros: int | None, hours: float) -> DataFrame:
    """Rows with timestamp >= T - hours; no upper bound (later rows stay).

    On a clean table stored by event_date the matching date bound prunes the
    scan to the partitions the time range touches.
    """
    if reference_micros is None:
        return clean.limit(0)
    cutoff = micros_literal(int(reference_micros - hours * 3_600_000_000))
    keep = F.col("timestamp") >= cutoff
    if "event_date" in clean.columns:
        keep = keep & (F.col("event_date") >= utc_date(cutoff))
    return clean.where(keep)


def segment_risk_24h(clean: DataFrame, road_weights: DataFrame, weather_factors: DataFrame,
                     reference_micros: int | None = None, hours: float = 24.0,
                     params: RiskParams = RiskParams()) -> DataFrame:
    """Segment risk of the last ``hours`` before T, scored at the same T."""
    if reference_micros is None:
        reference_micros = latest_micros(clean)
    recent = filter_since(clean, reference_micros, hours)
    return segment_risk(recent, road_weights, weather_factors, reference_micros or 0, params)


def top_segments(risk: DataFrame, n: int = 20) -> DataFrame:
    """The n riskiest segments; the segment id breaks the frequent ties at 100."""
    return risk.orderBy(F.desc("risk_score"), F.asc("road_segment_id")).limit(n)


def risk_summary(risk: DataFrame) -> DataFrame:
    """One row: segment count, mean and max score and a count per level."""
    levels = ["low", "moderate", "high", "critical"]
    counts = [F.count_if(F.col("risk_level") == lv).alias(lv) for lv in levels]
    return risk.agg(
        F.count(F.lit(1)).alias("total_segments"),
        F.coalesce(round_half_even(exact_mean("risk_score", 2), 2), F.lit(0.0)).alias("avg_risk_score"),
        F.coalesce(F.max("risk_score"), F.lit(0.0)).alias("max_risk_score"),
        *counts,
    )


def _bin_start(k: Column, bins: int, top: float) -> Column:
    return (k - 1).cast("double") * F.lit(float(top)) / F.lit(float(bins))


def risk_histogram(risk: DataFrame, bins: int = 30, top: float = 100.0) -> DataFrame:
    """Segments per equal-width score bin on [0, top]; top itself is in the last bin.

    The bin of a score is found by arithmetic and then checked against the
    same bin edges that are reported, so edge values land where they show.
    """
    s = F.col("risk_score")
    k0 = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor(s * bins / top) + 1).cast("int")))
    scored = risk.select(s, k0.alias("_k0"))
    k = (F.when(s < _bin_start(F.col("_k0"), bins, top), F.col("_k0") - 1)
         .when((s >= _bin_start(F.col("_k0") + 1, bins, top)) & (F.col("_k0") < bins), F.col("_k0") + 1)
         .otherwise(F.col("_k0")))
    counts = scored.select(k.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("segments"))
    spine = risk.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    _bin_start(F.col("bin"), bins, top).alias("bin_start"),
                    _bin_start(F.col("bin") + 1, bins, top).alias("bin_end"),
                    F.coalesce(F.col("segments"), F.lit(0).cast("long")).alias("segments"))
            .orderBy("bin"))


def segment_centroids(clean: DataFrame) -> DataFrame:
    """Mean position of each segment's incidents (decimal sums: order-independent)."""
    return (clean.where(F.col("road_segment_id").isNotNull())
            .groupBy("road_segment_id")
            .agg(exact_mean("lat").alias("lat"), exact_mean("lon").alias("lon")))


def risk_map(risk: DataFrame, centroids: DataFrame, n: int = 200) -> DataFrame:
    """The n riskiest segments that have a centroid, with its position."""
    joined = risk.join(centroids, "road_segment_id", "inner").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return joined.orderBy(F.desc("risk_score"), F.asc("road_segment_id")).limit(n).select(
        *RISK_COLUMNS, "lat", "lon")


def segment_score_lookup(segment_ids: DataFrame, risk: DataFrame) -> DataFrame:
    """Score of each named segment, 0.0 when it has none."""
    ids = segment_ids.where(F.col("road_segment_id").isNotNull()).select("road_segment_id").distinct()
    return (ids.join(risk.select("road_segment_id", "risk_score"), "road_segment_id", "left")
            .select("road_segment_id", F.coalesce(F.col("risk_score"), F.lit(0.0)).alias("risk_score")))


def daily_risk(clean: DataFrame, road_weights: DataFrame, weather_factors: DataFrame,
               params: RiskParams = RiskParams()) -> DataFrame:
    """Each segment scored at the end of every UTC day from that day's rows.

    The rows of day D are those in [D 00:00, D+1 00:00), scored at D+1 00:00.
    One aggregate over (day, segment) covers the whole history at once.
    """
    day = utc_date(F.col("timestamp"))
    ref = day_start_micros(F.date_add(day, 1))
    rows = clean.withColumn("day", day).withColumn("_ref_us", ref)
    out = _score_segments(rows, road_weights, weather_factors, ["day"], params)
    return out.select("day", "road_segment_id", "risk_score", "risk_level", "incident_count")


def write_daily_risk(daily: DataFrame, path: str) -> None:
    """Write daily scores partitioned by day, replacing only the days present."""
    (daily.repartitionByRange("day", "road_segment_id").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


DAILY_RISK_SCHEMA = T.StructType([
    T.StructField("road_segment_id", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("day", T.DateType()),
])


# DuckDB SQL of segment risk over clean incidents at their latest time; the
# text continues the ``clean`` expression and leaves the result in ``risk``.
SEGMENT_RISK_CTE = """
, ref AS (SELECT max(epoch_us(timestamp)) AS t FROM clean)
, scored_rows AS (
  SELECT c.incident_id, epoch_us(c.timestamp) AS us, hour(timezone('UTC', c.timestamp)) AS h,
         c.highway_id, c.severity, c.weather, c.road_segment_id,
         coalesce(w.multiplier, 1.0) AS wm, ref.t
  FROM clean c CROSS JOIN ref LEFT JOIN weather_factors w ON c.weather = w.weather
  WHERE c.road_segment_id IS NOT NULL AND c.severity IS NOT NULL)
, seg AS (
  SELECT road_segment_id, any_value(t) AS t,
         sum(5.0 * pow(CAST(severity AS DOUBLE), 1.5) * wm
             * (CASE WHEN h BETWEEN 6 AND 8 OR h BETWEEN 16 AND 18 THEN 1.4
                     WHEN h BETWEEN 0 AND 4 THEN 1.3 ELSE 1.0 END)
             * pow(0.5, greatest(0.0, (t - us) / 3.6e9) / 12.0)) AS pts,
         count(*) AS n,
         CAST(sum(severity) AS DOUBLE) / count(severity) AS avg_sev,
         min(us) AS first_us,
         arg_min_null(highway_id, (us, incident_id)) AS highway_id,
         arg_max_null(weather, (us, incident_id)) AS latest_weather
  FROM scored_rows GROUP BY road_segment_id)
, seg_rate AS (
  SELECT s.*, CAST(n AS DOUBLE) / CAST(greatest(1, floor((t - first_us) / 86400000000.0)) AS DOUBLE) AS rate,
         coalesce(r.road_weight, 1.0) AS rw
  FROM seg s LEFT JOIN road_weights r ON s.highway_id = r.highway_id)
, risk AS (
  SELECT road_segment_id,
         least(round_even((pts * rw + least(2.0 * rate, 15.0)) * 100, 0) / 100, 100.0) AS risk_score,
         n AS incident_count,
         round_even(avg_sev * 100, 0) / 100 AS avg_severity,
         latest_weather, highway_id,
         round_even(rate * 1000, 0) / 1000 AS historical_rate_per_day
  FROM seg_rate)
, risk_levels AS (
  SELECT road_segment_id, risk_score,
         CASE WHEN risk_score >= 0 AND risk_score < 25 THEN 'low'
              WHEN risk_score >= 25 AND risk_score < 50 THEN 'moderate'
              WHEN risk_score >= 50 AND risk_score < 75 THEN 'high' ELSE 'critical' END AS risk_level,
         incident_count, avg_severity, latest_weather, highway_id, historical_rate_per_day
  FROM risk)"""

SEGMENT_RISK_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_RISK_CTE + """
SELECT * FROM risk_levels"""

TOP_SEGMENTS_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_RISK_CTE + """
SELECT * FROM risk_levels ORDER BY risk_score DESC, road_segment_id LIMIT 20"""

RISK_SUMMARY_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_RISK_CTE + """
SELECT count(*) AS total_segments,
       coalesce(round_even(CAST(sum(CAST(risk_score AS DECIMAL(18,2))) AS DOUBLE) / count(risk_score) * 100, 0) / 100, 0.0) AS avg_risk_score,
       coalesce(max(risk_score), 0.0) AS max_risk_score,
       count(*) FILTER (WHERE risk_level = 'low') AS low,
       count(*) FILTER (WHERE risk_level = 'moderate') AS moderate,
       count(*) FILTER (WHERE risk_level = 'high') AS high,
       count(*) FILTER (WHERE risk_level = 'critical') AS critical
FROM risk_levels"""

RISK_HISTOGRAM_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_RISK_CTE + """
, k0 AS (
  SELECT risk_score AS s, least(30, greatest(1, CAST(floor(risk_score * 30 / 100.0) AS INTEGER) + 1)) AS k
  FROM risk_levels)
, k1 AS (
  SELECT CASE WHEN s < CAST(k - 1 AS DOUBLE) * 100.0 / 30.0 THEN k - 1
              WHEN s >= CAST(k AS DOUBLE) * 100.0 / 30.0 AND k < 30 THEN k + 1 ELSE k END AS bin
  FROM k0)
, bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT b.bin, CAST(b.bin - 1 AS DOUBLE) * 100.0 / 30.0 AS bin_start, CAST(b.bin AS DOUBLE) * 100.0 / 30.0 AS bin_end,
       count(k1.bin) AS segments
FROM bins b LEFT JOIN k1 ON b.bin = k1.bin GROUP BY b.bin ORDER BY b.bin"""

SEGMENT_CENTROIDS_CTE = """
, centroids AS (
  SELECT road_segment_id,
         CAST(sum(CAST(lat AS DECIMAL(18,6))) AS DOUBLE) / count(lat) AS lat,
         CAST(sum(CAST(lon AS DECIMAL(18,6))) AS DOUBLE) / count(lon) AS lon
  FROM clean WHERE road_segment_id IS NOT NULL GROUP BY road_segment_id)"""

SEGMENT_CENTROIDS_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_CENTROIDS_CTE + """
SELECT * FROM centroids"""

RISK_MAP_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_RISK_CTE + SEGMENT_CENTROIDS_CTE + """
SELECT r.*, c.lat, c.lon FROM risk_levels r JOIN centroids c USING (road_segment_id)
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
ORDER BY r.risk_score DESC, r.road_segment_id LIMIT 200"""

SEGMENT_SCORE_LOOKUP_SQL = CLEAN_INCIDENTS_SQL + SEGMENT_RISK_CTE + """
SELECT i.road_segment_id, coalesce(r.risk_score, 0.0) AS risk_score
FROM (SELECT DISTINCT road_segment_id FROM incidents WHERE road_segment_id IS NOT NULL) i
LEFT JOIN risk_levels r USING (road_segment_id)"""


def clean_since_sql(hours: float) -> str:
    """The ``clean`` view narrowed to rows at most ``hours`` before the latest one."""
    return CLEAN_INCIDENTS_SQL.replace("WITH clean AS", "WITH all_clean AS", 1) + f"""
, clean AS (
  SELECT * FROM all_clean
  WHERE epoch_us(timestamp) >= (SELECT max(epoch_us(timestamp)) FROM all_clean) - {int(hours * 3_600_000_000)})"""


SEGMENT_RISK_24H_SQL = clean_since_sql(24.0) + SEGMENT_RISK_CTE + """
SELECT * FROM risk_levels"""

# DuckDB SQL of the daily backfill: the segment risk formula above, grouped by
# (UTC day, segment) and scored at the midnight that ends the day.
DAILY_RISK_BACKFILL_SQL = CLEAN_INCIDENTS_SQL + """
, scored_rows AS (
  SELECT c.incident_id, CAST(timezone('UTC', c.timestamp) AS DATE) AS day, epoch_us(c.timestamp) AS us,
         hour(timezone('UTC', c.timestamp)) AS h, c.highway_id, c.severity, c.weather, c.road_segment_id,
         coalesce(w.multiplier, 1.0) AS wm,
         (epoch_us(c.timestamp) // 86400000000 + 1) * 86400000000 AS t
  FROM clean c LEFT JOIN weather_factors w ON c.weather = w.weather
  WHERE c.road_segment_id IS NOT NULL AND c.severity IS NOT NULL)
, seg AS (
  SELECT day, road_segment_id, any_value(t) AS t,
         sum(5.0 * pow(CAST(severity AS DOUBLE), 1.5) * wm
             * (CASE WHEN h BETWEEN 6 AND 8 OR h BETWEEN 16 AND 18 THEN 1.4
                     WHEN h BETWEEN 0 AND 4 THEN 1.3 ELSE 1.0 END)
             * pow(0.5, greatest(0.0, (t - us) / 3.6e9) / 12.0)) AS pts,
         count(*) AS n, min(us) AS first_us,
         arg_min_null(highway_id, (us, incident_id)) AS highway_id
  FROM scored_rows GROUP BY day, road_segment_id)
, seg_rate AS (
  SELECT s.*, CAST(n AS DOUBLE) / CAST(greatest(1, floor((t - first_us) / 86400000000.0)) AS DOUBLE) AS rate,
         coalesce(r.road_weight, 1.0) AS rw
  FROM seg s LEFT JOIN road_weights r ON s.highway_id = r.highway_id)
, scored AS (
  SELECT day, road_segment_id,
         least(round_even((pts * rw + least(2.0 * rate, 15.0)) * 100, 0) / 100, 100.0) AS risk_score, n
  FROM seg_rate)
SELECT day, road_segment_id, risk_score,
       CASE WHEN risk_score >= 0 AND risk_score < 25 THEN 'low'
            WHEN risk_score >= 25 AND risk_score < 50 THEN 'moderate'
            WHEN risk_score >= 50 AND risk_score < 75 THEN 'high' ELSE 'critical' END AS risk_level,
       n AS incident_count
FROM scored"""
