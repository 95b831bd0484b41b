"""Dashboard jobs: headline KPIs, one dashboard refresh, and result snapshots.

A snapshot is one new folder holding the hotspots, risk_scores, alerts and
incident_series tables as Parquet; a table without rows is still written with
its schema, so readers always find all four.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import HOTSPOT_LIMIT
from roadpulse.functions.numeric import exact_mean, round_half_even
from roadpulse.operators import dispatch as dp
from roadpulse.operators import hotspots as hs
from roadpulse.operators import reports, risk
from roadpulse.operators.alert_state import LEDGER_CTE, STATE_AT_CTE, alert_current_state
from roadpulse.operators.hotspots import RECURSIVE_CLEAN_SQL, TIME_SLICES_CTE, hotspot_ctes
from roadpulse.operators.risk import SEGMENT_RISK_CTE, filter_since
from roadpulse.plans import dispatch_jobs, inputs
from roadpulse.sources import tables
from roadpulse.sources.incidents import micros_literal
from roadpulse.sources.storage import cut_lineage, new_folder

_HOUR_US = 3_600_000_000
KPI_COLUMNS = ["active_hotspots", "incidents_last_hour", "incidents_last_24h", "active_alerts",
               "avg_response_distance_km", "avg_severity_last_hour", "sandstorm_incident_pct",
               "critical_segments", "total_segments_monitored"]


def kpis(clean: DataFrame, t: int | None, hotspots: DataFrame, risk_table: DataFrame, alerts: DataFrame) -> DataFrame:
    """Nine headline numbers in one row.

    Each source is reduced to a one-row aggregate; the rows are stacked and
    folded with max(), which ignores the columns a part does not have.
    """
    t = t or 0
    hour, day = micros_literal(t - _HOUR_US), micros_literal(t - 24 * _HOUR_US)
    recent = clean.where(F.col("timestamp") >= day)
    in_hour = F.col("timestamp") >= hour
    sev_hour = F.when(in_hour, F.col("severity"))
    storms = F.try_divide(F.sum(F.col("is_sandstorm").cast("long")).cast("double"),
                          F.count("is_sandstorm").cast("double"))
    active = alerts.where(F.col("status") == "active")
    parts = [
        recent.agg(F.count_if(in_hour).alias("incidents_last_hour"),
                   F.count(F.lit(1)).alias("incidents_last_24h"),
                   F.coalesce(round_half_even(F.try_divide(F.sum(sev_hour.cast("long")).cast("double"),
                                                           F.count(sev_hour).cast("double")), 2),
                              F.lit(0.0)).alias("avg_severity_last_hour"),
                   F.coalesce(round_half_even(F.lit(100.0) * storms, 1), F.lit(0.0)).alias("sandstorm_incident_pct")),
        hotspots.agg(F.least(F.lit(HOTSPOT_LIMIT).cast("long"), F.count(F.lit(1))).alias("active_hotspots")),
        active.agg(F.count(F.lit(1)).alias("active_alerts"),
                   F.coalesce(round_half_even(exact_mean("distance_to_zone_km", 1), 1),
                              F.lit(0.0)).alias("avg_response_distance_km")),
        risk_table.agg(F.count_if(F.col("risk_level") == "critical").alias("critical_segments"),
                       F.count(F.lit(1)).alias("total_segments_monitored")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in KPI_COLUMNS])


def run_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs of the whole history at its latest time, with the stored alert state."""
    t = inputs.latest_clean_micros(spark, folder)
    clean = inputs.clean(spark, folder)
    hot = cut_lineage(hs.hotspots_of(filter_since(clean, t, 24.0)))
    scores = risk.segment_risk(clean, tables.read_road_weights(spark, folder),
                               tables.read_weather_factors(spark, folder), t)
    state = alert_current_state(tables.read_ledger(spark, folder), tables.read_status_changes(spark, folder), t)
    return kpis(clean, t, hot, scores, state)


def write_snapshot(tables_by_name: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table into its own sub-folder; return (table_name, rows) read back."""
    spark = next(iter(tables_by_name.values())).sparkSession
    for name, df in tables_by_name.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    counts = [spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in tables_by_name]
    return reduce(lambda a, b: a.unionByName(b), counts)


def run_dashboard_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One refresh over the last 24 hours: KPIs, and a snapshot of the result tables."""
    target = target or new_folder(spark, "snapshot")
    t = inputs.latest_clean_micros(spark, folder)
    recent = cut_lineage(filter_since(inputs.clean(spark, folder), t, 24.0))
    hot = cut_lineage(hs.hotspots_of(recent))
    scores = cut_lineage(risk.segment_risk(recent, tables.read_road_weights(spark, folder),
                                           tables.read_weather_factors(spark, folder), t))
    # The hotspots are already those of the last 24 hours: dispatch them directly.
    alerts, _ = dp.dispatch(hot, dispatch_jobs.empty_ledger(spark), tables.read_zones(spark, folder), t or 0)
    alerts = cut_lineage(alerts)
    series = reports.incident_series(recent, 1.0)
    write_snapshot({"hotspots": hot, "risk_scores": scores, "alerts": alerts, "incident_series": series}, target)
    return kpis(recent, t, hot, scores, alerts)


def run_export_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Snapshot of the whole history: hotspots, risk, alerts (empty ledger) and hourly series."""
    target = target or new_folder(spark, "snapshot")
    t = inputs.latest_clean_micros(spark, folder)
    # Cleaned once, for all four tables.
    clean = cut_lineage(inputs.clean(spark, folder, "timestamp", *hs.SUMMARY_COLUMNS, "weather", "road_segment_id"))
    hot = cut_lineage(hs.hotspots_of(clean))
    scores = risk.segment_risk(clean, tables.read_road_weights(spark, folder),
                               tables.read_weather_factors(spark, folder), t)
    alerts, _ = dp.dispatch(dispatch_jobs.recent_hotspots(spark, folder, t), dispatch_jobs.empty_ledger(spark),
                            tables.read_zones(spark, folder), t or 0)
    series = reports.incident_series(clean, 1.0)
    return write_snapshot({"hotspots": hot, "risk_scores": scores, "alerts": alerts, "incident_series": series},
                          target)


# DuckDB SQL of the KPIs of the whole history at its latest time, used to test them.
KPIS_SQL = (RECURSIVE_CLEAN_SQL + TIME_SLICES_CTE + hotspot_ctes("recent", "h_") + SEGMENT_RISK_CTE
            + LEDGER_CTE.replace("WITH ledger AS", ", ledger AS", 1)
            + """
, as_of_time AS (SELECT max(epoch_us(timestamp)) AS t FROM clean)""" + STATE_AT_CTE + """
, last_hour AS (SELECT c.* FROM clean c, latest WHERE epoch_us(c.timestamp) >= latest.t - 3600000000)
SELECT least(20, (SELECT count(*) FROM h_hotspots)) AS active_hotspots,
       (SELECT count(*) FROM last_hour) AS incidents_last_hour,
       (SELECT count(*) FROM recent) AS incidents_last_24h,
       (SELECT count(*) FROM state WHERE status = 'active') AS active_alerts,
       coalesce((SELECT round_even(CAST(sum(CAST(distance_to_zone_km AS DECIMAL(18,1))) AS DOUBLE) / count(*) * 10, 0) / 10
                 FROM state WHERE status = 'active'), 0.0) AS avg_response_distance_km,
       coalesce((SELECT round_even(CAST(sum(severity) AS DOUBLE) / count(severity) * 100, 0) / 100 FROM last_hour), 0.0)
         AS avg_severity_last_hour,
       coalesce((SELECT round_even(100.0 * (CAST(sum(is_sandstorm) AS DOUBLE) / count(is_sandstorm)) * 10, 0) / 10
                 FROM recent), 0.0) AS sandstorm_incident_pct,
       (SELECT count(*) FROM risk_levels WHERE risk_level = 'critical') AS critical_segments,
       (SELECT count(*) FROM risk_levels) AS total_segments_monitored""")
