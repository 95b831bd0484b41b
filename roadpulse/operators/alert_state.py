"""Alert ledger and status changes: current state and the reports built on it.

The ledger is append-only (one row per dispatch decision; a decision written
twice counts once) and status changes are append-only requests.  The current
state of an alert at a time is a view over both: its last applicable change
by (changed_at, change_id), or ``active`` when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.numeric import round_half_even
from roadpulse.operators.lookup import join_small
from roadpulse.sources.incidents import micros_literal

FINAL_STATUSES = ("resolved", "expired")

STATE_COLUMNS = ["alert_id", "timestamp", "lat", "lon", "radius_km", "severity", "incident_count",
                 "avg_severity", "recommended_action", "assigned_zone", "assigned_zone_name",
                 "distance_to_zone_km", "highway_id", "status", "status_changed_at"]

FEED_COLUMNS = ["alert_id", "severity", "incident_count", "lat", "lon", "radius_km",
                "assigned_zone_name", "distance_to_zone_km", "recommended_action", "status"]


def ledger_alerts(ledger: DataFrame) -> DataFrame:
    """One row per alert_id: repeated decisions are identical copies."""
    return ledger.dropDuplicates(["alert_id"])


def normalised_changes(changes: DataFrame) -> DataFrame:
    """Status requests with the status word trimmed and lower-cased."""
    return changes.withColumn("new_status", F.lower(F.trim(F.col("new_status"))))


def applicable_changes(ledger: DataFrame, changes: DataFrame, as_of_micros: int | None = None) -> DataFrame:
    """Resolve/expire requests naming a known alert, up to as_of when given."""
    ch = normalised_changes(changes).where(F.col("new_status").isin(*FINAL_STATUSES))
    if as_of_micros is not None:
        ch = ch.where(F.col("changed_at") <= micros_literal(as_of_micros))
    known = ledger_alerts(ledger).select("alert_id")
    return ch.join(known, "alert_id", "left_semi")


def unknown_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Change requests naming an alert that is in no ledger."""
    return changes.join(ledger.select("alert_id").distinct(), "alert_id", "left_anti")


def latest_status(changes: DataFrame) -> DataFrame:
    """Per alert: the status of its last change by (changed_at, change_id)."""
    order = F.struct("changed_at", "change_id")
    return changes.groupBy("alert_id").agg(
        F.max_by(F.struct(F.col("new_status").alias("status"), F.col("changed_at").alias("status_changed_at")),
                 order).alias("_last"))


def alert_current_state(ledger: DataFrame, changes: DataFrame, as_of_micros: int | None) -> DataFrame:
    """One row per ledger alert raised by as_of, with its status at as_of."""
    alerts = ledger_alerts(ledger)
    if as_of_micros is not None:
        alerts = alerts.where(F.col("timestamp") <= micros_literal(as_of_micros))
    last = latest_status(applicable_changes(ledger, changes, as_of_micros))
    joined = alerts.drop("status").join(last, "alert_id", "left")
    return joined.select(
        *[c for c in STATE_COLUMNS if c not in ("status", "status_changed_at")],
        F.coalesce(F.col("_last.status"), F.lit("active")).alias("status"),
        F.col("_last.status_changed_at").alias("status_changed_at"))


def active_alerts(state: DataFrame) -> DataFrame:
    return state.where(F.col("status") == "active")


def alert_feed_columns(state: DataFrame) -> DataFrame:
    """The ten feed columns, leaving out any the input lacks."""
    return state.select(*[c for c in FEED_COLUMNS if c in state.columns])


def alert_history(state: DataFrame, n: int = 50) -> DataFrame:
    """The last n alerts in creation order (timestamp, alert_id), oldest first."""
    cols = ["alert_id", "timestamp", "severity", "incident_count", "assigned_zone", "status"]
    if n <= 0:
        return state.select(F.lit(0).cast("long").alias("seq"), *cols).limit(0)
    latest = state.orderBy(F.desc("timestamp"), F.desc("alert_id")).limit(n)
    # At most n rows reach this window.
    seq = F.row_number().over(Window.orderBy("timestamp", "alert_id")).cast("long")
    return latest.select(seq.alias("seq"), *cols).orderBy("seq")


def alerts_by_severity(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("severity").agg(F.count_distinct("alert_id").alias("alerts"))
            .orderBy("severity"))


def zone_workload(active: DataFrame, zones: DataFrame) -> DataFrame:
    """Active alerts per response zone, idle zones shown with 0."""
    counts = active.groupBy(F.col("assigned_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("active_alerts"))
    return (join_small(zones.select("zone_order", "zone_id", "name"), counts, "zone_id", "left")
            .orderBy("zone_order")
            .select("zone_id", "name", F.coalesce("active_alerts", F.lit(0).cast("long")).alias("active_alerts")))


def expire_alerts(state: DataFrame, as_of_micros: int, max_age_hours: float = 24.0) -> tuple[DataFrame, Column]:
    """Alerts older than max age set to expired, whatever their status.

    Returns the new state and the column expression that marks matching rows,
    so callers can count matches (already expired ones included).
    """
    cutoff = micros_literal(int(as_of_micros - max_age_hours * 3_600_000_000))
    match = F.col("timestamp") < cutoff
    out = state.withColumn("status", F.when(match, F.lit("expired")).otherwise(F.col("status")))
    return out, match


def resolve_requests(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Each resolve request with whether it names a known alert."""
    known = ledger.select("alert_id").distinct().withColumn("known", F.lit(True))
    req = normalised_changes(changes).where(F.col("new_status") == "resolved")
    return (req.join(known, "alert_id", "left")
            .select("change_id", "alert_id", F.coalesce("known", F.lit(False)).alias("known")))


def resolution_times(ledger: DataFrame, changes: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: alerts resolved and their mean minutes to the first resolution."""
    alerts = ledger_alerts(ledger).select("alert_id", "assigned_zone", F.col("timestamp").alias("_raised"))
    res = (normalised_changes(changes).where(F.col("new_status") == "resolved")
           .select("alert_id", "changed_at"))
    first = (alerts.join(res, "alert_id").where(F.col("changed_at") >= F.col("_raised"))
             .groupBy("alert_id", "assigned_zone", "_raised").agg(F.min("changed_at").alias("_first")))
    secs = F.unix_micros("_first") - F.unix_micros("_raised")
    per_zone = first.groupBy(F.col("assigned_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("resolved_alerts"),
        F.sum((secs / F.lit(1_000_000)).cast("long")).alias("_secs"))
    avg = round_half_even(F.col("_secs").cast("double") / F.col("resolved_alerts").cast("double") / F.lit(60.0), 1)
    return (join_small(zones.select("zone_order", "zone_id"), per_zone, "zone_id", "left")
            .orderBy("zone_order")
            .select("zone_id", F.coalesce("resolved_alerts", F.lit(0).cast("long")).alias("resolved_alerts"),
                    F.when(F.col("resolved_alerts") > 0, avg).cast("double").alias("avg_minutes")))


def active_intervals(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Per ledger alert: raised time and the time it stopped being active (null: never).

    Every applicable change ends the active state (both final statuses are
    inactive), so an alert is active at t exactly when raised <= t and no
    applicable change has changed_at <= t, i.e. t < the earliest one.
    """
    ends = (applicable_changes(ledger, changes).groupBy("alert_id")
            .agg(F.min("changed_at").alias("inactive_from")))
    return ledger_alerts(ledger).join(ends, "alert_id", "left")


EXPIRE_RESULT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
])


# DuckDB SQL of the alert state at the latest change time; ``state`` holds it.
LEDGER_CTE = """
WITH ledger AS (SELECT DISTINCT * FROM alert_ledger)
, changes_norm AS (
  SELECT change_id, alert_id, lower(trim(new_status)) AS new_status, changed_at
  FROM alert_status_changes)
, known_changes AS (
  SELECT * FROM changes_norm
  WHERE new_status IN ('resolved', 'expired') AND alert_id IN (SELECT alert_id FROM ledger))"""

STATE_AT_CTE = """
, applicable AS (
  SELECT k.* FROM known_changes k CROSS JOIN as_of_time WHERE epoch_us(k.changed_at) <= as_of_time.t)
, last_change AS (
  SELECT alert_id, arg_max(new_status, (changed_at, change_id)) AS status,
         arg_max(changed_at, (changed_at, change_id)) AS status_changed_at
  FROM applicable GROUP BY alert_id)
, state AS (
  SELECT l.alert_id, l.timestamp, l.lat, l.lon, l.radius_km, l.severity, l.incident_count, l.avg_severity,
         l.recommended_action, l.assigned_zone, l.assigned_zone_name, l.distance_to_zone_km, l.highway_id,
         coalesce(c.status, 'active') AS status, c.status_changed_at
  FROM ledger l CROSS JOIN as_of_time LEFT JOIN last_change c ON l.alert_id = c.alert_id
  WHERE epoch_us(l.timestamp) <= as_of_time.t)"""

STATE_AT_LATEST_CHANGE_CTE = LEDGER_CTE + """
, as_of_time AS (SELECT max(epoch_us(changed_at)) AS t FROM alert_status_changes)""" + STATE_AT_CTE

ALERT_CURRENT_STATE_SQL = STATE_AT_LATEST_CHANGE_CTE + """
SELECT * FROM state"""

ACTIVE_ALERTS_SQL = STATE_AT_LATEST_CHANGE_CTE + """
SELECT * FROM state WHERE status = 'active'"""

ALERT_FEED_COLUMNS_SQL = STATE_AT_LATEST_CHANGE_CTE + """
SELECT alert_id, severity, incident_count, lat, lon, radius_km, assigned_zone_name, distance_to_zone_km,
       recommended_action, status
FROM state"""

ALERT_HISTORY_SQL = STATE_AT_LATEST_CHANGE_CTE + """
, latest AS (SELECT * FROM state ORDER BY timestamp DESC, alert_id DESC LIMIT 50)
SELECT row_number() OVER (ORDER BY timestamp, alert_id) AS seq, alert_id, timestamp, severity, incident_count,
       assigned_zone, status
FROM latest ORDER BY seq"""

ALERTS_BY_SEVERITY_SQL = """
SELECT severity, count(DISTINCT alert_id) AS alerts FROM alert_ledger GROUP BY severity ORDER BY severity"""

ZONE_WORKLOAD_SQL = STATE_AT_LATEST_CHANGE_CTE + """
SELECT z.zone_id, z.name, count(s.alert_id) AS active_alerts
FROM response_zones z LEFT JOIN state s ON s.assigned_zone = z.zone_id AND s.status = 'active'
GROUP BY z.zone_id, z.name, z.zone_order ORDER BY z.zone_order"""

EXPIRE_ALERTS_SQL = LEDGER_CTE + """
, as_of_time AS (SELECT max(epoch_us(timestamp)) AS t FROM alert_ledger)""" + STATE_AT_CTE + """
SELECT s.alert_id, s.timestamp,
       CASE WHEN epoch_us(s.timestamp) < as_of_time.t - 24 * 3600000000 THEN 'expired' ELSE s.status END AS status
FROM state s CROSS JOIN as_of_time"""

RESOLVE_ALERTS_SQL = """
SELECT change_id, alert_id, alert_id IN (SELECT alert_id FROM alert_ledger) AS known
FROM alert_status_changes WHERE lower(trim(new_status)) = 'resolved'"""

RESOLUTION_TIMES_SQL = LEDGER_CTE + """
, firsts AS (
  SELECT l.alert_id, any_value(l.assigned_zone) AS zone,
         min(epoch_us(c.changed_at)) - any_value(epoch_us(l.timestamp)) AS us
  FROM ledger l JOIN changes_norm c ON c.alert_id = l.alert_id
  WHERE c.new_status = 'resolved' AND c.changed_at >= l.timestamp
  GROUP BY l.alert_id)
SELECT z.zone_id, count(f.alert_id) AS resolved_alerts,
       CASE WHEN count(f.alert_id) > 0 THEN
         round_even(CAST(sum(f.us // 1000000) AS DOUBLE) / CAST(count(f.alert_id) AS DOUBLE) / 60.0 * 10, 0) / 10
       END AS avg_minutes
FROM response_zones z LEFT JOIN firsts f ON f.zone = z.zone_id
GROUP BY z.zone_id, z.zone_order ORDER BY z.zone_order"""
