"""Dispatch jobs over one data folder: candidates, suppression, alerts, ledger, stats.

Runs keep their alerts in a ledger at a fixed place for each data folder, so a
later run finds them: its cooldown counts the alerts of the folder's own ledger
and those of earlier runs.  A run is named by its as_of time, and its alerts'
ids follow from it, so repeating a run adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import AlertParams
from roadpulse.operators import dispatch as dp
from roadpulse.operators import hotspots as hs
from roadpulse.operators.alert_state import alert_current_state, ledger_alerts
from roadpulse.operators.risk import filter_since
from roadpulse.plans import inputs
from roadpulse.sources import tables
from roadpulse.sources.schema import ALERT_COLUMNS, ALERT_SCHEMA
from roadpulse.sources.storage import cut_lineage
from roadpulse.sources.stored_table import StoredTable, state_folder

_LEDGER_SCHEMA = T.StructType(ALERT_SCHEMA.fields + [T.StructField("run_id", T.StringType())])
_RUN_SCHEMA = T.StructType([T.StructField("run_id", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("candidates", "accepted", "suppressed", "suppressed_by_cooldown")])


def recent_hotspots(spark: SparkSession, folder: str, as_of: int | None, hours: float = 24.0) -> DataFrame:
    """Hotspots of clean incidents with timestamp >= as_of - hours, materialised."""
    recent = filter_since(inputs.clean(spark, folder), as_of, hours)
    return cut_lineage(hs.hotspots_of(recent))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ALERT_SCHEMA)


def decision_ledger(spark: SparkSession, store: str) -> StoredTable:
    """Every alert that dispatch runs have raised, with the run that raised it."""
    return StoredTable(spark, f"{store}/alert_ledger", _LEDGER_SCHEMA, ["alert_id"])


def run_counters(spark: SparkSession, store: str) -> StoredTable:
    """One row per dispatch run: candidates, accepted and suppressed ones."""
    return StoredTable(spark, f"{store}/dispatch_runs", _RUN_SCHEMA, ["run_id"])


def run_dispatch(spark: SparkSession, folder: str, store: str | None = None, as_of: int | None = None,
                 params: AlertParams = AlertParams()) -> tuple[DataFrame, DataFrame]:
    """One dispatch run; adds its alerts and its counters to the store.

    Returns (alerts, decisions).  The counters record candidates, accepted,
    suppressed (by cooldown or within the run) and critical alerts.  Alerts of
    earlier runs count for the cooldown like those of the folder's ledger.
    """
    as_of = as_of if as_of is not None else inputs.latest_clean_micros(spark, folder)
    store = store or state_folder(spark, folder)
    run_id = str(as_of)
    raised, runs = decision_ledger(spark, store), run_counters(spark, store)
    earlier = raised.read().where(F.col("run_id") != run_id).select(*ALERT_COLUMNS)
    ledger = tables.read_ledger(spark, folder).unionByName(earlier)
    hot = recent_hotspots(spark, folder, as_of, params.recent_hours)
    alerts, decisions = dp.dispatch(hot, ledger, tables.read_zones(spark, folder), as_of or 0, params)
    alerts = cut_lineage(alerts)
    raised.upsert(alerts.withColumn("run_id", F.lit(run_id)))
    runs.upsert(decisions.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("suppressed"),
        F.count_if(F.col("cooled")).alias("suppressed_by_cooldown")).withColumn("run_id", F.lit(run_id)))
    return alerts.orderBy(F.desc("incident_count"), F.asc("cluster_id")), decisions


def run_alert_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.latest_clean_micros(spark, folder)
    return dp.alert_candidates(recent_hotspots(spark, folder, t))


def run_cooldown_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.latest_clean_micros(spark, folder)
    cands = cut_lineage(dp.alert_candidates(recent_hotspots(spark, folder, t)))
    return dp.cooldown_filter(cands, tables.read_ledger(spark, folder), t or 0)


def _suppression(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, int | None]:
    t = inputs.latest_clean_micros(spark, folder)
    cands = cut_lineage(dp.ranked(dp.alert_candidates(recent_hotspots(spark, folder, t))))
    return cands, dp.greedy_suppression(cands), t


def run_suppress_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _suppression(spark, folder)[1]


def run_build_alerts(spark: SparkSession, folder: str) -> DataFrame:
    cands, decisions, t = _suppression(spark, folder)
    accepted = cands.join(decisions.where("accepted").select("cluster_id"), "cluster_id")
    return dp.build_alerts(accepted, tables.read_zones(spark, folder), t or 0).select(*dp.ALERT_COLUMNS)


def run_dispatch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return run_dispatch(spark, folder)[0]


def run_alert_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of one run at the latest incident time against the ledger."""
    t = inputs.latest_clean_micros(spark, folder)
    alerts, decisions = run_dispatch(spark, folder, as_of=t)
    state = alert_current_state(tables.read_ledger(spark, folder), tables.read_status_changes(spark, folder), t)
    parts = [
        alerts.agg(F.count(F.lit(1)).alias("total_alerts"), F.count(F.lit(1)).alias("dispatched"),
                   F.count_if(F.col("avg_severity") >= AlertParams().critical_severity).alias("critical_alerts"),
                   F.count(F.lit(1)).alias("_raised")),
        decisions.agg(F.count_if(~F.col("accepted")).alias("deduplicated")),
        state.agg(F.count_if(F.col("status") == "active").alias("_active")),
    ]
    row = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(
        *[F.max(c).alias(c) for c in ("total_alerts", "dispatched", "critical_alerts", "deduplicated",
                                      "_raised", "_active")])
    return row.select("total_alerts", "dispatched", "critical_alerts", "deduplicated",
                      (F.col("_active") + F.col("_raised")).alias("currently_active"))


def run_append_alert_feed(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The last n of the ledger feed up to as_of followed by this run's new alerts."""
    t = inputs.latest_clean_micros(spark, folder)
    alerts, _ = run_dispatch(spark, folder, as_of=t)
    cols = ["alert_id", "timestamp", "severity", "incident_count", "assigned_zone"]
    feed = (ledger_alerts(tables.read_ledger(spark, folder))
            .where(F.col("timestamp") <= F.timestamp_micros(F.lit(t or 0)))
            .select(*cols, F.lit(False).alias("is_new"), F.lit(0).alias("_part"),
                    F.lit(0).cast("long").alias("_rank")))
    new = dp.ranked(alerts).select(*cols, F.lit(True).alias("is_new"), F.lit(1).alias("_part"),
                                   F.col("rank").alias("_rank"))
    both = feed.unionByName(new)
    order = [F.col("_part"), F.col("_rank"), F.col("timestamp"), F.col("alert_id")]
    last = both.orderBy(*[c.desc() for c in order]).limit(n)
    # At most n rows reach this window.
    seq = F.row_number().over(Window.orderBy(*order)).cast("long")
    return last.select(seq.alias("seq"), *cols, "is_new").orderBy("seq")
