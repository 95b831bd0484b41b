"""Alerts from a live incident feed, evaluated after every delivery.

A micro-batch may bring one delivery or a backlog of them; each is evaluated at its own
time, with what was known by then (see ``operators.evaluations``).  So the alerts do not
depend on how deliveries are spread over files, as long as one delivery is not split.

Between batches the stream carries only what later ones can still need: the incidents of
the last window and the alerts of the last cooldown.  A batch reads what the one before
it left, so its work does not grow with the age of the stream.  It writes under its own
number and reads only the one before, so repeating it changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import AlertParams, ClusterParams
from roadpulse.operators import evaluations as ev
from roadpulse.operators.alert_state import ledger_alerts
from roadpulse.sources.incidents import clean_incidents, latest_micros, micros_literal
from roadpulse.sources.schema import ALERT_SCHEMA, FEED_SCHEMA
from roadpulse.sources.storage import cut_lineage
from roadpulse.streaming import versions as vs
from roadpulse.streaming.files import read_files

_NEEDED = ["incident_id", "timestamp", "lat", "lon", "highway_id", "severity", "visibility_km"]
_WINDOW_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name in _NEEDED]
                              + [T.StructField("delivery", T.IntegerType())])
_RAISED_SCHEMA = T.StructType([f for f in ALERT_SCHEMA.fields if f.name in ("lat", "lon", "timestamp")])
FEED_ALERT_SCHEMA = T.StructType([T.StructField("batch_no", T.IntegerType()),
                                  T.StructField("cluster_id", T.LongType())] + list(ALERT_SCHEMA.fields))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files as a stream, oldest first, a bounded amount at a time."""
    return read_files(spark, path, FEED_SCHEMA, max_files_per_trigger)


@dataclass(frozen=True)
class FeedAlertStore:
    """Folders of one alert stream under a shared root."""

    root: str

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far, in the order they were raised."""
        rows = vs.read_batches(spark, f"{self.root}/alerts", FEED_ALERT_SCHEMA)
        return rows.select(*FEED_ALERT_SCHEMA.names).orderBy("batch_no", F.desc("incident_count"), "cluster_id")

    def carried(self, spark: SparkSession, what: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What a batch left for the next one."""
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.root}/{what}/{batch_id}")

    def carry(self, df: DataFrame, what: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{what}/{batch_id}")


def evaluate_deliveries(batch: DataFrame, batch_id: int, store: FeedAlertStore, ledger: DataFrame, zones: DataFrame,
                        minutes: float = 60.0, clusters: ClusterParams = ClusterParams(),
                        params: AlertParams = AlertParams()) -> None:
    """Raise the alerts of every delivery in a batch, and leave the next batch what it needs."""
    spark = batch.sparkSession
    held = store.carried(spark, "window", _WINDOW_SCHEMA, batch_id - 1)
    raised = store.carried(spark, "raised", _RAISED_SCHEMA, batch_id - 1)
    new = ev.first_deliveries(clean_incidents(batch, [*_NEEDED, "batch_no"]).withColumnRenamed("batch_no", "delivery"))
    new = cut_lineage(new.join(held.select("incident_id"), "incident_id", "left_anti").select(*_WINDOW_SCHEMA.names))
    rows = held.unionByName(new)
    times = cut_lineage(ev.evaluation_times(rows).join(
        new.select(F.col("delivery").alias("evaluation")).distinct(), "evaluation", "left_semi"))
    known = ledger_alerts(ledger).select(*_RAISED_SCHEMA.names).unionByName(raised.select(*_RAISED_SCHEMA.names))
    spots = ev.hotspots_by_evaluation(cut_lineage(ev.window_rows(rows, times, minutes)), clusters)
    alerts = cut_lineage(ev.alerts_by_evaluation(spots, times, known, zones, params)
                         .withColumnRenamed("evaluation", "batch_no").select(*FEED_ALERT_SCHEMA.names))
    now = latest_micros(rows) or 0
    store.carry(rows.where(F.col("timestamp") >= micros_literal(int(now - minutes * 60_000_000))), "window", batch_id)
    store.carry(raised.unionByName(alerts.select(*_RAISED_SCHEMA.names)).where(
        F.col("timestamp") >= micros_literal(int(now - params.cooldown_minutes * 60_000_000))), "raised", batch_id)
    vs.write_batch(alerts, f"{store.root}/alerts", batch_id)


def run_feed_alerts(stream: DataFrame, store: FeedAlertStore, ledger: DataFrame, zones: DataFrame,
                    available_now: bool = True):
    """Evaluate the feed to the end of what is available, or for as long as the caller lets it run."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: evaluate_deliveries(batch, batch_id, store, ledger, zones))
              .option("checkpointLocation", f"{store.root}/checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
