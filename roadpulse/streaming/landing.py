"""Landing an incident stream: each clean incident exactly once, by event date.

Incident files are read as a Structured Streaming source with the declared
schema, files of a bounded size per micro-batch.  Each micro-batch

1. writes its invalid rows to the quarantine table,
2. keeps one row per incident_id among its valid rows,
3. drops incident ids already landed by earlier batches, and
4. appends the rest to the landed table, partitioned by event_date.

Repeated deliveries are identical rows, so a copy always has the same event
date as the original: step 3 only reads the landed partitions of the dates in
the batch, never the whole table.  Each batch writes its own ``batch_id``
sub-partition and reads only earlier batches, so a batch replayed after a
failure rewrites exactly what it wrote before.  Late rows (event time before
rows already landed) are landed like any other.

A small progress table keeps, per batch, the rows it landed and the largest
event time seen, which is the stream's "now".
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.times import utc_date
from roadpulse.sources.incidents import CLEAN_COLUMNS, clean_incidents, micros_literal, quarantined_incidents
from roadpulse.sources.schema import INCIDENT_SCHEMA
from roadpulse.streaming import versions as vs
from roadpulse.streaming.files import read_files

_DATE = T.StructField("event_date", T.DateType())
_LANDED_SCHEMA = T.StructType([f for f in INCIDENT_SCHEMA.fields])
_QUARANTINE_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields + [T.StructField("reason", T.StringType())])
_PROGRESS_SCHEMA = T.StructType([
    T.StructField("input_rows", T.LongType()),
    T.StructField("landed_rows", T.LongType()),
    T.StructField("max_event_micros", T.LongType()),
])

BatchHook = Callable[[SparkSession, "LandingStore", int], None]


def read_incident_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident files under ``path`` as a stream, oldest file first, bounded batches."""
    return read_files(spark, path, INCIDENT_SCHEMA, max_files_per_trigger)


@dataclass(frozen=True)
class LandingStore:
    """Folders of one landing job under a shared root."""

    root: str

    @property
    def landed_path(self) -> str:
        return f"{self.root}/landed"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def landed_batches(self, spark: SparkSession) -> DataFrame:
        return vs.read_batches(spark, self.landed_path, _LANDED_SCHEMA, (_DATE,))

    def landed(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Clean incidents landed so far (through ``batch_id`` when given)."""
        df = self.landed_batches(spark)
        if batch_id is not None:
            df = vs.up_to(df, batch_id)
        return df.select(*CLEAN_COLUMNS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return vs.read_batches(spark, self.quarantine_path, _QUARANTINE_SCHEMA).drop(vs.BATCH_COL)

    def progress(self, spark: SparkSession) -> DataFrame:
        return vs.read_batches(spark, self.progress_path, _PROGRESS_SCHEMA)

    def now_micros(self, spark: SparkSession, batch_id: int | None = None) -> int | None:
        """Largest event time landed so far (through ``batch_id`` when given)."""
        df = self.progress(spark)
        if batch_id is not None:
            df = vs.up_to(df, batch_id)
        return df.agg(F.max("max_event_micros")).first()[0]

    def window(self, spark: SparkSession, now_micros: int | None, minutes: float = 60.0,
               batch_id: int | None = None) -> DataFrame:
        """Landed rows with timestamp in [now - W, now], both ends included.

        The event_date bounds prune the scan to the one or two dates the
        window touches.
        """
        if now_micros is None:
            return self.landed(spark).limit(0)
        lo = int(now_micros - minutes * 60_000_000)
        rows = self.landed(spark, batch_id)
        return rows.where(
            F.col("event_date").between(utc_date(micros_literal(lo)), utc_date(micros_literal(now_micros)))
            & F.col("timestamp").between(micros_literal(lo), micros_literal(now_micros)))


def land_batch(batch: DataFrame, batch_id: int, store: LandingStore) -> None:
    """Land one micro-batch; safe to repeat for the same batch_id and input."""
    spark = batch.sparkSession
    vs.write_batch(quarantined_incidents(batch), store.quarantine_path, batch_id)
    valid = clean_incidents(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The dates of one batch: bounded by the days its files span.
        dates = [r[0] for r in valid.select("event_date").distinct().collect()]
        earlier = vs.before(store.landed_batches(spark), batch_id)
        if dates:
            earlier = earlier.where(F.col("event_date").isin(dates))
        seen = earlier.select("incident_id", "event_date")
        new = valid.join(seen, ["incident_id", "event_date"], "left_anti")
        # Range partitioning spreads a batch of one busy date over many tasks, few files each.
        vs.write_batch(new.select(*CLEAN_COLUMNS).repartitionByRange("event_date", "incident_id"),
                       store.landed_path, batch_id, ("event_date",))
        landed = store.landed_batches(spark).where(F.col(vs.BATCH_COL) == batch_id)
        stats = (valid.agg(F.count(F.lit(1)).alias("input_rows"),
                           F.unix_micros(F.max("timestamp")).alias("max_event_micros"))
                 .crossJoin(landed.agg(F.count(F.lit(1)).alias("landed_rows")))
                 .select("input_rows", "landed_rows", "max_event_micros"))
        vs.write_batch(stats, store.progress_path, batch_id)
    finally:
        valid.unpersist()


def run_landing(stream: DataFrame, store: LandingStore, hooks: tuple[BatchHook, ...] = (),
                checkpoint: str | None = None, available_now: bool = True):
    """Land the stream into ``store``; run each hook after a batch has landed.

    With ``available_now`` the query processes everything available in
    bounded batches and stops; otherwise it keeps running and the caller
    owns the returned query.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, store)
        for hook in hooks:
            hook(batch.sparkSession, store, batch_id)

    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint or store.checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
