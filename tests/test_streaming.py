"""Streams equal their batch versions, whatever the batch sizes, restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import hotspots as hs
from roadpulse.operators import risk
from roadpulse.operators.alert_state import alert_current_state
from roadpulse.sources import tables
from roadpulse.sources.incidents import clean_incidents, latest_micros
from roadpulse.streaming import evaluations as ev
from roadpulse.streaming.landing import LandingStore, read_incident_stream, run_landing


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _write_in_parts(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, one after another, each spread over the whole time range."""
    bucket = F.abs(F.xxhash64(F.col(key))) % parts
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def _replay_last_batch(checkpoint):
    """Forget the commit of the last batch, so a restart runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def raw(spark, odd):
    return tables.read_incidents(spark, odd).cache()


def test_landing_restart_and_replay_equal_ingest(spark, raw, tmp_path):
    source, store = str(tmp_path / "src"), LandingStore(str(tmp_path / "store"))
    parts = 4
    bucket = F.abs(F.xxhash64(F.col("incident_id"))) % parts
    for i in range(2):
        raw.where(bucket == i).coalesce(1).write.mode("append").parquet(source)
    run_landing(read_incident_stream(spark, source, 1), store)
    first = store.landed(spark).count()
    for i in range(2, parts):
        raw.where(bucket == i).coalesce(1).write.mode("append").parquet(source)
    run_landing(read_incident_stream(spark, source, 1), store)
    _replay_last_batch(store.checkpoint_path)
    run_landing(read_incident_stream(spark, source, 1), store)
    expected = clean_incidents(raw)
    assert 0 < first < expected.count()
    assert _rows(store.landed(spark)) == _rows(expected)
    assert store.landed(spark).groupBy("incident_id").count().where("count > 1").count() == 0
    assert store.quarantined(spark).count() == raw.count() - raw.join(expected, "incident_id", "semi").count()


def test_many_small_files_make_one_batch(spark, raw, tmp_path):
    source, store = str(tmp_path / "src"), LandingStore(str(tmp_path / "store"))
    _write_in_parts(raw, source, 3, "incident_id")
    run_landing(read_incident_stream(spark, source), store)
    assert store.progress(spark).count() == 1
    assert _rows(store.landed(spark)) == _rows(clean_incidents(raw))


def test_window_evaluations_equal_batch(spark, sf001, tmp_path):
    raw = tables.read_incidents(spark, sf001)
    source = str(tmp_path / "src")
    _write_in_parts(raw, source, 2, "incident_id")
    weights, factors = tables.read_road_weights(spark, sf001), tables.read_weather_factors(spark, sf001)
    hot = ev.HotspotHook(str(tmp_path / "eval"), minutes=24 * 60.0)
    scores = ev.SegmentRiskHook(str(tmp_path / "eval"), weights, factors, minutes=24 * 60.0)
    store = LandingStore(str(tmp_path / "store"))
    run_landing(read_incident_stream(spark, source, 1), store, (hot, scores))
    clean = clean_incidents(raw)
    now = latest_micros(clean)
    window = clean.where(F.col("timestamp") >= F.timestamp_micros(F.lit(now - 86_400_000_000)))
    assert _rows(hot.current(spark)) == _rows(hs.hotspots_of(window))
    assert _rows(scores.current(spark)) == _rows(risk.segment_risk(window, weights, factors, now))
