"""Alerts of the live feed against a walk through its deliveries, one after the other."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.sources import tables
from roadpulse.streaming import feed_alerts as fa
from tests.bruteforce import distance_km, summarised_hotspots

HOUR, COOLDOWN = 3_600_000_000, 1_800_000_000


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def walk(feed, ledger):
    """Visit the deliveries in order, carrying every alert raised before."""
    known, alerts, out = {}, list(ledger), []
    for delivery in range(1, 25):
        for r in (r for r in feed if r.batch_no == delivery):
            valid = r.us is not None and r.lat is not None and r.lon is not None and (r.lat, r.lon) != (0, 0)
            if valid:
                known.setdefault(r.incident_id, (r.us, r.incident_id, r.lat, r.lon, r.severity))
        now = max(r[0] for r in known.values())
        spots = summarised_hotspots([r for r in known.values() if now - HOUR <= r[0] <= now])
        order = sorted((-n, i) for i, (n, severity, _, _) in enumerate(spots) if n >= 5 and severity >= 3)
        for _, i in order:
            place = spots[i][2:]
            if all(distance_km(place, a[:2]) >= 10 for a in alerts if now - COOLDOWN <= a[2] <= now):
                alerts.append((*place, now))
                out.append((delivery, now, i, *spots[i]))
    return out


def alerts_of(spark, folder, files, path):
    """The stream's alerts with the 24 deliveries spread over so many files."""
    feed = tables.read_table(spark, folder, "incident_feed")
    for i in range(files):
        part = feed.where((F.col("batch_no") > i * 24 // files) & (F.col("batch_no") <= (i + 1) * 24 // files))
        part.coalesce(1).write.mode("append").parquet(f"{path}/feed")
    store = fa.FeedAlertStore(f"{path}/store")
    fa.run_feed_alerts(fa.read_feed_stream(spark, f"{path}/feed"), store, tables.read_ledger(spark, folder),
                       tables.read_zones(spark, folder))
    return [tuple(r) for r in store.alerts(spark).withColumn("timestamp", F.unix_micros("timestamp")).collect()]


def test_feed_alerts_match_the_walk_for_any_files(spark, folder, tmp_path):
    feed = tables.read_table(spark, folder, "incident_feed").withColumn("us", F.unix_micros("timestamp")).collect()
    ledger = [(r.lat, r.lon, r.us) for r in tables.read_ledger(spark, folder).withColumn(
        "us", F.unix_micros("timestamp")).select("lat", "lon", "us").distinct().collect()]
    want = walk(feed, ledger)
    one = alerts_of(spark, folder, 1, str(tmp_path / "one"))
    names = fa.FEED_ALERT_SCHEMA.names
    got = [tuple(r[names.index(c)] for c in ("batch_no", "timestamp", "cluster_id", "incident_count", "avg_severity",
                                             "lat", "lon")) for r in one]
    assert len(want) > 20
    assert [g[:4] for g in got] == [w[:4] for w in want]
    np.testing.assert_allclose([g[4:] for g in got], [w[4:] for w in want], atol=0.0101)
    assert alerts_of(spark, folder, 4, str(tmp_path / "four")) == one


def test_repeated_batch_changes_nothing(spark, folder, tmp_path):
    feed = tables.read_table(spark, folder, "incident_feed").where("batch_no <= 8")
    ledger, zones = tables.read_ledger(spark, folder), tables.read_zones(spark, folder)
    store = fa.FeedAlertStore(str(tmp_path / "store"))
    fa.evaluate_deliveries(feed.where("batch_no <= 6"), 0, store, ledger, zones)
    fa.evaluate_deliveries(feed.where("batch_no > 6"), 1, store, ledger, zones)
    before = store.alerts(spark).collect()
    fa.evaluate_deliveries(feed.where("batch_no > 6"), 1, store, ledger, zones)
    assert store.alerts(spark).collect() == before
