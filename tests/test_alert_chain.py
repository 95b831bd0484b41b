"""The whole alert chain on the incidents of the live feed, in which alerts and suppressed candidates both occur."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import dashboard, dispatch_jobs
from roadpulse.sources import tables
from tests.bruteforce import distance_km, summarised_hotspots

HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def chain(spark, data_root, tmp_path_factory):
    """A folder whose incidents are those of the live feed, and what a plain walk makes of them."""
    source, folder = os.path.join(data_root, "sf0.1"), str(tmp_path_factory.mktemp("chain"))
    tables.read_table(spark, source, "incident_feed").drop("batch_no").write.parquet(f"{folder}/incidents.parquet")
    for name in ("alert_status_changes", "response_zones", "road_weights", "weather_factors"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    raw = tables.read_incidents(spark, folder).withColumn("us", F.unix_micros("timestamp")).collect()
    rows = {r.incident_id: r for r in raw
            if None not in (r.us, r.lat, r.lon) and (r.lat, r.lon) != (0, 0)}.values()
    now = max(r.us for r in rows)
    spots = summarised_hotspots([(r.us, r.incident_id, r.lat, r.lon, r.severity) for r in rows])
    candidates = [spots[i] for _, i in sorted((-s[0], i) for i, s in enumerate(spots) if s[0] >= 5 and s[1] >= 3)]
    # A made-up alert, raised ten minutes ago at the largest candidate, which has to cool down.
    old = tables.read_ledger(spark, source)
    near = old.limit(1).withColumns({"alert_id": F.lit("ALT-RECENT"), "lat": F.lit(float(candidates[0][2])),
                                     "lon": F.lit(float(candidates[0][3])),
                                     "timestamp": F.timestamp_micros(F.lit(int(now - HOUR // 6)))})
    old.unionByName(near).write.parquet(f"{folder}/alert_ledger.parquet")
    ledger = {r.alert_id: r for r in tables.read_ledger(spark, folder).withColumn("us", F.unix_micros("timestamp")).collect()}
    recent = [(a.lat, a.lon) for a in ledger.values() if now - HOUR / 2 <= a.us <= now]
    return SimpleNamespace(folder=folder, rows=rows, ledger=ledger, now=now, spots=spots, candidates=candidates,
                           alerts=accepted(candidates, recent), free_alerts=accepted(candidates, []))


def accepted(candidates, alerts):
    places, out = list(alerts), []
    for spot in candidates:
        if all(distance_km(spot[2:], place) >= 10 for place in places):
            places.append(spot[2:])
            out.append(spot)
    return out


def test_some_candidates_are_suppressed_and_some_not(chain):
    assert len(chain.candidates) > len(chain.alerts) > 3


def test_alert_feed_ends_with_the_new_alerts(spark, chain):
    rows = dispatch_jobs.run_append_alert_feed(spark, chain.folder).collect()
    old = sorted((a.us, a.alert_id) for a in chain.ledger.values() if a.us <= chain.now)
    new = [r for r in rows if r.is_new]
    assert [r.seq for r in rows] == list(range(1, 51))
    assert [r.alert_id for r in rows if not r.is_new] == [i for _, i in old[len(chain.alerts) - 50:]]
    assert rows[-len(new):] == new and [r.incident_count for r in new] == [s[0] for s in chain.alerts]


def test_snapshot_of_the_whole_history(spark, chain, tmp_path):
    target = str(tmp_path / "snapshot")
    rows = {r.table_name: r.rows for r in dashboard.run_export_snapshot(spark, chain.folder, target).collect()}
    hours = {r.us // HOUR for r in chain.rows}
    assert rows["hotspots"] == len(chain.spots) and rows["alerts"] == len(chain.free_alerts)
    assert rows["incident_series"] == max(hours) - min(hours) + 1
    assert rows["risk_scores"] == len({r.road_segment_id for r in chain.rows
                                       if r.road_segment_id is not None and r.severity is not None})
    counts = sorted(r.incident_count for r in spark.read.parquet(f"{target}/hotspots").collect())
    assert counts == sorted(s[0] for s in chain.spots)
    assert spark.read.parquet(f"{target}/incident_series").agg(F.sum("incident_count")).first()[0] == len(chain.rows)


def test_dashboard_refresh(spark, chain, tmp_path):
    target = str(tmp_path / "refresh")
    row = dashboard.run_dashboard_refresh(spark, chain.folder, target).first()
    last = [r for r in chain.rows if r.us >= chain.now - HOUR]
    known = [r.severity for r in last if r.severity is not None]
    assert (row.active_hotspots, row.incidents_last_hour, row.incidents_last_24h, row.active_alerts) == (
        min(20, len(chain.spots)), len(last), len(chain.rows), len(chain.free_alerts))
    assert row.avg_severity_last_hour == pytest.approx(np.mean(known), abs=0.0051)
    assert row.sandstorm_incident_pct == pytest.approx(100 * np.mean([r.is_sandstorm for r in chain.rows]), abs=0.051)
    alerts = spark.read.parquet(f"{target}/alerts").collect()
    assert row.avg_response_distance_km == pytest.approx(np.mean([a.distance_to_zone_km for a in alerts]), abs=0.051)
    assert spark.read.parquet(f"{target}/risk_scores").count() == row.total_segments_monitored
