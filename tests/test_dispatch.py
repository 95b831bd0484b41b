import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators import dispatch as dp
from roadpulse.plans import dashboard
from roadpulse.sources.schema import ALERT_SCHEMA, HOTSPOT_SCHEMA, ZONE_SCHEMA

AS_OF = dt.datetime(2026, 6, 1, 12, 0)
AS_OF_US = int(AS_OF.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _hot(spark, rows):
    return spark.createDataFrame([(cid, la, lo, n, sev, 4, 10.0, "A1", 5.0) for cid, la, lo, n, sev in rows],
                                 HOTSPOT_SCHEMA)


def _zones(spark):
    return spark.createDataFrame([(0, "Z0", "Zero", 24.0, 46.0), (1, "Z1", "One", 30.0, 40.0)], ZONE_SCHEMA)


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(aid, ts, la, lo, r, 3, 6, 3.2, "x", "Z0", "Zero", 1.0, st, "A1") for aid, ts, la, lo, r, st in rows],
        ALERT_SCHEMA)


def test_chain_first_and_third_accepted(spark):
    # Three candidates 7.78 km apart in a line: only neighbours conflict.
    hot = _hot(spark, [(10, 24.00, 46.0, 9, 3.0), (11, 24.07, 46.0, 8, 3.0), (12, 24.14, 46.0, 7, 3.0)])
    out = {r.cluster_id: (r.rank, r.accepted) for r in dp.greedy_suppression(dp.ranked(hot)).collect()}
    assert out == {10: (1, True), 11: (2, False), 12: (3, True)}


def test_candidate_thresholds_use_rounded_severity(spark):
    hot = _hot(spark, [(1, 24.0, 46.0, 5, 3.0), (2, 25.0, 46.0, 4, 3.5), (3, 26.0, 46.0, 9, 2.99)])
    assert [r.cluster_id for r in dp.alert_candidates(hot).collect()] == [1]


def test_cooldown_blocks_recent_alert_of_any_status(spark):
    hot = _hot(spark, [(1, 24.0, 46.0, 9, 3.0), (2, 24.0 + 12.0 / 111.19492664455873, 46.0, 8, 3.0),
                       (3, 28.0, 46.0, 7, 3.0)])
    ledger = _ledger(spark, [
        ("ALT-A", AS_OF - dt.timedelta(minutes=30), 24.0, 46.0, 15.0, "resolved"),
        ("ALT-B", AS_OF - dt.timedelta(minutes=31), 28.0, 46.0, 10.0, "active"),
    ])
    kept = [r.cluster_id for r in dp.cooldown_filter(dp.alert_candidates(hot), ledger, AS_OF_US).collect()]
    # Exactly 30 minutes old still blocks; 12 km away with radius 15 does not; 31 minutes is past.
    assert kept == [2, 3]


def test_build_alert_fields(spark):
    hot = _hot(spark, [(1, 24.0, 46.0, 10, 2.5), (2, 24.5, 46.0, 11, 3.5), (3, 25.0, 46.0, 15, 3.49),
                       (4, 25.5, 46.0, 16, 4.0)])
    rows = {r.cluster_id: r for r in dp.build_alerts(hot, _zones(spark), AS_OF_US).collect()}
    assert [rows[i].radius_km for i in (1, 2, 3, 4)] == [10.0, 12.0, 12.0, 15.0]
    assert [rows[i].severity for i in (1, 2, 3, 4)] == [2, 4, 3, 4]
    assert rows[4].recommended_action.startswith("Full emergency response")
    assert rows[1].assigned_zone == "Z0" and rows[1].distance_to_zone_km == 0.0
    again = {r.cluster_id: r.alert_id for r in dp.build_alerts(hot, _zones(spark), AS_OF_US).collect()}
    assert {i: r.alert_id for i, r in rows.items()} == again
    assert len(set(again.values())) == 4 and all(a.startswith("ALT-") for a in again.values())


def test_dispatch_counts_and_rerun(spark):
    hot = _hot(spark, [(10, 24.00, 46.0, 9, 3.0), (11, 24.07, 46.0, 8, 3.0), (12, 24.14, 46.0, 7, 3.0),
                       (13, 30.0, 40.0, 3, 3.0)])
    ledger = _ledger(spark, [])
    alerts, decisions = dp.dispatch(hot, ledger, _zones(spark), AS_OF_US)
    assert [r.cluster_id for r in alerts.collect()] == [10, 12]
    assert decisions.where(~F.col("accepted")).count() == 1
    blocked_ledger = alerts.drop("cluster_id")
    again, dec2 = dp.dispatch(hot, blocked_ledger, _zones(spark), AS_OF_US)
    assert again.count() == 0 and dec2.where("cooled").count() == 3


def test_snapshot_writes_empty_tables(spark, tmp_path):
    empty = _hot(spark, []).limit(0)
    target = str(tmp_path / "snap")
    out = {r.table_name: r.rows for r in dashboard.write_snapshot({"hotspots": empty}, target).collect()}
    assert out == {"hotspots": 0}
    assert spark.read.parquet(f"{target}/hotspots").columns == empty.columns


def test_suppression_matches_sql_walk(spark):
    import duckdb

    # Made-up candidates: a chain along a meridian plus a tight group and a far one.
    rows = [(10, 24.00, 46.0, 9, 3.0), (11, 24.07, 46.0, 8, 3.0), (12, 24.14, 46.0, 7, 3.0),
            (20, 26.00, 46.0, 9, 3.5), (21, 26.01, 46.01, 9, 3.2), (22, 26.05, 46.02, 6, 4.0),
            (30, 30.00, 40.0, 12, 3.0), (31, 30.00, 40.0, 4, 3.0)]
    hot = _hot(spark, rows)
    got = sorted(tuple(r) for r in dp.greedy_suppression(dp.ranked(dp.alert_candidates(hot))).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE hot AS SELECT * FROM (VALUES " + ", ".join(
        f"({c}, {la}, {lo}, {n}, {s})" for c, la, lo, n, s in rows)
        + ") t(cluster_id, center_lat, center_lon, incident_count, avg_severity)")
    want = sorted(con.execute("WITH RECURSIVE hs AS (SELECT * FROM hot)" + dp.suppression_sql("hs")).fetchall())
    assert got == want
    assert {c: a for c, _, a in got} == {30: True, 10: True, 20: True, 21: False, 11: False, 12: True, 22: False}
