import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import reports, tiles, zones
from roadpulse.plans import incident_reports as ir
from roadpulse.sources import incidents as src
from tests.oracle import assert_same

CASES = [
    (ir.run_scan_incidents, src.SCAN_INCIDENTS_SQL, False),
    (ir.run_incident_ingest, src.INCIDENT_INGEST_SQL, False),
    (ir.run_write_incidents, src.WRITE_INCIDENTS_SQL, False),
    (ir.run_filter_recent, reports.FILTER_RECENT_SQL, False),
    (ir.run_filter_incidents, reports.FILTER_INCIDENTS_SQL, False),
    (ir.run_order_incidents, reports.ORDER_INCIDENTS_SQL, False),
    (ir.run_incident_profile, reports.INCIDENT_PROFILE_SQL, False),
    (ir.run_distinct_highways, reports.DISTINCT_HIGHWAYS_SQL, True),
    (ir.run_highway_summary, reports.HIGHWAY_SUMMARY_SQL, True),
    (ir.run_weather_breakdown, reports.WEATHER_BREAKDOWN_SQL, True),
    (ir.run_incident_series, reports.INCIDENT_SERIES_SQL, True),
    (ir.run_severity_series, reports.SEVERITY_SERIES_SQL, True),
    (ir.run_nearest_zone, zones.NEAREST_ZONE_SQL, False),
    (ir.run_map_tiles, tiles.MAP_TILES_SQL, False),
    (ir.run_zone_incident_load, zones.ZONE_INCIDENT_LOAD_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder_name, job, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql, ordered)


def _rows(spark, times):
    schema = "incident_id string, timestamp timestamp, severity int"
    return spark.createDataFrame([(f"I{i}", t, 2) for i, t in enumerate(times)], schema)


def test_series_fills_empty_buckets(spark):
    df = _rows(spark, [dt.datetime(2026, 5, 1, 8, 10), dt.datetime(2026, 5, 1, 10, 10)])
    got = [(r.bucket_start.hour, r.incident_count) for r in reports.incident_series(df).collect()]
    assert got == [(8, 1), (9, 0), (10, 1)]
    sev = [r.avg_severity for r in reports.severity_series(df).collect()]
    assert sev == [2.0, 0.0, 2.0]


def test_series_seven_hour_buckets_anchor_at_midnight(spark):
    df = _rows(spark, [dt.datetime(2026, 5, 1, 0, 30), dt.datetime(2026, 5, 2, 5, 0)])
    starts = [r.bucket_start.strftime("%d %H") for r in reports.incident_series(df, 7.0).collect()]
    assert starts == ["01 00", "01 07", "01 14", "01 21", "02 04"]


def test_empty_series_has_no_rows(spark):
    df = _rows(spark, [dt.datetime(2026, 5, 1)]).limit(0)
    assert reports.incident_series(df).count() == 0


def test_sample_is_repeatable_and_exact(spark, sf001):
    clean = src.clean_incidents(src.scan_incidents(spark, f"{sf001}/incidents.parquet"))
    a = sorted(r.incident_id for r in reports.sample_incidents(clean, 200, 42).collect())
    b = sorted(r.incident_id for r in reports.sample_incidents(clean.repartition(5), 200, 42).collect())
    c = sorted(r.incident_id for r in reports.sample_incidents(clean, 200, 7).collect())
    assert a == b and len(a) == 200 and len(set(a)) == 200 and a != c
    assert reports.sample_incidents(clean, 10**7, 1).count() == clean.count()


def test_order_does_not_depend_on_partitioning(spark, sf001):
    clean = src.clean_incidents(src.scan_incidents(spark, f"{sf001}/incidents.parquet"))
    a = reports.order_incidents(clean).select("seq", "incident_id").collect()
    b = reports.order_incidents(clean.repartition(7, "severity")).select("seq", "incident_id").collect()
    # Rows come back in order, not only numbered.
    assert a == b
    assert [r.seq for r in a] == list(range(1, len(a) + 1))


def test_filter_empty_list_keeps_nothing(spark, sf001):
    clean = src.clean_incidents(src.scan_incidents(spark, f"{sf001}/incidents.parquet"))
    assert reports.filter_incidents(clean, severities=[]).count() == 0
    assert reports.filter_incidents(clean, highways=[]).count() == 0


def test_nearest_zone_tie_goes_to_first_declared(spark):
    zs = spark.createDataFrame([(0, "Z0", "a", 10.0, 20.0), (1, "Z1", "b", 10.0, 20.0)],
                               "zone_order int, zone_id string, name string, lat double, lon double")
    pts = spark.createDataFrame([("I1", 11.0, 20.0)], "incident_id string, lat double, lon double")
    assert zones.nearest_zone(pts, zs).first().zone_id == "Z0"


def test_quarantine_reasons(spark, odd):
    raw = src.scan_incidents(spark, f"{odd}/incidents.parquet")
    q = src.quarantined_incidents(raw)
    clean = src.clean_incidents(raw)
    assert q.count() > 0
    assert clean.join(q, "incident_id", "left_semi").count() == 0
    assert q.where(F.col("reason").isNull()).count() == 0


def test_many_zones_give_the_same_nearest_as_few(spark):
    from roadpulse.operators.zones import nearest_zone

    zones = spark.createDataFrame([(i, f"Z{i}", f"Zone {i}", 20 + i % 25 * 0.4, 40 + i // 25 * 0.4) for i in range(600)],
                                  "zone_order int, zone_id string, name string, lat double, lon double")
    points = spark.createDataFrame([(f"I{i}", 20 + i * 0.31 % 9, 40 + i * 0.77 % 9) for i in range(80)],
                                   "incident_id string, lat double, lon double")
    whole = {r.incident_id: r for r in nearest_zone(points, zones).collect()}
    parts = [nearest_zone(points, zones.where(f"zone_order % 12 = {k}")).collect() for k in range(12)]
    for rows in zip(*(sorted(p) for p in parts)):
        best = min(rows, key=lambda r: r.distance_km)
        assert whole[best.incident_id].distance_km == best.distance_km


def test_event_dates_are_utc_in_any_session_zone(spark):
    late = spark.sql("SELECT timestamp_micros(1767308400000000) AS t")  # 2026-01-01 23:00 UTC
    from roadpulse.functions.times import day_start_micros, utc_date

    spark.conf.set("spark.sql.session.timeZone", "Asia/Riyadh")
    try:
        row = late.select(utc_date(F.col("t")).cast("string"), day_start_micros(utc_date(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-01-01", 1767225600000000)


def test_tiles_at_the_edges_of_the_map(spark):
    rows = spark.createDataFrame([(90.0, 180.0, 4), (-90.0, -180.0, None), (0.0, 0.0, 1)], "lat double, lon double, severity int")
    got = {(r.x, r.y): (r.severe_incidents, r.avg_severity) for r in tiles.map_tiles(rows, 1, 3).where("zoom = 3").collect()}
    assert got == {(7, 0): (1, 4.0), (0, 7): (0, None), (4, 4): (0, 1.0)}
