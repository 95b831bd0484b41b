"""Counts of neighbours, secondary incidents, recurring hotspots, pile-ups and risk checks against brute force."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import followups, range_count, risk_checks
from roadpulse.operators.range_count import neighbour_counts
from roadpulse.plans import feed_reports, risk_reports
from roadpulse.sources import tables
from roadpulse.sources.incidents import clean_incidents
from roadpulse.sources.schema import HOTSPOT_SCHEMA
from tests.bruteforce import dbscan, haversine_matrix, time_dbscan

HOUR = 3_600_000_000


def test_neighbour_counts_with_most_points_in_one_place(spark):
    rng = np.random.default_rng(2)
    # Made-up positions: nine in ten at one crossing, some repeated, others over the date line and a pole.
    dense = 24 + rng.normal(0, 0.03, (900, 2)).round(4)
    far = np.array([[10, 179.99], [10, -179.99], [10.001, 180], [89.99, 0], [89.99, 180], [-40, 5]])
    spread = np.column_stack([rng.uniform(23.5, 24.5, 80), rng.uniform(23.5, 24.5, 80)])
    places = np.concatenate([dense, dense[:20], np.repeat(dense[:1], 30, axis=0), far, spread])
    df = spark.createDataFrame([(f"I{i}", float(a), float(b)) for i, (a, b) in enumerate(places)],
                               "incident_id string, lat double, lon double")
    want = (haversine_matrix(*places.T) <= 5).sum(1) - 1
    got = {r.incident_id: r.neighbours for r in neighbour_counts(df, 5.0).collect()}
    assert got == {f"I{i}": n for i, n in enumerate(want)}
    assert neighbour_counts(df.limit(0)).collect() == []


def test_neighbour_counts_divide_only_cells_with_many_places(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up positions: an even spread, of which the distance cuts through nearly every cell, and one crowded place.
    places = np.concatenate([rng.uniform(31.9, 32.1, (1500, 2)), 32 + rng.normal(0, 0.002, (300, 2))])
    df = spark.createDataFrame([(f"I{i}", float(a), float(b)) for i, (a, b) in enumerate(places)],
                               "incident_id string, lat double, lon double").cache()
    want = {f"I{i}": n for i, n in enumerate((haversine_matrix(*places.T) <= 5).sum(1) - 1)}
    written = []
    monkeypatch.setattr(range_count, "cut_lineage", lambda t, cut=range_count.cut_lineage: written.append(t) or cut(t))
    assert {r.incident_id: r.neighbours for r in neighbour_counts(df, 5.0).collect()} == want
    # All are settled in one round, whose tables are the only ones.
    assert len(written) == 5
    monkeypatch.setattr(range_count, "PLACES_PER_CELL", 100)
    assert {r.incident_id: r.neighbours for r in neighbour_counts(df, 5.0).collect()} == want
    assert len(written) > 12


def test_secondary_incidents_match_brute_force(spark, odd):
    clean = clean_incidents(tables.read_incidents(spark, odd)).where(F.col("timestamp") < "2026-02-15").cache()
    rows = sorted((F_row.us, F_row.incident_id, F_row.lat, F_row.lon, F_row.highway_id) for F_row in
                  clean.withColumn("us", F.unix_micros("timestamp")).collect() if F_row.highway_id is not None)
    far = haversine_matrix(np.array([r[2] for r in rows]), np.array([r[3] for r in rows]))
    want = {}
    for i, r in enumerate(rows):
        before = [(r[0] - p[0], p[1], far[i, j]) for j, p in enumerate(rows[:i])
                  if p[4] == r[4] and 0 < r[0] - p[0] <= 2 * HOUR and far[i, j] <= 5]
        if before:
            want[r[1]] = min(before)
    got = {r.incident_id: (r.primary_id, r.minutes_after, r.distance_km)
           for r in followups.secondary_incidents(clean).collect()}
    assert len(want) > 20 and {i: g[0] for i, g in got.items()} == {i: w[1] for i, w in want.items()}
    for i, (_, minutes, km) in got.items():
        assert minutes == want[i][0] / 6e7 and km == pytest.approx(want[i][2], abs=1e-6)


def test_secondary_incidents_move_once_and_look_across_blocks(spark):
    # Made-up incidents at one place: two hours to the microsecond apart, then a little more, over many blocks of time.
    times = [0]
    for i in range(40):
        times.append(times[-1] + 2 * HOUR + i % 2)
    rows = spark.createDataFrame([(f"I{i:02}", t, 24.0, 46.0, "A1") for i, t in enumerate(times)],
                                 "incident_id string, t long, lat double, lon double, highway_id string")
    spark.sparkContext.setJobGroup("secondary", "")
    found = followups.secondary_incidents(rows.withColumn("timestamp", F.timestamp_micros("t")).drop("t"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("secondary")
    assert {(r.incident_id, r.primary_id) for r in found.collect()} == {(f"I{i + 1:02}", f"I{i:02}") for i in range(0, 40, 2)}


def hotspots(spark, rows):
    return spark.createDataFrame([(i, lat, lon, n, 3.0, 4, 10.0, "A1", 5.0) for i, lat, lon, n in rows], HOTSPOT_SCHEMA)


def test_recurring_hotspots(spark):
    degree = 111.19492664455873
    old = hotspots(spark, [(0, 24.0, 46.0, 9), (1, 24.06, 46.0, 5), (2, 30.0, 179.99, 5), (3, -10.0, 5.0, 7)])
    new = hotspots(spark, [(0, 24.03, 46.0, 6), (1, 30.0, -179.99, 8), (2, -10.0 + 5.1 / degree, 5.0, 5), (3, 0.0, 0.0, 5)])
    recurring, fresh = followups.hotspot_persistence(old, new)
    assert {r.cluster_id: (r.current_hotspots, r.is_recurring) for r in recurring.collect()} == {
        0: (1, True), 1: (1, True), 2: (1, True), 3: (0, False)}
    assert {r.cluster_id for r in fresh.collect()} == {2, 3}
    recurring, _ = followups.hotspot_persistence(old, new.limit(0))
    assert {(r.current_hotspots, r.is_recurring) for r in recurring.collect()} == {(0, False)}


def test_pile_ups_match_a_walk_through_the_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed = tables.read_table(spark, folder, "incident_feed").withColumn("us", F.unix_micros("timestamp")).collect()
    known, spots, times = {}, [], []
    for delivery in sorted({r.batch_no for r in feed}):
        for r in feed:
            if (r.batch_no == delivery and None not in (r.us, r.lat, r.lon) and (r.lat, r.lon) != (0, 0)):
                known.setdefault(r.incident_id, (r.us, r.incident_id, r.lat, r.lon))
        now = max(r[0] for r in known.values())
        times.append(now)
        rows = sorted(r for r in known.values() if r[0] >= now - HOUR)
        spatial = dbscan([r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows], range(len(rows)))
        for cluster in set(spatial.values()) - {-1}:
            by_time = time_dbscan([r[:2] for r in rows if spatial[r[1]] == cluster], 2 * HOUR, 3)
            for number in set(by_time.values()) - {-1}:
                spots.append((len(times) - 1, {i for i, n in by_time.items() if n == number}))
    events = []
    for spot in spots:
        touching = [e for e in events if any(spot[1] & s[1] for s in e)]
        events = [e for e in events if e not in touching] + [[spot, *(s for e in touching for s in e)]]
    want = set()
    for event in events:
        size = Counter()
        for at, members in event:
            size[at] += len(members)
        everyone = set().union(*(m for _, m in event))
        want.add((min(known[i][:2] for i in everyone)[1], times[min(size)], times[max(size)], len(size), len(everyone),
                  max(size.values()), max(size) == len(times) - 1))
    out = feed_reports.run_hotspot_tracking(spark, folder)
    got = {tuple(r) for r in out.withColumns({c: F.unix_micros(c) for c in ("first_seen", "last_seen")}).collect()}
    assert len(want) > 2 and got == want


DAILY = "day date, road_segment_id string, risk_score double, risk_level string, incident_count long"


def test_trend_counts_missing_days_as_zero(spark):
    day = dt.date(2026, 5, 10)
    rows = [(0, "S1", 30.0), (1, "S1", 14.0), (7, "S1", 14.0), (8, "S1", 99.0), (3, "S2", 7.0), (0, "S3", 5.0), (9, "S4", 5.0)]
    daily = spark.createDataFrame([(day - dt.timedelta(days=age), s, x, "low", 1) for age, s, x in rows], DAILY)
    assert {tuple(r) for r in risk_checks.segment_risk_trend(daily).collect()} == {
        ("S1", 30.0, 4.0, True), ("S2", 0.0, 1.0, False), ("S3", 5.0, 0.0, True)}


def test_backtest_matches_the_full_grid(spark, odd):
    daily = [r for r in risk_reports.run_daily_risk_backfill(spark, odd).collect()]
    clean = [r for r in clean_incidents(tables.read_incidents(spark, odd)).collect()
             if r.road_segment_id is not None and r.severity is not None]
    level = {(r.road_segment_id, r.day): r.risk_level for r in daily}
    on_day = defaultdict(list)
    for r in clean:
        on_day[r.road_segment_id, r.event_date].append(r.severity)
    first, last = min(r.day for r in daily), max(r.day for r in daily)
    want = {name: [0, 0, 0] for name in risk_checks.LEVELS}
    for segment in {r.road_segment_id for r in daily}:
        for i in range((last - first).days):
            day = first + dt.timedelta(days=i)
            after = on_day[segment, day + dt.timedelta(days=1)]
            row = want[level.get((segment, day), "low")]
            row[0] += 1
            row[1] += len(after)
            row[2] += sum(s >= 3 for s in after)
    got = risk_reports.run_risk_backtest(spark, odd).collect()
    assert [r.risk_level for r in got] == risk_checks.LEVELS
    assert {r.risk_level: [r.segment_days, r.next_day_incidents, r.severe_incidents] for r in got} == want
    for r in got:
        assert r.incidents_per_day == (round(r.next_day_incidents / r.segment_days, 3) if r.segment_days else None)
