"""Forecasts and sites for new bases, against plain computations over small tables."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from roadpulse.operators.forecast import segment_forecast
from roadpulse.operators.siting import propose_sites
from roadpulse.plans import incident_reports

ZONES = "zone_order int, zone_id string, name string, lat double, lon double"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_forecast_matches_a_direct_computation(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    days = [(s, d) for s, most in (("A", 5), ("B", 1), ("C", 0)) for d in range(60) for _ in range(rng.randint(0, most))]
    days += [("A", 59), ("late", 55), (None, 3), (None, 70)]
    rows = [(s, start + dt.timedelta(days=d, hours=rng.randrange(24))) for s, d in days]
    table = spark.createDataFrame(rows, "road_segment_id string, timestamp timestamp")
    got = {((r.day - start.date()).days, r.road_segment_id): r for r in segment_forecast(table, 10, 7, 14.0).collect()}
    assert set(got) == {(d, s) for d in range(50, 60) for s in "AB"}
    counts = Counter(days)
    for (day, segment), row in got.items():
        before = [(counts[segment, d], 0.5 ** ((day - d) / 14)) for d in range(day)]
        assert row.actual == counts[segment, day]
        assert row.baseline == pytest.approx(sum(n for n, _ in before[-7:]) / 7)
        assert row.forecast == pytest.approx(sum(n * w for n, w in before) / sum(w for _, w in before))
    assert segment_forecast(table.limit(0)).count() == 0


def test_forecast_beats_the_week_before(spark, sf01):
    rows = incident_reports.run_segment_forecast(spark, sf01).collect()
    assert len({r.day for r in rows}) == 28 and len(rows) == 28 * len({r.road_segment_id for r in rows})
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= sum((r.baseline - r.actual) ** 2 for r in rows)


@pytest.mark.parametrize("bases", [[], [(10.0, 179.0)], [(10.0, 179.0), (-40.0, 20.0), (12.0, -178.0)]])
def test_sites_match_a_search_through_all_of_them(spark, bases):
    rng = random.Random(len(bases))
    # On both sides of the date line, with a crowd at one place and one incident right at a base.
    severe = [(10 + rng.gauss(0, 2), (179 + rng.gauss(0, 3) + 180) % 360 - 180) for _ in range(150)]
    severe += [(11.5, -179.5)] * 80 + [(10.0, 179.0)]
    sites = {f"S{i:02}": (10 + rng.gauss(0, 2), (179 + rng.gauss(0, 3) + 180) % 360 - 180) for i in range(30)}
    sites |= {"S97": sites["S03"], "S98": sites["S03"], "S99": (-80.0, 0.0)}
    got = propose_sites(spark.createDataFrame(severe + [(None, None)], "lat double, lon double"),
                        spark.createDataFrame([(i, f"Z{i}", "", *b) for i, b in enumerate(bases)], ZONES),
                        spark.createDataFrame([(s, *at) for s, at in sites.items()],
                                              "road_segment_id string, lat double, lon double"), 5).collect()
    assert [r.step for r in got] == [1, 2, 3, 4, 5]
    away = [min([km(p, b) for b in bases], default=math.inf) for p in severe]
    left = dict(sites)
    for row in got:
        means = {s: sum(min(a, km(p, at)) for a, p in zip(away, severe)) / len(severe) for s, at in left.items()}
        best = min(means.values())
        assert row.road_segment_id == min(s for s, m in means.items() if m <= best + 1e-9)
        site = left.pop(row.road_segment_id)
        assert row.mean_distance_km == pytest.approx(best)
        assert row.incidents_served == sum(km(p, site) < a for a, p in zip(away, severe))
        away = [min(a, km(p, site)) for a, p in zip(away, severe)]


def test_sites_without_severe_incidents_follow_their_ids(spark):
    none = spark.createDataFrame([], "lat double, lon double")
    sites = spark.createDataFrame([("b", 1.0, 1.0), ("a", 2.0, 2.0)], "road_segment_id string, lat double, lon double")
    got = propose_sites(none, spark.createDataFrame([], ZONES), sites).collect()
    assert [(r.road_segment_id, r.mean_distance_km, r.incidents_served) for r in got] == [("a", None, 0), ("b", None, 0)]
