import numpy as np
import pytest

from roadpulse.operators import zones
from roadpulse.plans import incident_reports, inputs
from roadpulse.sources import tables
from tests.bruteforce import haversine_matrix

ZONES = "zone_order int, zone_id string, name string, lat double, lon double"
POINTS = "incident_id string, lat double, lon double"


def _nearest(points, sites):
    """Distance and position in ``sites`` of the first nearest site of each point."""
    every = np.array([p[1:] for p in points] + [s[3:] for s in sites])
    between = haversine_matrix(every[:, 0], every[:, 1])[:len(points), len(points):]
    return between.min(1), between


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_of_many_zones_equals_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    # A dense town, a thin spread over the globe, the date line and both poles.
    town = np.column_stack((24 + rng.normal(0, 0.02, 900), 46 + rng.normal(0, 0.02, 900)))
    globe = np.column_stack((np.degrees(np.arcsin(rng.uniform(-1, 1, 300))), rng.uniform(-180, 180, 300)))
    edges = np.array([[0.0, 180.0], [0.0, -179.9], [90.0, 0.0], [-90.0, 0.0]])
    sites = [(i, f"Z{i}", f"Zone {i}", float(a), float(b)) for i, (a, b) in enumerate(np.vstack((town, globe, edges)))]
    near = np.vstack((town[:40] + 0.001, globe[:40] + 0.5 * (np.abs(globe[:40]) < 89), edges,
                      [[24.0, 46.0], [24.0, 47.5], [-24.0, -134.0], [0.0, -180.0], [89.9, 77.0]]))
    points = [(f"I{i}", float(a), float(b)) for i, (a, b) in enumerate(near)]
    got = {r.incident_id: r for r in zones.nearest_zone(
        spark.createDataFrame(points, POINTS), spark.createDataFrame(sites, ZONES)).collect()}
    least, between = _nearest(points, sites)
    assert len(got) == len(points)
    for i, (name, *_) in enumerate(points):
        assert got[name].distance_km == pytest.approx(least[i], abs=1e-6)
        assert between[i, int(got[name].zone_id[1:])] == pytest.approx(least[i], abs=1e-6)


def test_first_of_many_zones_wins_a_tie_and_points_without_position_have_none(spark):
    # Every position holds two zones; the one declared first is taken.
    sites = [(2 * i + k, f"Z{2 * i + k}", "", 10.0 + i, 20.0) for i in range(40) for k in (1, 0)]
    points = [("at", 12.0, 20.0), ("again", 12.0, 20.0), ("between", 14.5, 20.0), ("none", None, 20.0)]
    got = {r.incident_id: r.zone_id for r in zones.nearest_zone(
        spark.createDataFrame(points, POINTS), spark.createDataFrame(sites, ZONES)).collect()}
    assert got["at"] == got["again"] == "Z4" and got["between"] in ("Z8", "Z10") and got["none"] is None


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_crash_rate_equals_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    clean = inputs.clean(spark, folder, "lat", "lon", "severity", "road_segment_id").toPandas()
    clean = clean[clean.road_segment_id.notna()].sort_values("incident_id")
    pings = tables.read_pings(spark, folder).toPandas().dropna(subset=["lat", "lon"])
    pings = pings[pings.lat.between(-90, 90) & pings.lon.between(-180, 180) & ((pings.lat != 0) | (pings.lon != 0))]
    want = dict.fromkeys(clean.road_segment_id, 0)
    for part in np.array_split(np.arange(len(pings)), len(pings) // 200 + 1):
        lat, lon = (np.concatenate((pings[c].to_numpy()[part], clean[c].to_numpy())) for c in ("lat", "lon"))
        # Only the rows of this part's pings are needed.
        p, lam = np.radians(lat), np.radians(lon)
        k = len(part)
        a = (np.sin((p[None, k:] - p[:k, None]) / 2) ** 2
             + np.cos(p[:k, None]) * np.cos(p[None, k:]) * np.sin((lam[None, k:] - lam[:k, None]) / 2) ** 2)
        for i in a.argmin(1) if k else []:
            want[clean.road_segment_id.iloc[i]] += 1
    got = {r.road_segment_id: r for r in incident_reports.run_segment_crash_rate(spark, folder).collect()}
    assert {s: r.pings for s, r in got.items()} == want and sum(want.values()) == len(pings)
    assert {s: r.incidents for s, r in got.items()} == clean.groupby("road_segment_id").size().to_dict()
    assert all(r.incidents_per_1000_pings == (1000 * r.incidents / r.pings if r.pings else None) for r in got.values())
