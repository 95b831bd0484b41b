import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.config import ClusterParams
from roadpulse.operators import hotspots as hs
from roadpulse.operators.dbscan import spatial_dbscan
from roadpulse.operators.temporal import temporal_dbscan, time_points
from roadpulse.plans import inputs
from roadpulse.sources.storage import intermediate_folder
from tests import bruteforce as bf

EPOCH = dt.datetime(2026, 1, 1)
SCHEMA = "incident_id string, timestamp timestamp, lat double, lon double, severity int, highway_id string, visibility_km double"


def _micros(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _ranked(pdf):
    order = np.lexsort((pdf.incident_id.values, pdf.timestamp.values))
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order))
    return rank


def test_spatial_dbscan_matches_brute_force(spark, sf001):
    clean = inputs.clean(spark, sf001)
    got = {r[0]: r[1] for r in spatial_dbscan(clean).collect()}
    pdf = clean.select("incident_id", "lat", "lon", "timestamp").toPandas()
    exp = bf.dbscan(pdf.incident_id.values, pdf.lat.values, pdf.lon.values, _ranked(pdf))
    assert got == exp


def _points(spark, pts):
    rows = [(f"P{i:03d}", EPOCH + dt.timedelta(minutes=i), la, lo, 3, "A1", 1.0) for i, (la, lo) in enumerate(pts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_spatial_dbscan_poles_dateline_and_chunks(spark):
    rng = random.Random(5)
    pts = []
    for centre in [(89.99, 10.0), (89.99, -170.0), (0.0, 179.99), (0.0, -179.99), (45.0, 7.0)]:
        for _ in range(rng.randint(2, 30)):
            pts.append((centre[0] + rng.uniform(-0.05, 0.05), centre[1] + rng.uniform(-0.05, 0.05)))
    pts = [(max(-90.0, min(90.0, a)), ((b + 180.0) % 360.0) - 180.0) for a, b in pts]
    df = _points(spark, pts)
    ids = [f"P{i:03d}" for i in range(len(pts))]
    exp = bf.dbscan(ids, [p[0] for p in pts], [p[1] for p in pts], list(range(len(pts))))
    for chunk in (512, 3):
        got = {r[0]: r[1] for r in spatial_dbscan(df, ClusterParams(chunk_size=chunk)).collect()}
        assert got == exp


def _bytes_under(folder):
    folder = folder.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def _crowded(spark, tmp_path, n=60_000):
    """Many incidents on a few dozen kilometres of road, and the bytes they take as a table."""
    spot = F.floor(F.col("id") % 40) / 50
    rows = spark.range(n).select(
        F.format_string("I%07d", "id").alias("incident_id"), F.timestamp_seconds(F.col("id") * 300).alias("timestamp"),
        (F.lit(24.0) + spot + F.rand(1) / 100).alias("lat"), (F.lit(46.0) + F.rand(2) / 100).alias("lon"),
        F.lit(3).alias("severity"), F.lit("A1").alias("highway_id"), F.lit(1.0).alias("visibility_km"))
    rows.write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows")), _bytes_under(str(tmp_path / "rows"))


def test_clustering_stores_its_points_once(spark, tmp_path):
    rows, size = _crowded(spark, tmp_path)
    before = _bytes_under(intermediate_folder(spark))
    assert spatial_dbscan(rows).where("cluster_id = 0").count() == rows.count()
    assert _bytes_under(intermediate_folder(spark)) - before < 2 * size


def test_too_few_points_are_noise(spark):
    df = _points(spark, [(24.0, 46.0), (24.0001, 46.0)])
    assert {r.cluster_id for r in spatial_dbscan(df, ClusterParams(min_samples=5)).collect()} == {-1}


def test_temporal_dbscan_boundaries(spark):
    def run(minutes):
        rows = [(f"I{i}", EPOCH + dt.timedelta(minutes=m), "S1") for i, m in enumerate(minutes)]
        df = spark.createDataFrame(rows, "incident_id string, timestamp timestamp, road_segment_id string")
        return [r.time_cluster_id for r in temporal_dbscan(df).orderBy("incident_id").collect()]
    assert run([0, 120, 240]) == [0, 0, 0]
    assert run([0, 120, 241]) == [-1, -1, -1]


@pytest.mark.parametrize("block_hours", [168.0, 4.0])
def test_temporal_dbscan_matches_brute_force(spark, block_hours):
    rng = random.Random(11)
    rows = []
    for g in range(25):
        start = rng.randint(0, 5000)
        for i in range(rng.randint(1, 40)):
            m = start + rng.choice([0, 60, 119, 120, 121, 240]) * rng.randint(0, 6) + rng.randint(0, 20)
            rows.append((f"G{g}-{i:03d}", EPOCH + dt.timedelta(minutes=m), f"G{g}"))
    df = spark.createDataFrame(rows, "incident_id string, timestamp timestamp, road_segment_id string")
    got = {r.incident_id: r.time_cluster_id
           for r in temporal_dbscan(df, params=ClusterParams(block_hours=block_hours)).collect()}
    exp = {}
    for g in {r[2] for r in rows}:
        exp.update(bf.time_dbscan([(_micros(r[1]), r[0]) for r in rows if r[2] == g], 120 * 60_000_000, 3))
    assert got == exp


def test_rows_at_one_time_count_and_share_their_cluster(spark):
    # Two places in time with many rows each, and single rows near them; ids run against time.
    minutes = [0] * 2000 + [100] + [300] * 2 + [420] * 2000 + [541, 900, 900, 1100]
    rows = [(f"I{9999 - i}", EPOCH + dt.timedelta(minutes=m), "S1") for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "incident_id string, timestamp timestamp, road_segment_id string")
    got = {r.incident_id: r.time_cluster_id for r in temporal_dbscan(df).collect()}
    assert got == bf.time_dbscan([(_micros(r[1]), r[0]) for r in rows], 120 * 60_000_000, 3)


def test_busy_hours_count_by_their_first_and_last_time(spark):
    # Made-up times: hours with none, few or many incidents side by side, then a day that is busy throughout.
    rng = random.Random(5)
    hours = [(g, h, rng.choice([0, 0, 1, 2, 3, 40])) for g in "AB" for h in range(0, 96, 2)]
    hours += [("C", h, 80) for h in range(0, 24, 2)]
    rows = [(f"{g}{h:02d}-{i:02d}", EPOCH + dt.timedelta(hours=h, seconds=rng.randrange(7200)), g)
            for g, h, n in hours for i in range(n)]
    df = spark.createDataFrame(rows, "incident_id string, timestamp timestamp, road_segment_id string")
    got = {r.incident_id: r.time_cluster_id for r in temporal_dbscan(df).collect()}
    for g in "ABC":
        assert {i: c for i, c in got.items() if i[0] == g} == bf.time_dbscan(
            [(_micros(r[1]), r[0]) for r in rows if r[2] == g], 120 * 60_000_000, 3)
    busy = time_points(df.where("road_segment_id = 'C'"), ["road_segment_id"], 120 * 60_000_000, 3)
    assert busy.count() == 2 * 12


def test_st_dbscan_matches_brute_force(spark, sf001):
    clean = inputs.clean(spark, sf001)
    got = {r.incident_id: (r.cluster_id, r.st_cluster_id) for r in hs.st_dbscan(clean).collect()}
    pdf = clean.select("incident_id", "lat", "lon", "timestamp").toPandas()
    spatial = bf.dbscan(pdf.incident_id.values, pdf.lat.values, pdf.lon.values, _ranked(pdf))
    pdf["cid"] = pdf.incident_id.map(spatial)
    pdf["us"] = pdf.timestamp.map(lambda t: _micros(t.to_pydatetime()))
    exp, offset = {}, 0
    for cid in sorted(c for c in pdf.cid.unique() if c >= 0):
        grp = pdf[pdf.cid == cid]
        lab = bf.time_dbscan(list(zip(grp.us, grp.incident_id)), 120 * 60_000_000, 3)
        for k, v in lab.items():
            exp[k] = (cid, v + offset if v >= 0 else -1)
        offset += len({v for v in lab.values() if v >= 0})
    for k, c in spatial.items():
        if c < 0:
            exp[k] = (-1, -1)
    assert got == exp


def test_two_bursts_at_one_place_split(spark):
    rows = [(f"I{i:02d}", EPOCH + dt.timedelta(minutes=m), 24.71, 46.68, 2, "RRD", 5.0)
            for i, m in enumerate(list(range(0, 30, 3)) + list(range(300, 330, 3)))]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = hs.st_dbscan(df, ClusterParams(eps_minutes=60))
    assert labels.where(F.col("st_cluster_id") >= 0).select("st_cluster_id").distinct().count() == 2
    assert labels.count() == 20


def test_summary_columns_and_dominant_highway(spark):
    rows = [(f"I{i}", EPOCH + dt.timedelta(minutes=i), 24.0, 46.0, s, hw, 1.0)
            for i, (s, hw) in enumerate([(1, "RRD"), (2, "RRD"), (3, "E30"), (4, "E30")])]
    df = spark.createDataFrame(rows, SCHEMA)
    out = hs.hotspot_summary(df, hs.st_dbscan(df)).collect()
    assert len(out) == 1 and out[0].dominant_highway == "E30" and out[0].max_severity == 4
    assert out[0].avg_severity == 2.5 and out[0].incident_count == 4 and out[0].time_span_minutes == 3.0


def test_only_noise_gives_empty_summary(spark):
    df = _points(spark, [(24.0, 46.0)])
    out = hs.hotspot_summary(df, hs.st_dbscan(df))
    assert out.count() == 0 and len(out.columns) == 9


def test_emerging_rule(spark):
    from roadpulse.sources.schema import HOTSPOT_SCHEMA
    cur = spark.createDataFrame([(1, 0.0, 0.0, 10, 2.0, 2, 0.0, "A1", 1.0)], HOTSPOT_SCHEMA)
    base = spark.createDataFrame([(1, 0.0, 0.0, 4, 2.0, 2, 0.0, "A1", 1.0), (2, 0.0, 0.0, 6, 2.0, 2, 0.0, "A1", 1.0)],
                                 HOTSPOT_SCHEMA)
    row = hs.emerging_hotspots(cur, base).first()
    assert row.anomaly_score == 1.5 and row.is_emerging is False
    empty = hs.emerging_hotspots(cur, base.limit(0)).first()
    assert empty.anomaly_score == 1.0 and empty.is_emerging is True
