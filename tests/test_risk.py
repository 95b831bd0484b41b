import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import risk
from roadpulse.plans import risk_reports as rr
from tests.oracle import assert_same

CASES = [
    (rr.run_segment_risk, risk.SEGMENT_RISK_SQL, False),
    (rr.run_top_segments, risk.TOP_SEGMENTS_SQL, True),
    (rr.run_risk_summary, risk.RISK_SUMMARY_SQL, False),
    (rr.run_risk_histogram, risk.RISK_HISTOGRAM_SQL, True),
    (rr.run_segment_centroids, risk.SEGMENT_CENTROIDS_SQL, False),
    (rr.run_risk_map, risk.RISK_MAP_SQL, True),
    (rr.run_segment_score_lookup, risk.SEGMENT_SCORE_LOOKUP_SQL, False),
    (rr.run_segment_risk_24h, risk.SEGMENT_RISK_24H_SQL, False),
    (rr.run_daily_risk_backfill, risk.DAILY_RISK_BACKFILL_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_risk_matches_sql(spark, request, folder_name, job, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql, ordered)


def _one_row(spark, ts, severity=4, weather="clear", highway="E30"):
    schema = "incident_id string, timestamp timestamp, highway_id string, severity int, weather string, road_segment_id string"
    return spark.createDataFrame([("INC-1", ts, highway, severity, weather, "E30-S001")], schema)


def _dims(spark):
    weights = spark.createDataFrame([("E30", 1.3)], "highway_id string, road_weight double")
    factors = spark.createDataFrame([("clear", 1.0), ("rain", 1.5)], "weather string, multiplier double")
    return weights, factors


def test_single_row_scores(spark):
    # One row at noon, severity 4, clear, road weight 1.3: 5 * 8 * 1.3 + 2 = 54.0.
    weights, factors = _dims(spark)
    noon = dt.datetime(2026, 3, 1, 12, 0, 0)
    df = _one_row(spark, noon)
    t = df.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    at_t = risk.segment_risk(df, weights, factors, t).first()
    assert (at_t.risk_score, at_t.risk_level) == (54.0, "high")
    later = risk.segment_risk(df, weights, factors, t + 12 * 3_600_000_000).first()
    assert (later.risk_score, later.risk_level) == (28.0, "moderate")
    earlier = risk.segment_risk(df, weights, factors, t - 3_600_000_000).first()
    assert earlier.risk_score == 54.0


def test_hour_multiplier_and_levels(spark):
    from roadpulse.functions.risk_terms import hour_multiplier, risk_level
    hours = [4, 5, 6, 7, 8, 9, 12, 16, 19, 2]
    rows = [(dt.datetime(2026, 1, 1, h, 30),) for h in hours]
    got = [r[0] for r in spark.createDataFrame(rows, "ts timestamp").select(hour_multiplier("ts")).collect()]
    assert got == [1.3, 1.0, 1.4, 1.4, 1.4, 1.0, 1.0, 1.4, 1.0, 1.3]
    scores = [(0.0,), (24.9,), (25.0,), (50.0,), (75.0,), (100.0,), (-1.0,)]
    lv = [r[0] for r in spark.createDataFrame(scores, "s double").select(risk_level("s")).collect()]
    assert lv == ["low", "low", "moderate", "high", "critical", "critical", "critical"]


def test_empty_input_keeps_schema(spark):
    weights, factors = _dims(spark)
    df = _one_row(spark, dt.datetime(2026, 1, 1)).limit(0)
    out = risk.segment_risk(df, weights, factors)
    assert out.count() == 0
    assert out.columns == ["road_segment_id", "risk_score", "risk_level", "incident_count", "avg_severity",
                           "latest_weather", "highway_id", "historical_rate_per_day"]
    summary = risk.risk_summary(out).first()
    assert summary.total_segments == 0 and summary.avg_risk_score == 0.0 and summary.max_risk_score == 0.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (10.0,), (99.99,), (3.3333333333333335,)], "risk_score double")
    rows = {r.bin: r.segments for r in risk.risk_histogram(df).collect()}
    assert len(rows) == 30
    assert rows[30] == 2 and rows[1] == 1 and rows[4] == 1 and rows[2] == 1


def test_daily_backfill_equals_single_day(spark, sf001):
    from roadpulse.plans import inputs
    from roadpulse.sources import tables
    clean = inputs.clean(spark, sf001)
    weights, factors = tables.read_road_weights(spark, sf001), tables.read_weather_factors(spark, sf001)
    daily = rr.run_daily_risk_backfill(spark, sf001)
    day = daily.agg(F.min("day")).first()[0]
    rows = clean.where(F.to_date("timestamp") == F.lit(day))
    t_d = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1e6) + 86_400_000_000
    alone = risk.segment_risk(rows, weights, factors, t_d).select("road_segment_id", "risk_score", "incident_count")
    got = daily.where(F.col("day") == F.lit(day)).select("road_segment_id", "risk_score", "incident_count")
    assert sorted(alone.collect()) == sorted(got.collect())
