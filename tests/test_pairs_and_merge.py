"""Pair tables against DuckDB, and the delivery merge on hand-built rows."""

import datetime as dt
from roadpulse.sources import incidents as src
from roadpulse.sources.schema import INCIDENT_SCHEMA


def _row(iid, ts, lat=24.0, lon=46.0, weather="Clear "):
    return (iid, ts, lat, lon, "A1", 3, 2, weather, "A1-S001", 0, 5.0)


def test_merge_adds_each_new_incident_once(spark, tmp_path):
    day = dt.datetime(2026, 3, 1, 8, 0)
    stored = spark.createDataFrame([_row("INC-1", day), _row("INC-2", day + dt.timedelta(days=1))], INCIDENT_SCHEMA)
    path = str(tmp_path / "clean")
    src.clean_incidents(stored).write.partitionBy("event_date").parquet(path)
    # Made-up delivery: a copy of a stored incident, a new one twice, one with no position and one at 0, 0.
    delivery = spark.createDataFrame([
        _row("INC-2", day + dt.timedelta(days=1)),
        _row("INC-3", day + dt.timedelta(days=2)), _row("INC-3", day + dt.timedelta(days=2)),
        _row("INC-4", day, lat=None, lon=None), _row("INC-5", day, lat=0.0, lon=0.0),
    ], INCIDENT_SCHEMA)
    merged = src.merge_delivery(delivery, path)
    again = src.merge_delivery(delivery, path)
    assert sorted(r.incident_id for r in merged.collect()) == ["INC-1", "INC-2", "INC-3"]
    assert again.count() == 3
    assert {r.weather for r in again.collect()} == {"clear"}
