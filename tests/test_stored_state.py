"""Tables that runs update one after the other, and CSV files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.plans import dispatch_jobs
from roadpulse.sources import csv_files, tables
from roadpulse.sources.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from roadpulse.sources.stored_table import StoredTable

PAIR = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])


def pairs(spark, **values):
    return spark.createDataFrame([(int(k[1:]), v) for k, v in values.items()], PAIR)


def content(table):
    return dict(tuple(r) for r in table.read().collect())


def commits(path):
    return sorted(n for n in os.listdir(f"{path}/commits") if n.isdigit())


def test_upserts_replace_rows_and_few_parts_remain(spark, tmp_path):
    path = str(tmp_path / "t")
    table = StoredTable(spark, path, PAIR, ["key"])
    assert content(table) == {}
    want = {}
    for i in range(9):
        table.upsert(pairs(spark, **{f"k{i}": "new", f"k{i - 1 if i else 50}": f"changed {i}"}))
        want |= {i: "new", (i - 1 if i else 50): f"changed {i}"}
        assert content(table) == want
    assert len(table._last_commit()[1]) <= 4
    # Nothing new: no commit.
    assert not table.upsert(pairs(spark, k8="new"))
    assert len(commits(path)) == 9
    # Another handle, as a later run has, sees the same rows.
    assert content(StoredTable(spark, path, PAIR, ["key"])) == want
    table.replace(pairs(spark, k1="only"))
    assert content(table) == {1: "only"}


def test_second_of_two_writers_starts_over(spark, tmp_path):
    path = str(tmp_path / "t")
    first, second = (StoredTable(spark, path, PAIR, ["key"]) for _ in range(2))
    seen, original = [], second._commit

    def late(number, parts):
        if not seen:
            seen.append(number)
            first.upsert(pairs(spark, k1="first", k2="first"))
        return original(number, parts)

    second._commit = late
    assert second.upsert(pairs(spark, k2="second"))
    assert content(first) == {1: "first", 2: "second"}


@pytest.fixture(scope="module")
def live(spark, data_root, tmp_path_factory):
    """A data folder whose incidents are those of the live feed, in which alerts do occur."""
    source, folder = os.path.join(data_root, "sf0.1"), str(tmp_path_factory.mktemp("live"))
    tables.read_table(spark, source, "incident_feed").drop("batch_no").write.parquet(f"{folder}/incidents.parquet")
    for name in ("alert_ledger", "alert_status_changes", "response_zones"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_dispatch_runs_find_earlier_alerts(spark, live, tmp_path):
    store = str(tmp_path)
    now = dispatch_jobs.inputs.latest_clean_micros(spark, live)
    earlier = dispatch_jobs.run_dispatch(spark, live, store, now - 20 * 60_000_000)[0].collect()
    assert len(earlier) > 3
    ledger = dispatch_jobs.decision_ledger(spark, store)
    again = dispatch_jobs.run_dispatch(spark, live, store, now - 20 * 60_000_000)[0].collect()
    assert again == earlier and ledger.read().count() == len(earlier)
    alone = dispatch_jobs.run_dispatch(spark, live, str(tmp_path / "other"), now)[0].collect()
    after = dispatch_jobs.run_dispatch(spark, live, store, now)[0].collect()
    # Places alerted twenty minutes ago are still cooling down.
    assert len(after) < len(alone)
    assert ledger.read().count() == len(earlier) + len(after)
    assert dispatch_jobs.run_counters(spark, store).read().count() == 2


def odd_incidents():
    """Invented texts that are hard to keep in a CSV file."""
    texts = ["", " ", "  both  ", "a,b", '"', '""', 'say "no"', "\\", '\\"', "x\\", "line\nbreak", "\r", "a\r\nb", "\n",
             "null", "NULL", "\\N", "é 漢字 🚧", "#x", "'", "\t", " ", "1e5", ",", None]
    times = [dt.datetime(2026, 3, 29, 1, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 1), None]
    numbers = [0.1, 1 / 3, -0.0, 1e-300, 123456789.123456789, float("inf"), None]
    return [(f"I{i}", times[i % 3], numbers[i % 7], 5.0, t, i % 5 or None, None, t, texts[-i - 1], 0, numbers[-i % 7])
            for i, t in enumerate(texts)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_csv_files_keep_every_value(spark, tmp_path, zone):
    df = spark.createDataFrame(odd_incidents(), INCIDENT_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for _ in range(2):
            back = csv_files.exchange_incidents(df, str(tmp_path / "csv"))
        def rows(x):
            return sorted(map(repr, x.withColumn("timestamp", F.unix_micros("timestamp")).collect()))
        assert rows(back) == rows(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    files = [n for n in os.listdir(tmp_path / "csv") if n.startswith("part-")]
    for name in files:
        with open(tmp_path / "csv" / name, encoding="utf-8") as file:
            assert file.readline().strip().split(",") == INCIDENT_COLUMNS


def test_csv_files_of_the_raw_incidents(spark, odd, tmp_path):
    raw = tables.read_incidents(spark, odd)
    back = csv_files.exchange_incidents(raw, str(tmp_path / "csv"))
    assert back.schema == raw.schema
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()
