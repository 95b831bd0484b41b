"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["incidents", "alert_ledger", "alert_status_changes", "position_pings",
          "response_zones", "road_weights", "weather_factors"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 7)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in rec) for rec in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a multiset (or list when ordered)."""
    left_cols, left = sdf.columns, [tuple(r) for r in sdf.collect()]
    right_cols, right = duckdb_rows(folder, sql)
    assert list(left_cols) == list(right_cols), (list(left_cols), list(right_cols))
    assert len(left) == len(right), (len(left), len(right))
    if ordered:
        lrows = [tuple(_norm_value(x) for x in r) for r in left]
        rrows = [tuple(_norm_value(x) for x in r) for r in right]
    else:
        lrows, rrows = normalised(left), normalised(right)
    diffs = [(a, b) for a, b in zip(lrows, rrows) if a != b]
    assert not diffs, diffs[:5]
