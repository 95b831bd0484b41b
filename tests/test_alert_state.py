import datetime as dt
import random

import pytest

from roadpulse.operators import alert_state as st
from tests.bruteforce import distance_km


LEDGER = ("alert_id string, timestamp timestamp, lat double, lon double, radius_km double, severity int, "
          "incident_count bigint, avg_severity double, recommended_action string, assigned_zone string, "
          "assigned_zone_name string, distance_to_zone_km double, status string, highway_id string")
CHANGES = "change_id bigint, alert_id string, new_status string, changed_at timestamp, actor string"
T0 = dt.datetime(2026, 3, 1, 12, 0)


def _alert(aid, when, lat=24.0, lon=46.0, radius=15.0):
    return (aid, when, lat, lon, radius, 3, 8, 3.1, "x", "Z1", "Zone", 5.0, "active", "A1")


def test_state_follows_change_order_not_arrival(spark):
    ledger = spark.createDataFrame([_alert("A", T0), _alert("A", T0)], LEDGER)
    changes = spark.createDataFrame([
        (2, "A", " Resolved ", T0 + dt.timedelta(hours=2), "OP-1"),
        (1, "A", "expired", T0 + dt.timedelta(hours=1), None),
        (3, "B", "resolved", T0, "OP-2"),
    ], CHANGES)
    state = st.alert_current_state(ledger, changes, None).collect()
    assert len(state) == 1 and state[0].status == "resolved"
    early = st.alert_current_state(ledger, changes, int((T0 + dt.timedelta(minutes=90)).timestamp() * 1e6)).first()
    assert early.status == "expired"
    before = st.alert_current_state(ledger, changes, int((T0 + dt.timedelta(minutes=30)).timestamp() * 1e6)).first()
    assert before.status == "active" and before.status_changed_at is None
    assert st.unknown_changes(ledger, changes).first().alert_id == "B"
    again = st.alert_current_state(ledger, changes.unionByName(changes), None).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in state]


def test_expiry_boundary(spark):
    ledger = spark.createDataFrame([_alert("A", T0), _alert("B", T0 + dt.timedelta(seconds=1))], LEDGER)
    changes = spark.createDataFrame([], CHANGES)
    as_of = int((T0 + dt.timedelta(hours=24, seconds=1)).timestamp() * 1e6)
    state = st.alert_current_state(ledger, changes, as_of)
    out, match = st.expire_alerts(state, as_of, 24.0)
    got = {r.alert_id: r.status for r in out.collect()}
    assert got == {"A": "expired", "B": "active"}
