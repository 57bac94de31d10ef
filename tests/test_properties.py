"""Property tests on small random logs: Spark against a plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderpulse.operators.orders import order_metrics
from orderpulse.plans.reports import delivery_statistics

SCHEMA = "requestor_id string, order_id string, partner_id string, pin_code string, status string, event_ts timestamp_ntz"
STATUS_POOL = ["PendingAssignment", "Accepted", "PickedUp", "ArrivedatDoorStep", "Delivered", "Cancelled", "delivered", "Rated"]
START = dt.datetime(2024, 1, 31, 23, 30)

event = st.tuples(
    st.sampled_from(["U1", "U2"]),
    st.sampled_from(["O1", "O2", "O3"]),
    st.sampled_from([None, "", "P1", "P10", "P9"]),
    st.sampled_from([None, "050001", "500001"]),
    st.sampled_from(STATUS_POOL),
    st.integers(min_value=0, max_value=200).map(lambda s: START + dt.timedelta(seconds=37 * s)),
)
logs = st.lists(event, min_size=1, max_size=25)


def _minutes(a, b):
    if a is None or b is None:
        return None
    seconds = (b - a).total_seconds()
    return int(seconds / 60) if seconds >= 0 else -int(-seconds / 60)


def _model(rows):
    """Order metrics straight from the written rules."""
    out = {}
    for order in {r[1] for r in rows}:
        ev = [r for r in rows if r[1] == order]
        pend = [r[5] for r in ev if r[4] == "PendingAssignment"]
        if not pend:
            continue
        t0 = min(pend)

        def first(status, since):
            if since is None:
                return None
            c = [r[5] for r in ev if r[4] == status and r[5] >= since]
            return min(c) if c else None

        acc = first("Accepted", t0)
        pick = first("PickedUp", acc)
        arr = first("ArrivedatDoorStep", pick)
        dlv = first("Delivered", t0)
        pins = [r[3] for r in ev if r[3] is not None]
        named = [r for r in ev if r[2]]
        partner = ""
        if named:
            last = max(r[5] for r in named)
            partner = min(r[2] for r in named if r[5] == last)
        out[order] = (
            min(pins) if pins else None, partner, t0.month, t0.year,
            _minutes(t0, acc), _minutes(acc, pick), _minutes(pick, arr), _minutes(t0, dlv),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_order_metrics_match_the_rules(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        r.order_id: (
            r.pin_code, r.partner_id, r.order_month, r.order_year,
            *[None if v is None else int(v) for v in (r.time_to_accept, r.time_to_pickup, r.time_to_arrive_at_doorstep, r.time_to_deliver)],
        )
        for r in order_metrics(df).collect()
    }
    assert got == _model(rows)
    assert all(v is None or v >= 0 for row in got.values() for v in row[4:])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_doubling_events_doubles_counts_only(spark, rows):
    once = {tuple(r[:4]): r for r in delivery_statistics(spark.createDataFrame(rows, SCHEMA)).collect()}
    twice = {tuple(r[:4]): r for r in delivery_statistics(spark.createDataFrame(rows + rows, SCHEMA)).collect()}
    assert once.keys() == twice.keys()
    for key, a in once.items():
        b = twice[key]
        assert b.total_orders == a.total_orders
        assert all(b[i] == 2 * a[i] for i in range(5, 19))
        assert tuple(b[19:]) == tuple(a[19:])
