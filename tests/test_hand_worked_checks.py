"""Partner idle time and reopened orders on small logs worked out by hand."""

from __future__ import annotations

import datetime as dt


def test_partner_idle_time_by_hand(spark):
    from decimal import Decimal

    from orderpulse.operators.analytics import partner_idle_time

    day1, day2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)

    def at(day, h, m, s=0):
        return day + dt.timedelta(hours=h, minutes=m, seconds=s)

    rows = [
        ("P1", "O1", "Accepted", at(day1, 10, 0)),
        ("P1", "O1", "Delivered", at(day1, 10, 30)),
        ("P1", "O1", "Delivered", at(day1, 10, 30)),  # repeated row counts once
        ("P1", "O2", "Accepted", at(day1, 10, 45)),  # 15 minutes idle
        ("P1", "O2", "Delivered", at(day1, 11, 0)),
        ("P1", "O3", "Accepted", at(day1, 11, 0)),  # same instant: 0 minutes idle
        ("P1", "O3", "Cancelled", at(day1, 11, 10)),
        ("P1", "O3", "Accepted", at(day1, 11, 20)),  # the same order again: no gap
        ("P1", "O3", "Delivered", at(day1, 23, 50)),
        ("P1", "O4", "Accepted", at(day2, 0, 10)),  # across midnight: off time
        ("P1", "O4", "Delivered", at(day2, 0, 40)),
        ("P1", "O5", "Accepted", at(day2, 1, 1, 30)),  # 21.5 minutes idle
        ("", "O9", "Delivered", at(day1, 10, 31)),
        ("", "O10", "Accepted", at(day1, 10, 32)),  # no partner: ignored
        ("P2", "O6", "Delivered", at(day1, 9, 0)),
        ("P2", "O7", "PickedUp", at(day1, 9, 5)),  # not a step
        ("P2", "O7", "Accepted", at(day1, 9, 20)),  # 20 minutes idle
    ]
    events = spark.createDataFrame(rows, "partner_id string, order_id string, status string, event_ts timestamp_ntz")
    got = sorted(tuple(r) for r in partner_idle_time(events).collect())
    assert got == [
        ("P1", day1.date(), 2, Decimal("7.50"), Decimal("15.00")),
        ("P1", day2.date(), 1, Decimal("21.50"), Decimal("21.50")),
        ("P2", day1.date(), 1, Decimal("20.00"), Decimal("20.00")),
    ]


def test_order_reopen_events_by_hand(spark):
    from orderpulse.operators.quality import order_reopen_events

    t = dt.datetime(2024, 3, 1, 12, 0)

    def at(minutes):
        return t + dt.timedelta(minutes=minutes)

    rows = [
        ("O1", "PendingAssignment", at(0)),
        ("O1", "Delivered", at(30)),
        ("O1", "Accepted", at(40)),  # opened again after delivery
        ("O1", "Accepted", at(40)),  # repeated row counts too
        ("O1", "Cancelled", at(50)),
        ("O1", "PendingAssignment", at(60)),
        ("O2", "Cancelled", at(5)),
        ("O2", "Delivered", at(5)),  # tie at the close: the smaller status names it
        ("O2", "Accepted", at(5)),  # same instant as the close: not after it
        ("O2", "PendingAssignment", at(6)),
        ("O3", "PendingAssignment", at(0)),  # never closed
        ("O3", "Accepted", at(9)),
        ("O4", "Accepted", at(1)),
        ("O4", "Delivered", at(2)),  # closed and left closed
    ]
    events = spark.createDataFrame(rows, "order_id string, status string, event_ts timestamp_ntz")
    got = sorted(tuple(r) for r in order_reopen_events(events).collect())
    assert got == [
        ("O1", at(30), "Delivered", 3, at(40)),
        ("O2", at(5), "Cancelled", 1, at(6)),
    ]
