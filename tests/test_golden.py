"""Golden results for the nine-order log, worked out by hand from the rules."""

from __future__ import annotations

from orderpulse.operators.orders import order_metrics
from orderpulse.plans.reports import DELIVERY_REPORT_COLUMNS, REQUESTOR_REPORT_COLUMNS, delivery_statistics, requestor_statistics
from tests.conftest import rows_as_strings


def _parse(block: str):
    lines = block.strip().splitlines()
    return [tuple(v if v else "" for v in line.split(",")) for line in lines]


EXPECTED_METRICS = """
O01,500001,P1,1,2024,2.00,9.00,18.00,31.00
O02,500001,P1,1,2024,5.00,25.00,20.00,52.00
O03,500002,,1,2024,NULL,NULL,NULL,NULL
O04,500001,P1,1,2024,0.00,10.00,NULL,NULL
O05,050003,P10,2,2024,NULL,NULL,NULL,20.00
O07,500002,P2,2,2024,NULL,NULL,NULL,45.00
O08,500002,,1,2025,NULL,NULL,NULL,NULL
O09,500001,P3,3,2024,NULL,NULL,NULL,30.00
"""

EXPECTED_DELIVERY = """
050003,P10,2,2024,1,1,0,0,0,1,0,1,1,0,0,0,0,0,0,NULL,NULL,NULL,20.00
500001,P1,1,2024,3,4,4,1,1,3,1,2,2,1,1,2,1,1,0,2.33,14.67,19.00,41.50
500001,P3,3,2024,1,1,0,0,0,0,0,0,1,0,0,0,0,0,0,NULL,NULL,NULL,30.00
500002,,1,2024,1,1,0,0,0,0,0,0,0,0,0,0,0,0,1,NULL,NULL,NULL,NULL
500002,,1,2025,1,1,0,0,0,0,0,0,0,0,0,0,0,0,2,NULL,NULL,NULL,NULL
500002,P2,2,2024,1,1,1,0,0,0,0,0,2,0,0,0,0,0,0,NULL,NULL,NULL,45.00
"""

EXPECTED_REQUESTORS = """
U1,3,2,1,0,33.33,0.00,41.50,500001,P1
U2,2,1,0,1,0.00,50.00,20.00,050003,P1
U3,2,2,0,0,0.00,0.00,-1.00,500002,P2
U4,1,0,1,0,100.00,0.00,NULL,500002,NULL
U5,1,0,0,0,0.00,0.00,NULL,500004,P3
U6,1,1,0,0,0.00,0.00,NULL,500001,P3
"""


def test_order_metrics(golden_events):
    got = rows_as_strings(order_metrics(golden_events), ["order_id"])
    assert got == _parse(EXPECTED_METRICS)


def test_delivery_statistics(golden_events):
    df = delivery_statistics(golden_events)
    assert df.columns == DELIVERY_REPORT_COLUMNS
    got = rows_as_strings(df, ["pin_code", "partner_id", "order_year", "order_month"])
    assert got == _parse(EXPECTED_DELIVERY)


def test_requestor_statistics(golden_events):
    df = requestor_statistics(golden_events)
    assert df.columns == REQUESTOR_REPORT_COLUMNS
    got = rows_as_strings(df, ["requestor_id"])
    assert got == _parse(EXPECTED_REQUESTORS)


def test_report_types(golden_events):
    types = dict(delivery_statistics(golden_events).dtypes)
    assert types["total_orders"] == "bigint"
    assert types["order_month"] == "int"
    assert types["time_to_deliver"] == "decimal(10,2)"
    rtypes = dict(requestor_statistics(golden_events).dtypes)
    assert rtypes["cancellation_rate"] == "decimal(5,2)"
    assert rtypes["avg_time_to_deliver"] == "decimal(10,2)"
