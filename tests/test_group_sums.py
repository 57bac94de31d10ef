"""Keeping the delivery report by group-sum differences equals recomputing it."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderpulse.operators.orders import order_facts
from orderpulse.plans.reports import (
    add_group_sums,
    delivery_group_sums,
    delivery_statistics,
    delivery_statistics_from_sums,
)
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _facts(events):
    return order_facts(events, with_status_counts=True)


def test_report_moves_by_the_difference_of_touched_orders(spark):
    events = read_order_events(spark, data_dir("odd"))
    # Hold back the later half of the events of every third order, as if they arrived late.
    late_cut = events.groupBy("order_id").agg(F.percentile_approx("event_ts", 0.5).alias("_cut"))
    tagged = events.join(late_cut, "order_id").withColumn(
        "_late", (F.pmod(F.hash("order_id"), F.lit(3)) == 0) & (F.col("event_ts") > F.col("_cut"))
    )
    early = tagged.filter(~F.col("_late")).select(*events.columns)
    late = tagged.filter(F.col("_late")).select(*events.columns)
    touched = late.select("order_id").distinct()

    base = delivery_group_sums(_facts(early))
    stale = _facts(early).join(touched, "order_id", "left_semi")
    fresh = _facts(events.join(touched, "order_id", "left_semi"))
    moved = add_group_sums(base, delivery_group_sums(fresh), delivery_group_sums(stale))

    assert late.count() > 0
    assert _rows(delivery_statistics_from_sums(moved)) == _rows(delivery_statistics(events))


def test_groups_emptied_by_a_difference_are_dropped(spark):
    events = read_order_events(spark, data_dir("odd"))
    sums = delivery_group_sums(_facts(events))
    assert add_group_sums(sums, sums.limit(0), sums).count() == 0


def test_customer_report_from_parts_equals_one_aggregation(spark):
    from orderpulse.operators.incremental import add_by_difference
    from orderpulse.operators.requestors import (
        REQUESTOR_SUM_COLUMNS,
        requestor_orders,
        requestor_statistics_from_pairs,
        requestor_statistics_from_parts,
        requestor_sums,
        requestor_value_counts,
    )

    events = read_order_events(spark, data_dir("odd"))
    pairs = requestor_orders(events)
    whole = [requestor_sums(pairs), requestor_value_counts(pairs, "pin_code"), requestor_value_counts(pairs, "partner_id")]
    assert _rows(requestor_statistics_from_parts(*whole)) == _rows(requestor_statistics_from_pairs(pairs))

    # Moving from "every pair but a third of the orders" to all pairs by difference.
    held = pairs.filter(F.pmod(F.hash("order_id"), F.lit(3)) == 0)
    rest = pairs.join(held.select("order_id"), "order_id", "left_anti")
    specs = [
        (requestor_sums, ["requestor_id"], REQUESTOR_SUM_COLUMNS, "total_orders_placed"),
        (lambda p: requestor_value_counts(p, "pin_code"), ["requestor_id", "pin_code"], ["_n"], "_n"),
        (lambda p: requestor_value_counts(p, "partner_id"), ["requestor_id", "partner_id"], ["_n"], "_n"),
    ]
    moved = [
        add_by_difference(build(rest), build(held), build(held.limit(0)), keys, columns, count_column)
        for build, keys, columns, count_column in specs
    ]
    assert _rows(requestor_statistics_from_parts(*moved)) == _rows(requestor_statistics_from_pairs(pairs))


def test_difference_matches_null_keys(spark):
    from orderpulse.operators.incremental import add_by_difference

    schema = "k string, n long, s long"
    base = spark.createDataFrame([(None, 2, 10), ("a", 1, 5), ("b", 3, 3)], schema)
    added = spark.createDataFrame([(None, 1, 7), ("c", 1, 1)], schema)
    removed = spark.createDataFrame([(None, 1, 4), ("a", 1, 5)], schema)
    got = sorted(
        (tuple(r) for r in add_by_difference(base, added, removed, ["k"], ["n", "s"], "n").collect()),
        key=lambda row: (row[0] is not None, str(row[0])),
    )
    # The null key moves like any other key; "a" loses its only row and goes away.
    assert got == [(None, 2, 13), ("b", 3, 3), ("c", 1, 1)]
