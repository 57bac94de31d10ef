"""The stored log of the live reports: a batch reads only the parts that hold its orders."""

from __future__ import annotations

import uuid

from orderpulse.sources.tables import storage_root
from orderpulse.streaming.reports import ORDER_PARTS, _KeyedSums, append_events


def test_a_batch_reads_the_parts_of_its_orders(spark):
    """Made-up events: a second batch adds to one of 500 orders."""
    path = f"{storage_root(spark)}/stream-log-{uuid.uuid4().hex}"
    schema = "order_id string, status string"
    first = spark.createDataFrame([(f"OD{i}", "PendingAssignment") for i in range(500)], schema)
    log, touched, parts = append_events(spark, first, 0, path)
    assert (log.count(), touched.count()) == (500, 500) and len(parts) == ORDER_PARTS

    late = spark.createDataFrame([("OD7", "Accepted"), ("OD7", "Accepted")], schema)
    for _ in range(2):  # a batch that is run again changes nothing
        log, touched, parts = append_events(spark, late, 1, path)
        assert sorted(r.status for r in log.collect()) == ["Accepted", "Accepted", "PendingAssignment"]
        assert [r.order_id for r in touched.collect()] == ["OD7"] and len(parts) == 1
    plan = log._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scans and all("order_part" in line.split("PartitionFilters")[1].split("]")[0] for line in scans)


def test_a_batch_stores_only_what_it_changes(spark, tmp_path):
    """Made-up sums per PIN: a key changes, one goes away, one has no PIN."""
    table = _KeyedSums(spark, str(tmp_path / "sums"), ["pin_code"], ["orders", "minutes"], "orders")

    def sums(*rows):
        return spark.createDataFrame(rows, "pin_code string, orders long, minutes long")

    table.move(sums(("1", 2, 30), ("2", 1, 5), (None, 1, None)), sums(), 0)
    for _ in range(2):  # the second time as after a failure
        table.move(sums(("1", 1, 12), (None, 1, 4)), sums(("1", 1, 10), ("2", 1, 5)), 1)
    assert {tuple(r) for r in table.current().collect()} == {("1", 2, 32), (None, 2, 4)}
    stored = spark.read.parquet(str(tmp_path / "sums")).where("batch_id = 1").drop("batch_id")
    assert {tuple(r) for r in stored.collect()} == {("1", 0, 2), ("2", -1, -5), (None, 1, 4)}
