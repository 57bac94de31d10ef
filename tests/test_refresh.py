"""The event log that all loads share, and the reports computed from it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderpulse.plans import jobs, refresh, reports
from orderpulse.sources import event_log
from orderpulse.sources.event_log import read_log
from orderpulse.sources.feed import read_feed_files, valid_feed_events
from orderpulse.sources.tables import EVENT_COLUMNS, conform_events, namespace_root, read_event_lines, read_order_events, read_version, table_path
from tests.conftest import data_dir, lines_frame
from tests.test_feed import HEADER, _brute_force


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda row: tuple((v is None, str(v)) for v in row))


def _tables(spark, root):
    """Rows of the log (by source), the quarantine and both reports."""
    log = read_log(spark, root).select(*EVENT_COLUMNS, F.array_sort(F.map_entries("copies")).alias("copies"))
    return [_sorted(log.collect())] + [
        _sorted(read_version(spark, table_path(spark, name, root)).collect())
        for name in ("feed_quarantine", "delivery_statistics", "requestor_statistics")
    ]


def _event(order: str, status: str = "Accepted", time: str = "2024-01-10 10:00:00") -> str:
    """A feed line made up for the test."""
    return f"U1,{order},P1,500001,{status},{time}"


def _file(spark, name: str, *lines: str):
    return lines_frame(spark, "\n".join([HEADER, *lines]), name)


def _orders(log) -> list[str]:
    return sorted(row.order_id for row in log.collect())


def test_merge_keeps_only_events_the_log_lacks(spark):
    folder = data_dir("odd")
    known = {
        (r.requestor_id, r.order_id, r.partner_id or "", r.pin_code, r.status, r.event_ts)
        for r in read_order_events(spark, folder).collect()
    }
    feed = {row[2:] for row in _brute_force(tuple(r) for r in read_event_lines(spark, folder).collect())}
    expected = _sorted(feed - known)
    root = namespace_root(spark, folder)
    for _ in range(2):  # a second run adds nothing
        assert _sorted(jobs.eventlog_merge(spark, folder).collect()) == expected
        assert read_log(spark, root).count() == len(feed | known)


def test_nightly_refresh_reports_the_log_plus_the_feed(spark):
    folder = data_dir("sf0.001")
    events = conform_events(read_order_events(spark, folder))
    log = events.unionByName(valid_feed_events(read_event_lines(spark, folder)).select(*EVENT_COLUMNS))
    expected = _sorted(reports.delivery_statistics(log).collect())
    assert _sorted(jobs.nightly_refresh(spark, folder).collect()) == expected
    root = namespace_root(spark, folder)
    first = _tables(spark, root)
    assert first[3] == _sorted(reports.requestor_statistics(log).collect())
    counts = Counter(tuple(r) for r in log.collect())
    assert {row[:6]: sum(n for _, n in row[6]) for row in first[0]} == counts
    assert _sorted(jobs.nightly_refresh(spark, folder).collect()) == expected
    assert _tables(spark, root) == first


def test_a_file_loaded_again_leaves_nothing_of_its_old_version(spark, tmp_path):
    root = str(tmp_path)
    first, second = _file(spark, "a.csv", _event("O1"), _event("O2"), "broken"), _file(spark, "b.csv", _event("O2"), _event("O3", time="2024-03-01 00:00:00"))
    refresh.load_feed(spark, first.union(second), root)
    assert _orders(read_log(spark, root)) == ["O1", "O2", "O3"]
    # O2 stays, because the other file has it too
    assert refresh.load_feed(spark, _file(spark, "a.csv", "broken", "twice"), root).count() == 0
    assert _orders(read_log(spark, root)) == ["O2", "O3"]
    assert [r.line for r in read_version(spark, table_path(spark, "feed_quarantine", root)).orderBy("line_no").collect()] == ["broken", "twice"]
    # the only event of a month goes away, and comes back
    refresh.load_feed(spark, _file(spark, "b.csv", _event("O2")), root)
    assert _orders(read_log(spark, root)) == ["O2"]
    refresh.load_feed(spark, second, root)
    assert _orders(read_log(spark, root)) == ["O2", "O3"]


def test_a_large_load_is_dealt_to_many_tasks_of_few_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(event_log, "ROWS_PER_RANGE", 20)
    root, lines = str(tmp_path), [_event(f"O{i:03}") for i in range(400)]
    refresh.load_feed(spark, _file(spark, "a.csv", *lines, *lines[:200]).union(_file(spark, "b.csv", *lines[:100])), root)
    log = read_log(spark, root)
    assert max(row["count"] for row in log.groupBy(F.input_file_name()).count().collect()) <= 60
    copies = Counter(tuple(sorted(row.copies.items())) for row in log.collect())
    assert copies == {(("a.csv", 2), ("b.csv", 1)): 100, (("a.csv", 2),): 100, (("a.csv", 1),): 200}


def test_corrected_files_change_the_log_and_both_reports(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path)
    events, lines = read_order_events(spark, folder), read_event_lines(spark, folder)
    refresh.distinct_refresh(spark, events, lines, root)
    before = {row[:6] for row in _tables(spark, root)[0]}
    corrected = F.col("file_name").startswith("feed_2025")
    fixed = lines.where(corrected).withColumn("line", F.replace("line", F.lit("Delivered"), F.lit("Returned")))
    changes = [tuple(r) for r in refresh.correct_feed(spark, fixed, root).collect()]
    after = _tables(spark, root)
    now = {row[:6] for row in after[0]}
    assert _sorted(changes) == _sorted([(*e, "added") for e in now - before] + [(*e, "removed") for e in before - now])
    assert changes
    # the same as loading everything in its corrected form from the start
    fresh = str(tmp_path / "fresh")
    refresh.distinct_refresh(spark, events, lines.where(~corrected).unionByName(fixed), fresh)
    assert _tables(spark, fresh) == after
    assert refresh.correct_feed(spark, fixed, root).count() == 0
    assert _tables(spark, root) == after


def test_line_numbers_are_exact_when_files_are_read_in_splits(spark, tmp_path):
    texts = {f"feed_{n}.csv": [HEADER, *(_event(f"O{i}") if i % 7 else "" for i in range(n * 200))] for n in (1, 5)}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        rows = read_feed_files(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)  # staged rows do not depend on it any more
        got = {(r.file_name, r.line_no): r.line for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_every_refresh_stays_readable(spark, tmp_path):
    folder = data_dir("odd")
    events, seed = read_order_events(spark, folder), jobs.read_stored_delivery_stats(spark, folder)
    versions = [refresh.refresh_report_version(spark, events, seed, str(tmp_path)).first().version for _ in range(3)]
    assert versions == [1, 2, 3]
    second = refresh.refresh_report_version(spark, events, seed, str(tmp_path), as_of_version=2).drop("version")
    assert _sorted(second.collect()) == _sorted(reports.delivery_statistics(events).collect())
