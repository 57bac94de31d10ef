"""Feed-line parsing: quoting, missing partners and every quarantine rule."""

from __future__ import annotations

import csv
import datetime as dt
import io

from orderpulse.sources.feed import feed_violations, parse_feed_lines, valid_feed_events
from orderpulse.sources.tables import read_event_lines
from tests.conftest import data_dir, lines_frame

HEADER = "OrderRequestorID,OrderID,PartnerID,PINCode,Status,Timestamp"

# Lines made up for the test; several are deliberately malformed.
ODD_LINES = [
    HEADER,
    'U1,O1,"P,1",500001,Accepted,2024-01-10 10:00:00',
    'U1,O1,"P""1",500001,Accepted,2024-01-10 10:00:00',
    'U1,O1,,500001,PendingAssignment,2024-01-10 10:00:00',
    'U1,O1,"",500001,PendingAssignment,2024-01-10 10:00:00',
    'U1,O1,\\N,500001,PendingAssignment,2024-01-10 10:00:00',
    'U1,O1,P1,050001,"Delivered ",2024-02-29 23:59:59',
    'U1,O1,P1,500001,Accepted,2024-13-10 10:00:00',
    'U1,O1,P1,500001,Accepted,2023-02-29 10:00:00',
    'U1,O1,P1,500001,Accepted,2024-01-10 10:00:00.5',
    'U1,O1,P1,500001,Accepted,',
    'U1,O1,P1,500001,Accepted',
    'U1,O1,P1,500001,Accepted,2024-01-10 10:00:00,extra',
    ',O1,P1,500001,Accepted,2024-01-10 10:00:00',
    'U1,,P1,500001,Accepted,2024-01-10 10:00:00',
    'U1,O123456789012345678901,P1,500001,Accepted,2024-01-10 10:00:00',
    'U1,O1,' + 'P' * 51 + ',500001,Accepted,2024-01-10 10:00:00',
    'U1,O1,P1,12345678901,Accepted,2024-01-10 10:00:00',
    'U1,O1,P1,500001,Accepted,2024-01-10 24:00:00',
]


def test_valid_lines_are_typed(spark):
    rows = valid_feed_events(lines_frame(spark, "\n".join(ODD_LINES))).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6, 7]
    assert [r.partner_id for r in rows] == ["P,1", 'P"1', "", "", "", "P1"]
    assert rows[5].status == "Delivered "
    assert rows[5].pin_code == "050001"
    assert rows[5].event_ts == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_invalid_lines_are_quarantined_with_a_reason(spark):
    bad = feed_violations(lines_frame(spark, "\n".join(ODD_LINES))).orderBy("line_no").collect()
    assert [r.line_no for r in bad] == list(range(8, 20))
    assert all(r.reason for r in bad)
    assert bad[0].line == ODD_LINES[7]


def test_header_is_never_a_row(spark):
    parsed = parse_feed_lines(lines_frame(spark, "\n".join(ODD_LINES)))
    assert parsed.filter("line_no = 1").count() == 0


def test_quotes_and_line_ends_that_break_a_line(spark):
    """Deliberately malformed lines, made up for the test."""
    good = "U1,O1,P1,500001,Accepted,2024-01-10 10:00:00"
    lines = [
        HEADER, '"' + good, good + "\r", good + "\n", good.replace("P1", '"P' + '""' * 20 + '"'), good + '"' * 100_001,
        good.replace("P1", '"P\n1"'), good.replace("P1", "P\x01c\x01e,"), good.replace("P1", '"\x01,\x01\x01"'),
    ]
    frame = spark.createDataFrame([("feed_20240101_000.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    assert {r.line_no: r.partner_id for r in valid_feed_events(frame).collect()} == {5: "P" + '"' * 20, 7: "P\n1", 9: "\x01,\x01\x01"}


def _brute_force(lines):
    """Parse feed lines with Python's csv module and the same validity rules."""
    out = []
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        fields = next(csv.reader(io.StringIO(line)), [])
        if len(fields) != 6:
            continue
        req, order, partner, pin, status, ts = fields
        if partner == "\\N":
            partner = ""
        if not req or len(req) > 20 or not order or len(order) > 20 or len(partner) > 50:
            continue
        if not pin or len(pin) > 10 or not status or len(status) > 50:
            continue
        try:
            when = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if len(ts) != 19:
            continue
        out.append((file_name, line_no, req, order, partner, pin, status, when))
    return sorted(out)


def test_load_matches_a_python_csv_parser(spark):
    lines = read_event_lines(spark, data_dir("sf0.01"))
    got = sorted(tuple(r) for r in valid_feed_events(lines).collect())
    expected = _brute_force(tuple(r) for r in lines.collect())
    assert got == expected


def test_feed_files_on_storage_read_with_exact_line_numbers(spark, tmp_path):
    from orderpulse.sources.feed import read_feed_files
    from tests.conftest import GOLDEN_CSV

    text = GOLDEN_CSV.read_text()
    (tmp_path / "feed_20240101_000.csv").write_bytes(text.replace("\n", "\r\n").encode())
    (tmp_path / "feed_20240108_000.csv").write_bytes((HEADER + "\n" + ODD_LINES[1] + "\n").encode())
    lines = read_feed_files(spark, str(tmp_path))
    rows = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    expected = text.splitlines()
    assert len(rows) == len(expected) + 2
    assert all(rows[("feed_20240101_000.csv", i + 1)] == line for i, line in enumerate(expected))
    assert rows[("feed_20240108_000.csv", 2)] == ODD_LINES[1]
    assert valid_feed_events(lines).count() == len(expected) - 1 + 1
