"""Parse raw comma-separated feed lines into typed status events.

Feed files arrive as one row per physical line (``file_name``, ``line_no``,
``line``).  Line 1 of every file is a header.  A data line splits on commas
outside double quotes; enclosing quotes are removed and a doubled quote
inside becomes one.  Parsing is a handful of built-in string expressions,
so it runs inside whole-stage code generation on every executor and needs
no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.sources.tables import write_staged

# Columns of a feed line, bound by position.
FEED_FIELDS = ["requestor_id", "order_id", "partner_id", "pin_code", "status", "event_ts"]

# Largest allowed text length of each field, from the event-log table definition.
FIELD_WIDTHS = {"requestor_id": 20, "order_id": 20, "partner_id": 50, "pin_code": 10, "status": 50}

_TIMESTAMP_SHAPE = r"\A[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# While a line is split, these stand for a comma between fields and for a \x01 in the data.
_COMMA, _ESCAPED = "\x01c", "\x01e"
_NULL_MARKER = "\\N"


def _split_fields(line: Column) -> Column:
    """Split at the commas outside double quotes.

    Cut at its quotes, a line has the text outside quotes in every other piece, from the first.
    Only the commas there are marked, and the joined line is split at the marks.  After a quote
    that never closes, the rest of the line is one field.
    """
    pieces = F.split(F.replace(line, F.lit("\x01"), F.lit(_ESCAPED)), '"', -1)
    marked = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_COMMA))).otherwise(piece))
    fields = F.split(F.array_join(marked, '"'), _COMMA, -1)
    return F.transform(fields, lambda field: F.replace(field, F.lit(_ESCAPED), F.lit("\x01")))


def _unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn a doubled quote into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else null."""
    parsed = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 2).cast("int"),
    )
    return F.when(text.rlike(_TIMESTAMP_SHAPE), parsed)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Split and type every data line, keeping a reason for invalid ones.

    Returns ``file_name, line_no, line``, the six typed fields and
    ``reason`` (null for a valid line).  Header lines (line 1) are dropped.
    The step is narrow: no shuffle, one pass over the lines.
    """
    data = lines.filter(F.col("line_no") != 1)
    parts = _split_fields(F.col("line"))
    with_parts = data.select("file_name", "line_no", "line", parts.alias("_parts"))
    fields = [_unquote(F.get(F.col("_parts"), i)).alias(name) for i, name in enumerate(FEED_FIELDS)]
    # One struct per line, unpacked by `inline`: the generator is a plan
    # boundary, so the validity checks below read the parsed fields instead
    # of having the split and unquoting inlined into every check.
    parsed = F.struct(F.size("_parts").alias("_field_count"), *fields)
    typed = with_parts.select("file_name", "line_no", "line", F.inline(F.array(parsed)))
    partner_raw = F.col("partner_id")
    partner_is_null = partner_raw.isNull() | (partner_raw == F.lit(_NULL_MARKER))
    typed = typed.withColumn("partner_id", F.when(partner_is_null, F.lit("")).otherwise(partner_raw))
    typed = typed.withColumn("_ts_text", F.col("event_ts")).withColumn("event_ts", _parse_timestamp(F.col("_ts_text")))

    def too_long(name: str) -> Column:
        return F.length(F.col(name)) > F.lit(FIELD_WIDTHS[name])

    def empty(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == F.lit(""))

    reason = (
        F.when(F.col("_field_count") != len(FEED_FIELDS), F.format_string("expected 6 fields, found %d", F.col("_field_count")))
        .when(empty("requestor_id"), F.lit("empty requestor_id"))
        .when(too_long("requestor_id"), F.lit("requestor_id longer than 20 characters"))
        .when(empty("order_id"), F.lit("empty order_id"))
        .when(too_long("order_id"), F.lit("order_id longer than 20 characters"))
        .when(too_long("partner_id"), F.lit("partner_id longer than 50 characters"))
        .when(empty("pin_code"), F.lit("empty pin_code"))
        .when(too_long("pin_code"), F.lit("pin_code longer than 10 characters"))
        .when(empty("status"), F.lit("empty status"))
        .when(too_long("status"), F.lit("status longer than 50 characters"))
        .when(F.col("event_ts").isNull(), F.lit("timestamp is not a real yyyy-MM-dd HH:mm:ss value"))
    )
    return typed.withColumn("reason", reason).drop("_field_count", "_ts_text")


def valid_feed_events(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed events, with their file name and line number."""
    parsed = parse_feed_lines(lines)
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *FEED_FIELDS)


def feed_violations(lines: DataFrame) -> DataFrame:
    """Invalid data lines with the raw text and one broken rule as ``reason``."""
    parsed = parse_feed_lines(lines)
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files on storage as ``file_name, line_no, line`` rows.

    Lines end in LF or CRLF, and the last one may lack its end.  A large file is read in splits, by
    many tasks.  A line's number is its place in its split plus the number of lines in the file's
    earlier splits.  How files are cut into splits can change between two scans, so the lines are
    read once and staged, and numbered from there.  File names must differ between folders.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines = write_staged(read, "feed-lines")
    splits = lines.groupBy("file_name", "_split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return lines.join(offsets, ["file_name", "_split"]).select(
        "file_name", (F.col("_place") + F.col("_offset") + 1).cast("int").alias("line_no"), "line"
    )
