"""Loading feed lines into the event log and refreshing the stored reports.

All jobs write the one event log (see :mod:`orderpulse.sources.event_log`) and both reports are
computed from it.  Invalid lines go to a quarantine table instead.  Every stored table lives under
a namespace of the storage root (see :mod:`orderpulse.sources.tables`), and each refresh adds a
version, so one that fails leaves the previous tables readable and one that runs again ends with
the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.plans.reports import delivery_statistics, requestor_statistics
from orderpulse.sources.event_log import FIRST_LOG, as_source, rebuild_log, replace_sources, times_brought
from orderpulse.sources.feed import feed_violations, parse_feed_lines
from orderpulse.sources.tables import EVENT_COLUMNS, read_version, replace_table, table_path, table_versions, write_staged, write_version

REPORT_KEY = ["pin_code", "partner_id", "order_month", "order_year"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def quarantine_feed(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Store the invalid feed lines with a reason as a new quarantine version."""
    return replace_table(spark, feed_violations(lines), "feed_quarantine", root)


def _parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events with file and line number, and invalid lines with a reason; parsed once."""
    parsed = write_staged(parse_feed_lines(lines), "parsed-feed")
    return (
        parsed.where("reason is null").select("file_name", "line_no", *EVENT_COLUMNS),
        parsed.where("reason is not null").select(*QUARANTINE_COLUMNS),
    )


def _replace_files(spark: SparkSession, lines: DataFrame, root: str):
    """Put feed files in place of what they brought before, in the log and in the quarantine."""
    files = [row.file_name for row in lines.select("file_name").distinct().collect()]
    valid, bad = _parse(lines)
    if table_versions(spark, table_path(spark, "feed_quarantine", root)):
        earlier = read_version(spark, table_path(spark, "feed_quarantine", root))
        bad = earlier.where(~F.col("file_name").isin(files)).unionByName(bad)
    replace_table(spark, bad, "feed_quarantine", root)
    return valid, replace_sources(spark, as_source(valid, F.col("file_name")), files, root)


def load_feed(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load feed files into the log and quarantine their invalid lines; return the valid ones.

    Files that were loaded before are replaced whole, also by files without any valid line; what
    other sources brought stays.
    """
    if table_versions(spark, table_path(spark, "event_log", root)):
        return _replace_files(spark, lines, root)[0]
    valid, bad = _parse(lines)
    replace_table(spark, bad, "feed_quarantine", root)
    rebuild_log(spark, as_source(valid, F.col("file_name")), root)
    return valid


def rebuild_from_feed(spark: SparkSession, order_events: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Make the log hold exactly the first log and the valid feed lines; return it."""
    valid, bad = _parse(lines)
    replace_table(spark, bad, "feed_quarantine", root)
    return rebuild_log(spark, as_source(order_events, F.lit(FIRST_LOG)).unionByName(as_source(valid, F.col("file_name"))), root)


def store_reports(spark: SparkSession, log: DataFrame, root: str, copies: Column | None = None) -> DataFrame:
    """Compute and store both reports from the log; return the delivery report.

    Status counts take each distinct event once, or as often as ``copies`` says.  Nothing else in
    the reports depends on repeats.
    """
    replace_table(spark, requestor_statistics(log), "requestor_statistics", root)
    return replace_table(spark, delivery_statistics(log, copies), "delivery_statistics", root)


def nightly_refresh(spark: SparkSession, order_events: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Load feed lines and rebuild both reports; every line and logged row counts, repeated ones too."""
    return store_reports(spark, rebuild_from_feed(spark, order_events, lines, root), root, times_brought())


def distinct_refresh(spark: SparkSession, order_events: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Load feed lines and rebuild both reports, each distinct event counting once."""
    return store_reports(spark, rebuild_from_feed(spark, order_events, lines, root), root)


def correct_feed(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load corrected feed files in place of their earlier versions and bring both reports in line.

    Returns the events that were ``added`` to the log or ``removed`` from it.
    """
    _, correction = _replace_files(spark, lines, root)
    store_reports(spark, correction.log, root)
    return correction.changes


def merge_feed(spark: SparkSession, order_events: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Add the feed's events to the log; return those that the first log did not hold."""
    log = rebuild_from_feed(spark, order_events, lines, root)
    return log.where(~F.map_contains_key("copies", F.lit(FIRST_LOG))).select(*EVENT_COLUMNS)


def store_compacted_log(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Make the log hold one row per distinct event, with its first load time, and return it."""
    return rebuild_log(spark, as_source(events, F.lit(FIRST_LOG)), root).select(*EVENT_COLUMNS, "loaded_at")


def upsert_report(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh rows plus stored rows whose key was not recomputed (replaced whole, never summed)."""
    condition = [stored[k].eqNullSafe(fresh[k]) for k in REPORT_KEY]
    kept = stored.join(fresh.select(*REPORT_KEY), condition, "left_anti")
    return fresh.unionByName(kept.select(*fresh.columns))


def upsert_delivery_statistics(spark: SparkSession, events: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Recompute the delivery report and upsert it into the stored one; return the new store."""
    merged = upsert_report(delivery_statistics(events), stored)
    path = table_path(spark, "delivery_statistics_upserted", root)
    version = write_version(spark, merged, path)
    return read_version(spark, path, version)


def report_diff(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Groups added, removed or changed between a stored and a fresh report."""
    value_columns = [c for c in fresh.columns if c not in REPORT_KEY]
    f = fresh.select(*REPORT_KEY, F.struct(*value_columns).alias("_fresh"))
    s = stored.select(*REPORT_KEY, F.struct(*[stored[c].cast(fresh.schema[c].dataType).alias(c) for c in value_columns]).alias("_stored"))
    condition = [f[k].eqNullSafe(s[k]) for k in REPORT_KEY]
    joined = f.join(s, condition, "full_outer").select(
        *[F.coalesce(f[k], s[k]).alias(k) for k in REPORT_KEY], "_fresh", "_stored"
    )
    change = (
        F.when(F.col("_stored").isNull(), F.lit("added"))
        .when(F.col("_fresh").isNull(), F.lit("removed"))
        .when(~F.col("_fresh").eqNullSafe(F.col("_stored")), F.lit("changed"))
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *REPORT_KEY,
        "change",
        F.col("_stored.total_orders").alias("stored_total_orders"),
        F.col("_fresh.total_orders").alias("fresh_total_orders"),
    )


def refresh_report_version(spark: SparkSession, events: DataFrame, seed: DataFrame, root: str, as_of_version: int | None = None) -> DataFrame:
    """Keep every refresh of the delivery report and return one earlier version.

    The first call stores ``seed`` (an earlier refresh) as version 1.  Every call then stores the
    fresh report as a new version, also when nothing changed.  Returns the requested version
    (default: the one before the latest) with a ``version`` column.
    """
    path = table_path(spark, "delivery_statistics_history", root)
    fresh = delivery_statistics(events)
    if not table_versions(spark, path):
        write_version(spark, seed.select(*fresh.columns), path)
    latest = write_version(spark, fresh, path)
    chosen = latest - 1 if as_of_version is None else as_of_version
    return read_version(spark, path, chosen).withColumn("version", F.lit(chosen))
