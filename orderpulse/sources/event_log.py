"""The one event log: every load writes it, and both reports are computed from it.

A row is a distinct event: the six event columns, with ``''`` for a missing partner.  ``copies``
says which sources brought it and how often, so a source that arrives again in corrected form can
take back exactly what only it had brought.  ``loaded_at`` is the earliest load time that any
source gives.

The log is partitioned by the month of the events and clustered by order inside.  Rebuilding it
writes a new version.  Replacing single sources rewrites only the months in which they have events.
An event that no source brings any more stays as a row without copies, which readers skip, so a
month that loses all its events is rewritten like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.sources.tables import EVENT_COLUMNS, claim_version, conform_events, read_version, table_path, table_versions, write_staged

#: Source name of events that were in the log before any feed file.
FIRST_LOG = "order_events"

#: Rows that one task brings together, about.
ROWS_PER_RANGE = 500_000


def as_source(events: DataFrame, source: Column) -> DataFrame:
    """Events as rows for the log, each brought once by ``source``; ``loaded_at`` is null where they have none."""
    loaded = F.col("loaded_at") if "loaded_at" in events.columns else F.lit(None).cast("timestamp_ntz")
    named = events.withColumn("_loaded", loaded).withColumn("_copies", F.create_map(source, F.lit(1).cast("long")))
    return conform_events(named, "_loaded", "_copies").withColumnsRenamed({"_loaded": "loaded_at", "_copies": "copies"})


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_month", F.year("event_ts") * 100 + F.month("event_ts"))


def _added_up(copies: Column) -> Column:
    """One map of sources from an array of them, with the numbers of the same source added up."""
    none = F.expr("cast(map() as map<string, bigint>)")
    total = F.aggregate(copies, none, lambda a, b: F.map_zip_with(a, b, lambda _, m, n: F.coalesce(m, F.lit(0)) + F.coalesce(n, F.lit(0))))
    return F.when(F.size(copies) == 1, F.get(copies, F.lit(0))).otherwise(total)


def _gather(rows: DataFrame) -> DataFrame:
    """One row per distinct event from rows with ``copies``; ``held`` says if any of them was.

    Rows are dealt by month, order and time in ranges of like size, as many as the rows need.  So a
    task holds a bounded number of rows, writes files of one or two months, and sorts its rows once:
    the order that brings equal events together is also the order in which they are stored.
    """
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_RANGE))
    place = ["event_month", "order_id", "event_ts"]
    dealt = _with_month(rows).repartitionByRange(ranges, *place)
    event = Window.partitionBy(*place, *[c for c in EVENT_COLUMNS if c not in place]).orderBy("loaded_at")
    equal = event.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gathered = {"_row": F.row_number().over(event), "_all": F.collect_list("copies").over(equal), "_first": F.min("loaded_at").over(equal), "_held": F.max("held").over(equal)}
    return dealt.withColumns(gathered).where("_row = 1").select(
        *EVENT_COLUMNS, F.col("_first").alias("loaded_at"), _added_up(F.col("_all")).alias("copies"), "event_month", F.col("_held").alias("held")
    )


def _write(rows: DataFrame, path: str, only_given_months: bool = False) -> None:
    sorted_rows = rows.sortWithinPartitions("event_month", "order_id", "event_ts")
    overwrite = "dynamic" if only_given_months else "static"
    sorted_rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("event_month").parquet(path)


def _path(spark: SparkSession, root: str) -> str:
    return table_path(spark, "event_log", root)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The current log: six event columns, ``loaded_at, copies, event_month``, one row per distinct event."""
    return read_version(spark, _path(spark, root)).where(F.size("copies") > 0)


def times_brought() -> Column:
    """How many rows of all sources a log row stands for."""
    return F.aggregate(F.map_values("copies"), F.lit(0).cast("long"), lambda total, n: total + n)


def rebuild_log(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write a new version of the log that holds exactly ``rows`` (see :func:`as_source`), and read it."""
    path = _path(spark, root)
    _write(_gather(rows.withColumn("held", F.lit(False))).drop("held"), f"{path}/version={claim_version(spark, path)}")
    return read_log(spark, root)


@dataclass
class Correction:
    """The log after some sources were replaced, and the events that only one of both states holds."""

    log: DataFrame
    changes: DataFrame


def replace_sources(spark: SparkSession, rows: DataFrame, sources: list[str], root: str) -> Correction:
    """Put ``rows`` in place of everything that the feed files ``sources`` brought before.

    ``changes`` has the six event columns and ``change``: ``added`` or ``removed``.  An event stays
    if another source brought it too.  Only months in which the sources had or have events are
    read and rewritten; doing the same again changes nothing.
    """
    path = _path(spark, root)
    current = f"{path}/version={table_versions(spark, path)[-1]}"
    log = spark.read.parquet(current)
    rows = _with_month(write_staged(rows, "new-events"))
    before = log.where(F.exists(F.map_keys("copies"), lambda source: source.isin(sources))).select("event_month")
    months = [row.event_month for row in before.union(rows.select("event_month")).distinct().collect()]
    others = F.map_filter("copies", lambda source, n: ~source.isin(sources))
    kept = log.where(F.col("event_month").isin(months)).withColumns({"held": F.size("copies") > 0, "copies": others})
    merged = write_staged(_gather(kept.unionByName(rows.withColumn("held", F.lit(False)))), "merged-events")
    change = F.when(F.size("copies") > 0, "added").otherwise("removed")
    changes = write_staged(merged.where(F.col("held") != (F.size("copies") > 0)).select(*EVENT_COLUMNS, change.alias("change")), "log-changes")
    _write(merged.drop("held"), current, only_given_months=True)
    return Correction(read_log(spark, root), changes)
