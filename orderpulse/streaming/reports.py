"""Structured Streaming jobs: feed ingest, live reports and hourly counts.

Each job takes a streaming DataFrame, runs it to completion with the
``availableNow`` trigger (every available file, in several micro-batches)
and returns the stored result.  Progress lives in a checkpoint folder, and
every write a micro-batch makes is keyed by its batch id or by feed file,
so a batch replayed after a failure rewrites the same data instead of
adding it twice.

The reports are kept correct when late events arrive: a batch recomputes
the facts of the orders it touches from all their stored events and replaces
those orders' rows in a per-order (or per-pair) table.  Log and table are
split into parts by a hash of the order id, and a batch reads only the parts
that hold its orders.  Both reports are kept as additive tables that move by the difference between the
touched rows' new and old values, so a batch aggregates only what it
touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.operators.orders import ORDER_GROUP, order_facts
from orderpulse.operators.requestors import (
    REQUESTOR_SUM_COLUMNS,
    requestor_orders,
    requestor_statistics_from_parts,
    requestor_sums,
    requestor_value_counts,
)
from orderpulse.plans.reports import SUM_COLUMNS, delivery_group_sums, delivery_statistics_from_sums
from orderpulse.sources.feed import parse_feed_lines
from orderpulse.sources.tables import EVENT_COLUMNS, partition_values, read_version, table_path, table_versions

#: Parts that order ids are dealt to in the stored log and the per-order tables.
ORDER_PARTS = 32


def run_to_end(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch_partition(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").partitionBy(column).option("partitionOverwriteMode", "dynamic").parquet(path)


def ingest_feed_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Validate streamed feed lines; quarantine bad ones, store valid rows per file.

    Both tables are partitioned by feed file and each micro-batch rewrites
    the partitions of the files it holds, so a replayed batch changes
    nothing and no line is written twice.
    """
    log_path = table_path(spark, "stream_feed_log", root)
    quarantine_path = table_path(spark, "stream_feed_quarantine", root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(batch).persist()
        valid = parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *EVENT_COLUMNS)
        bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        write_batch_partition(valid, log_path, "file_name")
        write_batch_partition(bad, quarantine_path, "file_name")
        parsed.unpersist()

    run_to_end(lines.writeStream.foreachBatch(per_batch), table_path(spark, "_progress/feed_ingest", root))
    schema = "file_name string, line_no int, requestor_id string, order_id string, partner_id string, pin_code string, status string, event_ts timestamp_ntz"
    return spark.read.schema(schema).parquet(log_path).select(
        "file_name", "line_no", *EVENT_COLUMNS
    )


class _IncrementalTable:
    """A per-key table rebuilt per micro-batch as version ``batch_id + 1``.

    Writing version N+1 from version N is idempotent: a replayed batch
    overwrites the same version folder with the same rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def previous(self, batch_id: int) -> DataFrame | None:
        versions = [v for v in table_versions(self.spark, self.path) if v <= batch_id]
        return read_version(self.spark, self.path, versions[-1]) if versions else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={batch_id + 1}")

    def latest(self) -> DataFrame:
        return read_version(self.spark, self.path)


def write_by_order(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store a batch's rows under its id, split into parts by a hash of the order id."""
    part = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_PARTS)).cast("int")
    placed = rows.withColumns({"batch_id": F.lit(batch_id), "order_part": part}).hint("rebalance", "order_part")
    placed.write.mode("overwrite").partitionBy("batch_id", "order_part").option("partitionOverwriteMode", "dynamic").parquet(path)


class _DeltaTable:
    """Rows recomputed per order, stored under the batch that recomputed them.

    A batch writes only the rows of the orders it touched, so nothing else
    is rewritten.  The current rows of an order are those of the latest
    batch that wrote it.  A replayed batch overwrites its own folder and
    reads only earlier batches, so it writes the same rows again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_by_order(df, batch_id, self.path)

    def rows_before(self, batch_id: int, orders: DataFrame, parts: list[int]) -> DataFrame | None:
        """Current rows of ``orders``, which ``parts`` hold, as of the end of the previous batch (None before any write)."""
        if not any(int(v) < batch_id for v in partition_values(self.spark, self.path, "batch_id")):
            return None
        rows = self.spark.read.parquet(self.path).filter((F.col("batch_id") < batch_id) & F.col("order_part").isin(parts))
        rows = rows.join(orders, "order_id", "left_semi")
        newest = F.max("batch_id").over(Window.partitionBy("order_id"))
        return rows.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "order_part", "_newest")


class _KeyedSums:
    """Additive columns per key, stored as what each batch changes in them.

    A batch writes one row per key that it changes, with what is added less
    what is taken away, and reads nothing that earlier batches wrote.  The
    current row of a key is the sum of its changes; a key whose count is 0
    went away.  A replayed batch overwrites its own folder with the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], columns: list[str], count_column: str):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.columns = columns
        self.count_column = count_column

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.columns])

    def move(self, added: DataFrame, removed: DataFrame, batch_id: int) -> None:
        negated = removed.select(*self.keys, *[(-F.col(c)).alias(c) for c in self.columns])
        changes = self._summed(added.select(*self.keys, *self.columns).unionByName(negated))
        changes.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def current(self) -> DataFrame:
        if not partition_values(self.spark, self.path, "batch_id"):
            raise FileNotFoundError(f"nothing stored under {self.path}")
        return self._summed(self.spark.read.parquet(self.path)).filter(F.col(self.count_column) > 0)


def append_events(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """Store a batch of events under its id.

    Returns all stored events of the batch's orders, those orders, and the parts that hold them.
    """
    write_by_order(batch, batch_id, path)
    parts = [int(part) for part in partition_values(spark, f"{path}/batch_id={batch_id}", "order_part")]
    log = spark.read.parquet(path).filter((F.col("batch_id") <= batch_id) & F.col("order_part").isin(parts))
    touched = log.filter(F.col("batch_id") == batch_id).select("order_id").distinct()
    return log.join(touched, "order_id", "left_semi").drop("batch_id", "order_part"), touched, parts


def delivery_statistics_stream(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Keep the delivery report current while events stream in; return the final report.

    Per batch: store the events, recompute the facts of every touched order
    from all its stored events (a late event can move an order to another
    group) and replace those orders in the per-order facts table.  The
    report is kept as per-group sums: the batch adds the group sums of the
    recomputed orders and subtracts those of the same orders' previous
    facts, so the aggregation covers only the touched orders.
    """
    log_path = table_path(spark, "live_delivery_log", root)
    facts_table = _DeltaTable(spark, table_path(spark, "live_delivery_facts", root))
    sums_table = _KeyedSums(
        spark, table_path(spark, "live_delivery_group_sums", root), ORDER_GROUP, SUM_COLUMNS, "total_orders"
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log, touched, parts = append_events(spark, batch.select(*EVENT_COLUMNS), batch_id, log_path)
        recomputed = order_facts(log, with_status_counts=True).persist()
        stale = facts_table.rows_before(batch_id, touched, parts)
        stale = recomputed.limit(0) if stale is None else stale
        # Facts are read only as written by earlier batches, so a replayed
        # batch rewrites the same rows.
        sums_table.move(delivery_group_sums(recomputed), delivery_group_sums(stale), batch_id)
        facts_table.write(recomputed, batch_id)
        recomputed.unpersist()

    run_to_end(events.writeStream.foreachBatch(per_batch), table_path(spark, "_progress/live_delivery", root))
    return delivery_statistics_from_sums(sums_table.current())


def requestor_statistics_stream(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Keep the per-customer report current while events stream in; return the final report.

    Per batch: recompute every (requestor, order) pair of the touched
    orders, since a late event can change the final partner of every
    requestor of an order, and replace them in the pair table.  The report
    is kept as three additive tables (per-requestor counts and minute sums,
    pairs per requestor and PIN, pairs per requestor and partner), each
    moved by the difference between the recomputed pairs and the same
    pairs as stored before; the most-used PIN and partner are read off the
    count tables.
    """
    log_path = table_path(spark, "live_requestor_log", root)
    pairs_table = _DeltaTable(spark, table_path(spark, "live_requestor_pairs", root))
    sum_tables = [
        (
            _KeyedSums(
                spark,
                table_path(spark, "live_requestor_sums", root),
                ["requestor_id"],
                REQUESTOR_SUM_COLUMNS,
                "total_orders_placed",
            ),
            requestor_sums,
        ),
        (
            _KeyedSums(
                spark, table_path(spark, "live_requestor_pin_counts", root), ["requestor_id", "pin_code"], ["_n"], "_n"
            ),
            lambda pairs: requestor_value_counts(pairs, "pin_code"),
        ),
        (
            _KeyedSums(
                spark,
                table_path(spark, "live_requestor_partner_counts", root),
                ["requestor_id", "partner_id"],
                ["_n"],
                "_n",
            ),
            lambda pairs: requestor_value_counts(pairs, "partner_id"),
        ),
    ]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log, touched, parts = append_events(spark, batch.select(*EVENT_COLUMNS), batch_id, log_path)
        recomputed = requestor_orders(log).persist()
        stale = pairs_table.rows_before(batch_id, touched, parts)
        stale = (recomputed.limit(0) if stale is None else stale).persist()
        # Pairs are read only as written by earlier batches, so a replayed
        # batch rewrites the same rows.
        for table, build in sum_tables:
            table.move(build(recomputed), build(stale), batch_id)
        pairs_table.write(recomputed, batch_id)
        recomputed.unpersist()
        stale.unpersist()

    run_to_end(events.writeStream.foreachBatch(per_batch), table_path(spark, "_progress/live_requestor", root))
    return requestor_statistics_from_parts(*[table.current() for table, _ in sum_tables])


def status_counts_hourly(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Events per status in hourly event-time windows, late rows included.

    A stateful streaming aggregation in update mode: each batch emits the
    windows it changed and they replace their rows in the stored counts.
    No watermark drops late rows, so the state holds one row per (hour,
    status) seen, which grows with the time span rather than the row count.
    """
    counts_table = _IncrementalTable(spark, table_path(spark, "stream_status_counts_hourly", root))
    key = ["window_start", "status"]
    windowed = events.groupBy(F.window("event_ts", "1 hour").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), "status", "events")

    def per_batch(updated: DataFrame, batch_id: int) -> None:
        old = counts_table.previous(batch_id)
        if old is None:
            merged = updated
        else:
            merged = old.join(updated.select(*key), key, "left_anti").unionByName(updated)
        counts_table.write(merged, batch_id)

    writer = windowed.writeStream.outputMode("update").foreachBatch(per_batch)
    run_to_end(writer, table_path(spark, "_progress/status_counts_hourly", root))
    return counts_table.latest()
