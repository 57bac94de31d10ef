"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form one indivisible group.  Every group starts as a partial
partition with all its bytes in one bin.  The two partial partitions with the largest spread
are combined again and again, the fullest bins of one with the emptiest of the other, until
one partition is left; its bins are the shards.

Groups are dealt into cells of bounded size that are combined in parallel.  Each cell leaves
one partial partition, and those are combined the same way, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored

CELL_GROUPS = 20_000
CELL_PARTS = 1_000
SLOT_ROWS = 10_000


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row each) into one.

    Returns the bytes of the final bins, in descending order, and for every input row the
    final bin of each of its bins.
    """
    count, bins = parts.shape
    orders = [np.argsort(-row, kind="stable") for row in parts]
    sums = [row[order] for row, order in zip(parts, orders)]
    heap = [(-(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(-total, kind="stable")
        joined.append((a, b, order))
        sums[a] = sums[b] = None
        sums.append(total[order])
        heapq.heappush(heap, (-(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    places = {len(sums) - 1: np.arange(bins)}
    for node in range(len(sums) - 1, count - 1, -1):
        a, b, order = joined[node - count]
        place = np.empty(bins, np.int64)
        place[order] = places.pop(node)
        places[a], places[b] = place, place[::-1]
    result = np.empty((count, bins), np.int64)
    for i, order in enumerate(orders):
        result[i, order] = places[i]
    return sums[-1], result


def _combine(rows: DataFrame, shards: int, cell: Column) -> DataFrame:
    """One difference per cell: ``id, cell, places`` of the parts, and ``sums`` on one row of each cell."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        parts = np.zeros((len(frame), shards), np.int64)
        for row, sums in zip(parts, frame["sums"]):
            row[: len(sums)] = sums
        total, places = difference(parts)
        return pd.DataFrame({"id": frame["id"], "cell": frame["cell"], "places": list(places), "sums": [total] + [None] * (len(frame) - 1)})

    return rows.withColumn("cell", cell).groupBy("cell").applyInPandas(run, "id string, cell long, places array<long>, sums array<long>")


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", overhead: int = 16) -> DataFrame:
    """``key, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a null text counts as empty.  Rows
    with equal texts share a shard, so a group larger than an even share makes its shard that
    large.  ``slot`` numbers each shard's rows from 0 without gaps.  Repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            F.col(key),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_hash"),
            F.xxhash64(F.reverse(text)).alias("_check"),
        ),
        "sizes",
    )
    same_text = ["_hash", "_check", "text_crc32"]
    groups = sized.groupBy(*same_text).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    groups = stored(groups.withColumn("id", F.concat_ws(" ", *same_text)), "groups")
    count, rows = groups.agg(F.count(F.lit(1)), F.sum("rows")).first()
    if not count:
        return sized.select(key, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    def cells(n: int, most: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(-(-n // most)))

    level = stored(_combine(groups.select("id", F.array("bytes").alias("sums")), shards, cells(count, CELL_GROUPS)), "cells")
    placed = level.select("id", "cell", F.col("places")[0].alias("bin"))
    parts = -(-count // CELL_GROUPS)
    while True:
        upper = level.where("sums is not null").select(F.col("cell").cast("string").alias("id"), "sums")
        level = stored(_combine(upper, shards, cells(parts, CELL_PARTS)), "cells")
        up = level.select(F.col("id").cast("long").alias("cell"), F.col("cell").alias("_upper"), "places")
        placed = placed.join(up, "cell").select("id", F.col("_upper").alias("cell"), F.get("places", F.col("bin").cast("int")).alias("bin"))
        if parts <= CELL_PARTS:
            break
        parts = -(-parts // CELL_PARTS)
    home = stored(groups.join(placed, "id").select(*same_text, F.col("bin").cast("int").alias("shard")), "shards")

    bucket = F.pmod(F.xxhash64(key, "text_crc32"), F.lit(-(-rows // (shards * SLOT_ROWS)))).alias("_bucket")
    dealt = stored(sized.join(home, same_text).select(key, "size", "text_crc32", "shard", bucket), "dealt")
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    rank = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(key, "text_crc32"))
    return dealt.withColumn("_rank", rank).join(offsets, ["shard", "_bucket"]).select(
        key, "size", "text_crc32", "shard", (F.col("_offset") + F.col("_rank") - 1).cast("long").alias("slot")
    )
