"""Groups of documents whose SimHash fingerprints differ in few bits.

Two fingerprints that differ in at most ``D`` bits can't differ too much in every part of them: if
the parts allow ``T1, T2, ...`` differing bits and the sum of ``Ti + 1`` is ``D + 1``, some part
is within its own limit.  So each fingerprint looks up, part by part, the others within that
part's limit, and every one found is then compared in full.  A part may be left out (limit -1).

Bits that tend to be set together are put into the same part, which leaves the other parts more
selective.  The limits are chosen for each fingerprint by dynamic programming over the estimated
number of candidates, from how many fingerprints share its value of a part and how evenly the
part's bits are set.  Several ways of cutting 64 bits into parts compete, down to one single part:
there the lookups alone decide, whatever the data, so no fingerprint costs more than those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.near_duplicates import components
from orderpulse.llm.storage import stored
from orderpulse.llm.word_bytes import Words, read_words
from orderpulse.llm.words import slices

BITS = 64
SHINGLE_WORDS = 3
SEED = 42
MAX_DIFFERENCE = 2
#: Shingles whose bits are counted at a time.
SLICE_SHINGLES = 1 << 15
#: Rows of lookups written at a time.
SLICE_LOOKUPS = 1 << 18


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and end of every shingle, text by text; shorter texts have one of all their words."""
    count = np.diff(words.first)
    found = [words.runs(SHINGLE_WORDS)]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    last = words.first[short + 1] - 1
    found.append((short, words.at[words.first[short]], words.at[last] + words.size[last]))
    text, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return text[order], start[order], end[order]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles, repeats included; 0 without words."""
    words = read_words(texts)
    text, start, end = _shingles(words)
    votes = np.zeros((len(texts), BITS), np.int64)
    data = memoryview(words.data)
    for low in range(0, len(text), SLICE_SHINGLES):
        part = slice(low, low + SLICE_SHINGLES)
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(start[part].tolist(), end[part].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.diff(text[part], prepend=-1))
        votes[text[part][first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    shingles = np.bincount(text, minlength=len(texts))
    return np.packbits(2 * votes > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _bits_of(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


@dataclass
class Part:
    """Some bits of a fingerprint, and the flips that reach every value within 0, 1, ... bits."""

    bits: list[int]
    mask: int
    flips: list[np.ndarray]


def make_part(bits: list[int], most: int = MAX_DIFFERENCE) -> Part:
    flips, found = [], []
    for size in range(most + 1):
        found += [reduce(lambda value, bit: value | 1 << bit, chosen, 0) for chosen in combinations(bits, size)]
        flips.append(np.array(found, np.uint64))
    return Part(bits, sum(1 << bit for bit in bits), flips)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to ``parts`` parts of nearly equal size, each grown around its most correlated bits."""
    strength = np.abs(correlation).round(6)
    np.fill_diagonal(strength, 0)
    free, groups = list(range(len(strength))), []
    for left in range(parts, 0, -1):
        size = -(-len(free) // left)
        group = [max(free, key=lambda bit: (strength[bit, free].max(initial=0), -bit))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda bit: (strength[bit, group].sum(), -bit)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def correlate(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, how often each bit is set, and the correlation of every two bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS + 1))
        for rows in batches:
            bits = np.ones((len(rows), BITS + 1), np.float32)
            bits[:, :BITS] = _bits_of(rows["fingerprint"].to_numpy().view(np.uint64))
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(both.size)), pa.array(both.ravel())], ["cell", "n"])

    # A fixed number of cells, whatever the number of fingerprints.
    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    both = np.zeros((BITS + 1) ** 2)
    both[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    both = both.reshape(BITS + 1, BITS + 1)
    total = max(1.0, both[-1, -1])
    share = both[-1, :BITS] / total
    spread = np.sqrt(share * (1 - share))
    covariance = both[:BITS, :BITS] / total - np.outer(share, share)
    return int(both[-1, -1]), share, covariance / np.maximum(np.outer(spread, spread), 1e-9)


def candidate_costs(prints: np.ndarray, sharing: np.ndarray, part: Part, total: int, share: np.ndarray) -> np.ndarray:
    """Estimated lookups and candidates of each fingerprint for the limits -1, 0, 1, ... of a part.

    ``sharing`` is the number of fingerprints with the same value of the part.  Values that
    differ in one bit are taken to be as crowded, more or less by how often that bit is set.
    """
    bits = _bits_of(prints)[:, part.bits]
    like = np.where(bits, share[part.bits], 1 - share[part.bits]).clip(1e-6, 1 - 1e-6)
    odds = (1 - like) / like
    one = odds.sum(axis=1)
    two = (one**2 - (odds**2).sum(axis=1)) / 2
    crowd = np.maximum(sharing - 1, total * np.exp(np.log(like).sum(axis=1)))
    reach = np.cumsum([np.ones(len(prints)), one, two], axis=0)
    lookups = np.array([len(flips) for flips in part.flips])
    return np.stack([np.zeros(len(prints)), *(lookups[:, None] + crowd * reach)])


def allocate(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest limits for each fingerprint, and their cost.

    ``costs`` has, per part, a row for each limit from -1.  The limits plus one add up to
    ``MAX_DIFFERENCE + 1``; dynamic programming over the parts finds the best way to deal them.
    """
    units = MAX_DIFFERENCE + 1
    n = costs[0].shape[1]
    best = np.full((units + 1, n), np.inf)
    best[0] = 0
    taken = []
    for cost in costs:
        options = np.full((units + 1, units + 1, n), np.inf)
        for after in range(units + 1):
            for used in range(after + 1):
                options[after, used] = best[after - used] + cost[used]
        taken.append(options.argmin(axis=1))
        best = options.min(axis=1)
    limits, left = np.zeros((len(costs), n), np.int64), np.full(n, units)
    for i in range(len(costs) - 1, -1, -1):
        used = taken[i][left, np.arange(n)]
        limits[i], left = used - 1, left - used
    return limits, best[units]


def close_pairs(prints: DataFrame) -> DataFrame:
    """``a, b``: every two distinct fingerprints of ``prints`` that differ in ``MAX_DIFFERENCE`` bits or fewer."""
    total, share, correlation = correlate(prints)
    plans = [[make_part(bits) for bits in group_bits(correlation, parts)] for parts in range(MAX_DIFFERENCE + 1, 0, -1)]
    parts = [part for plan in plans for part in plan]
    signed = [part.mask - (1 << BITS if part.mask >> (BITS - 1) else 0) for part in parts]
    values = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("value")) for i, mask in enumerate(signed)])
    keyed = prints.select("fingerprint", F.inline(values))
    crowded = keyed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only values that several fingerprints share are looked up; everywhere else the count is 1.
    shared = keyed.join(crowded, ["part", "value"]).groupBy("fingerprint").agg(F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("sharing"))
    counts = F.array(*[F.coalesce(F.try_element_at("sharing", F.lit(i)), F.lit(1)) for i in range(len(parts))])
    counted = prints.join(shared, "fingerprint", "left").select("fingerprint", counts.alias("sharing"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = rows["fingerprint"].to_numpy().view(np.uint64)
            sharing = rows["sharing"].flatten().to_numpy().reshape(len(found), len(parts))
            limits, cost, first = [], [], 0
            for plan in plans:
                costs = [candidate_costs(found, sharing[:, first + i], part, total, share) for i, part in enumerate(plan)]
                dealt, least = allocate(costs)
                limits.append(dealt)
                cost.append(least)
                first += len(plan)
            chosen = np.argmin(cost, axis=0)
            plan_of = np.repeat(np.arange(len(plans)), [len(plan) for plan in plans])
            for i, limit in enumerate(np.concatenate(limits)):
                for allowed, flips in enumerate(parts[i].flips):
                    some = found[(chosen == plan_of[i]) & (limit == allowed)]
                    for part in np.array_split(some, -(-len(some) * len(flips) // SLICE_LOOKUPS) or 1):
                        near = (part[:, None] & np.uint64(parts[i].mask)) ^ flips
                        whole = np.repeat(part, len(flips))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(whole), i, np.int32)), pa.array(near.ravel().view(np.int64)), pa.array(whole.view(np.int64))], ["part", "value", "a"])

    lookups = stored(counted.mapInArrow(look_up, "part int, value long, a long"), "lookups")
    used = [row.part for row in lookups.select("part").distinct().collect()]
    index = keyed.where(F.col("part").isin(used)).withColumnRenamed("fingerprint", "b")
    # Each pair is found from either side, so the side with the smaller value suffices.
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DIFFERENCE)
    return lookups.join(index, ["part", "value"]).where(near).select("a", "b").distinct()


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` has 16 lower-case hex digits: a bit is set if it is set in over half of the
    XXH64 hashes of the text's three-word shingles, with A-Z lower-cased, repeats included and words
    joined by one space.  A text of one or two words is one shingle.  Documents are linked if their
    fingerprints differ in at most two bits; ``component_id`` is the smallest ``doc_id`` that links
    reach, directly or through others.  Texts without words, null ones too, have fingerprint 0 and
    are linked like any other.  Null ids never name a component that has another id.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(fingerprints(rows["text"]).view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long"), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = components(stored(close_pairs(prints.select("fingerprint")), "close-pairs"))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
