"""Documents that share most of their word shingles, by a MinHash LSH forest.

Every text gets a MinHash signature for each tree of the forest.  In a tree, texts are ordered
by signature, so that texts with a common prefix stand together as a branch.  Matching starts
with whole signatures and shortens the prefix until a pair of texts at the similarity threshold
shares a branch in some tree with the target probability.  The members of a branch are then
compared exactly, shingle by shingle.

Equal texts are joined first and compared once.  The members of a branch are dealt into chunks
and each pair of chunks is compared in a task of its own, which returns how many links each
text has and which texts hang together, but no pairs.  A pair that shares several branches is
counted in the first tree that has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored
from orderpulse.llm.words import letters_apart, split_words, word_runs

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
SIGNATURE = 10
RECALL = 0.999
CHUNK_TEXTS = 256
SLICE_SHINGLES = 4096
#: Runs of words hashed at a time, so that they stay in a core's cache.
SLICE_RUNS = 1 << 15


def prefix_length(threshold: float, trees: int = TREES, longest: int = SIGNATURE, recall: float = RECALL) -> int:
    """The longest prefix at which a pair at the threshold shares a branch with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def branches(texts: pa.Array, length: int, trees: int = TREES) -> np.ndarray:
    """The branch of each text in each tree, as a hash of its signature's prefix.

    Texts without words have no branch; 0 stands for none.
    """
    text, _, runs = word_runs(split_words(letters_apart(texts)), SHINGLE_WORDS, whole_short_texts=True)
    order = np.argsort(text, kind="stable")
    text, runs = text[order], (runs[order] >> np.uint64(32)).astype(np.uint32)
    result = np.zeros((len(texts), trees), np.uint64)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    salts = np.random.default_rng(1).integers(0, 1 << 32, (trees, length, 2), np.uint32)
    cuts = np.flatnonzero(np.diff(first // SLICE_RUNS, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(first)]):
        end = first[b] if b < len(first) else len(runs)
        part, starts = runs[first[a] : end], first[a:b] - first[a]
        for tree in range(trees):
            key = np.full(b - a, tree + 1, np.uint64)
            for salt, factor in salts[tree]:
                smallest = np.minimum.reduceat((part ^ salt) * (factor | np.uint32(1)), starts)
                key = (key ^ smallest) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(32)
            result[text[first[a:b]], tree] = key
    return result


def similarities(texts: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of every two texts."""
    text, _, runs = word_runs(split_words(letters_apart(texts)), SHINGLE_WORDS, whole_short_texts=True)
    _, shingle, texts_with = np.unique(runs, return_inverse=True, return_counts=True)
    kinds = max(1, len(texts_with))
    text, shingle = np.divmod(np.unique(text * kinds + shingle), kinds)
    sizes = np.bincount(text, minlength=len(texts)).astype(np.float32)
    times = np.bincount(shingle, minlength=kinds)
    common = times[shingle] > 1
    text, shingle = text[common], (np.cumsum(times > 1) - 1)[shingle[common]]
    order = np.argsort(shingle, kind="stable")
    text, shingle = text[order], shingle[order]
    both = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, SLICE_SHINGLES):
        a, b = np.searchsorted(shingle, [low, low + SLICE_SHINGLES])
        has = np.zeros((len(texts), min(SLICE_SHINGLES, int(shingle[b - 1]) - low + 1)), np.float32)
        has[text[a:b], shingle[a:b] - low] = 1
        both += has @ has.T
    return both / np.maximum(sizes[:, None] + sizes[None, :] - both, 1)


def _together(linked: np.ndarray) -> np.ndarray:
    """The first member of each text's component, given a symmetric matrix of links."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(reach, label[None, :], len(label)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        keys = np.array(rows["branches"].to_pylist(), np.int64)
        tree, chunk = rows["tree"][0].as_py(), rows["chunk"].to_numpy()
        copies, digests = rows["copies"].to_numpy(), rows["digest"].combine_chunks()
        linked = similarities(rows["text"]) >= threshold
        np.fill_diagonal(linked, False)
        if chunk.min() != chunk.max():
            linked &= chunk[:, None] != chunk[None, :]
        for earlier in range(tree):
            linked &= keys[:, None, earlier] != keys[None, :, earlier]
        some = np.flatnonzero(linked.any(axis=1))
        return pa.table({
            "digest": digests.take(some),
            "near_texts": linked.sum(axis=1)[some],
            "near_copies": (linked @ copies)[some],
            "hub": digests.take(_together(linked)[some]),
        })

    return run


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of ``a, b`` edges; the root is a component's smallest node.

    Each step takes the smallest root among a node's neighbours and then that root's own root,
    so that long chains settle in a few steps.
    """
    both = stored(edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b")).distinct(), "edges")
    roots, before = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), None
    while True:
        roots = stored(roots, "roots")
        state = roots.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return roots
        before = state
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        roots = near.join(roots, F.col("near") == F.col("node")).select(F.col("a").alias("node"), "root")


def _shared_branches(texts: DataFrame) -> DataFrame:
    """``digest, tree, branch, members`` of branches that hold a pair which no earlier tree has.

    A branch whose members all share one branch of an earlier tree adds nothing.
    """
    in_tree = texts.select("digest", F.posexplode("branches").alias("tree", "branch")).where("branch != 0")
    crowded = in_tree.groupBy("tree", "branch").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(in_tree.join(crowded, ["tree", "branch"]), "branches")
    keyed = members.join(texts.select("digest", "branches"), "digest")
    same = [F.min(F.col("branches")[t]) == F.max(F.col("branches")[t]) for t in range(TREES)]
    first_shared = F.coalesce(*(F.when(s, F.lit(t)) for t, s in enumerate(same)))
    fresh = keyed.groupBy("tree", "branch").agg(first_shared.alias("_first")).where("_first = tree").drop("_first")
    return members.join(fresh, ["tree", "branch"])


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id") -> DataFrame:
    """``key, class_id, links, near_texts`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of five-word shingles reaches
    ``threshold``, and always when their texts are equal.  ``links`` counts the other documents
    that a document is linked to and ``near_texts`` the other texts among them.  Documents that
    links connect, directly or through others, share a class, named by its smallest key.  A null
    text counts as empty; a text of fewer than five words is one shingle, and a text without words is
    linked to equal texts only.  Words are compared with A-Z lower-cased, and each letter of a script
    without spaces, such as Chinese or Thai, is a word.  Repeated rows are documents of their own.
    """
    length = prefix_length(threshold)
    kind = docs.schema[key].dataType.simpleString()
    whole = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = branches(rows["text"], length).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows[0], rows[2], pa.array(list(found), pa.list_(pa.int64()))], [key, "digest", "branches"])

    digest = F.unhex(F.md5("text"))
    signed = stored(whole.withColumn("digest", digest).mapInArrow(sign, f"`{key}` {kind}, digest binary, branches array<long>"), "signatures")
    texts = stored(signed.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("smallest"), F.first("branches").alias("branches")), "texts")
    members = stored(_shared_branches(texts), "members")
    wanted = members.select("digest").distinct()
    bodies = whole.withColumn("digest", digest).join(wanted, "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    chunks = F.ceil(F.col("members") / CHUNK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("digest"), chunks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: F.struct(F.least(c, own).alias("a"), F.greatest(c, own).alias("b")))
    placed = members.select("digest", "tree", "branch", own.alias("chunk"), F.explode(pairs).alias("pair"))
    compared = placed.join(texts.select("digest", "copies", "branches"), "digest").join(bodies, "digest")
    links = stored(
        compared.groupBy("tree", "branch", "pair").applyInArrow(_compare(threshold), "digest binary, near_texts long, near_copies long, hub binary"), "links"
    )
    roots = components(links.select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    counted = links.groupBy("digest").agg(F.sum("near_texts").alias("near_texts"), F.sum("near_copies").alias("near_copies"))
    classed = texts.join(counted, "digest", "left").join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "smallest", F.coalesce("root", "digest").alias("root"), (F.col("copies") - 1 + F.coalesce("near_copies", F.lit(0))).alias("links"), F.coalesce("near_texts", F.lit(0)).alias("near_texts")
    )
    names = classed.groupBy("root").agg(F.min("smallest").alias("class_id"))
    named = classed.join(names, "root").select("digest", "class_id", "links", "near_texts")
    return signed.select(key, "digest").join(named, "digest").select(key, "class_id", "links", "near_texts")
