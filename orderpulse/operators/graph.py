"""Customer accounts linked through shared orders (connected components).

Nodes are requestors; two requestors are linked when both have rows with
the same order_id.  Components are found by min-label propagation over a
bipartite requestor-order edge list, iterated to a fixed point.  After
each propagation step every label also jumps to its own label's label
(labels are requestor ids of the same component), so a long chain of
shared orders settles in about log(length) rounds instead of length.  Only
orders with two or more requestors can link anyone, so the edge list is
the small shared-order subgraph, not the whole log.  Each round is two
shuffled aggregations; lineage is cut with ``checkpoint()`` every round
so a long chain of rounds neither grows the plan nor has to be
recomputed after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.sources.tables import storage_root


def shared_order_edges(events: DataFrame) -> DataFrame:
    """Distinct (order_id, requestor_id) pairs of orders logged under 2+ requestors."""
    pairs = events.select("order_id", "requestor_id").distinct()
    shared = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2)
    return pairs.join(shared.select("order_id"), "order_id")


def smallest_in_component(edges: DataFrame, node: str, link: str, max_rounds: int = 1000) -> DataFrame:
    """``node, label`` for every node of ``(node, link)`` edges; the label is its component's smallest node.

    ``edges`` is read in every round, so pass rows that are stored.
    """
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    for _ in range(max_rounds):
        link_labels = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("label"))
        spread = edges.join(link_labels, link).groupBy(node).agg(F.min("label").alias("label"))
        jumped = spread.alias("s").join(spread.alias("p"), F.col("s.label") == F.col(f"p.{node}"), "left")
        updated = jumped.select(
            F.col(f"s.{node}").alias(node),
            F.least(F.col("s.label"), F.coalesce(F.col("p.label"), F.col("s.label"))).alias("label"),
        ).checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), node).filter(F.col("label") < F.col("_old"))
        labels = updated
        if changed.isEmpty():
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def requestor_linked_accounts(events: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Requestors in clusters of two or more, with the cluster's smallest id and size."""
    storage_root(events.sparkSession)  # gives a one-machine session its checkpoint folder
    labels = smallest_in_component(shared_order_edges(events).checkpoint(), "requestor_id", "order_id", max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "requestor_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
