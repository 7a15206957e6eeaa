"""Connected components and PageRank over edge tables with ``bigint`` nodes.

Every iteration ends in a checkpoint, so losing an executor recomputes at most the current iteration.
"""

import random

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
)

from tillhouse.operators.joins import SALT_COLUMN, HotKeys, join_broadcast_or_salted
from tillhouse.operators.local_components import label_edge_batches
from tillhouse.scratch import materialize
from tillhouse.session import estimate_task_count

EDGES_PER_PASS = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_pass: int = EDGES_PER_PASS
) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with an arbitrary id for its ``component``.

    This uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node takes the lowest random
    label in its local component, and edges are relabelled accordingly. Each iteration removes a constant
    fraction of the nodes, so even a long chain needs O(log n) iterations. Each task computes local
    components over ``edges_per_pass`` of its edges at a time, which avoids a long tail of tiny iterations.
    """
    label_mappings = []
    edges = _normalize_edges(edges)
    while (edge_count := edges.count()) or not label_mappings:
        edges = edges.coalesce(estimate_task_count(edges.sparkSession, edge_count))
        label_mappings.append(
            _label_local_components(
                edges, random.Random(len(label_mappings)), edges_per_pass
            )
        )
        edges = _normalize_edges(_relabel_edges(edges, label_mappings[-1]))

    labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = join_broadcast_or_salted(
            previous_labels, final_labels, "label", spread_by="node", how="left"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    return labels.withColumnRenamed("label", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.where(col("a") != col("b")).distinct())


def _label_local_components(
    edges: DataFrame, rng: random.Random, edges_per_pass: int
) -> DataFrame:
    """Label each node with a node from its own component, so labels never collide across components."""
    labeller = label_edge_batches(rng.getrandbits(64) | 1, edges_per_pass)
    candidate_labels = edges.mapInArrow(
        labeller, "node bigint, label bigint, priority bigint"
    )
    return materialize(
        candidate_labels.groupBy("node").agg(min_by("label", "priority").alias("label"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_labels = labels.select(
            col("node").alias(endpoint), col("label").alias(f"new_{endpoint}")
        )
        relabelled = HotKeys.find(edges, endpoint).join(
            relabelled, endpoint_labels, spread_by=other_endpoint
        )
    return relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` of each ``node`` over the edges ``(node, target, weight)``, starting from uniform scores.

    The score of a dangling node (no outgoing edges) is distributed over all nodes. Edges are partitioned
    once, with hot keys salted, and only scores are shuffled afterwards. Both inputs are read more than once.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    node_weights = materialize(nodes.join(out_weights, "node", "left"))
    node_count, non_dangling_count = node_weights.agg(
        count("*"), count("out_weight")
    ).first()
    scores = node_weights.withColumn("score", lit(1 / max(node_count, 1)))
    if not non_dangling_count:
        return scores.select("node", "score")

    hot_keys = HotKeys.find(edges, "node")
    salted_edges = hot_keys.spread(edges, "target").repartition(
        estimate_task_count(edges.sparkSession, hot_keys.rows), "node", SALT_COLUMN
    )
    dangling_mass = (node_count - non_dangling_count) / node_count
    salted_edges.persist()
    try:
        for _ in range(iterations):
            base_score = (1 - damping + damping * dangling_mass) / node_count
            contributions = salted_edges.join(
                hot_keys.replicate(scores), ["node", SALT_COLUMN]
            ).select(
                col("target").alias("node"),
                expr("score * weight / out_weight").alias("share"),
            )
            contributions_by_node = contributions.unionByName(
                node_weights, allowMissingColumns=True
            ).groupBy("node")
            score = base_score + damping * coalesce(F.sum("share"), lit(0.0))
            updated_scores = contributions_by_node.agg(
                F.max("out_weight").alias("out_weight"), score.alias("score")
            )
            dangling_observation = Observation()
            dangling_mass_expr = expr("sum(IF(out_weight IS NULL, score, 0))").alias(
                "score"
            )
            scores = materialize(
                updated_scores.observe(dangling_observation, dangling_mass_expr)
            )
            dangling_mass = dangling_observation.get["score"]
    finally:
        salted_edges.unpersist()
    return scores.select("node", "score")
