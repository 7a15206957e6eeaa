"""A hierarchical index that finds all pairs of 64-bit fingerprints within a Hamming distance.

Fingerprints are sorted by Gray rank, which keeps adjacent values similar, and grouped into a tree. Each node
stores the bits shared by all of its fingerprints as a mask and a pattern (Tang et al., 2015). The search is a
top-down self-join of the tree. Each node pair accumulates the differences in bits that are newly known for
both nodes, and is pruned along with its descendants once the total exceeds the maximum distance.

The upper levels are traversed with Spark joins, down to blocks of bounded size. The rest is traversed within tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    expr,
    lit,
    lpad,
    substring,
    when,
)

from tillhouse.llm.batches import Batches
from tillhouse.operators.joins import join_broadcast_or_salted
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

BLOCK_SIZE = 1 << 15

_PAIR_BATCH_SIZE = 1 << 15


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair ``(a, b)`` of ``fingerprint`` values within ``max_distance`` exactly once.

    The input must be deduplicated and materialized.
    """
    members, levels = _build_upper_levels(fingerprints, block_size)
    # Materialize the root, or Spark would constant-fold it into the joins and turn them into a Cartesian product.
    pairs = materialize(
        fingerprints.sparkSession.sql(
            "SELECT '' AS a, '' AS b, 0L AS known, 0 AS distance"
        )
    )
    for nodes in levels:
        pairs = materialize(_expand_child_pairs(pairs, nodes, max_distance))

    def search_block_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for left, right, is_same_block in zip(*batch.columns, strict=True):
                trees = Tree.of(left.values.to_numpy()), Tree.of(
                    right.values.to_numpy()
                )
                for a, b in traverse_trees(*trees, max_distance, is_same_block.as_py()):
                    yield pa.record_batch({"a": a, "b": b})

    blocks = members.groupBy("node").agg(collect_list("fingerprint"))
    joined = pairs.join(blocks.toDF("a", "left").hint("merge"), "a").join(
        blocks.toDF("b", "right").hint("merge"), "b"
    )
    partitioned = joined.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "a", "b"
    )
    return partitioned.select("left", "right", expr("a = b")).mapInArrow(
        search_block_pairs, "a bigint, b bigint"
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit value in the reflected Gray code by XORing each bit with all higher bits."""
    return aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _build_upper_levels(
    fingerprints: DataFrame, block_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each fingerprint's block and the nodes at each level. A node id is a hex prefix of the Gray rank.

    Nodes larger than ``block_size`` are split on the next digit. The rest carry over unchanged to lower levels.
    """
    rank = lpad(F.hex(gray_rank(col("fingerprint"))), 16, "0")
    members = fingerprints.select(
        "fingerprint", rank.alias("rank"), lit("").alias("parent")
    )
    members = members.withColumn("node", substring("rank", 1, 1))
    levels = []
    while True:
        shared_mask = bitwise_not(
            bit_and("fingerprint").bitwiseXOR(bit_or("fingerprint"))
        )
        aggregates = [
            count("*").alias("size"),
            shared_mask.alias("mask"),
            bit_and("fingerprint").alias("pattern"),
        ]
        levels.append(materialize(members.groupBy("parent", "node").agg(*aggregates)))
        oversized_nodes = (
            levels[-1].where(col("size") > block_size).select("node", "size")
        )
        if oversized_nodes.isEmpty():
            return members, levels
        child = when(col("size").isNull(), col("node")).otherwise(
            substring("rank", 1, len(levels) + 1)
        )
        members = join_broadcast_or_salted(
            members, oversized_nodes, "node", "fingerprint", "left"
        )
        members = members.select(
            "fingerprint", "rank", col("node").alias("parent"), child.alias("node")
        )


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    for side in "ab":
        fields = (
            col(name).alias(f"{name}_{side}") for name in ("node", "mask", "pattern")
        )
        pairs = pairs.join(nodes.select(col("parent").alias(side), *fields), side)
    child_pairs = pairs.selectExpr(
        "node_a AS a",
        "node_b AS b",
        "mask_a & mask_b AS known",
        "distance + bit_count((pattern_a ^ pattern_b) & mask_a & mask_b & ~known) AS distance",
    )
    return child_pairs.where((col("a") <= col("b")) & (col("distance") <= max_distance))


@dataclass(frozen=True)
class Tree:
    """A binary tree over one block, stored root first. A leaf holds one fingerprint and is its own only child."""

    masks: np.ndarray
    patterns: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree by splitting each range of sorted Gray ranks on its most significant differing bit."""
        ranks = fingerprints.astype(np.uint64)
        for shift in (1, 2, 4, 8, 16, 32):
            ranks ^= ranks >> shift
        ranks.sort()
        codes = np.append(ranks ^ ranks >> 1, np.uint64(0))

        levels, offset = [], 0
        bounds = np.array([0, len(ranks)])
        while len(bounds):
            starts, ends = bounds[::2], bounds[1::2]
            patterns = np.bitwise_and.reduceat(codes, bounds)[::2]
            masks = ~(patterns ^ np.bitwise_or.reduceat(codes, bounds)[::2])
            is_internal = ends - starts > 1
            first_child = np.where(
                is_internal,
                offset + len(starts) + 2 * (np.cumsum(is_internal) - 1),
                offset + np.arange(len(starts)),
            )
            levels.append((masks, patterns, first_child, 1 + is_internal))
            offset += len(starts)

            starts = starts[is_internal]
            ends = ends[is_internal]
            suffix_masks = ranks[starts] ^ ranks[ends - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_masks |= suffix_masks >> shift
            splits = np.searchsorted(ranks, ranks[ends - 1] & ~(suffix_masks >> 1))
            bounds = np.column_stack([starts, splits, splits, ends]).ravel()
        return cls(*(np.concatenate(column) for column in zip(*levels, strict=True)))


def traverse_trees(
    left: Tree, right: Tree, max_distance: int, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within ``max_distance``, traversing depth-first to bound memory. Set ``same`` for a self-join."""
    root = np.zeros(1, np.int64)
    stack = [(root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        a, b, parent_known_bits, distance = stack.pop()
        known_bits = left.masks[a] & right.masks[b]
        distance = distance + np.bitwise_count(
            (left.patterns[a] ^ right.patterns[b]) & known_bits & ~parent_known_bits
        )
        candidates = np.flatnonzero(distance <= max_distance)
        a, b, known_bits, distance = (
            a[candidates],
            b[candidates],
            known_bits[candidates],
            distance[candidates],
        )

        fanout_a = left.children[a]
        fanout_b = right.children[b]
        is_leaf_pair = fanout_a * fanout_b == 1
        if (is_match := is_leaf_pair & (distance > 0)).any():
            yield left.patterns[a[is_match]].view(np.int64), right.patterns[
                b[is_match]
            ].view(np.int64)

        # When a node is paired with itself, skip child pair (1, 0) because it duplicates (0, 1).
        is_self_pair = (a == b) & same
        branches = [
            (0, 0, ~is_leaf_pair),
            (0, 1, fanout_b > 1),
            (1, 0, (fanout_a > 1) & ~is_self_pair),
            (1, 1, fanout_a * fanout_b > 2),
        ]
        a, b = left.first_child[a], right.first_child[b]
        child_pairs = [
            (a[mask] + i, b[mask] + j, known_bits[mask], distance[mask])
            for i, j, mask in branches
        ]
        columns = [np.concatenate(column) for column in zip(*child_pairs, strict=True)]
        for start in range(0, len(columns[0]), _PAIR_BATCH_SIZE):
            stack.append(
                tuple(column[start : start + _PAIR_BATCH_SIZE] for column in columns)
            )
