"""Approximate nearest neighbours by collision counting (query-aware LSH; Huang et al., 2015).

The index stores one sorted array per random projection. A search centres a window on the query's projection
in each array and counts one collision for every window that contains a vector. Widening the windows replaces
rehashing at a larger radius. Exact distances are computed only for vectors that reach the collision threshold.

Each block of vectors has its own index. Given B blocks, a sample of about sqrt(B) is searched first, giving
each query a radius that contains k vectors. The remaining blocks are searched directly at that radius and
return only the matches within it. Rows per query in the final shuffle therefore scale with sqrt(B), not B.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit, xxhash64

from tillhouse.llm.tiles import (
    BlockPartitioner,
    Tiling,
    filter_finite_vectors,
    to_matrix,
)
from tillhouse.operators.ordering import get_top_rows_per_group
from tillhouse.scratch import materialize, materialize_as_parquet

Windows = tuple[np.ndarray, np.ndarray]

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 512
_LEAST_GROWTH, _MOST_GROWTH = 1.1, 16.0


@dataclass(frozen=True)
class LSHConfig:
    """LSH settings. At radius R, each projection's window extends ``half_width`` * R to either side of the query.

    A vector within R then misses the collision threshold with probability at most ``miss_rate``.
    """

    projections: int = 128
    half_width: float = 1.5
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        n = self.projections
        binomial_pmf = [
            math.comb(n, i) * collision_prob**i * (1 - collision_prob) ** (n - i)
            for i in range(n + 1)
        ]
        return max(
            int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, side="right")),
            1,
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: LSHConfig = LSHConfig(),
    queries_per_tile: int = 4096,
    vectors_per_tile: int = 8192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed. A query
    never matches its own id, ties go to the smaller id, and a query with fewer than ``k`` candidates returns
    all of them. Rows are dropped if their id is null or their vector is null, zero, or has a null or non-finite
    component. Duplicate rows are removed. Only vectors of the same dimension are compared.
    """

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        return filter_finite_vectors(df).where(
            exists("embedding", lambda component: component != 0)
        )

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        index = CollisionIndex(
            vector_block["vec_id"].to_numpy(), to_matrix(vector_block), config
        )
        batches = (
            query_block[i : i + _QUERY_BATCH_SIZE]
            for i in range(0, len(query_block), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            index.search(
                batch["vec_id"].to_numpy(),
                to_matrix(batch),
                k,
                batch["bound"].to_numpy(),
            )
            for batch in batches
        )

    def search(bounded_queries: DataFrame, candidates: DataFrame) -> DataFrame:
        tiling = Tiling(
            query_partitioner, BlockPartitioner.of(candidates, vectors_per_tile)
        )
        return tiling.apply(bounded_queries, candidates, search_block, _RESULT_SCHEMA)

    def get_top_k(matches: DataFrame) -> DataFrame:
        return get_top_rows_per_group(
            matches, ["query_id"], ["score", "vec_id"], k, "rank"
        )

    queries = materialize(filter_valid_vectors(queries).distinct())
    vectors = materialize_as_parquet(
        filter_valid_vectors(vectors).distinct(), "vectors"
    )
    query_partitioner = BlockPartitioner.of(queries, queries_per_tile)
    in_sample = (
        xxhash64("vec_id") % (math.isqrt(vectors.count() // vectors_per_tile) + 1) == 0
    )
    sample_matches = materialize(
        get_top_k(
            search(queries.withColumn("bound", lit(math.inf)), vectors.where(in_sample))
        )
    )
    bounds = sample_matches.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bound"
    )
    remaining_matches = search(
        queries.join(bounds, "vec_id", "left").fillna({"bound": math.inf}),
        vectors.where(~in_sample),
    )
    return get_top_k(sample_matches.drop("rank").unionByName(remaining_matches)).select(
        "query_id", "rank", "vec_id", "score"
    )


class CollisionIndex:
    """The sorted projections of one block of vectors. ``verified`` counts the exact distances computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LSHConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        self._directions = np.random.default_rng(config.seed).normal(
            size=(config.projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, order, axis=1)
        self._entries = order.astype(np.min_scalar_type(len(ids))).ravel()
        self.verified = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        bounds: np.ndarray | float = math.inf,
    ) -> pa.Table:
        """Widen each query's windows until ``k`` verified vectors lie within its radius, or all are verified.

        A query with a finite bound is searched only at that radius and returns no matches beyond it.
        """
        bounds = np.broadcast_to(bounds, len(queries))
        threshold = self._hashing.threshold
        centres = queries @ self._directions.T
        radii = np.maximum(
            self._first_radii(centres), np.where(np.isfinite(bounds), bounds, 0)
        )
        lows = self._places(centres, "left")
        highs = lows.copy()
        collisions = np.zeros((len(queries), len(self._ids)), np.int16)
        unverified = query_ids[:, None] != self._ids
        top_k = [(np.empty(0), np.empty(0, np.int64))] * len(queries)

        active = np.flatnonzero(unverified.any(axis=1))
        while len(active):
            half_widths = self._hashing.half_width * radii[active, None]
            windows = self._places(centres[active] - half_widths, "left"), self._places(
                centres[active] + half_widths, "right"
            )
            next_active = []
            for query, low, high in zip(active, *windows, strict=True):
                collisions[query] = self._recount(
                    collisions[query], (lows[query], highs[query]), (low, high)
                )
                lows[query], highs[query] = low, high
                is_candidate = (collisions[query] >= threshold) | ~np.isfinite(
                    radii[query]
                )
                new_candidates = np.flatnonzero(is_candidate & unverified[query])
                unverified[query, new_candidates] = False
                distances, _ = top_k[query] = self._verify(
                    queries[query], new_candidates, top_k[query], k
                )

                kth_distance = min(
                    distances[-1] if len(distances) == k else np.inf, bounds[query]
                )
                if kth_distance > radii[query] and unverified[query].any():
                    # Collisions grow more slowly than the radius, so this step does not overshoot the next vector.
                    growth = threshold / collisions[query].max(
                        where=unverified[query], initial=1
                    )
                    radii[query] = min(
                        radii[query] * np.clip(growth, _LEAST_GROWTH, _MOST_GROWTH),
                        kth_distance,
                    )
                    next_active.append(query)
            active = np.array(next_active, np.int64)

        scores, ids = (np.concatenate(column) for column in zip(*top_k, strict=True))
        query_indices = np.repeat(
            np.arange(len(queries)), [len(query_scores) for query_scores, _ in top_k]
        )
        matches = pa.table(
            {"query_id": query_ids[query_indices], "vec_id": ids, "score": scores}
        )
        return matches.filter(scores <= bounds[query_indices])

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Return initial radii: 1/64 of the projections' median interquartile range, kept above rounding error."""
        size = len(self._ids)
        base_radius = (
            np.median(self._values[:, size * 3 // 4] - self._values[:, size // 4]) / 64
        )
        return np.maximum(
            base_radius, np.abs(centres).max(axis=1) * 1e-9 + np.finfo(float).tiny
        )

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return each value's insertion point in its sorted projection, as an index into the flattened arrays."""
        indices = [
            np.searchsorted(array, column, side)
            for array, column in zip(self._values, values.T, strict=True)
        ]
        return np.stack(indices, axis=1) + np.arange(len(indices)) * len(self._ids)

    def _recount(
        self, collisions: np.ndarray, old_windows: Windows, new_windows: Windows
    ) -> np.ndarray:
        """Count collisions in the widened windows from the added or the excluded entries, whichever are fewer."""
        (old_low, old_high), (low, high) = old_windows, new_windows
        num_covered = (high - low).sum()
        if num_covered - (old_high - old_low).sum() <= len(self._entries) - num_covered:
            return collisions + self._count(
                np.append(low, old_high), np.append(old_low, high)
            )
        offsets = np.arange(len(low)) * len(self._ids)
        return len(low) - self._count(
            np.append(offsets, high), np.append(low, offsets + len(self._ids))
        )

    def _count(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        entries = [
            self._entries[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ]
        return np.bincount(np.concatenate(entries), minlength=len(self._ids))

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        top_k: tuple[np.ndarray, np.ndarray],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        distances = np.append(
            top_k[0], np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1))
        )
        ids = np.append(top_k[1], self._ids[candidates])
        top_k_indices = np.lexsort((ids, distances))[:k]
        return distances[top_k_indices], ids[top_k_indices]
