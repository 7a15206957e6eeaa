"""Exact top-k inner-product search by distributed histogram selection.

The full score matrix is never shuffled or sorted. Each pass scores all tiles and aggregates a per-query histogram
over the range known to contain the k-th score, then narrows the range to the bin containing it. Once the exact
k-th score is known, a final pass keeps the candidates that meet that threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    least,
    lit,
    sqrt,
    transform,
)

from tillhouse.llm.tiles import (
    BlockPartitioner,
    Tiling,
    filter_finite_vectors,
    to_matrix,
)
from tillhouse.operators.ordering import get_top_rows_per_group
from tillhouse.scratch import materialize, materialize_as_parquet

# Scores are clamped to this magnitude so that the difference of any two fits in a bigint.
MAX_SCORE = 2**62 - 1

_MAX_EXACT_DOUBLE_INT = 2**53
_QUERY_BATCH_SIZE = 64


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float,
    bins: int = 256,
    queries_per_tile: int = 8192,
    vectors_per_tile: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    ``floor(scale * x)``, and the score is the integer inner product, clamped to :data:`MAX_SCORE`. A query never
    matches its own id, ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Identical rows are
    deduplicated, and if queries share an id, only the vector that sorts first is used. Only vectors of the same
    dimension are compared.
    """
    queries = (
        filter_finite_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    vectors = materialize_as_parquet(
        filter_finite_vectors(vectors).distinct(), "vectors"
    )
    selector = _TopKSelector(scale, bins)

    # By the Cauchy-Schwarz inequality, |score| is at most the query norm times the largest vector norm.
    max_norm = vectors.agg(F.max(_norm_upper_bound(scale))).first()[0] or 0.0
    bound = least(
        (_norm_upper_bound(scale) * max_norm * 1.001 + 1).try_cast("bigint"),
        lit(MAX_SCORE),
    )
    ranges = materialize(
        queries.withColumns(
            {"low": -bound, "high": bound, "wanted": lit(k).cast("bigint")}
        )
    )
    tiling = Tiling(
        BlockPartitioner.of(ranges, queries_per_tile),
        BlockPartitioner.of(vectors, vectors_per_tile),
    )

    while not (active_ranges := ranges.where("low < high")).isEmpty():
        counts = tiling.apply(
            active_ranges,
            vectors,
            selector.histograms,
            "vec_id bigint, bin bigint, scores bigint",
        )
        ranges = materialize(
            ranges.where("low = high").unionByName(
                _narrow_score_ranges(active_ranges, counts, bins)
            )
        )

    candidates = tiling.apply(
        ranges,
        vectors,
        selector.survivors,
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_matches = get_top_rows_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _norm_upper_bound(scale: float) -> Column:
    """Return an upper bound on the L2 norm of the quantized vector."""
    squares = transform(
        "embedding",
        lambda component: (F.abs(component.cast("double")) * scale + 1) ** 2,
    )
    return sqrt(aggregate(squares, lit(0.0), lambda acc, x: acc + x))


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, bins: int) -> DataFrame:
    """Narrow each range to the bin with its ``wanted``-th highest score, or its lowest if it has fewer scores."""
    query_window = Window.partitionBy("vec_id")
    histograms = counts.groupBy("vec_id", "bin").agg(F.sum("scores").alias("scores"))
    histograms = histograms.withColumns(
        {
            "above": F.sum("scores").over(query_window.orderBy(desc("bin")))
            - col("scores"),
            "total": F.sum("scores").over(query_window),
        }
    )
    binned = ranges.join(histograms, "vec_id").withColumn(
        "wanted", least("wanted", "total") - col("above")
    )
    bin_width = expr(f"(high - low) div {bins} + 1")
    low = col("low") + col("bin") * bin_width
    high = low + least(bin_width - 1, col("high") - low)
    return (
        binned.where("wanted BETWEEN 1 AND scores")
        .withColumns({"low": low, "high": high})
        .select(ranges.columns)
    )


@dataclass(frozen=True)
class _TopKSelector:
    scale: float
    bins: int

    def histograms(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Return the highest non-empty bins covering ``wanted`` scores. The global k-th score cannot be lower."""
        tables = []
        for batch, scores in self._scored(queries, block):
            low, high, target_rank = (
                batch[name].to_numpy() for name in ("low", "high", "wanted")
            )
            in_range = (scores >= low[:, None]) & (scores <= high[:, None])
            rows = np.repeat(np.arange(len(batch)), in_range.sum(axis=1))
            bins = (scores[in_range] - low[rows]) // ((high - low) // self.bins + 1)[
                rows
            ]
            counts = np.bincount(
                rows * self.bins + bins, minlength=len(batch) * self.bins
            ).reshape(-1, self.bins)
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            rows, bins = np.nonzero(
                (counts > 0) & (counts_above < target_rank[:, None])
            )
            tables.append(
                pa.table(
                    {
                        "vec_id": batch["vec_id"].take(rows),
                        "bin": bins,
                        "scores": counts[rows, bins],
                    }
                )
            )
        return pa.concat_tables(tables)

    def survivors(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Return all candidates above the k-th score, plus up to ``wanted`` ties with the smallest ids."""
        tables = []
        for batch, scores in self._scored(queries, block):
            kth_score, max_ties = (
                batch[name].to_numpy()[:, None] for name in ("low", "wanted")
            )
            is_tied = scores == kth_score
            rows, columns = np.nonzero(
                (scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= max_ties)
            )
            ids = {
                "query_id": batch["vec_id"].take(rows),
                "vec_id": block["vec_id"].take(columns),
            }
            tables.append(pa.table({**ids, "score": scores[rows, columns]}))
        return pa.concat_tables(tables)

    def _scored(
        self, queries: pa.Table, block: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield each query batch with its score matrix. Self-matches get a sentinel score below every range."""
        vectors = self._quantized(block)
        ids = block["vec_id"].to_numpy()
        max_component = np.abs(vectors).max(initial=0)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            query_vectors = self._quantized(batch)
            if (
                np.abs(query_vectors).sum(axis=1).max() * max_component
                < _MAX_EXACT_DOUBLE_INT
            ):
                scores = (query_vectors @ vectors.T).astype(np.int64)
            else:
                to_pyint = np.frompyfunc(int, 1, 1)
                scores = np.clip(
                    to_pyint(query_vectors) @ to_pyint(vectors.T), -MAX_SCORE, MAX_SCORE
                ).astype(np.int64)
            scores[batch["vec_id"].to_numpy()[:, None] == ids] = -MAX_SCORE - 1
            yield batch, scores

    def _quantized(self, block: pa.Table) -> np.ndarray:
        return np.nan_to_num(np.floor(to_matrix(block) * self.scale))
