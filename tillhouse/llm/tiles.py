"""Tiled vector search: each tile pairs a bounded block of queries with a bounded block of vectors.

Neither side is broadcast, since both grow with the data. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite vector components."""
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return df.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"), "embedding"
    )


def to_matrix(block: pa.Table) -> np.ndarray:
    """Convert a block's embeddings to a float64 matrix with one row per vector."""
    components = block["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(
        len(block), len(components) // len(block)
    )


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions vectors into blocks by id. ``counts`` maps each vector dimension to its number of blocks."""

    counts: dict[int, int]

    @classmethod
    def of(cls, vectors: DataFrame, rows_per_block: int) -> Self:
        row_counts = vectors.groupBy(size("embedding")).count().collect()
        return cls(
            {dim: (num_rows - 1) // rows_per_block + 1 for dim, num_rows in row_counts}
        )

    @property
    def own(self) -> Column:
        return pmod(F.hash("vec_id"), self._count)

    @property
    def each(self) -> Column:
        return explode(sequence(lit(0), self._count - 1))

    @property
    def _count(self) -> Column:
        cases = (
            when(size("embedding") == dim, num_blocks)
            for dim, num_blocks in self.counts.items()
        )
        return coalesce(*cases, lit(1))


@dataclass(frozen=True)
class Tiling:
    """Pairs each block of queries with each block of vectors."""

    query_blocks: BlockPartitioner
    vector_blocks: BlockPartitioner

    def apply(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        ddl: str,
    ) -> DataFrame:
        """Call ``search`` on each tile that has both queries and vectors, with the vectors sorted by id."""
        schema = StructType.fromDDL(ddl)
        empty_result = to_arrow_schema(schema).empty_table()

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return (
                search(tile_queries, tile_vectors.sort_by("vec_id"))
                if len(tile_queries) and len(tile_vectors)
                else empty_result
            )

        def group_by_tile(
            df: DataFrame, query_block: Column, vector_block: Column
        ) -> GroupedData:
            tile_keys = {
                "length": size("embedding"),
                "query_block": query_block,
                "vector_block": vector_block,
            }
            return (
                df.withColumns(tile_keys)
                .toDF(*df.columns, *tile_keys)
                .groupBy(*tile_keys)
            )

        grouped_queries = group_by_tile(
            queries, self.query_blocks.own, self.vector_blocks.each
        )
        grouped_vectors = group_by_tile(
            vectors, self.query_blocks.each, self.vector_blocks.own
        )
        return grouped_queries.cogroup(grouped_vectors).applyInArrow(
            search_tile, schema
        )
