"""Salted joins for skewed fact tables, and broadcast joins of small batches against large tables."""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Keys with a smaller share of the rows are left to Spark's adaptive skew handling.
_MIN_HOT_KEY_SHARE = 0.005
_MIN_HOT_KEY_ROWS = 50
_MAX_HOT_KEYS = round(1 / _MIN_HOT_KEY_SHARE)

# A hash table of this many UUIDs takes about 64 MB.
MAX_BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``key`` among ``rows`` fact rows. ``ways`` maps each to its number of salt buckets."""

    key: str
    rows: int
    ways: dict[object, int]

    @classmethod
    def find(cls, facts: DataFrame, key: str) -> Self:
        """Detect hot keys with a frequent-items sketch, in one pass over the key column."""
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        top_k_expr = expr(
            f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}, {5 * _MAX_HOT_KEYS})"
        )
        top_keys, row_count, non_null_count = facts.agg(
            top_k_expr, F.count("*"), F.count(key)
        ).first()
        counts = {**dict(top_keys or []), None: row_count - non_null_count}
        threshold = max(
            row_count * _MIN_HOT_KEY_SHARE,
            row_count / num_partitions,
            _MIN_HOT_KEY_ROWS,
        )
        # Each bucket gets at most half an average partition. Powers of two keep the lookup to a few IN predicates.
        bucket_counts = {
            value: 2 ** math.ceil(math.log2(2 * n * num_partitions / row_count))
            for value, n in counts.items()
            if n > threshold
        }
        return cls(key, row_count, bucket_counts)

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``facts`` to ``dimension``, salting the hot keys."""
        if not self.ways:
            return facts.join(dimension, self.key, how)
        return (
            self.spread(facts, spread_by)
            .join(self.replicate(dimension), [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def spread(self, facts: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add :data:`SALT_COLUMN` to the facts by hashing a column that varies within a key."""
        return facts.withColumn(SALT_COLUMN, pmod(F.hash(spread_by), self._ways))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension row once per possible :data:`SALT_COLUMN` value."""
        return dimension.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._ways - 1))
        )

    @cached_property
    def _ways(self) -> Column:
        key = col(self.key)
        bucket_count_expr = when(key.isNull(), self.ways.get(None, 1))
        for count in set(self.ways.values()):
            bucket_count_expr = bucket_count_expr.when(
                key.isin([value for value in self.ways if self.ways[value] == count]),
                count,
            )
        return bucket_count_expr.otherwise(1)


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``key``, salting hot keys (including null).

    ``facts`` is read twice, so it should be a plain scan or materialized. The salt depends only on row
    content, so a retried task sends every row to the same partition.
    """
    return HotKeys.find(facts, key).join(facts, dimension, spread_by, how)


def join_broadcast_or_salted(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: Column | str, how: str
) -> DataFrame:
    """Join to a narrow, materialized ``lookup``, using a broadcast join if it is small and a salted join otherwise."""
    if lookup.count() <= MAX_BROADCAST_IDS:
        return facts.join(broadcast(lookup), key, how)
    return join_skewed(facts, lookup, key, spread_by, how)


def semi_join_on_ids(
    table: DataFrame,
    batch: DataFrame,
    id_column: str,
    spread_by: Column | str | None = None,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the rows of a large table whose id (a UUID or a number) occurs in a materialized ``batch``.

    Up to ``max_broadcast_ids`` ids are broadcast, so the table is scanned but not shuffled. Spark needs
    the hint because it can only guess a checkpoint's size. Larger batches use a shuffle join; if ids can
    repeat in the table, pass ``spread_by`` as the column to derive the salt from.
    """
    ids = batch.select(id_column)
    if ids.count() <= max_broadcast_ids:
        return table.join(broadcast(ids), id_column, "left_semi")
    if spread_by is None:
        return table.join(ids.distinct(), id_column, "left_semi")
    return join_skewed(table, ids.distinct(), id_column, spread_by, "left_semi")
