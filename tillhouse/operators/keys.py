"""Primary and foreign key checks and deduplication, since Parquet tables cannot declare constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct


def key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain a null, with their ``row_count``."""
    has_null_key = reduce(or_, (col(name).isNull() for name in key_columns))
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .where(has_null_key | (col("row_count") > 1))
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` missing from ``parent``, with their ``row_count`` in ``child``."""
    return anti_join_after_aggregation(
        child.dropna(subset=key).groupBy(key).agg(count("*").alias("row_count")),
        parent,
        key,
    )


def anti_join_after_aggregation(
    aggregated: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return the aggregated rows whose ``key`` is not in ``parent``.

    Spark would push a native anti join below the aggregate, sending all rows of a hot key to one task.
    """
    joined = aggregated.join(
        parent.select(key, lit(True).alias("_matched")), key, "left"
    )
    return joined.where(col("_matched").isNull()).drop("_matched")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, with ``agreed`` indicating whether all of its rows were identical.

    Rows are identical if their min equals their max. Both aggregate map-side, however many duplicates a key has.
    """
    values = struct(*(name for name in df.columns if name != key))
    min_max = df.groupBy(key).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max.select(
        key, "least.*", (col("least") == col("greatest")).alias("agreed")
    )


def get_first_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` columns ascending with nulls last."""
    values = struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(min_by(values, nulls_last_sort_key(order)).alias("first"))
        .select(key, "first.*")
    )


def nulls_last_sort_key(order: Sequence[str]) -> Column:
    """Build a sort key equivalent to sorting by the ``order`` columns ascending with nulls last."""
    return struct(*(part for name in order for part in (col(name).isNull(), col(name))))
