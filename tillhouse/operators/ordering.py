"""Ranks and running totals over a whole table, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from tillhouse.scratch import materialize

_RANGE_COLUMN = "_range"


def with_running_totals(
    df: DataFrame, order: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's running total over the preceding rows, and its grand total.

    The new columns are ``<name>_before`` and ``<name>_overall``. ``order`` must have no ties, and amounts
    must not be null. Rows are range-partitioned by ``order`` and summed within each partition. The
    subtotals, at most one per shuffle partition, then give each partition its starting offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    subtotals = partitioned.groupBy(_RANGE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )

    preceding_ranges = Window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges = Window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets, totals = [], {}
    for name, amount in amounts.items():
        before_column = f"{name}_before"
        offsets.append(
            coalesce(F.sum(name).over(preceding_ranges), lit(0)).alias(before_column)
        )
        offsets.append(F.sum(name).over(all_ranges).alias(f"{name}_overall"))
        totals[before_column] = col(before_column) + coalesce(
            F.sum(amount).over(preceding_rows), lit(0)
        )
    return (
        partitioned.join(
            broadcast(subtotals.select(_RANGE_COLUMN, *offsets)), _RANGE_COLUMN
        )
        .withColumns(totals)
        .drop(_RANGE_COLUMN)
    )


def get_top_rows(
    df: DataFrame, order: Sequence[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_column``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order)))
    )


def get_top_rows_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group. Spark applies the limit within each task before the shuffle."""
    ranked = df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(*group_columns).orderBy(*order)),
    )
    return ranked.where(col(rank_column) <= limit)
