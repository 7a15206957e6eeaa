"""Detect the days on which a stored mart no longer matches the raw tables."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillhouse.marts.daily import DEFECT, MARTS, Mart
from tillhouse.periods import ALL_TIME
from tillhouse.sources.warehouse import Warehouse


def find_stale_days(
    warehouse: Warehouse,
    days: Collection[date] = ALL_TIME,
    marts: Iterable[Mart] = MARTS,
) -> DataFrame:
    """Return the days that a refresh would change, with counts of the rows it would insert, delete and update.

    By default, every day present in a mart or its fact table is compared. Nothing is written. Days that
    would fail the mart's validation are omitted, since a refresh would leave them unchanged.
    """
    return reduce(
        DataFrame.unionByName,
        (_find_stale_days_for_mart(warehouse, mart, days) for mart in marts),
    )


def _find_stale_days_for_mart(
    warehouse: Warehouse, mart: Mart, days: Collection[date]
) -> DataFrame:
    warehouse.require([mart.table, mart.fact, *mart.dimensions])
    key_columns = list(mart.table.key)
    values = struct(*(name for name in mart.table.columns if name not in key_columns))
    rebuilt = mart.build(
        warehouse[mart.fact].read(days),
        *(warehouse[table].read() for table in mart.dimensions)
    )
    stored = warehouse[mart.table].read(days)
    return (
        stored.select(*key_columns, values.alias("old"))
        .join(
            rebuilt.select(*key_columns, values.alias("new"), DEFECT),
            key_columns,
            "full",
        )
        .groupBy(lit(mart.name).alias("mart"), col(mart.day).alias("mart_date"))
        .agg(
            count_if(col("old").isNull()).alias("missing_rows"),
            count_if(col("new").isNull()).alias("surplus_rows"),
            count_if(col("old") != col("new")).alias("outdated_rows"),
            count(DEFECT).alias("defects"),
        )
        .where("defects = 0 AND missing_rows + surplus_rows + outdated_rows > 0")
        .drop("defects")
    )
