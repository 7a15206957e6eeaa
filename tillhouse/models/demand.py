"""Daily demand forecasting by product category."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    median,
    sequence,
    sort_array,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.marts.daily import product_attributes
from tillhouse.marts.line_items import paid_items
from tillhouse.periods import Period
from tillhouse.scratch import materialize

LEVEL_DAYS = 42

# Fraction of days trimmed from each tail when estimating a category's baseline level.
_TRIM_FRACTION = 0.2


def forecast_category_units(
    orders: DataFrame,
    products: DataFrame,
    horizon: Period,
    lookback_days: int = LEVEL_DAYS,
) -> DataFrame:
    """Return forecast and actual units per category for each day of ``horizon``, fitted on earlier days.

    The forecast is the category's baseline level over the last ``lookback_days``, multiplied by a shop-wide
    weekday seasonality factor estimated from the full history. Trimmed means and medians keep it robust to
    outliers such as promotions, bulk orders and outages.
    """
    daily_units = materialize(_daily_units(orders, products))
    history = daily_units.where(col("sales_date") < horizon.first)
    weekday_factor = _weekday_factor(history)

    start_date = greatest(
        F.min("sales_date"), lit(horizon.first - timedelta(days=lookback_days))
    )
    daily_series = (
        history.groupBy("category")
        .agg(sequence(start_date, lit(horizon.last)).alias("days"))
        .select("category", explode("days").alias("sales_date"))
        .join(daily_units, ["category", "sales_date"], "left")
        .fillna(0)
        .withColumn("factor", weekday_factor)
    )
    is_history = col("sales_date") < horizon.first
    levels = collect_list(when(is_history, try_divide("units", "factor"))).over(
        Window.partitionBy("category")
    )
    forecast = greatest(_trimmed_mean(col("levels")) * col("factor"), lit(0.0))
    return (
        daily_series.withColumn("levels", sort_array(levels))
        .where(~is_history)
        .select(
            "category",
            "sales_date",
            col("units").alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )


def _daily_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    return (
        paid_items(orders.where(col("created_at").isNotNull()))
        .groupBy(to_date("created_at").alias("sales_date"), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(
            product_attributes(products).where(col("category").isNotNull()),
            "product_id",
        )
        .groupBy("category", "sales_date")
        .agg(total("units").alias("units"))
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return the median units for ``sales_date``'s weekday over the mean of all weekday medians, or 1 if unknown."""
    daily_totals = (
        history.groupBy("sales_date")
        .agg(F.sum("units").alias("units"))
        .where(col("units") > 0)
    )
    medians = dict(
        daily_totals.groupBy(F.weekday("sales_date")).agg(median("units")).collect()
    )
    baseline = sum(medians.values()) / len(medians) if medians else 1.0
    return lit([medians.get(weekday, baseline) / baseline for weekday in range(7)])[
        F.weekday("sales_date")
    ]


def _trimmed_mean(sorted_values: Column) -> Column:
    size = array_size(sorted_values)
    trim_count = floor(size * _TRIM_FRACTION).cast("int")
    trimmed = F.slice(sorted_values, trim_count + 1, size - 2 * trim_count)
    return try_divide(
        aggregate(trimmed, lit(0.0), lambda acc, x: acc + x), array_size(trimmed)
    )
