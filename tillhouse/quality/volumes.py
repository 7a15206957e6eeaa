"""Daily freshness and volume checks for orders and clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lit, percentile, to_date, when

from tillhouse.periods import Period, is_on_days

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7


def day_freshness(orders: DataFrame, clicks: DataFrame, period: Period) -> DataFrame:
    """Count orders and clicks per day of ``period`` and report the first source with no rows, in that order."""
    has_orders = col("transaction_rows") > 0
    first_missing = when(~has_orders, "transactions").when(
        col("click_rows") == 0, "clicks"
    )
    return (
        _select_check_dates(orders, "created_at", period, is_order=True)
        .union(_select_check_dates(clicks, "event_time", period, is_order=False))
        .unionByName(
            period.calendar(orders.sparkSession, "check_date"), allowMissingColumns=True
        )
        .groupBy("check_date")
        .agg(
            count_if("is_order").alias("transaction_rows"),
            count_if(~col("is_order")).alias("click_rows"),
        )
        .withColumns({"has_transactions": has_orders, "first_missing": first_missing})
    )


def detect_volume_anomalies(
    orders: DataFrame, clicks: DataFrame, period: Period
) -> DataFrame:
    """Flag daily row counts that are below half or above twice the table's trailing four-week median."""
    volumes = (
        day_freshness(orders, clicks, period)
        .withColumnsRenamed(
            {"transaction_rows": "raw_transactions", "click_rows": "raw_clicks"}
        )
        .unpivot(
            "check_date", ["raw_transactions", "raw_clicks"], "table_name", "row_count"
        )
    )
    window = (
        Window.partitionBy("table_name")
        .orderBy("check_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    median = when(
        count("*").over(window) >= MIN_BASELINE_DAYS,
        percentile("row_count", 0.5).over(window),
    )
    row_count = col("row_count")
    baseline = col("usual_count")
    status = (
        when(baseline.isNull(), "unknown")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    with_baseline = volumes.withColumn("usual_count", median)
    return with_baseline.select(
        "table_name", "check_date", row_count, baseline, status.alias("verdict")
    )


def _select_check_dates(
    df: DataFrame, time_column: str, period: Period, is_order: bool
) -> DataFrame:
    period_df = df.where(is_on_days(time_column, period))
    return period_df.select(
        to_date(time_column).alias("check_date"), lit(is_order).alias("is_order")
    )
