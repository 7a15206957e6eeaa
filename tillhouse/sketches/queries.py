"""Entry points for running the approximate queries against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sketches import sales, sessions
from tillhouse.sources.snapshot import Snapshot, sandbox
from tillhouse.tables import CLICKS


def approx_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time sessions per traffic source from stored daily sketches."""
    with sandbox(spark) as warehouse:
        Snapshot(spark, data_dir).attach_to(warehouse, CLICKS)
        sessions.refresh_sketches(warehouse)
        return sessions.roll_up_sketches(
            warehouse[sessions.SESSION_SKETCHES].read_files()
        )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and payment method."""
    return sales.order_value_quantiles(Snapshot(spark, data_dir).orders)


def approx_most_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most viewed products: all with at least 0.5% of its views and none below 0.4%."""
    return sales.most_viewed_products(Snapshot(spark, data_dir).clicks)


def approx_category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of subcategories."""
    snapshot = Snapshot(spark, data_dir)
    return sales.estimate_buyer_overlap(snapshot.orders, snapshot.products)
