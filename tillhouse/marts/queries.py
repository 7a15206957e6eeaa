"""Reporting layer queries that run on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.screening import get_valid_rows
from tillhouse.marts import daily, star
from tillhouse.marts.line_items import ITEM_FACTS
from tillhouse.periods import Period, collect_distinct_days
from tillhouse.plans.refresh import refresh_item_facts, refresh_mart
from tillhouse.plans.setup import publish_line_items
from tillhouse.sources.exports import PRODUCT_EXPORT
from tillhouse.sources.snapshot import Snapshot, sandbox
from tillhouse.tables import BI, CUSTOMERS, LINE_ITEM_VIEW, PRODUCTS, TRANSACTIONS


def order_line_items(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one typed row per cart item, read from the line-item view."""
    with sandbox(spark) as warehouse:
        Snapshot(spark, data_dir).attach_to(warehouse, TRANSACTIONS)
        publish_line_items(warehouse, strict)
        return warehouse.relation(BI, LINE_ITEM_VIEW)


def daily_sales(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build and return the sales mart for ``period`` (all days by default)."""
    return _build_and_read_mart(spark, data_dir, daily.SALES_MART, period)


def daily_product_performance(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build and return the product mart for ``period`` (all days by default)."""
    return _build_and_read_mart(spark, data_dir, daily.PRODUCT_MART, period)


def daily_customer_metrics(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build and return the customer mart for ``period`` (all days by default)."""
    return _build_and_read_mart(spark, data_dir, daily.CUSTOMER_MART, period)


def customer_metrics_as_of(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build and return the customer mart with each customer's point-in-time gender and device."""
    return _build_and_read_mart(spark, data_dir, daily.CUSTOMER_MART_AS_OF, period)


def daily_traffic_source_performance(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build and return the traffic mart for ``period`` (all days by default)."""
    return _build_and_read_mart(spark, data_dir, daily.TRAFFIC_MART, period)


def daily_sales_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, counting each order once."""
    return daily.daily_sales(Snapshot(spark, data_dir).orders, daily.Grain.ORDER).drop(
        daily.DEFECT
    )


def daily_customer_metrics_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily customer metrics, counting each order once and excluding orders without a customer."""
    snapshot = Snapshot(spark, data_dir)
    orders = snapshot.orders.dropna(subset="customer_id")
    return daily.daily_customer_metrics(
        orders, snapshot.customers, daily.Grain.ORDER
    ).drop(daily.DEFECT)


def order_item_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the line-item fact table, with each order's total allocated across its items."""
    with sandbox(spark) as warehouse:
        Snapshot(spark, data_dir).attach_to(warehouse, TRANSACTIONS)
        refresh_item_facts(warehouse)
        return warehouse[ITEM_FACTS].read_files()


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, upsert the pending product export, and return the fact joined to its dimensions."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        snapshot.attach_to(warehouse, PRODUCTS, CUSTOMERS, TRANSACTIONS)
        star.build_star_schema(warehouse)
        pending_products = PRODUCT_EXPORT.with_nulls(snapshot.export(PRODUCT_EXPORT))
        star.upsert_product_dimension(
            warehouse, get_valid_rows(pending_products, PRODUCTS)
        )
        return star.join_sales_dimensions(warehouse).select(
            *star.SALES_FACT.key,
            *(dimension.key for dimension in star.DIMENSIONS),
            *(
                "sales_date",
                "product_id",
                "product_name",
                "category",
                "customer_id",
                "home_country",
            ),
            *("payment_status", "quantity", "allocated_amount"),
        )


def _build_and_read_mart(
    spark: SparkSession, data_dir: str, mart: daily.Mart, period: Period | None
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        snapshot.attach_to(warehouse, mart.fact, *mart.dimensions)
        days = period or collect_distinct_days(
            snapshot.raw(mart.fact), mart.fact.partitioning.source
        )
        refresh_mart(warehouse, mart, days).raise_failures()
        return warehouse[mart.table].read_files()
