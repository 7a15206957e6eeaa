"""Data-quality queries for a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import REPORTING_PERIOD
from tillhouse.quality import incoming, reconciliation, repeats, stored, volumes
from tillhouse.sources.exports import (
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
)
from tillhouse.sources.snapshot import Snapshot


def day_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether orders and clicks have arrived for each day of the reporting period."""
    snapshot = Snapshot(spark, data_dir)
    return volumes.day_freshness(snapshot.orders, snapshot.clicks, REPORTING_PERIOD)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order and click volumes with a trailing four-week baseline."""
    snapshot = Snapshot(spark, data_dir)
    return volumes.detect_volume_anomalies(
        snapshot.orders, snapshot.clicks, REPORTING_PERIOD
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate primary keys in the pending exports."""
    return incoming.key_violations(Snapshot(spark, data_dir).exports())


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and invalid values per non-string column of the pending exports."""
    return incoming.type_violations(Snapshot(spark, data_dir).exports())


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate records in each pending export."""
    return incoming.find_duplicate_records(Snapshot(spark, data_dir).exports())


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending orders with no matching stored or pending customer."""
    snapshot = Snapshot(spark, data_dir)
    raw_orders = snapshot.export(TRANSACTION_EXPORT)
    raw_customers = snapshot.export(CUSTOMER_EXPORT)
    return incoming.find_orphan_transactions(
        raw_orders, snapshot.customers, raw_customers
    )


def product_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that loading the pending catalog would add, remove or change."""
    snapshot = Snapshot(spark, data_dir)
    return incoming.catalog_diff(snapshot.export(PRODUCT_EXPORT), snapshot.products)


def mart_blocking_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that block a mart refresh for their order date."""
    return stored.mart_blocking_orders(Snapshot(spark, data_dir).orders)


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered products that are missing from the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return stored.unknown_products(snapshot.orders, snapshot.products)


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not match their items, promotion and shipping fee."""
    return stored.order_total_mismatches(Snapshot(spark, data_dir).orders)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily revenue difference between the sales and product marts."""
    return reconciliation.revenue_reconciliation(Snapshot(spark, data_dir).orders)


def checkout_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose checkout click count differs from their order count."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_checkouts_with_orders(
        snapshot.clicks, snapshot.orders
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each primary and foreign key constraint."""
    return stored.count_constraint_violations(Snapshot(spark, data_dir).raw_tables())


def double_charged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate paid orders placed by the same customer within a minute."""
    return repeats.find_duplicate_charges(Snapshot(spark, data_dir).orders)


def double_fired_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of duplicate clicks per day and traffic source."""
    return repeats.count_duplicate_clicks(Snapshot(spark, data_dir).clicks)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses, sources and other labels that are case or whitespace variants of a more common label."""
    return repeats.find_label_variants(Snapshot(spark, data_dir).raw_tables())
