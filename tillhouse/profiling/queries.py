"""Profiling queries for a snapshot directory. Exports are profiled over the reporting period."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import REPORTING_PERIOD
from tillhouse.profiling import exports, stored
from tillhouse.sources.exports import CLICK_EXPORT, TRANSACTION_EXPORT
from tillhouse.sources.snapshot import Snapshot

# The first five rows, plus one spot check at a large offset.
SPOT_CHECK_POSITIONS = (0, 1, 2, 3, 4, 50301)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the click and order exports."""
    snapshot = Snapshot(spark, data_dir)
    fact_exports = {
        export: snapshot.export(export) for export in (CLICK_EXPORT, TRANSACTION_EXPORT)
    }
    return exports.null_profile(fact_exports, REPORTING_PERIOD)


def cart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending orders by cart size."""
    return exports.cart_size_distribution(
        Snapshot(spark, data_dir).export(TRANSACTION_EXPORT), REPORTING_PERIOD
    )


def largest_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest carts in the pending orders."""
    return exports.largest_carts(
        Snapshot(spark, data_dir).export(TRANSACTION_EXPORT), REPORTING_PERIOD
    )


def event_metadata_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending clicks per payload."""
    return exports.payload_counts(
        Snapshot(spark, data_dir).export(CLICK_EXPORT), REPORTING_PERIOD
    )


def cart_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending orders per normalized cart."""
    return exports.cart_counts(
        Snapshot(spark, data_dir).export(TRANSACTION_EXPORT), REPORTING_PERIOD
    )


def transactions_at_positions(
    spark: SparkSession,
    data_dir: str,
    positions: Collection[int] = SPOT_CHECK_POSITIONS,
) -> DataFrame:
    """Return the stored orders at ``positions`` when sorted by time, plus the middle row."""
    orders = Snapshot(spark, data_dir).orders.select(
        "booking_id", "session_id", "customer_id", "created_at"
    )
    return stored.orders_at_positions(orders, positions, fractions=[0.5])


def event_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types found in the stored click payloads."""
    return stored.profile_payload_fields(Snapshot(spark, data_dir).clicks)
