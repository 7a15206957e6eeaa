"""Cleaning and loading queries over a snapshot directory. Pending exports are first staged as CSV files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.ingest import deliveries, loads
from tillhouse.ingest.cleaning import clean_file
from tillhouse.ingest.corrections import merge_corrections
from tillhouse.ingest.history import CUSTOMER_HISTORY, merge_history
from tillhouse.ingest.landing import load_landing
from tillhouse.ingest.screening import get_valid_rows
from tillhouse.periods import REPORTING_PERIOD, Period
from tillhouse.scratch import new_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
    Export,
)
from tillhouse.sources.files import read_csv_output
from tillhouse.sources.snapshot import Snapshot, sandbox
from tillhouse.tables import CLICKS, CUSTOMERS, PRODUCTS, RAW_TABLES, TRANSACTIONS

DEFAULT_EFFECTIVE_DATE = date(2023, 1, 1)


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery has all four files, each with a valid header and at least one record."""
    return deliveries.check_deliveries(Snapshot(spark, data_dir).landing_lines)


def scan_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed order files into columns, flagging and quarantining malformed lines."""
    lines_df = Snapshot(spark, data_dir).landing_lines
    with sandbox(spark) as warehouse:
        deliveries.quarantine_malformed(warehouse, lines_df, TRANSACTION_EXPORT)
    return deliveries.scan_lines(lines_df, TRANSACTION_EXPORT)


def clean_click_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Clean the click export and read back the resulting CSV."""
    return _clean_export(Snapshot(spark, data_dir), CLICK_EXPORT, period, strict)


def clean_transaction_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Clean the order export and read back the resulting CSV."""
    return _clean_export(Snapshot(spark, data_dir), TRANSACTION_EXPORT, period, strict)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product table with the pending catalogue and return the result."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        landing_dir = snapshot.stage(warehouse, PRODUCT_EXPORT)
        loads.load_file(warehouse, PRODUCT_EXPORT, PRODUCT_EXPORT.path_in(landing_dir))
        return warehouse[PRODUCTS].read_files()


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending customers and return the customer table."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        landing_dir = snapshot.stage(warehouse, CUSTOMER_EXPORT)
        loads.load_file(
            warehouse, CUSTOMER_EXPORT, CUSTOMER_EXPORT.path_in(landing_dir)
        )
        return warehouse[CUSTOMERS].read_files()


def load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append the pending clicks, and return the click table."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        landing_dir = snapshot.stage(warehouse, CLICK_EXPORT)
        loads.load_file(
            warehouse, CLICK_EXPORT, CLICK_EXPORT.path_in(landing_dir), REPORTING_PERIOD
        )
        return warehouse[CLICKS].read_files()


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending customers, then the pending orders, and return the order table."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        landing_dir = snapshot.stage(warehouse, CUSTOMER_EXPORT, TRANSACTION_EXPORT)
        loads.load_file(
            warehouse, CUSTOMER_EXPORT, CUSTOMER_EXPORT.path_in(landing_dir)
        )
        loads.load_file(
            warehouse,
            TRANSACTION_EXPORT,
            TRANSACTION_EXPORT.path_in(landing_dir),
            REPORTING_PERIOD,
        )
        return warehouse[TRANSACTIONS].read_files()


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ready deliveries and return the status and record counts of each landed file."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        copy_tasks = [
            partial(snapshot.copy_into, warehouse, table) for table in RAW_TABLES
        ]
        landing_dir, *_ = run_concurrently(spark, [snapshot.land, *copy_tasks])
        report_df = load_landing(warehouse, landing_dir, REPORTING_PERIOD)
    return report_df.withColumn("delivery_id", col("delivery_id").cast("bigint"))


def merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order corrections and return every stored order with a ``changed`` flag."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        landing_dir = snapshot.stage(warehouse, TRANSACTION_EXPORT)
        merge_corrections(warehouse, TRANSACTION_EXPORT.path_in(landing_dir))
        merged_df = warehouse[TRANSACTIONS].read_files()
    correctable_fields = struct("created_at", "payment_status")
    joined_df = merged_df.join(
        snapshot.orders.select("booking_id", correctable_fields.alias("before")),
        "booking_id",
    )
    is_changed = (correctable_fields != col("before")).alias("changed")
    return joined_df.select(
        "booking_id", "created_at", "payment_status", "total_amount", is_changed
    )


def customer_history_merge(
    spark: SparkSession, data_dir: str, effective: date = DEFAULT_EFFECTIVE_DATE
) -> DataFrame:
    """Initialize the customer history from the stored customers, merge the pending ones and return the result."""
    snapshot = Snapshot(spark, data_dir)
    pending_df = get_valid_rows(
        CUSTOMER_EXPORT.with_nulls(snapshot.export(CUSTOMER_EXPORT)), CUSTOMERS
    )
    with sandbox(spark) as warehouse:
        merge_history(warehouse, snapshot.customers, effective=None)
        merge_history(warehouse, pending_df, effective)
        return warehouse[CUSTOMER_HISTORY].read_files()


def _clean_export(
    snapshot: Snapshot, export: Export, period: Period, strict: bool
) -> DataFrame:
    output_dir = new_folder(snapshot.spark, f"cleaned-{export.table.name}")
    clean_file(
        snapshot.spark, export, snapshot.deliver(export), output_dir, period, strict
    )
    return read_csv_output(snapshot.spark, output_dir, list(export.table.columns))
