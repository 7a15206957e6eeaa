"""Run the scheduled jobs against a snapshot directory in a sandbox warehouse."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import NoDataError
from tillhouse.ingest.corrections import merge_corrections
from tillhouse.marts.daily import MARTS, TRAFFIC_MART
from tillhouse.named_queries import query_warehouse
from tillhouse.periods import REPORTING_PERIOD, collect_distinct_days, is_on_days
from tillhouse.plans import flow, refresh
from tillhouse.plans.audit import find_stale_days
from tillhouse.plans.backfill import backfill, get_stored_totals
from tillhouse.plans.setup import list_relations, set_up
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import CLICK_EXPORT, EXPORTS, TRANSACTION_EXPORT
from tillhouse.sources.snapshot import Snapshot, sandbox
from tillhouse.tables import (
    CLICKS,
    CUSTOMERS,
    DAILY_TRAFFIC,
    FACT_TABLES,
    PRODUCTS,
    RAW_TABLES,
)

DAY_AFTER_THE_SALE = date(2022, 12, 13)

# A sandbox run is never resumed, so there is no benefit in splitting its backfill into batches.
_FULL_PERIOD_DAYS = len(REPORTING_PERIOD)

# The summary schema, and the source column that each report maps to each summary column.
_SUMMARY_COLUMN_TYPES = {
    "entity": "string",
    "detail": "string",
    "quantity": "bigint",
    "measure": "double",
}
_SUMMARY_COLUMNS_BY_QUERY = {
    "daily_sales_by_order": ("sales_date", "NULL", "total_orders", "total_revenue"),
    "top_products": ("product_id", "product_name", "total_quantity", "total_revenue"),
    "traffic_engagement": (
        "event_date",
        "traffic_source",
        "engagement_rank",
        "events_per_session",
    ),
    "segment_value": ("gender", "device_type", "paid_orders", "total_spent"),
    "payment_method_success": ("payment_method", "NULL", "order_count", "success_rate"),
    "day_freshness": ("check_date", "first_missing", "transaction_rows", "click_rows"),
    "mart_blocking_orders": ("booking_id", "defect", "NULL", "NULL"),
}

log = logging.getLogger(__name__)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load a warehouse, rerun the setup, and return its relations."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        set_up(warehouse)
        run_concurrently(
            spark,
            [partial(snapshot.copy_into, warehouse, table) for table in RAW_TABLES],
        )
        set_up(warehouse)
        return materialize(list_relations(warehouse))


def nightly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DAY_AFTER_THE_SALE
) -> DataFrame:
    """Run the nightly job for ``run_date`` on empty marts, rerun it to simulate a retry, and summarize the marts."""
    with sandbox(spark) as warehouse:
        Snapshot(spark, data_dir).attach_to(warehouse)
        set_up(warehouse)
        try:
            refresh.nightly_refresh(warehouse, run_date).raise_failures()
            refresh.nightly_refresh(warehouse, run_date).raise_failures()
        except NoDataError as error:
            log.warning("nothing was built: %s", error)
        return materialize(refresh.summarize_marts(warehouse))


def backfill_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty marts for the reporting period and return each day's outcome and stored totals."""
    with sandbox(spark) as warehouse:
        Snapshot(spark, data_dir).attach_to(warehouse)
        report = backfill(
            warehouse, REPORTING_PERIOD, days_per_step=_FULL_PERIOD_DAYS
        ).raise_failures()
        return materialize(get_stored_totals(warehouse, report))


def late_click_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending clicks and return the traffic mart with the rebuilt days flagged."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        landing_dir = snapshot.stage(warehouse, CLICK_EXPORT)
        refresh.rebuild_days(
            warehouse,
            TRAFFIC_MART,
            snapshot.clicks,
            collect_distinct_days(snapshot.clicks, "event_time"),
        )
        report = flow.ingest_late_clicks(
            warehouse, CLICK_EXPORT.path_in(landing_dir), REPORTING_PERIOD
        ).raise_failures()
        rebuilt_days = [outcome.mart_date for outcome in report.outcomes]
        return (
            warehouse[DAILY_TRAFFIC]
            .read_files()
            .withColumn("refreshed", is_on_days("event_date", rebuilt_days))
        )


def exports_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the pending exports and return each day's outcome and stored totals."""
    with sandbox(spark) as warehouse:
        landing_dir = Snapshot(spark, data_dir).stage(warehouse, *EXPORTS)
        report = flow.exports_to_marts(
            warehouse,
            landing_dir,
            REPORTING_PERIOD,
            _FULL_PERIOD_DAYS,
            kept=REPORTING_PERIOD,
        ).refreshed
        return materialize(get_stored_totals(warehouse, report.raise_failures()))


def stored_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending exports, then return five business reports and two data quality checks in a common schema."""
    with sandbox(spark) as warehouse:
        flow.load_delivery(
            warehouse,
            Snapshot(spark, data_dir).stage(warehouse, *EXPORTS),
            REPORTING_PERIOD,
        )
        report_dfs = (
            query_warehouse(warehouse, query_name).selectExpr(
                f"'{query_name}' AS report",
                *(
                    f"{data_type}({column}) AS {alias}"
                    for column, (alias, data_type) in zip(
                        columns, _SUMMARY_COLUMN_TYPES.items(), strict=True
                    )
                ),
            )
            for query_name, columns in _SUMMARY_COLUMNS_BY_QUERY.items()
        )
        return reduce(DataFrame.union, report_dfs)


def stale_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending corrections without a refresh and return the resulting stale days across all four marts."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        snapshot.attach_to(warehouse, PRODUCTS, CUSTOMERS, CLICKS)
        landing_dir = snapshot.stage(warehouse, TRANSACTION_EXPORT)
        days_by_fact = {
            fact: collect_distinct_days(snapshot.raw(fact), fact.partitioning.source)
            for fact in FACT_TABLES
        }
        refresh.refresh_marts(
            warehouse, {mart: days_by_fact[mart.fact] for mart in MARTS}
        ).raise_failures()
        merge_corrections(warehouse, TRANSACTION_EXPORT.path_in(landing_dir))
        return materialize(find_stale_days(warehouse))
