"""End-to-end pipelines from delivered CSV files to the marts."""

from dataclasses import dataclass

from tillhouse.errors import DirtyDataError
from tillhouse.ingest import loads
from tillhouse.ingest.corrections import merge_corrections
from tillhouse.ingest.deliveries import read_delivery
from tillhouse.marts.daily import ORDER_MARTS, TRAFFIC_MART
from tillhouse.periods import ALL_TIME, Period
from tillhouse.plans.backfill import DAYS_PER_BATCH, backfill
from tillhouse.plans.outcomes import RefreshReport
from tillhouse.plans.refresh import refresh_mart, refresh_marts
from tillhouse.plans.setup import set_up
from tillhouse.quality.stored import count_constraint_violations
from tillhouse.scratch import temporary_stashes
from tillhouse.sources.exports import CLICK_EXPORT, load_in_dependency_order
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import RAW_TABLES


@dataclass(frozen=True)
class PipelineReport:
    """Results of the raw table loads and the mart backfill."""

    loaded: list[loads.LoadReport]
    refreshed: RefreshReport


def exports_to_marts(
    warehouse: Warehouse,
    landing_dir: str,
    period: Period,
    days_per_step: int = DAYS_PER_BATCH,
    kept: Period = ALL_TIME,
) -> PipelineReport:
    """Load the four files in a landing directory, validate them, and build the marts for ``period``.

    Clicks and orders are loaded for the whole retention period ``kept``, so a short ``period`` does not
    drop late-arriving rows. Every stage is idempotent, so an interrupted job can simply be rerun.
    """
    load_reports = load_delivery(warehouse, landing_dir, kept)
    validate(warehouse, period)
    return PipelineReport(
        load_reports, backfill(warehouse, period, days_per_step=days_per_step)
    )


def load_delivery(
    warehouse: Warehouse, landing_dir: str, period: Period = ALL_TIME
) -> list[loads.LoadReport]:
    """Set up the warehouse and load a landing directory. Nothing changes unless all four files exist with their headers."""
    spark = warehouse.spark
    with temporary_stashes(spark):
        records = read_delivery(spark, landing_dir)
        set_up(warehouse)
        return load_in_dependency_order(
            spark,
            lambda export: loads.load_records(
                warehouse, export, records[export], period
            ),
        )


def validate(warehouse: Warehouse, period: Period) -> None:
    """Raise if a raw table is missing, or if the marts' input rows for ``period`` violate a key constraint."""
    warehouse.require(RAW_TABLES)
    raw_dfs = {
        table: warehouse[table].read(period if table.partitioning.of_day else None)
        for table in RAW_TABLES
    }
    if (
        violations := count_constraint_violations(raw_dfs)
        .where("violations > 0")
        .collect()
    ):
        raise DirtyDataError(
            "; ".join(
                f"{count} row(s) break the {rule} of {table}"
                for table, rule, count in violations
            )
        )


def ingest_late_clicks(
    warehouse: Warehouse, path: str, period: Period = ALL_TIME
) -> RefreshReport:
    """Load a click export, then rebuild the traffic mart only for the days with new clicks."""
    load_report = loads.load_file(warehouse, CLICK_EXPORT, path, period)
    return refresh_mart(warehouse, TRAFFIC_MART, load_report.days)


def ingest_order_corrections(warehouse: Warehouse, path: str) -> RefreshReport:
    """Merge an export of corrected orders, then rebuild the order marts for their old and new dates."""
    return refresh_marts(
        warehouse, dict.fromkeys(ORDER_MARTS, merge_corrections(warehouse, path))
    )
