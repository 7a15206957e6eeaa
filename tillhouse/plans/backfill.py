"""Backfill all marts over a date range in resumable batches."""

import logging
import re
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit

from tillhouse.marts.daily import MARTS, Mart
from tillhouse.periods import Period
from tillhouse.plans.outcomes import (
    OUTCOME_COLUMNS,
    RefreshOutcome,
    RefreshReport,
    RefreshStatus,
)
from tillhouse.plans.refresh import count_daily_records, summarize_marts, refresh_marts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CLICKS, MONEY, OPS, RAW_TABLES, Table, by_label

DAYS_PER_BATCH = 31

BACKFILL_LOG = Table(
    OPS,
    "backfill_log",
    {"run_id": "string", "logged_at": "timestamp", **OUTCOME_COLUMNS},
    key=("run_id", "logged_at", "mart", "mart_date"),
    partitioning=by_label("run_id"),
)

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse,
    period: Period,
    run_id: str | None = None,
    require_orders: bool = True,
    days_per_step: int = DAYS_PER_BATCH,
) -> RefreshReport:
    """Rebuild each day of ``period`` that has both orders and clicks, and report an outcome for every day.

    A failure in one day or mart does not stop the others. Outcomes are appended to :data:`BACKFILL_LOG`
    after each batch, so restarting with the same ``run_id`` skips the days that were already built.
    If ``require_orders`` is false, days that have only clicks are built for the traffic mart only.
    """
    run_id = run_id or uuid.uuid4().hex
    if not re.fullmatch(r"[\w.:-]+", run_id, re.ASCII):
        raise ValueError(
            f"a run id may hold only letters, digits and _ . : - but is {run_id!r}"
        )
    if days_per_step < 1:
        raise ValueError("a step must cover at least one day")
    warehouse.require(RAW_TABLES)
    log_table = warehouse.create(BACKFILL_LOG)
    log.info("backfill %s covers %s to %s", run_id, period.first, period.last)

    already_built = log_table.read().where(
        (col("run_id") == run_id) & (col("status") == RefreshStatus.BUILT.value)
    )
    outcomes = {
        (row.mart, row.mart_date): RefreshOutcome(
            row.mart, row.mart_date, RefreshStatus.BUILT, row.rows_written
        )
        for row in already_built.collect()
        if row.mart_date in period
    }
    days_with_data = _find_days_with_data(warehouse, period, require_orders)
    days = list(period)
    for start in range(0, len(days), days_per_step):
        batch_days = days[start : start + days_per_step]
        pending_days = {
            mart: {day for day in batch_days if (mart.name, day) not in outcomes}
            for mart in MARTS
        }
        refresh_report = refresh_marts(
            warehouse,
            {mart: pending_days[mart] & days_with_data[mart] for mart in MARTS},
        )
        no_data_outcomes = (
            RefreshOutcome(mart.name, day, RefreshStatus.NO_DATA)
            for mart in MARTS
            for day in pending_days[mart] - days_with_data[mart]
        )
        batch_report = RefreshReport([*refresh_report.outcomes, *no_data_outcomes])
        audit_columns = {"run_id": lit(run_id), "logged_at": current_timestamp()}
        log_table.append(
            batch_report.to_frame(warehouse.spark).withColumns(audit_columns)
        )
        outcomes |= {
            (outcome.mart, outcome.mart_date): outcome
            for outcome in batch_report.outcomes
        }
    return RefreshReport(outcomes.values())


def get_stored_totals(warehouse: Warehouse, report: RefreshReport) -> DataFrame:
    """Return each outcome of a run with the row count and main metric total currently stored for its day."""
    days = {outcome.mart_date for outcome in report.outcomes}
    stored_totals = (
        summarize_marts(warehouse, days)
        .groupBy("mart", "mart_date")
        .agg(count("*").alias("row_count"), F.sum("total").alias("total"))
    )
    return (
        report.to_frame(warehouse.spark)
        .join(stored_totals, ["mart", "mart_date"], "left")
        .select(
            "mart_date",
            "mart",
            "status",
            coalesce("row_count", lit(0)).alias("row_count"),
            coalesce("total", lit(0)).cast(MONEY).alias("total"),
        )
    )


def _find_days_with_data(
    warehouse: Warehouse, period: Period, require_orders: bool
) -> dict[Mart, set[date]]:
    days_with_clicks = (
        count_daily_records(warehouse, period).where(col("click_rows") > 0).collect()
    )
    return {
        mart: {
            row.check_date
            for row in days_with_clicks
            if row.has_transactions or (mart.fact is CLICKS and not require_orders)
        }
        for mart in MARTS
    }
