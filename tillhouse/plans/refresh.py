"""Incrementally refresh selected days of the stored marts.

Each mart takes one scan of its fact table and one write, regardless of the number of days requested.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import cache, partial, reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    sort_array,
    when,
)

from tillhouse.errors import NoDataError
from tillhouse.marts.daily import DEFECT, MARTS, Mart
from tillhouse.marts.line_items import ITEM_FACTS, item_facts
from tillhouse.periods import Period, is_on_days
from tillhouse.plans.outcomes import RefreshOutcome, RefreshReport, RefreshStatus
from tillhouse.quality.volumes import day_freshness
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, coalesce_if_single_partition
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CLICKS, MONEY, RAW_TABLES, TRANSACTIONS

BROKEN_KEY = "broken_key"

_SPARK_ERRORS = (PySparkException, Py4JJavaError)

log = logging.getLogger(__name__)


def nightly_refresh(
    warehouse: Warehouse, run_date: date, require_orders: bool = True
) -> RefreshReport:
    """Rebuild the day before ``run_date`` in all four marts.

    Raises before anything is written if a raw table is missing, or if the day has no orders or no clicks.
    If ``require_orders`` is false, a day with only clicks builds only the traffic mart.
    """
    day = run_date - timedelta(days=1)
    warehouse.require(RAW_TABLES)
    record_counts = count_daily_records(warehouse, Period(day, day)).first()
    if require_orders and not record_counts.has_transactions:
        raise NoDataError(f"no orders have arrived for {day}")
    if not record_counts.click_rows:
        raise NoDataError(f"no clicks have arrived for {day}")

    ready_marts = [
        mart for mart in MARTS if record_counts.has_transactions or mart.fact is CLICKS
    ]
    skipped = [
        RefreshOutcome(mart.name, day, RefreshStatus.NO_DATA)
        for mart in MARTS
        if mart not in ready_marts
    ]
    report = RefreshReport(
        [
            *refresh_marts(warehouse, dict.fromkeys(ready_marts, [day])).outcomes,
            *skipped,
        ]
    )
    if report.succeeded:
        log.info("every mart is done for %s", day)
    return report


def count_daily_records(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count the stored orders and clicks for each day of ``period``."""
    return day_freshness(
        warehouse[TRANSACTIONS].read(period), warehouse[CLICKS].read(period), period
    )


def refresh_marts(
    warehouse: Warehouse, days_by_mart: Mapping[Mart, Collection[date]]
) -> RefreshReport:
    """Refresh several marts concurrently. Each commits independently, even if another fails."""
    jobs = [
        partial(refresh_mart, warehouse, mart, days)
        for mart, days in days_by_mart.items()
    ]
    return RefreshReport(
        outcome
        for report in run_concurrently(warehouse.spark, jobs)
        for outcome in report.outcomes
    )


def refresh_mart(
    warehouse: Warehouse, mart: Mart, days: Collection[date]
) -> RefreshReport:
    """Rebuild ``days`` of one mart from the raw tables. Rejected or failed days keep their existing rows."""
    warehouse.require([mart.fact, *mart.dimensions])
    warehouse.create(mart.table)
    report = RefreshReport(
        _rebuild_with_failure_isolation(warehouse, mart, sorted(set(days)))
        if days
        else []
    )
    for outcome in report.problems:
        log.warning(
            "%s %s on %s: %s",
            outcome.mart,
            outcome.status,
            outcome.mart_date,
            outcome.detail,
        )
    return report


def rebuild_days(
    warehouse: Warehouse, mart: Mart, facts: DataFrame, days: Collection[date]
) -> list[RefreshOutcome]:
    """Rebuild ``days`` of a mart from ``facts``. Errors propagate and leave the mart unchanged."""
    return _write(warehouse, mart, _compute(warehouse, mart, facts, days), days)


def refresh_item_facts(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Rebuild ``days`` of the line-item facts, or by default the whole table, including undated orders."""
    warehouse.create(ITEM_FACTS).replace(
        materialize(item_facts(warehouse[TRANSACTIONS].read(days))), days
    )


def summarize_marts(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Union all marts into a common schema with each row's entity and its two main measures."""
    summaries = (
        warehouse[mart.table]
        .read(days)
        .select(
            lit(mart.name).alias("mart"),
            col(mart.day).alias("mart_date"),
            (
                concat_ws("/", *mart.table.key[1:])
                if mart.table.key[1:]
                else lit("all")
            ).alias("entity"),
            col(mart.activity).alias("activity"),
            col(mart.total).cast(MONEY).alias("total"),
        )
        for mart in MARTS
    )
    return reduce(DataFrame.unionByName, summaries)


def _compute(
    warehouse: Warehouse, mart: Mart, facts: DataFrame, days: Collection[date]
) -> DataFrame:
    facts = facts.where(is_on_days(mart.fact.partitioning.source, days))
    return coalesce_if_single_partition(
        materialize(
            mart.build(facts, *(warehouse[table].read() for table in mart.dimensions))
        )
    )


def _write(
    warehouse: Warehouse, mart: Mart, rows: DataFrame, days: Collection[date]
) -> list[RefreshOutcome]:
    """Write the valid days. One aggregation counts rows per day and detects defects and null or duplicate keys."""
    has_null_key = reduce(or_, (col(name).isNull() for name in mart.table.key))
    defect = coalesce(F.min(DEFECT), when(has_null_key | (count("*") > 1), BROKEN_KEY))
    key_defects = rows.groupBy(*mart.table.key).agg(defect.alias(DEFECT))
    summary = (
        key_defects.groupBy(mart.day)
        .agg(count("*"), sort_array(collect_set(DEFECT)))
        .collect()
    )
    rejected = {day: ", ".join(defects) for day, _, defects in summary if defects}
    row_counts = {
        day.isoformat(): row_count for day, row_count, defects in summary if not defects
    }

    valid_days = [day for day in days if day not in rejected]
    warehouse.create(mart.table).replace(rows, valid_days, row_counts)
    return [
        *(
            RefreshOutcome(
                mart.name, day, RefreshStatus.BUILT, row_counts.get(day.isoformat(), 0)
            )
            for day in valid_days
        ),
        *(
            RefreshOutcome(mart.name, day, RefreshStatus.REFUSED, detail=detail)
            for day, detail in rejected.items()
        ),
    ]


def _rebuild_with_failure_isolation(
    warehouse: Warehouse, mart: Mart, days: list[date]
) -> list[RefreshOutcome]:
    """Rebuild all days in one batch, bisecting it on error to isolate the failing days.

    If the first, middle and last days also fail individually, the error is assumed to be unrelated to the
    data and all days fail without bisection. An error in the single write also fails all days.
    """

    @cache
    def try_compute(batch: tuple[date, ...]) -> DataFrame | Exception:
        try:
            return _compute(warehouse, mart, warehouse[mart.fact].read(batch), batch)
        except _SPARK_ERRORS as error:
            return error

    def bisect_batch(batch: tuple[date, ...]) -> list[tuple[date, ...]]:
        if len(batch) == 1 or isinstance(
            try_compute(batch), DataFrame | AnalysisException
        ):
            return [batch]
        return bisect_batch(batch[: len(batch) // 2]) + bisect_batch(
            batch[len(batch) // 2 :]
        )

    all_days = tuple(days)
    probes = [all_days, *((day,) for day in (days[0], days[len(days) // 2], days[-1]))]
    batches = (
        [all_days]
        if all(isinstance(try_compute(batch), Exception) for batch in probes)
        else bisect_batch(all_days)
    )
    succeeded = [
        batch for batch in batches if isinstance(try_compute(batch), DataFrame)
    ]
    outcomes = [
        outcome
        for batch in batches
        if batch not in succeeded
        for outcome in _build_failed_outcomes(mart, batch, try_compute(batch))
    ]
    if computed_days := [day for batch in succeeded for day in batch]:
        try:
            outcomes += _write(
                warehouse,
                mart,
                reduce(DataFrame.union, map(try_compute, succeeded)),
                computed_days,
            )
        except _SPARK_ERRORS as error:
            outcomes += _build_failed_outcomes(mart, computed_days, error)
    return outcomes


def _build_failed_outcomes(
    mart: Mart, days: Collection[date], error: Exception
) -> list[RefreshOutcome]:
    log.debug(
        "%s failed from %s to %s", mart.name, min(days), max(days), exc_info=error
    )
    return [
        RefreshOutcome(
            mart.name, day, RefreshStatus.FAILED, detail=_summarize_error(error)
        )
        for day in days
    ]


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
