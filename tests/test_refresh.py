"""Test which data is written and which is preserved by setup, the nightly refresh and backfills."""

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.shop import (
    DAY_WITHOUT_CLICKS,
    DAY_WITHOUT_ORDERS,
    FULL_DAY,
    QUIET_DAY,
    SAMPLE_ROWS,
)
from tests.support import create_df, order, collect_sorted_tuples
from tillhouse.errors import MissingInputError, NoDataError, RefreshError
from tillhouse.marts.daily import (
    CUSTOMER_MART,
    MARTS,
    PRODUCT_MART,
    SALES_MART,
    TRAFFIC_MART,
)
from tillhouse.periods import Period, is_on_days
from tillhouse.plans import backfill as backfilling
from tillhouse.plans import refresh
from tillhouse.plans.backfill import backfill
from tillhouse.plans.outcomes import RefreshReport
from tillhouse.plans.refresh import (
    summarize_marts,
    nightly_refresh,
    refresh_mart,
    refresh_marts,
)
from tillhouse.plans.setup import list_relations, set_up
from tillhouse.tables import CLICKS, DAILY_SALES, PRODUCTS, TRANSACTIONS

ALL_DAYS = Period(FULL_DAY, QUIET_DAY)


def next_day(day: date) -> date:
    return day + timedelta(days=1)


def get_mart_statuses(report: RefreshReport, day: date) -> dict[str, str]:
    return {
        outcome.mart: outcome.status
        for outcome in report.outcomes
        if outcome.mart_date == day
    }


def add_orders(warehouse, *orders: dict) -> None:
    warehouse[TRANSACTIONS].append(create_df(warehouse.spark, TRANSACTIONS, orders))


def test_setup_truncates_raw_tables_only_on_reset_and_preserves_marts(shop):
    refresh_mart(shop, SALES_MART, [FULL_DAY])

    set_up(shop)
    row_counts = dict(
        collect_sorted_tuples(list_relations(shop), "relation_name", "row_count")
    )
    assert (
        row_counts["transactions"],
        row_counts["raw_transactions_v"],
        row_counts["daily_sales"],
    ) == (7, 9, 1)

    set_up(shop, reset=True)
    row_counts = dict(
        collect_sorted_tuples(list_relations(shop), "relation_name", "row_count")
    )
    assert len(row_counts) == 9
    assert row_counts == dict.fromkeys(row_counts, 0) | {"daily_sales": 1}


def test_jobs_report_all_missing_tables(warehouse):
    warehouse.create(CLICKS)
    warehouse.create(PRODUCTS)

    with pytest.raises(
        MissingInputError, match="missing tables: customers, transactions"
    ):
        nightly_refresh(warehouse, FULL_DAY)
    with pytest.raises(
        MissingInputError, match="missing tables: customers, transactions"
    ):
        backfill(warehouse, ALL_DAYS)


def test_nightly_refresh_fails_before_writing_when_required_facts_are_missing(shop):
    with pytest.raises(NoDataError, match="no orders"):
        nightly_refresh(shop, next_day(DAY_WITHOUT_ORDERS))
    with pytest.raises(NoDataError, match="no clicks"):
        nightly_refresh(shop, next_day(DAY_WITHOUT_CLICKS), require_orders=False)
    assert summarize_marts(shop).isEmpty()

    assert nightly_refresh(
        shop, next_day(DAY_WITHOUT_ORDERS), require_orders=False
    ).succeeded
    assert collect_sorted_tuples(summarize_marts(shop)) == [
        (TRAFFIC_MART.name, DAY_WITHOUT_ORDERS, "WEB", 1, 1)
    ]


def test_mart_failing_validation_keeps_existing_rows_while_others_commit(shop):
    assert nightly_refresh(shop, next_day(QUIET_DAY)).succeeded
    add_orders(shop, order(50, "2022-06-04 11:00", customer_id=None))

    report = nightly_refresh(shop, next_day(QUIET_DAY))

    assert not report.succeeded
    assert [
        (outcome.mart, outcome.status, outcome.detail) for outcome in report.problems
    ] == [(CUSTOMER_MART.name, "refused", "no_customer")]
    assert dict(collect_sorted_tuples(summarize_marts(shop), "mart", "total")) == {
        CUSTOMER_MART.name: 100,
        PRODUCT_MART.name: 200,
        SALES_MART.name: 200,
        TRAFFIC_MART.name: 1,
    }


def test_duplicate_dimension_key_is_detected_before_writing(spark, shop):
    shop[PRODUCTS].append(create_df(spark, PRODUCTS, [{"id": 20}]))

    report = refresh_mart(shop, PRODUCT_MART, [FULL_DAY, QUIET_DAY])

    assert [(outcome.status, outcome.detail) for outcome in report.outcomes] == [
        ("refused", "broken_key"),
        ("built", None),
    ]
    assert shop[PRODUCT_MART.table].partitions() == {QUIET_DAY.isoformat()}


def test_refresh_clears_day_when_source_orders_are_deleted(spark, shop):
    refresh_mart(shop, SALES_MART, ALL_DAYS)
    shop[TRANSACTIONS].replace(
        create_df(spark, TRANSACTIONS, SAMPLE_ROWS[TRANSACTIONS][:1])
    )

    refresh_mart(shop, SALES_MART, [QUIET_DAY])

    assert collect_sorted_tuples(
        shop[DAILY_SALES].read(), "sales_date", "total_orders"
    ) == [(FULL_DAY, 4), (DAY_WITHOUT_CLICKS, 1)]


def test_failed_day_keeps_existing_rows_and_does_not_block_other_days(shop):
    refresh_mart(shop, SALES_MART, ALL_DAYS)
    add_orders(shop, order(50, "2022-06-01 11:00"), order(51, "2022-06-04 11:00"))

    def build_with_failing_day(orders_df):
        error_expr = when(
            is_on_days("created_at", [FULL_DAY]), raise_error("unreadable block")
        )
        return SALES_MART.build(
            orders_df.withColumn(
                "total_amount", error_expr.otherwise(col("total_amount"))
            )
        )

    report = refresh_mart(
        shop, replace(SALES_MART, build=build_with_failing_day), ALL_DAYS
    )

    assert [outcome.status for outcome in report.outcomes] == [
        "failed",
        "built",
        "built",
        "built",
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(
            shop[DAILY_SALES].read(), "sales_date", "total_orders"
        )
    ] == [4, 1, 2]
    with pytest.raises(RefreshError, match="unreadable block"):
        report.raise_failures()


@pytest.mark.parametrize(("step", "attempts"), [("_write", 1), ("_compute", 4)])
def test_systemic_failure_is_not_retried_for_every_day(
    shop, monkeypatch, step, attempts
):
    failing_step = Mock(side_effect=PySparkException("no space left on device"))
    monkeypatch.setattr(refresh, step, failing_step)

    report = refresh_mart(shop, SALES_MART, Period(FULL_DAY, date(2022, 7, 1)))

    assert [outcome.status for outcome in report.outcomes] == ["failed"] * 31
    assert failing_step.call_count == attempts


def test_backfill_matches_nightly_refreshes_in_any_order(spark, shop):
    report = backfill(shop, ALL_DAYS)
    backfilled_rows = [collect_sorted_tuples(shop[mart.table].read()) for mart in MARTS]
    for mart in MARTS:
        shop[mart.table].replace(create_df(spark, mart.table, []))

    for day in (QUIET_DAY, FULL_DAY, QUIET_DAY):
        nightly_refresh(shop, next_day(day))

    assert [
        collect_sorted_tuples(shop[mart.table].read()) for mart in MARTS
    ] == backfilled_rows
    assert [set(get_mart_statuses(report, day).values()) for day in ALL_DAYS] == [
        {"built"},
        {"no_data"},
        {"no_data"},
        {"built"},
    ]


def test_interrupted_backfill_resumes_without_reprocessing_completed_days(
    shop, monkeypatch
):
    attempted_days = []

    def refresh_with_one_interruption(warehouse, days_by_mart):
        attempted_days.extend(days_by_mart[SALES_MART])
        if (
            QUIET_DAY in days_by_mart[SALES_MART]
            and attempted_days.count(QUIET_DAY) == 1
        ):
            refresh_mart(warehouse, SALES_MART, [QUIET_DAY])
            raise InterruptedError
        return refresh_marts(warehouse, days_by_mart)

    monkeypatch.setattr(backfilling, "refresh_marts", refresh_with_one_interruption)
    with pytest.raises(InterruptedError):
        backfill(shop, ALL_DAYS, run_id="june:1", days_per_step=2)
    report = backfill(shop, ALL_DAYS, run_id="june:1", days_per_step=2)

    assert attempted_days == [FULL_DAY, QUIET_DAY, QUIET_DAY]
    assert len(report.outcomes) == 16
    assert set(get_mart_statuses(report, FULL_DAY).values()) == {"built"}
    assert collect_sorted_tuples(shop[DAILY_SALES].read(), "sales_date") == [
        (FULL_DAY,),
        (QUIET_DAY,),
    ]
