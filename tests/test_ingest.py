"""Tests for CSV cleaning and loading: reports, quarantine, failures and reruns. All invalid values are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.shop import DAY_WITHOUT_CLICKS, DAY_WITHOUT_ORDERS, FULL_DAY, QUIET_DAY
from tests.support import (
    click,
    create_df,
    order,
    collect_sorted_tuples,
    make_uuid,
    write_export,
)
from tillhouse.errors import DirtyDataError, MissingInputError
from tillhouse.ingest import loads
from tillhouse.ingest.cleaning import clean_file
from tillhouse.ingest.corrections import merge_corrections
from tillhouse.ingest.deliveries import quarantine_malformed
from tillhouse.ingest.history import (
    CUSTOMER_HISTORY,
    get_customers_as_of,
    merge_history,
)
from tillhouse.ingest.journal import QUARANTINE
from tillhouse.marts.daily import SALES_MART
from tillhouse.periods import Period
from tillhouse.plans import flow
from tillhouse.plans.refresh import refresh_mart
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
    Export,
)
from tillhouse.sources.files import read_csv
from tillhouse.sources.snapshot import LANDING_LINES_SCHEMA
from tillhouse.tables import (
    CLICKS,
    CUSTOMERS,
    DAILY_SALES,
    DAILY_TRAFFIC,
    MART_TABLES,
    PRODUCTS,
    RAW_TABLES,
    TRANSACTIONS,
)

JUNE = Period(FULL_DAY, QUIET_DAY)


def deliver(directory: Path, export: Export, *rows: dict) -> str:
    return write_export(directory / export.file_name, export, rows)


def make_raw_order(order_id: int, **overrides: str) -> dict:
    defaults = {
        "customer_id": "1",
        "payment_status": "Success",
        "product_metadata": "[{'product_id': 10}]",
    }
    return {
        "booking_id": make_uuid(order_id),
        "created_at": "2022-06-04T10:00:00Z",
        **defaults,
        **overrides,
    }


def make_raw_click(event_id: int, **overrides: str) -> dict:
    return {
        "event_id": make_uuid(event_id),
        "event_time": "2022-06-04 10:00:00",
        "traffic_source": "WEB",
        **overrides,
    }


def quarantined(warehouse, column: str) -> list[tuple]:
    rows = collect_sorted_tuples(warehouse[QUARANTINE].read(), "reason", "record")
    return [(reason, json.loads(record).get(column)) for reason, record in rows]


def test_cleaning_reports_dropped_and_repaired_rows(spark, tmp_path):
    rows = [
        make_raw_order(1),
        make_raw_order(2, created_at="yesterday"),
        make_raw_order(3, product_metadata="[{'product"),
        make_raw_order(
            4, product_metadata="[{'product", created_at="2022-07-01 00:00:00"
        ),
    ]
    source = deliver(tmp_path, TRANSACTION_EXPORT, *rows)
    target = str(tmp_path / "cleaned")

    with pytest.raises(DirtyDataError, match="invalid_time"):
        clean_file(spark, TRANSACTION_EXPORT, source, target, JUNE, strict=True)
    assert not Path(target).exists()

    report = clean_file(spark, TRANSACTION_EXPORT, source, target, JUNE)

    assert report.counts == {"invalid_time": 1, "cart_replaced": 1}
    assert report.outside == 1
    assert [
        json.loads(record)["booking_id"]
        for _, record in collect_sorted_tuples(report.issues)
    ] == [make_uuid(3), make_uuid(2)]
    cleaned_df = read_csv(spark, target, list(TRANSACTIONS.columns))
    assert collect_sorted_tuples(
        cleaned_df, "booking_id", "product_metadata", "promo_code"
    ) == [
        (make_uuid(1), '[{"product_id": 10}]', "No_Promo"),
        (make_uuid(3), "[]", "No_Promo"),
    ]


def test_rejected_orders_are_quarantined_once_with_reason(shop, tmp_path):
    path = deliver(
        tmp_path,
        TRANSACTION_EXPORT,
        make_raw_order(50),
        make_raw_order(50, booking_id=make_uuid(50).upper(), customer_id=" +1"),
        make_raw_order(51, customer_id="NA"),
        make_raw_order(52, total_amount="12.0"),
        make_raw_order(53, booking_id=""),
        make_raw_order(54),
        make_raw_order(54, payment_status="Failed"),
        make_raw_order(1),
        make_raw_order(55, customer_id="404"),
        make_raw_order(56, created_at="2022-06-31 10:00:00"),
    )

    first_report, second_report = (
        loads.load_file(shop, TRANSACTION_EXPORT, path) for _ in range(2)
    )

    assert (first_report.accepted, second_report.accepted) == (2, 0)
    assert first_report.days == second_report.days == [QUIET_DAY]
    assert collect_sorted_tuples(
        shop[TRANSACTIONS].read([QUIET_DAY]), "booking_id"
    ) == [(make_uuid(7),), (make_uuid(50),), (make_uuid(51),)]
    assert quarantined(shop, "booking_id") == [
        ("already_stored", make_uuid(1)),
        ("conflicting_key", make_uuid(54)),
        ("conflicting_key", make_uuid(54)),
        ("invalid_time", make_uuid(56)),
        ("invalid_total_amount", make_uuid(52)),
        ("missing_booking_id", None),
        ("unknown_customer_id", make_uuid(55)),
    ]


def test_record_with_too_few_fields_is_quarantined(shop, tmp_path):
    path = deliver(tmp_path, PRODUCT_EXPORT, {"id": "1"})
    with open(path, "a", newline="") as file:
        file.write("2,Women\r\n")

    assert loads.load_file(shop, PRODUCT_EXPORT, path).rejected == {"broken_record": 1}
    assert quarantined(shop, "broken_record") == [("broken_record", "2,Women")]
    assert collect_sorted_tuples(shop[PRODUCTS].read(), "id") == [(1,)]


@pytest.mark.parametrize(
    ("export", "table"), [(PRODUCT_EXPORT, PRODUCTS), (CUSTOMER_EXPORT, CUSTOMERS)]
)
def test_failed_load_preserves_existing_rows(shop, tmp_path, export, table):
    before = collect_sorted_tuples(shop[table].read())

    with pytest.raises(Exception, match="header"):
        loads.load_file(
            shop, export, deliver(tmp_path, CLICK_EXPORT, make_raw_click(1))
        )

    assert collect_sorted_tuples(shop[table].read()) == before


def test_correction_moves_order_and_revenue_to_new_date_partition(shop, tmp_path):
    refresh_mart(shop, SALES_MART, JUNE)
    path = deliver(
        tmp_path,
        TRANSACTION_EXPORT,
        make_raw_order(6, created_at="2022-06-03T23:00:00-05:00"),
        make_raw_order(404),
    )

    assert merge_corrections(shop, path) == [DAY_WITHOUT_CLICKS, DAY_WITHOUT_ORDERS]
    assert DAY_WITHOUT_CLICKS.isoformat() not in shop[TRANSACTIONS].partitions()

    # The merge above simulates a job interrupted before its mart refresh. A rerun must complete the refresh.
    assert flow.ingest_order_corrections(shop, path).succeeded
    assert collect_sorted_tuples(shop[DAILY_SALES].read(), "sales_date") == [
        (FULL_DAY,),
        (DAY_WITHOUT_ORDERS,),
        (QUIET_DAY,),
    ]


def test_late_clicks_refresh_mart_even_if_already_loaded(shop, tmp_path):
    path = deliver(tmp_path, CLICK_EXPORT, make_raw_click(50))
    loads.load_file(shop, CLICK_EXPORT, path)

    flow.ingest_late_clicks(shop, path)

    assert collect_sorted_tuples(
        shop[DAILY_TRAFFIC].read(), "event_date", "total_events"
    ) == [(QUIET_DAY, 2)]


def test_pipeline_reports_all_missing_files(warehouse, tmp_path):
    deliver(tmp_path, PRODUCT_EXPORT)
    deliver(tmp_path, TRANSACTION_EXPORT)

    with pytest.raises(
        MissingInputError, match="missing files: click_stream.csv, customers.csv"
    ):
        flow.exports_to_marts(warehouse, str(tmp_path), JUNE)


def test_pipeline_is_resumable_and_idempotent(warehouse, tmp_path, monkeypatch):
    deliver(tmp_path, PRODUCT_EXPORT, {"id": "10", "productdisplayname": "two\nlines"})
    deliver(tmp_path, CUSTOMER_EXPORT, {"customer_id": "1"}, {"customer_id": "C2"})
    deliver(
        tmp_path,
        TRANSACTION_EXPORT,
        make_raw_order(1),
        make_raw_order(2, customer_id="2"),
    )
    deliver(tmp_path, CLICK_EXPORT, make_raw_click(1))

    def fail_on_transactions(warehouse, table, screened, store=loads.store):
        if table is TRANSACTIONS:
            raise InterruptedError
        return store(warehouse, table, screened)

    def run_pipeline() -> list[list[tuple]]:
        assert flow.exports_to_marts(warehouse, str(tmp_path), JUNE).refreshed.succeeded
        return [
            collect_sorted_tuples(warehouse[table].read())
            for table in (*RAW_TABLES, *MART_TABLES, QUARANTINE)
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "store", fail_on_transactions)
        run_pipeline()
    resumed_tables = run_pipeline()

    assert [len(rows) for rows in resumed_tables] == [1] * 8 + [2]
    assert run_pipeline() == resumed_tables


def test_validation_detects_primary_and_foreign_key_violations(spark, shop):
    shop[CLICKS].append(create_df(spark, CLICKS, [click(1, 1, "2022-06-04")]))
    shop[TRANSACTIONS].append(
        create_df(spark, TRANSACTIONS, [order(50, "2022-06-04", customer_id=404)])
    )

    with pytest.raises(
        DirtyDataError, match="primary_key of clicks.*foreign_key of transactions"
    ):
        flow.validate(shop, JUNE)


def test_malformed_lines_are_quarantined_with_source_location_and_text(
    spark, warehouse
):
    line = {
        "delivery_id": 7,
        "file_name": "transactions.csv",
        "line_no": 2,
        "line": 'cut,"off',
    }
    lines_df = create_df(
        spark, LANDING_LINES_SCHEMA, [line, line | {"line_no": 3, "line": "," * 13}]
    )

    quarantine_malformed(warehouse, lines_df, TRANSACTION_EXPORT)

    ((reason, record),) = collect_sorted_tuples(
        warehouse[QUARANTINE].read(), "reason", "record"
    )
    assert (reason, json.loads(record)) == (
        "malformed_line",
        {name: str(value) for name, value in line.items()},
    )


def test_scd2_history_versions_only_changes_and_rejects_backdated_updates(
    spark, warehouse
):
    july, august = date(2022, 7, 1), date(2022, 8, 1)

    def merge_customer(device: str | None, effective_date: date | None) -> None:
        merge_history(
            warehouse,
            create_df(spark, CUSTOMERS, [{"customer_id": 1, "device_type": device}]),
            effective_date,
        )

    for device, effective_date in [
        ("Phone", None),
        (None, july),
        (None, july),
        ("Phone", august),
    ]:
        merge_customer(device, effective_date)
    with pytest.raises(ValueError, match="before the versions"):
        merge_customer("Tablet", july)

    columns = ("version_no", "device_type", "valid_from", "valid_to", "is_current")
    assert collect_sorted_tuples(warehouse[CUSTOMER_HISTORY].read(), *columns) == [
        (1, "Phone", None, july, False),
        (2, None, july, august, False),
        (3, "Phone", august, None, True),
    ]
    for as_of_date, device in [(FULL_DAY, "Phone"), (july, None), (august, "Phone")]:
        assert collect_sorted_tuples(
            get_customers_as_of(warehouse[CUSTOMER_HISTORY].read(), as_of_date),
            "device_type",
        ) == [(device,)]
