"""Check queries that parse Python literals or CSV text against a Python reference, as SQL cannot express them."""

import csv
from collections import Counter, defaultdict

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    nulls_last,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_snapshot,
)
from tillhouse.ingest import queries as ingest
from tillhouse.marts.daily import MARTS
from tillhouse.plans import queries as plans
from tillhouse.profiling import queries as profiling
from tillhouse.quality import queries as quality
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    EXPORTS,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
)
from tillhouse.specs import load_sql_spec
from tillhouse.streaming import queries as streaming


@pytest.mark.parametrize(
    ("query", "export"),
    [
        (ingest.clean_click_export, CLICK_EXPORT),
        (ingest.clean_transaction_export, TRANSACTION_EXPORT),
    ],
)
def test_cleaning_matches_reference(spark, snapshot, query, export):
    result_df = query(spark, snapshot)

    assert result_df.columns == list(export.table.columns)
    assert_same_rows(result_df, plain.cleaned(snapshot, export))


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (ingest.load_clicks, "raw_clicks"),
        (ingest.load_transactions, "raw_transactions"),
    ],
)
def test_fact_load_matches_reference(spark, snapshot, query, dataset):
    assert_same_rows(query(spark, snapshot), plain.loaded(snapshot)[dataset])


def test_full_pipeline_matches_backfill_of_loaded_tables(spark, snapshot, tmp_path):
    loaded_snapshot = write_snapshot(tmp_path, **plain.loaded(snapshot))

    assert_same_rows(
        plans.exports_to_marts(spark, snapshot),
        run_sql(loaded_snapshot, load_sql_spec("plans/backfill_marts")),
    )


def test_late_click_refresh_matches_full_rebuild(spark, snapshot, tmp_path):
    clicks = plain.loaded(snapshot)["raw_clicks"]
    existing_clicks = plain.stored(snapshot, CLICK_EXPORT)
    affected_dates = {
        row["event_time"].date()
        for row in clicks
        if row["event_id"] not in existing_clicks
    }
    rebuilt_rows = run_sql(
        write_snapshot(tmp_path, raw_clicks=clicks),
        load_sql_spec("marts/daily_traffic_source_performance"),
    )

    expected = [
        row | {"refreshed": row["event_date"] in affected_dates} for row in rebuilt_rows
    ]
    assert_same_rows(plans.late_click_refresh(spark, snapshot), expected)


def test_stale_mart_days_match_days_changed_by_corrections(spark, snapshot, tmp_path):
    orders = plain.stored(snapshot, TRANSACTION_EXPORT)
    merged_orders = [
        orders[row["booking_id"]] | row
        for row in run_sql(snapshot, load_sql_spec("ingest/merge_order_corrections"))
    ]
    other_tables = {
        name: read_rows(snapshot, name)
        for name in ("raw_products", "raw_customers", "raw_clicks")
    }
    corrected_snapshot = write_snapshot(
        tmp_path, raw_transactions=merged_orders, **other_tables
    )
    rejected_days = {
        (row["mart"], row["day"])
        for row in run_sql(corrected_snapshot, load_sql_spec("marts/refused_days"))
    }
    change_counts = defaultdict(lambda: [0, 0, 0])
    for mart in MARTS:
        statement = load_sql_spec(f"marts/{mart.name}")
        old, new = (
            {
                tuple(row[name] for name in mart.table.key): row
                for row in run_sql(folder, statement)
            }
            for folder in (snapshot, corrected_snapshot)
        )
        for key in old.keys() | new.keys():
            if (mart.name, key[0]) not in rejected_days and old.get(key) != new.get(
                key
            ):
                change_counts[mart.name, key[0]][
                    0 if key not in old else 1 if key not in new else 2
                ] += 1

    assert len({mart for mart, _ in change_counts}) == 3
    assert collect_sorted_tuples(plans.stale_mart_days(spark, snapshot)) == sorted(
        (*mart_day, *counts) for mart_day, counts in change_counts.items()
    )


def test_click_stream_keeps_earliest_record_per_event(spark, snapshot):
    assert_same_rows(
        streaming.stream_click_ingest(spark, snapshot),
        plain.deduplicate_clicks(snapshot),
    )


def test_landing_line_parsing_matches_csv_module(spark, snapshot):
    columns, expected = TRANSACTION_EXPORT.columns, []
    for row in read_rows(snapshot, "landing_lines"):
        if (
            row["file_name"] == "transactions.csv"
            and row["line_no"] > 1
            and row["line"]
        ):
            try:
                cells = next(csv.reader([row["line"]], strict=True))
            except csv.Error:
                cells = []
            malformed = len(cells) != len(columns)
            values = {
                name: None if malformed else cells[i] or None
                for i, name in enumerate(columns)
            }
            line_key = {name: row[name] for name in ("delivery_id", "line_no")}
            expected.append(line_key | {"malformed": malformed} | values)

    assert_same_rows(ingest.scan_landed_transactions(spark, snapshot), expected)


def test_type_violations(spark, snapshot):
    expected = []
    for export in EXPORTS:
        rows = plain.cells(snapshot, export)
        for name, data_type in export.table.columns.items():
            values = [plain.parse_cell(row[name], data_type) for row in rows]
            null_count = values.count(None)
            invalid_count = values.count(plain.INVALID)
            if data_type != "string":
                expected.append(
                    (
                        export.name,
                        name,
                        null_count,
                        len(rows) - null_count - invalid_count,
                        invalid_count,
                    )
                )

    assert collect_sorted_tuples(quality.type_violations(spark, snapshot)) == sorted(
        expected
    )


def test_catalog_diff(spark, snapshot):
    old = plain.stored(snapshot, PRODUCT_EXPORT)
    new = plain.accepted(plain.cells(snapshot, PRODUCT_EXPORT), PRODUCT_EXPORT)
    expected = [(key, "added", None) for key in new.keys() - old] + [
        (key, "removed", None) for key in old.keys() - new
    ]
    for key in old.keys() & new:
        if changed_columns := [
            name for name in new[key] if new[key][name] != old[key][name]
        ]:
            expected.append((key, "changed", ",".join(changed_columns)))

    assert collect_sorted_tuples(
        quality.product_catalog_diff(spark, snapshot)
    ) == sorted(expected)


def get_orders_with_sizes(folder: str) -> list[dict]:
    rows = [
        row
        for row in read_rows(folder, TRANSACTION_EXPORT.name)
        if plain.is_in_period(row, TRANSACTION_EXPORT)
    ]
    for row in rows:
        value = plain.parse_literal(row["product_metadata"])
        row["size"] = len(value) if isinstance(value, list | tuple | dict) else None
    return rows


def test_cart_size_distribution(spark, snapshot):
    counts = Counter(row["size"] for row in get_orders_with_sizes(snapshot))
    expected = [
        (size, count, size == max(counts.keys() - {None}))
        for size, count in counts.items()
    ]

    assert collect_sorted_tuples(
        profiling.cart_size_distribution(spark, snapshot)
    ) == sorted(expected, key=nulls_last)


def test_largest_carts(spark, snapshot):
    def sort_key(row: dict) -> list:
        created_at = plain.parse_cell(row["created_at"], "timestamp_ntz")
        return nulls_last(
            [-row["size"], created_at, row["booking_id"], row["product_metadata"]]
        )

    largest = sorted(
        (row for row in get_orders_with_sizes(snapshot) if row["size"] is not None),
        key=sort_key,
    )[:10]
    expected = [
        (rank, row["booking_id"], row["product_metadata"], row["size"])
        for rank, row in enumerate(largest, 1)
    ]

    assert collect_sorted_tuples(profiling.largest_carts(spark, snapshot)) == expected


def test_cart_value_counts(spark, snapshot):
    counts = Counter(
        row["product_metadata"] for row in plain.cleaned(snapshot, TRANSACTION_EXPORT)
    )

    assert collect_sorted_tuples(
        profiling.cart_value_counts(spark, snapshot)
    ) == sorted(counts.items())
