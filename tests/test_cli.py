"""End-to-end CLI tests, from source files to marts. The invalid values are synthetic test data."""

import pytest

from tests.support import make_uuid, write_export, write_snapshot
from tillhouse.cli import main
from tillhouse.ingest.history import CUSTOMER_HISTORY
from tillhouse.marts.daily import CUSTOMER_MART_AS_OF
from tillhouse.marts.line_items import ITEM_FACTS
from tillhouse.sketches.sessions import SESSION_SKETCHES
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
)
from tillhouse.streaming.orders import CUSTOMER_TOTALS
from tillhouse.tables import CUSTOMERS, TRANSACTIONS

pytestmark = pytest.mark.usefixtures("spark")

ORDER = {
    "booking_id": make_uuid(1),
    "customer_id": "1",
    "created_at": "2022-06-01 10:00:00",
    "payment_status": "Success",
    "product_metadata": "[{'product_id': 10, 'quantity': 1, 'item_price': 5}]",
}
CLICK = {"event_id": make_uuid(1), "event_time": "2022-06-01 09:00:00"}


def test_initial_load_late_arriving_file_and_nightly_run(warehouse, tmp_path, capsys):
    row_by_export = {
        PRODUCT_EXPORT: {"id": "10"},
        CUSTOMER_EXPORT: {"customer_id": "1"},
        TRANSACTION_EXPORT: ORDER,
    }
    for export, row in (row_by_export | {CLICK_EXPORT: CLICK}).items():
        write_export(tmp_path / export.file_name, export, [row])
    late_clicks_path = write_export(
        tmp_path / "late.csv", CLICK_EXPORT, [CLICK | {"event_id": make_uuid(2)}]
    )

    def run_cli(*args: str) -> tuple[int, str]:
        exit_code = main(
            [*args, "--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        )
        return exit_code, "".join(capsys.readouterr())

    assert run_cli("nightly") == (
        1,
        "error: missing tables: clicks, customers, products, transactions\n",
    )
    assert run_cli("query", "top_products")[0] == 1
    assert (
        run_cli("flow", str(tmp_path), "--first", "2022-06-01", "--last", "2022-06-01")[
            0
        ]
        == 0
    )
    assert run_cli("load", "clicks", late_clicks_path) == (0, "clicks: 1 accepted\n")
    assert run_cli("audit") == (
        1,
        "daily_traffic_source_performance 2022-06-01: 0 row(s) missing, 0 surplus, 1 outdated\n",
    )
    assert run_cli("nightly", "--run-date", "2022-06-02")[0] == 0
    assert run_cli("audit") == (0, "")
    assert run_cli("nightly", "--run-date", "2022-06-03") == (
        1,
        "error: no orders have arrived for 2022-06-02\n",
    )

    next_year_overrides = {
        "booking_id": make_uuid(2),
        "created_at": "2023-01-05 10:00:00",
        "product_metadata": "{}",
    }
    orders_path = write_export(
        tmp_path / "orders.csv", TRANSACTION_EXPORT, [ORDER | next_year_overrides]
    )
    out_of_period_output = "transactions: 0 accepted; 1 outside the period\n"
    assert run_cli("load", "transactions", orders_path, "--last", "2022-12-31") == (
        0,
        out_of_period_output,
    )
    assert run_cli("load", "transactions", orders_path) == (
        0,
        "transactions: 1 accepted\n",
    )
    assert "cart_not_array" in run_cli("query", "mart_blocking_orders")[1]
    assert "5.0000" in run_cli("query", "top_products")[1]
    assert run_cli("query", "key_violations") == (
        1,
        "error: missing datasets: product_export\n",
    )


def test_derived_table_and_stream_commands_write_expected_row_counts(
    spark, shop, tmp_path
):
    shop[TRANSACTIONS].read().write.parquet(str(tmp_path / "orders"))
    changes_path = f"{write_snapshot(tmp_path)}/customer_changes.parquet"
    as_of_args = ["refresh", CUSTOMER_MART_AS_OF.name, "--changes", changes_path]
    commands = {
        ITEM_FACTS: (
            ["derive", "item-facts", "--first", "2022-06-01", "--last", "2022-12-31"],
            9,
        ),
        SESSION_SKETCHES: (
            [
                "derive",
                "session-sketches",
                "--first",
                "2022-06-01",
                "--last",
                "2022-06-03",
            ],
            3,
        ),
        CUSTOMERS: (["reshard", "customers", "2"], 3),
        CUSTOMER_HISTORY: (["history"], 3),
        CUSTOMER_MART_AS_OF.table: (
            [*as_of_args, "--first", "2022-06-01", "--last", "2022-06-02"],
            4,
        ),
        CUSTOMER_TOTALS: (["stream", "customer-totals", str(tmp_path / "orders")], 3),
    }

    for table, (args, expected_count) in commands.items():
        assert main([*args, "--warehouse", shop.root, "--prefix", shop.prefix]) == 0
        assert shop[table].read().count() == expected_count


def test_clean_writes_issues_or_fails_in_strict_mode(tmp_path):
    source_path = write_export(
        tmp_path / "in.csv", CLICK_EXPORT, [CLICK, CLICK | {"event_time": "soon"}]
    )
    command = ["clean", "clicks", source_path, str(tmp_path / "out")]

    assert main([*command, "--strict"]) == 1
    assert main([*command, "--issues", str(tmp_path / "issues")]) == 0
    assert "invalid_time" in "".join(
        part.read_text() for part in (tmp_path / "issues").glob("*.csv")
    )


def test_listed_query_writes_results_to_output_folder(spark, sample, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_products" in capsys.readouterr().out

    assert (
        main(["query", "top_products", sample, "--output", str(tmp_path / "top")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
