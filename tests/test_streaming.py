"""Test that streaming results are unaffected by arrival order, restarts and micro-batch replays."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests import plain
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    click,
    create_df,
    order,
    read_rows,
    collect_sorted_tuples,
    make_uuid,
    write_export,
)
from tillhouse.ingest.journal import QUARANTINE
from tillhouse.periods import REPORTING_PERIOD
from tillhouse.sources.exports import CLICK_EXPORT
from tillhouse.sources.files import stream_parquet
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming import clicks, event_index, orders, sinks
from tillhouse.tables import BI, CLICKS, TRANSACTIONS, Table

NUM_BATCHES = 3

JOBS = {
    "stream_traffic_mart": (clicks.maintain_hourly_traffic, [CLICKS], "hourly_traffic"),
    "stream_visits": (clicks.maintain_visits, [CLICKS], "visits"),
    "stream_product_sales": (
        orders.maintain_product_sales,
        [TRANSACTIONS],
        "live_product_sales",
    ),
    "stream_customer_totals": (
        orders.maintain_customer_totals,
        [TRANSACTIONS],
        "customer_totals",
    ),
    "stream_payment_failure_alerts": (
        orders.watch_payment_failures,
        [TRANSACTIONS],
        "payment_failure_alerts",
    ),
    "stream_cart_to_order": (
        orders.match_carts_to_orders,
        [TRANSACTIONS, CLICKS],
        "order_cart_activity",
    ),
}


@pytest.fixture
def batches(monkeypatch) -> list[int]:
    """Record processed micro-batch IDs. Batch 1 fails once, after writing but before Spark commits it."""
    processed_batch_ids = []

    def start_with_failure(stream_df, warehouse, target, process_batch, every):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise InterruptedError("stopped")

        return sinks.start(stream_df, warehouse, target, process_and_fail_once, every)

    for module in (clicks, orders):
        monkeypatch.setattr(module, "start", start_with_failure)
    return processed_batch_ids


def run_stream_to_completion(start_query: Callable[[], StreamingQuery]) -> None:
    try:
        start_query().awaitTermination()
    except StreamingQueryException as error:
        assert "InterruptedError: stopped" in str(error)
        start_query().awaitTermination()


def get_batch_rows(rows: list[dict], batch_index: int) -> list[dict]:
    return random.Random(0).sample(rows, len(rows))[batch_index::NUM_BATCHES]


def land(root: Path, table: Table, batch_index: int, rows: list[dict]) -> None:
    (root / table.name).mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, table.ddl),
        root / table.name / f"{batch_index}.parquet",
    )


def test_ingest_deduplicates_events_across_batches(
    warehouse, awkward, tmp_path, batches
):
    for batch_index in range(NUM_BATCHES):
        write_export(
            tmp_path / f"{batch_index}.csv",
            CLICK_EXPORT,
            get_batch_rows(read_rows(awkward, "click_export"), batch_index),
        )
        run_stream_to_completion(
            lambda: clicks.ingest_clicks(warehouse, str(tmp_path), REPORTING_PERIOD)
        )

    raw_rows = plain.cells(awkward, CLICK_EXPORT)
    valid_rows = [
        row for row in plain.get_valid_rows(raw_rows, CLICK_EXPORT) if row["event_time"]
    ]
    assert batches == [0, 1, 1, 2]
    assert_same_rows(warehouse[CLICKS].read(), plain.deduplicate_clicks(awkward))
    assert sum(
        copies
        for (copies,) in collect_sorted_tuples(warehouse[QUARANTINE].read(), "copies")
    ) == len(raw_rows) - len(valid_rows)


def test_late_click_merges_two_visits_after_failure_before_partition_cleanup(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_once(*_):
        monkeypatch.undo()
        raise InterruptedError("stopped")

    monkeypatch.setattr(StoredTable, "_clear", fail_once)

    def run_batch_and_get_visits(batch_index: int, *rows: dict) -> list[tuple]:
        land(tmp_path, CLICKS, batch_index, list(rows))
        run_stream_to_completion(
            lambda: clicks.maintain_visits(
                warehouse, stream_parquet(spark, str(tmp_path / "clicks"), CLICKS.ddl)
            )
        )
        return collect_sorted_tuples(
            warehouse[clicks.VISITS].read(),
            "visit_start",
            "visit_end",
            "click_count",
            "checked_out",
        )

    assert (
        len(
            run_batch_and_get_visits(
                0,
                click(1, 1, "2022-07-01 23:20"),
                click(2, 1, "2022-07-02 00:20", "CHECKOUT"),
            )
        )
        == 2
    )
    merged_visit = (at("2022-07-01 23:20"), at("2022-07-02 00:20"), 3, True)
    assert run_batch_and_get_visits(1, click(3, 1, "2022-07-01 23:50")) == [
        merged_visit
    ]


def test_small_customer_totals_batch_rewrites_no_files_until_compaction(
    spark, warehouse, tmp_path
):
    def run_batch_and_list_files(batch_index: int, customer_ids: range) -> set[str]:
        order_rows = [
            order(100 * batch_index + customer_id, None, customer_id=customer_id)
            for customer_id in customer_ids
        ]
        land(tmp_path, TRANSACTIONS, batch_index, order_rows)
        source_df = stream_parquet(
            spark, str(tmp_path / "transactions"), TRANSACTIONS.ddl
        )
        orders.maintain_customer_totals(
            warehouse, source_df, compact_every=3
        ).awaitTermination()
        return set(warehouse[orders.CUSTOMER_TOTALS].read().inputFiles())

    assert run_batch_and_list_files(0, range(90)) < run_batch_and_list_files(
        1, range(30)
    )
    assert len(run_batch_and_list_files(2, range(10))) == 1
    totals_df = warehouse.relation(BI, "customer_totals")
    assert collect_sorted_tuples(totals_df.groupBy("order_count").count()) == [
        (1, 60),
        (2, 20),
        (3, 10),
    ]


def test_cart_matching_reprocesses_only_sessions_in_new_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    probe_counts = []

    def trailing_marks_spy(probes_df, *args, trailing_marks=orders.trailing_marks):
        probe_counts.append(probes_df.count())
        return trailing_marks(probes_df, *args)

    monkeypatch.setattr(orders, "trailing_marks", trailing_marks_spy)
    land(
        tmp_path,
        TRANSACTIONS,
        0,
        [order(i, "2022-07-01 12:00", session_id=make_uuid(i)) for i in range(20)],
    )
    for batch_index in range(2):
        land(
            tmp_path,
            CLICKS,
            batch_index,
            [click(batch_index, 7, "2022-07-01 11:30", "CART")],
        )
        sources = (
            stream_parquet(spark, str(tmp_path / table.name), table.ddl)
            for table in (TRANSACTIONS, CLICKS)
        )
        orders.match_carts_to_orders(warehouse, *sources).awaitTermination()

    assert probe_counts == [20, 1]
    assert collect_sorted_tuples(
        warehouse[orders.CART_ACTIVITY].read().groupBy("cart_clicks").count()
    ) == [(0, 19), (2, 1)]


@pytest.mark.parametrize("others", [0, 2000])
def test_event_id_lookup_reads_only_matching_partitions(
    spark, shop, monkeypatch, others
):
    monkeypatch.setattr(event_index, "_UPDATES_BETWEEN_MERGES", 1)
    lookup_ids_df = create_df(
        spark,
        "event_id string",
        [{"event_id": make_uuid(i)} for i in (7, 50, *range(100, 100 + others))],
    )
    assert collect_sorted_tuples(
        event_index.find_existing_clicks(shop, lookup_ids_df), "event_id"
    ) == [(make_uuid(7),)]

    shop[CLICKS].append(create_df(spark, CLICKS, [click(50, 1, None)]))
    # Deliberately corrupt the 2022-06-01 partition so that the lookup fails if it reads it.
    for file in Path(shop[CLICKS].location.removeprefix("file:")).glob(
        "day=2022-06-01/*.parquet"
    ):
        file.write_text("unreadable")

    assert collect_sorted_tuples(
        event_index.find_existing_clicks(shop, lookup_ids_df), "event_id"
    ) == [(make_uuid(7),), (make_uuid(50),)]
