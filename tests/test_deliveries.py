"""Tests for files with truncated lines, invalid headers or no content. All corrupt data is synthetic."""

import csv
import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    make_uuid,
    write_export,
    write_snapshot,
)
from tillhouse.cli import main
from tillhouse.errors import BadHeaderError, DirtyDataError
from tillhouse.ingest import queries
from tillhouse.ingest.cleaning import clean_file
from tillhouse.ingest.journal import QUARANTINE
from tillhouse.ingest.landing import load_landing
from tillhouse.ingest.loads import load_file
from tillhouse.plans.flow import load_delivery
from tillhouse.plans.setup import set_up
from tillhouse.scratch import get_checkpoint_dir
from tillhouse.sources import records
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    CUSTOMER_EXPORT,
    EXPORTS,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
    Export,
)
from tillhouse.sources.files import glob_paths, read_csv
from tillhouse.specs import load_sql_spec
from tillhouse.streaming.clicks import ingest_clicks
from tillhouse.tables import CLICKS, PRODUCTS, RAW_TABLES

TIME = "2023-01-15 10:00:00"
QUOTED_CELL = "[{'product_id': 5, 'quantity': 1}]"


def make_valid_record(export: Export, record_id: int) -> dict:
    """Build a valid record. Every tenth record has a field that requires quoting."""
    text = QUOTED_CELL if record_id % 10 == 2 else "[]"
    return {
        PRODUCT_EXPORT: {"id": record_id, "productdisplayname": text},
        CUSTOMER_EXPORT: {"customer_id": record_id, "first_name": text},
        TRANSACTION_EXPORT: {
            "booking_id": make_uuid(record_id),
            "created_at": TIME,
            "product_metadata": text,
        },
        CLICK_EXPORT: {
            "event_id": make_uuid(record_id),
            "event_time": TIME,
            "event_metadata": text,
        },
    }[export]


def write_truncated_delivery(directory: Path, export: Export, count: int) -> str:
    """Write an export file whose third record is truncated inside its quoted field."""
    directory.mkdir(exist_ok=True)
    path = Path(
        write_export(
            directory / export.file_name,
            export,
            [make_valid_record(export, record_id) for record_id in range(count)],
        )
    )
    lines = path.read_text().split("\n")
    lines[3] = lines[3][: lines[3].index("ntity")]
    path.write_text("\n".join(lines))
    return str(path)


@pytest.mark.parametrize(
    ("export", "count"),
    [(CLICK_EXPORT, 102), (TRANSACTION_EXPORT, 10), (PRODUCT_EXPORT, 100)],
)
def test_truncated_line_does_not_drop_other_rows(warehouse, tmp_path, export, count):
    set_up(warehouse)
    checkpoint_glob = f"{get_checkpoint_dir(warehouse.spark)}/{{records,cleaned}}-*"
    existing_checkpoints = set(glob_paths(warehouse.spark, checkpoint_glob))

    report = load_file(
        warehouse, export, write_truncated_delivery(tmp_path, export, count)
    )

    assert set(glob_paths(warehouse.spark, checkpoint_glob)) == existing_checkpoints
    assert (report.accepted, report.rejected) == (count - 1, {"broken_record": 1})
    assert warehouse[export.table].read().count() == count - 1
    ((record,),) = collect_sorted_tuples(warehouse[QUARANTINE].read(), "record")
    assert json.loads(record)["broken_record"].endswith("'qua")


def test_strict_cleaning_fails_on_truncated_line(spark, tmp_path):
    source = write_truncated_delivery(tmp_path, CLICK_EXPORT, 9)

    with pytest.raises(DirtyDataError, match="broken_record"):
        clean_file(spark, CLICK_EXPORT, source, str(tmp_path / "out"), strict=True)


def test_stream_quarantines_only_malformed_rows_and_backfills_after_reset(
    warehouse, tmp_path
):
    write_truncated_delivery(tmp_path, CLICK_EXPORT, 102)
    (tmp_path / "misheaded.csv").write_text(
        f"a,b,c,d,e,f\n,,{TIME},{make_uuid(900)},,\n"
    )

    for attempts in (1, 2):
        ingest_clicks(warehouse, str(tmp_path)).awaitTermination()

        assert warehouse[CLICKS].read().count() == 101
        assert (
            collect_sorted_tuples(warehouse[QUARANTINE].read(), "reason")
            == [("broken_record",)] * 3 * attempts
        )
        set_up(warehouse, reset=True)


def test_distinguishes_multiline_from_truncated_records_across_partitions_and_zones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "MOST_LINES_PER_RECORD", 5)
    monkeypatch.setattr(records, "_LINES_PER_ZONE", 30)
    cases = [
        ("#,plain", "plain"),
        ('#,"two\r\nlines"', "two\r\nlines"),
        ('#,"a ""gap""\n\nhere\n"', 'a "gap"\n\nhere\n'),
        ('#,5" nail', '5" nail'),
        ('#,"cut, off', None),
        ("#,one,more", None),
    ]
    samples = random.Random(1).choices(cases, k=600) + [cases[-1]] * 100 + [cases[-2]]
    texts = [text.replace("#", str(index)) for index, (text, _) in enumerate(samples)]
    (tmp_path / "in.csv").write_bytes("\r\n".join(["a,b", *texts]).encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        df = read_csv(spark, str(tmp_path / "in.csv"), ["a", "b"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert len(df.inputFiles()) > 10
    valid_df = df.where(col("broken_record").isNull())
    assert collect_sorted_tuples(valid_df, "a", "b") == sorted(
        (str(index), value) for index, (_, value) in enumerate(samples) if value
    )
    expected_malformed = sorted(
        (text,) for text, (_, value) in zip(texts, samples, strict=True) if not value
    )
    assert (
        collect_sorted_tuples(df.dropna(subset="broken_record"), "broken_record")
        == expected_malformed
    )


def test_files_with_bad_headers_are_reported_before_any_write(shop, tmp_path, capsys):
    before = [collect_sorted_tuples(shop[table].read()) for table in RAW_TABLES]
    for export in EXPORTS:
        write_export(
            tmp_path / export.file_name, export, [make_valid_record(export, 77)]
        )
    (tmp_path / "products.csv").write_text("")
    (tmp_path / "click_stream.csv").write_text("event_id\n")

    with pytest.raises(BadHeaderError, match="click_stream.csv, .*products.csv"):
        load_delivery(shop, str(tmp_path))
    command = [
        "load",
        "products",
        str(tmp_path / "products.csv"),
        "--warehouse",
        shop.root,
        "--prefix",
        shop.prefix,
    ]
    assert main(command) == 1
    assert "products.csv" in capsys.readouterr().err
    assert [collect_sorted_tuples(shop[table].read()) for table in RAW_TABLES] == before

    write_export(tmp_path / "products.csv", PRODUCT_EXPORT, [])
    assert main(command) == 0
    assert shop[PRODUCTS].read().isEmpty()


def test_load_landing_skips_incomplete_deliveries_and_is_idempotent(shop, tmp_path):
    def run_load() -> tuple[list[tuple], list[list[tuple]]]:
        report_df = load_landing(shop, str(tmp_path)).where(
            col("file_name") == "products.csv"
        )
        columns = ("delivery_id", "status", "malformed_records", "accepted_records")
        return collect_sorted_tuples(report_df, *columns), [
            collect_sorted_tuples(shop[table].read()) for table in RAW_TABLES
        ]

    before = [collect_sorted_tuples(shop[table].read()) for table in RAW_TABLES]
    for export in EXPORTS:
        write_truncated_delivery(tmp_path / "week 1", export, 5)
    (tmp_path / "week 1" / "products.csv").write_text("")
    (tmp_path / "week 2").mkdir()
    skipped = [("week 1", "missing", 0, 0), ("week 2", "missing", 0, 0)]
    assert run_load() == (skipped, before)

    for export in EXPORTS:
        write_truncated_delivery(tmp_path / "week 3", export, 4)
    report_rows, tables = run_load()
    assert report_rows == [*skipped, ("week 3", "ok", 1, 3)]
    assert run_load()[1] == tables
    quarantined = [
        (reason, json.loads(record))
        for reason, record in collect_sorted_tuples(
            shop[QUARANTINE].read(), "reason", "record"
        )
    ]
    assert Counter(
        (reason, record["delivery_id"], record["file_name"])
        for reason, record in quarantined
    ) == {
        **{("broken_record", "week 3", export.file_name): 1 for export in EXPORTS},
        ("already_stored", "week 3", "transactions.csv"): 2,
        ("already_stored", "week 3", "click_stream.csv"): 2,
    }


def test_landing_record_counts_reconcile(spark, snapshot, tmp_path):
    expected_rows = run_sql(snapshot, load_sql_spec("ingest/source_file_check"))
    ready_deliveries = {
        row["delivery_id"] for row in expected_rows if row["delivery_ready"]
    }
    exports = {export.file_name: export for export in EXPORTS}
    counts = Counter()
    parsed_records = defaultdict(list)
    for delivery_id, file_name, line_no, line in (
        row.values() for row in read_rows(snapshot, "landing_lines")
    ):
        if (
            delivery_id in ready_deliveries
            and file_name in exports
            and line_no > 1
            and line
        ):
            try:
                fields = dict(
                    zip(
                        exports[file_name].columns,
                        next(csv.reader([line], strict=True)),
                        strict=True,
                    )
                )
                parsed_records[file_name].append((delivery_id, fields))
            except (csv.Error, ValueError):
                counts[delivery_id, file_name, "malformed"] += 1

    raw_tables = {
        f"raw_{table.name}": read_rows(snapshot, f"raw_{table.name}")
        for table in RAW_TABLES
    }
    pending = {
        export.name: [row for _, row in parsed_records[file_name]]
        for file_name, export in exports.items()
    }
    combined_snapshot = write_snapshot(tmp_path, **raw_tables, **pending)
    loaded = plain.loaded(combined_snapshot)
    for file_name, export in exports.items():
        is_fact = export in (TRANSACTION_EXPORT, CLICK_EXPORT)
        if is_fact:
            accepted_keys = {
                row[export.key] for row in loaded[f"raw_{export.table.name}"]
            }
            accepted_keys -= plain.stored(combined_snapshot, export).keys()
        else:
            accepted_keys = plain.accepted(
                plain.cells(combined_snapshot, export), export
            )
        for (delivery_id, _), row in zip(
            parsed_records[file_name],
            plain.cells(combined_snapshot, export),
            strict=True,
        ):
            if is_fact and not plain.is_in_period(row, export):
                has_valid_timestamp = plain.parse_cell(
                    row[export.time], "timestamp_ntz"
                ) not in (None, plain.INVALID)
                counts[
                    delivery_id,
                    file_name,
                    "outside" if has_valid_timestamp else "rejected",
                ] += 1
            else:
                is_accepted = any(
                    typed_row[export.key] in accepted_keys
                    for typed_row in plain.get_valid_rows([row], export)
                )
                counts[
                    delivery_id, file_name, "accepted" if is_accepted else "rejected"
                ] += 1

    for row in expected_rows:
        for outcome in ("malformed", "outside", "accepted", "rejected"):
            row[f"{outcome}_records"] = counts[
                row["delivery_id"], row["file_name"], outcome
            ]
        row["table_rows"] = len(loaded[f"raw_{exports[row['file_name']].table.name}"])
    assert ready_deliveries
    assert_same_rows(queries.landing_to_warehouse(spark, snapshot), expected_rows)
