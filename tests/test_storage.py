"""Test CSV I/O, stored tables and the shared checkpoint directory. All malformed files here are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    click,
    create_df,
    collect_sorted_tuples,
    make_uuid,
)
from tillhouse.errors import BadHeaderError, TillhouseError
from tillhouse.ingest.cleaning import clean_file
from tillhouse.scratch import get_checkpoint_dir
from tillhouse.sources.exports import CLICK_EXPORT
from tillhouse.sources.files import read_csv, write_csv
from tillhouse.sources.records import BROKEN_RECORD
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BI, CLICKS, CUSTOMERS, Table, by_day, by_month

JULY_1, JULY_2, JULY_3 = (date(2022, 7, day) for day in (1, 2, 3))


@pytest.mark.parametrize(
    "controls", [[], ["two\nlines", "ends\n", "old\rmac", "dos\r\nline"], ["a,\0b"]]
)
def test_csv_round_trip_preserves_values(spark, tmp_path, controls):
    values = [
        None,
        " padded ",
        " ",
        '"',
        '""',
        'a "b", c',
        "\\",
        'x\\",',
        "#first",
        "\t",
        "é🎁",
    ]
    values += ["y" * 50_000, *controls]
    rows = [{"a": a, "b": b} for a in values for b in values]

    write_csv(create_df(spark, "a string, b string", rows), str(tmp_path / "cells.csv"))

    assert_same_rows(
        read_csv(spark, str(tmp_path / "cells.csv"), ["a", "b"]).drop(BROKEN_RECORD),
        rows,
    )


def test_records_with_wrong_field_count_are_flagged_as_corrupt(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'A,B\r\n1,"x,y"\r\n2\r\n3,z,extra\r\n')

    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "in.csv"), ["a", "b"]), "a", BROKEN_RECORD
    ) == [
        ("1", None),
        ("2", "2"),
        ("3", "3,z,extra"),
    ]


def test_read_csv_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text("b,a\n1,2\n")

    with pytest.raises(BadHeaderError, match="in.csv"):
        read_csv(spark, str(tmp_path / "in.csv"), ["a", "b"]).collect()


def test_large_csv_with_truncated_line_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n0,"cut\n' + f'1,"{"x," * 500}"\n' * 10_000)

    valid_df = read_csv(spark, str(tmp_path / "in.csv"), ["a", "b"]).where("a = '1'")

    assert valid_df.count() == 10_000
    assert valid_df.select(spark_partition_id()).distinct().count() > 1


def test_write_csv_overwrites_only_previous_csv_output(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path / "out"))
    write_csv(spark.range(2), str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), ["id"]).count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(TillhouseError, match="not an earlier CSV output"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_clean_file_rejects_same_input_and_output_path(spark, tmp_path):
    path = str(tmp_path / "my out")
    write_csv(spark.range(3), path)

    with pytest.raises(TillhouseError, match="read from"):
        clean_file(spark, CLICK_EXPORT, path, path)

    assert read_csv(spark, path, ["id"]).count() == 3


@pytest.fixture(params=[by_day("day"), by_month("day")], ids=["by day", "by month"])
def counts(request, warehouse):
    stored_table = warehouse.create(
        Table(BI, "counts", {"day": "date", "n": "int"}, ("day",), request.param)
    )
    rows = [{"day": day, "n": 1} for day in (JULY_1, JULY_2, JULY_3, None)]
    stored_table.replace(create_df(warehouse.spark, stored_table.table, rows))
    return stored_table


def test_replace_by_date_clears_empty_days_and_preserves_other_days(spark, counts):
    replacement_df = create_df(
        spark, counts.table, [{"day": JULY_1, "n": 2}, {"day": JULY_3, "n": 2}]
    )

    counts.replace(replacement_df, [JULY_1, JULY_2])

    assert (
        collect_sorted_tuples(counts.read())
        == collect_sorted_tuples(counts.read_files())
        == [(JULY_1, 2), (JULY_3, 1), (None, 1)]
    )
    assert collect_sorted_tuples(counts.read([JULY_2, JULY_3])) == [(JULY_3, 1)]


def test_full_overwrite_with_empty_df_removes_all_rows_from_files(spark, counts):
    counts.replace(create_df(spark, counts.table, []))

    assert (
        counts.read().count()
        == spark.read.schema("n int").parquet(counts.location).count()
        == 0
    )


def test_failed_write_preserves_existing_rows(spark, counts):
    before = collect_sorted_tuples(counts.read())
    failing_df = spark.range(5).withColumns(
        {"day": lit(JULY_1), "n": when(col("id") > 3, raise_error("boom"))}
    )

    with pytest.raises(Exception, match="boom"):
        counts.replace(failing_df, [JULY_1, JULY_2])

    assert collect_sorted_tuples(counts.read()) == before


def test_swap_moves_rows_and_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.create(CLICKS)
    table.append(
        create_df(
            spark,
            CLICKS,
            [click(1, 1, "2022-07-01"), click(2, 1, "2022-07-02"), click(3, 1, None)],
        )
    )
    unaffected_file = table.read([JULY_2]).select(input_file_name()).first()

    old_df = create_df(spark, CLICKS, [click(1, 1, "2022-07-01"), click(3, 1, None)])
    table.swap(
        old_df,
        create_df(
            spark, CLICKS, [click(1, 1, "2022-07-03"), click(3, 1, "2022-07-03")]
        ),
    )

    assert table.partitions() == {"2022-07-02", "2022-07-03"}
    assert collect_sorted_tuples(table.read([JULY_3]), "event_id") == [
        (make_uuid(1),),
        (make_uuid(3),),
    ]
    assert table.read([JULY_2]).select(input_file_name()).first() == unaffected_file


def test_append_ignores_orphan_files_from_killed_job(spark, warehouse):
    table = warehouse.create(CLICKS)
    table.append(create_df(spark, CLICKS, [click(1, 1, "2022-07-01")]))
    retry_rows = [click(2, 1, "2022-07-01"), click(3, 1, "2022-07-02")]
    # Simulate uncommitted task output and a partition that was never registered in the catalog.
    orphan_paths = [
        "_temporary/0/task_202207010000_0001_m_000000/day=2022-07-01",
        "day=2022-07-02",
    ]
    for row, relative_path in zip(retry_rows, orphan_paths, strict=True):
        orphan_dir = Path(table.location.removeprefix("file:"), relative_path)
        orphan_dir.mkdir(parents=True)
        pq.write_table(
            create_arrow_table([row], CLICKS.ddl), orphan_dir / "part-killed.parquet"
        )

    table.append(create_df(spark, CLICKS, retry_rows))

    assert collect_sorted_tuples(table.read(), "event_id") == [
        (make_uuid(1),),
        (make_uuid(2),),
        (make_uuid(3),),
    ]


def test_next_writer_recovers_interrupted_overwrite_exactly_once(spark, warehouse):
    table = warehouse.create(CLICKS)
    table.append(create_df(spark, CLICKS, [click(1, 1, "2022-07-01")]))
    # Simulate a job killed after removing the old 2 July partition but before moving the staged one into place.
    staging_dir = Path(table.location.removeprefix("file:"), ".spark-staging-killed")
    (staging_dir / "day=2022-07-02").mkdir(parents=True)
    (staging_dir / "_SUCCESS").touch()
    pq.write_table(
        create_arrow_table([click(2, 1, "2022-07-02")], CLICKS.ddl),
        staging_dir / "day=2022-07-02/part-0.parquet",
    )

    assert collect_sorted_tuples(warehouse.take_over(CLICKS).read(), "event_id") == [
        (make_uuid(1),),
        (make_uuid(2),),
    ]

    table.append(create_df(spark, CLICKS, [click(3, 1, "2022-07-02")]))
    assert warehouse.take_over(CLICKS).read().count() == 3


def test_new_catalog_discovers_existing_files(spark, warehouse, counts):
    new_warehouse = Warehouse(spark, warehouse.root, prefix=f"{warehouse.prefix}later_")

    assert_same_rows(new_warehouse.create(counts.table).read(), counts.read())


def test_shard_count_persists_and_upsert_rewrites_only_affected_shards(
    spark, warehouse
):
    warehouse.create(CUSTOMERS).append(
        create_df(spark, CUSTOMERS, [{"customer_id": i} for i in range(200)])
    )
    warehouse[CUSTOMERS].reshard(40)
    reopened_table = Warehouse(
        spark, warehouse.root, prefix=f"{warehouse.prefix}later_"
    ).create(CUSTOMERS)
    files_before = set(reopened_table.read().inputFiles())

    reopened_table.upsert(
        create_df(
            spark, CUSTOMERS, [{"customer_id": i, "gender": "F"} for i in range(3)]
        )
    )

    assert (
        len(files_before) > 30
        and len(files_before - set(reopened_table.read().inputFiles())) <= 3
    )
    assert collect_sorted_tuples(reopened_table.read().groupBy("gender").count()) == [
        ("F", 3),
        (None, 197),
    ]


def mock_cluster_session(
    configured_dir: str | None, dir_history: list[str]
) -> SimpleNamespace:
    """Return a mock cluster session that records ``setCheckpointDir`` calls in ``dir_history``."""
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(reversed(dir_history), None),
        setCheckpointDir=dir_history.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": configured_dir}
    )


@pytest.mark.parametrize(
    ("in_use", "expected"),
    [
        ([], "/shared/work"),
        (["hdfs:/other/1"], "/shared/work"),
        (["hdfs:/shared/work/1"], "hdfs:/shared/work/1"),
    ],
)
def test_cluster_uses_configured_checkpoint_dir(in_use, expected):
    assert get_checkpoint_dir(mock_cluster_session("/shared/work", in_use)) == expected


def test_local_checkpoint_dir_on_cluster_logs_warning(caplog):
    get_checkpoint_dir(mock_cluster_session("file:/scratch", []))

    assert "every machine" in caplog.text


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None, []))
