"""Tests for landing areas with many small files. All file names and contents are synthetic."""

import gzip
import uuid
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.support import collect_sorted_tuples, write_snapshot
from tillhouse.ingest.landing import read_landing_lines
from tillhouse.sources import text_files
from tillhouse.sources.files import packing_small_files
from tillhouse.sources.records import read_text_lines
from tillhouse.sources.snapshot import LANDING_LINES_SCHEMA, Snapshot

FILE_KEY = ["delivery_id", "file_name"]
COLUMNS = [*FILE_KEY, "line_no", "line"]


def land(spark, directory: Path, lines: list[tuple]) -> Path:
    snapshot = write_snapshot(
        directory,
        landing_lines=[dict(zip(COLUMNS, line, strict=True)) for line in lines],
    )
    return Path(urlsplit(Snapshot(spark, snapshot).land()).path)


def deliver(landing_dir: Path, num_deliveries: int) -> str:
    for delivery_id in range(num_deliveries):
        (landing_dir / str(delivery_id)).mkdir(parents=True)
        (landing_dir / str(delivery_id) / "products.csv").write_text(
            f"id\n{delivery_id}\n"
        )
    return str(landing_dir)


def read_file_contents(landing_dir: Path) -> dict[Path, bytes]:
    contents = defaultdict(bytes)
    for part_file in sorted(landing_dir.rglob("part-*")):
        contents[part_file.parent.relative_to(landing_dir)] += part_file.read_bytes()
    return contents


def test_landing_writes_only_delivered_files(spark, tmp_path):
    landing_dir = land(
        spark,
        tmp_path,
        [(delivery_id, "products.csv", 1, "id") for delivery_id in range(20)],
    )

    assert [path.read_bytes() for path in landing_dir.rglob("*") if path.is_file()] == [
        b"id\n"
    ] * 20


def test_large_file_is_split_across_tasks_and_preserves_line_order(
    spark, as_on_a_cluster, tmp_path
):
    lines = [
        (7, "products.csv", line_no, f"{line_no},{'é' * 100}")
        for line_no in range(5000, 0, -1)
    ]

    landing_dir = land(spark, tmp_path, lines)
    (content,) = read_file_contents(landing_dir).values()
    (landing_dir / "8").mkdir()
    (landing_dir / "8" / "products.csv").write_bytes(content)

    assert len(list(landing_dir.rglob("part-*"))) > 1
    expected = sorted(
        (delivery_id, *line[1:]) for delivery_id in "78" for line in lines
    )
    assert (
        collect_sorted_tuples(read_landing_lines(spark, str(landing_dir))) == expected
    )


@pytest.mark.parametrize("is_local", [True, False])
def test_write_lines_matches_spark_partition_layout(
    spark, tmp_path, monkeypatch, is_local
):
    file_names = [
        "products.csv",
        "../../up",
        "a b+c%2F:=.gz",
        "_hidden",
        "日本",
        "",
        None,
    ]
    texts = ['a,"b', "", None, " ü\r"]
    rows = [
        (*file, *line) for file in enumerate(file_names) for line in enumerate(texts)
    ]
    lines_df = spark.createDataFrame(rows, LANDING_LINES_SCHEMA)
    sorted_df = (
        lines_df.coalesce(1).sortWithinPartitions(*FILE_KEY, "line_no").drop("line_no")
    )
    sorted_df.write.partitionBy(*FILE_KEY).text(str(tmp_path / "expected"))
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    base_path = tmp_path if is_local else f"viewfs://{mount_table}/in"
    monkeypatch.setattr(
        text_files, "new_folder", lambda _, label: f"{base_path}/{label}"
    )

    text_files.write_lines(lines_df, "new area", by=FILE_KEY, order="line_no")

    assert len(read_file_contents(tmp_path / "new area")) == len(file_names)
    assert read_file_contents(tmp_path / "new area") == read_file_contents(
        tmp_path / "expected"
    )


def test_read_lines_matches_spark_text_reader_for_small_files(spark, tmp_path):
    bom = "\ufeff".encode()
    texts = [
        b"",
        b"\n",
        b"a",
        b"a\n\n",
        b"\na\r\nb\rc\r",
        b"a\xe9\n\0b",
        bom,
        bom + b"\n",
        bom * 2 + b"a\n" + bom,
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"file {index}.csv").write_bytes(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (tmp_path / "long.csv").write_bytes(b"a" * (text_files.MAX_WHOLE_FILE_BYTES + 1))

    def collect_sorted_by_block(lines_df) -> list:
        return sorted(
            lines_df.selectExpr("file", "block", "make_valid_utf8(line)").collect(),
            key=lambda row: row[:2],
        )

    assert collect_sorted_by_block(
        text_files.read_lines(spark, str(tmp_path))
    ) == collect_sorted_by_block(read_text_lines(spark.read, str(tmp_path)))


def test_empty_landing_area_returns_no_lines(spark, tmp_path):
    assert read_landing_lines(spark, str(land(spark, tmp_path, []))).isEmpty()


def test_only_non_hidden_directories_are_read_as_deliveries(spark, tmp_path):
    for name in ("week 1+%", "delivery_id=2", "no bytes", "_hidden", ".hidden"):
        (tmp_path / name).mkdir()
    (tmp_path / "week 1+%" / "products.csv").write_text("id\n")
    (tmp_path / "no bytes" / "products.csv").touch()
    (tmp_path / "notes.txt").write_text("hello\n")
    (tmp_path / "done").touch()

    assert collect_sorted_tuples(read_landing_lines(spark, str(tmp_path))) == [
        ("2", None, None, None),
        ("no bytes", None, None, None),
        ("week 1+%", "products.csv", 1, "id"),
    ]


def test_collected_rows_and_tasks_do_not_scale_with_delivery_count(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    dataframe_cls = type(spark.range(0))
    collected = []

    def spy_collect(df, collect=dataframe_cls.collect):
        collected.append(collect(df))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)

    def measure_read_cost(num_deliveries: int) -> tuple[int, int]:
        collected.clear()
        landing_dir = deliver(tmp_path / str(num_deliveries), num_deliveries)
        sc.setLocalProperty("spark.jobGroup.id", landing_dir)
        try:
            assert (
                read_landing_lines(spark, landing_dir)
                .where("line_no = 2 AND line = delivery_id")
                .count()
                == num_deliveries
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(landing_dir)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
        return sum(map(len, collected)), max(info.numTasks for info in stage_infos)

    (baseline_rows, baseline_tasks), (num_rows, num_tasks) = measure_read_cost(
        10
    ), measure_read_cost(1500)
    assert num_rows == baseline_rows
    assert num_tasks <= 2 * max(baseline_tasks, sc.defaultParallelism)


def test_small_file_packing_preserves_session_config(spark):
    open_cost_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(open_cost_key, "1m")
    before = spark.conf.getAll
    try:
        with packing_small_files(spark):
            assert spark.conf.get(open_cost_key) == "1m"
        assert spark.conf.getAll == before
    finally:
        spark.conf.unset(open_cost_key)
