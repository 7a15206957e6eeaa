"""Load a landing area with one directory per delivery, each expected to contain the four CSV files.

Multiline records are not supported here. A large file may be a directory of part files, ordered by name.
Directories may also use Hive-style partition names, such as ``delivery_id=7/file_name=products.csv``.
"""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    url_decode,
)

from tillhouse.ingest import loads
from tillhouse.ingest.cleaning import OUTSIDE_PERIOD, clean
from tillhouse.ingest.deliveries import check_deliveries, split_records
from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.periods import ALL_TIME, Period
from tillhouse.scratch import materialize, materialize_as_parquet, temporary_stashes
from tillhouse.session import create_small_dataframe
from tillhouse.sources import files
from tillhouse.sources.exports import Export, load_in_dependency_order
from tillhouse.sources.records import BROKEN_RECORD, without_line_end
from tillhouse.sources.text_files import read_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT_TABLES

_FILE_KEY = ["delivery_id", "file_name"]

log = logging.getLogger(__name__)


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every ``line`` in a landing area with its ``delivery_id``, ``file_name`` and ``line_no``.

    A delivery with no lines gets one row with a null file name, so it still appears in the result.
    """
    root = files.qualify_path(spark, landing_dir)
    path_segments = split("file", "/+")
    root_depth = len([segment for segment in root.split("/") if segment])
    part_path = array_join(F.slice("steps", root_depth + 3, size("steps")), "/")
    location_columns = {
        "file": array_join(F.slice("steps", root_depth + 1, 2), "/"),
        "block": format_string("%s %020d", part_path, "block"),
        "position": monotonically_increasing_id(),
    }
    with files.packing_small_files(spark):
        raw_df = materialize_as_parquet(
            read_lines(spark, root)
            .withColumn("steps", path_segments)
            .withColumns(location_columns)
            .drop("steps"),
            "landed",
        )
    delivery_dir = url_decode(
        replace(substring_index("file", "/", 1), lit("+"), lit("%2B"))
    )
    lines_df = _add_line_numbers(raw_df.where(col("file").contains("/"))).select(
        _extract_partition_value("delivery_id", delivery_dir),
        _extract_partition_value("file_name", substring_index("file", "/", -1)),
        "line_no",
        without_line_end(col("line")).alias("line"),
    )
    # Repartition to avoid skew: Spark assigns files by size, which would put all lines of one export in a few tasks.
    lines_df = materialize_as_parquet(
        lines_df.repartition("delivery_id", "line_no"), "numbered"
    )
    return lines_df.unionByName(
        _find_empty_deliveries(lines_df, root), allowMissingColumns=True
    )


def load_landing(
    warehouse: Warehouse, landing_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Load all ready deliveries together, skip the others, and return a record count reconciliation.

    A delivery is ready if all four files have a valid header and at least one record; a zero-byte file counts
    as missing. The result has one row per delivery and required file, counting records as ``malformed``,
    ``outside`` the period, ``accepted`` (including exact duplicates) or ``rejected``. Malformed and rejected
    records are quarantined with their delivery ID and file name. If no delivery is ready, no table changes.
    """
    with temporary_stashes(warehouse.spark):
        lines_df = read_landing_lines(warehouse.spark, landing_dir)
        checks_df = materialize(check_deliveries(lines_df))
        ready_count, invalid_count = checks_df.agg(
            count_if("delivery_ready"), count_if(col("status") != "ok")
        ).first()
        if invalid_count:
            log.warning(
                "%d file(s) are missing, misheaded or empty, and hold back their deliveries",
                invalid_count,
            )
        ready_lines_df = semi_join_on_ids(
            lines_df,
            checks_df.where("delivery_ready"),
            "delivery_id",
            spread_by="line_no",
        )

        load_export = partial(
            _load_export, warehouse, checks_df, ready_lines_df, period, ready_count > 0
        )
        return materialize(
            reduce(
                DataFrame.unionByName,
                load_in_dependency_order(warehouse.spark, load_export),
            )
        )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to materialized lines whose ``position`` is consecutive within each ``block`` of a ``file``.

    Every file has at least one block, so there are too many to collect. The window runs over one row per block.
    """
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.max("position").alias("last"), count("*").alias("lines")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("last")
    joined_df = lines_df.join(
        blocks_df.select("file", "block", line_offset.alias("shift")), ["file", "block"]
    )
    return joined_df.withColumn("line_no", expr("position + shift"))


def _find_empty_deliveries(lines_df: DataFrame, root: str) -> DataFrame:
    """Return the IDs of non-hidden directories in ``root`` with no lines. Only unmatched names need ``is_dir``."""
    spark = lines_df.sparkSession
    names = [
        (name,)
        for name in files.list_dir(spark, root)
        if not name.startswith((".", "_"))
    ]
    delivery_id = _extract_partition_value("delivery_id", col("name"))
    known_ids_df = lines_df.select("delivery_id").distinct()
    unmatched_df = (
        create_small_dataframe(spark, names, "name string")
        .select("name", delivery_id)
        .join(known_ids_df, "delivery_id", "anti")
    )
    empty_dirs = [
        (row.name,)
        for row in unmatched_df.collect()
        if files.is_dir(spark, f"{root}/{row.name}")
    ]
    return create_small_dataframe(spark, empty_dirs, "name string").select(delivery_id)


def _extract_partition_value(column: str, path_segment: Column) -> Column:
    return regexp_replace(path_segment, f"^{column}=", "").alias(column)


def _load_export(
    warehouse: Warehouse,
    checks_df: DataFrame,
    ready_lines_df: DataFrame,
    period: Period,
    any_ready: bool,
    export: Export,
) -> DataFrame:
    table = export.table
    records_df = export.with_nulls(
        split_records(ready_lines_df, export).drop("line_no")
    )
    if table in FACT_TABLES:
        records_df = materialize_as_parquet(
            clean(records_df, export, period), "cleaned"
        )
        cleaned_df = records_df.where("kept").select(*_FILE_KEY, *table.columns)
        issues_df = records_df.where("record IS NOT NULL")
        validation = loads.validate_for_table(
            warehouse,
            table,
            cleaned_df,
            issues_df.select("reason", "record"),
            _FILE_KEY,
        )
        is_outside_period = col("reason") == OUTSIDE_PERIOD
    else:
        validation = loads.validate_for_table(
            warehouse, table, records_df, origin=_FILE_KEY
        )
        is_outside_period = lit(False)
    if any_ready:
        loads.store(warehouse, table, validation)

    dropped_counts_df = records_df.groupBy(*_FILE_KEY).agg(
        count(BROKEN_RECORD).alias("malformed_records"),
        count_if(is_outside_period).alias("outside_records"),
    )
    accepted_counts_df = validation.accepted_copies.groupBy(*_FILE_KEY).agg(
        F.sum("copies").alias("accepted_records")
    )
    export_checks_df = checks_df.where(col("file_name") == export.file_name)
    counts_df = (
        export_checks_df.join(dropped_counts_df, _FILE_KEY, "left")
        .join(accepted_counts_df, _FILE_KEY, "left")
        .fillna(0)
    )
    rejected_count = expr(
        "IF(delivery_ready, record_count - malformed_records - outside_records - accepted_records, 0)"
    )
    return counts_df.select(
        *_FILE_KEY,
        "status",
        "delivery_ready",
        "record_count",
        "malformed_records",
        "outside_records",
        "accepted_records",
        rejected_count.alias("rejected_records"),
        lit(warehouse[table].read().count()).cast("bigint").alias("table_rows"),
    )
