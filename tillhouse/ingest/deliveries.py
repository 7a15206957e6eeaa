"""Validate and parse deliveries before they are loaded.

Landing lines hold the raw text of multiple deliveries: ``delivery_id``, ``file_name``, ``line_no``, ``line``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    forall,
    inline,
    lit,
    lower,
    struct,
    when,
)

from tillhouse.errors import BadHeaderError, MissingInputError
from tillhouse.ingest.journal import to_json_record, compute_batch_name, quarantine
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.exports import EXPORTS, Export
from tillhouse.sources.records import (
    BROKEN_RECORD,
    cell_values,
    is_well_formed,
    split_cells,
)
from tillhouse.sources.warehouse import Warehouse

MALFORMED_LINE = "malformed_line"


def read_delivery(spark: SparkSession, landing_dir: str) -> dict[Export, DataFrame]:
    """Read a delivery's four files. Raise an error listing any that are missing, zero-byte or have a bad header."""
    if missing_files := [
        export.file_name
        for export in EXPORTS
        if not files.exists(spark, export.path_in(landing_dir))
    ]:
        raise MissingInputError("files", missing_files)
    records_by_export, bad_header_files = {}, []

    def read_export(export: Export) -> None:
        try:
            records_by_export[export] = export.read(spark, export.path_in(landing_dir))
        except BadHeaderError as error:
            bad_header_files.extend(error.names)

    run_concurrently(spark, [partial(read_export, export) for export in EXPORTS])
    if bad_header_files:
        raise BadHeaderError(bad_header_files)
    return records_by_export


def check_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the record count and status (ok, missing, bad header or empty) per delivery and required file."""
    checks_df = lines_df.groupBy("delivery_id").agg(
        array(*map(_check_file, EXPORTS)).alias("files")
    )
    is_ready = forall("files", lambda file: file["status"] == "ok")
    return checks_df.select(
        "delivery_id", inline("files"), is_ready.alias("delivery_ready")
    )


def split_records(lines_df: DataFrame, export: Export) -> DataFrame:
    """Parse an export's lines into its columns by position, without trimming.

    A line with an unclosed quote or the wrong number of fields goes to ``broken_record``, with null fields.
    """
    line = col("line")
    is_malformed = col("malformed")
    parsed_df = _records(lines_df, export).withColumn(
        "cells", when(~is_malformed, split_cells(line))
    )
    broken_record = when(is_malformed, line).alias(BROKEN_RECORD)
    return parsed_df.select(
        "delivery_id",
        "file_name",
        "line_no",
        *cell_values(export.columns),
        broken_record,
    )


def scan_lines(lines_df: DataFrame, export: Export) -> DataFrame:
    """Parse lines like :func:`split_records`, with a ``malformed`` flag in place of the broken record's text."""
    is_malformed = col(BROKEN_RECORD).isNotNull().alias("malformed")
    return split_records(lines_df, export).select(
        "delivery_id", "line_no", is_malformed, *export.columns
    )


def quarantine_malformed(
    warehouse: Warehouse, lines_df: DataFrame, export: Export
) -> None:
    """Quarantine an export's malformed lines with their delivery ID, file name, line number and text."""
    record = to_json_record(["delivery_id", "file_name", "line_no", "line"]).alias(
        "record"
    )
    malformed_df = _records(lines_df, export).where("malformed")
    rejected_df = materialize(
        malformed_df.select(lit(MALFORMED_LINE).alias("reason"), record)
    )
    quarantine(
        warehouse, compute_batch_name("landed", rejected_df), export.table, rejected_df
    )


def _is_record(export: Export) -> Column:
    return (
        (col("file_name") == export.file_name)
        & (col("line_no") > 1)
        & (col("line") != "")
    )


def _records(lines_df: DataFrame, export: Export) -> DataFrame:
    return lines_df.where(_is_record(export)).withColumn(
        "malformed", ~is_well_formed(col("line"), len(export.columns))
    )


def _check_file(export: Export) -> Column:
    in_file = col("file_name").eqNullSafe(export.file_name)
    is_header = (
        in_file & (col("line_no") == 1) & (lower("line") == ",".join(export.columns))
    )
    record_count = count_if(_is_record(export))
    status = (
        when(~bool_or(in_file), "missing")
        .when(count_if(is_header) == 0, "bad_header")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return struct(
        lit(export.file_name).alias("file_name"),
        record_count.alias("record_count"),
        status.alias("status"),
    )
