"""Clean the click and order exports. Values remain strings, and rows are cleaned without a shuffle."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, ifnull, lit, to_date, when

from tillhouse.errors import DirtyDataError
from tillhouse.functions.carts import CART, EMPTY_CART
from tillhouse.functions.cells import cast_or_null
from tillhouse.functions.literals import literal_to_json
from tillhouse.functions.measures import NO_PROMO
from tillhouse.functions.payloads import PAYLOAD
from tillhouse.ingest.journal import to_json_record
from tillhouse.periods import ALL_TIME, Period
from tillhouse.scratch import materialize_as_parquet
from tillhouse.sources.exports import Export
from tillhouse.sources.files import check_no_path_overlap, write_csv
from tillhouse.sources.records import BROKEN_RECORD

INVALID_TIME = "invalid_time"
OUTSIDE_PERIOD = "outside_period"
CART_REPLACED = "cart_replaced"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Records dropped or repaired during cleaning, as ``reason`` and ``record`` columns, with counts per reason.

    ``outside`` counts the well-formed records that were filtered out for being outside the period.
    """

    issues: DataFrame
    counts: dict[str, int]
    outside: int


def clean(raw_df: DataFrame, export: Export, period: Period) -> DataFrame:
    """Repair clicks or orders whose missing values are already null, adding a ``reason`` to dropped or altered rows.

    Payloads and carts are converted to JSON, and missing promo codes get a default. An unparseable cart becomes
    ``[]``, because ``{}`` would fail the mart build for that day. ``kept`` flags the records to retain,
    and ``record`` holds the original values of those reported as issues.
    """
    day = to_date(cast_or_null(export.time, "timestamp_ntz"))
    reason = when(col(BROKEN_RECORD).isNotNull(), BROKEN_RECORD).when(
        col("day").isNull(), INVALID_TIME
    )
    reason = reason.when(
        expr(f"day NOT BETWEEN DATE '{period.first}' AND DATE '{period.last}'"),
        OUTSIDE_PERIOD,
    )
    if CART in export.columns:
        literal_column = CART
        reason = reason.when(col("json").isNull(), CART_REPLACED)
        repaired_columns = {
            CART: ifnull("json", lit(EMPTY_CART)),
            "promo_code": ifnull("promo_code", lit(NO_PROMO)),
        }
    else:
        literal_column = PAYLOAD
        repaired_columns = {PAYLOAD: ifnull("json", lit("{}"))}

    flagged_df = raw_df.withColumns(
        {"day": day, "json": literal_to_json(col(literal_column))}
    ).withColumn("reason", reason)
    audit_columns = {
        "kept": col("reason").isNull() | (col("reason") == CART_REPLACED),
        "record": when(col("reason") != OUTSIDE_PERIOD, to_json_record(raw_df.columns)),
    }
    return (
        flagged_df.withColumns(audit_columns)
        .withColumns(repaired_columns)
        .drop("day", "json")
    )


def convert_payload_to_json(clicks_df: DataFrame) -> DataFrame:
    """Convert each payload from a Python literal to JSON, defaulting to ``{}`` if it is missing or unparseable."""
    return clicks_df.withColumn(
        PAYLOAD, coalesce(literal_to_json(col(PAYLOAD)), lit("{}"))
    )


def clean_file(
    spark: SparkSession,
    export: Export,
    source_path: str,
    target_path: str,
    period: Period = ALL_TIME,
    strict: bool = False,
) -> CleaningReport:
    """Clean the click or order CSV at ``source_path`` and write it to ``target_path``. See :func:`write_cleaned`."""
    check_no_path_overlap(spark, source_path, target_path)
    return write_cleaned(
        export.read(spark, source_path), export, target_path, period, strict
    )


def write_cleaned(
    raw_df: DataFrame,
    export: Export,
    target_path: str,
    period: Period,
    strict: bool = False,
) -> CleaningReport:
    """Overwrite the CSV at ``target_path`` with the cleaned records in ``period``, in warehouse column order.

    Corrupt records, invalid timestamps and replaced carts are reported. With ``strict``, any of them raises
    an error before ``target_path`` is modified.
    """
    cleaned_df = materialize_as_parquet(clean(raw_df, export, period), "cleaned")
    issue_counts = dict(
        cleaned_df.where("reason IS NOT NULL").groupBy("reason").count().collect()
    )
    outside_period_count = issue_counts.pop(OUTSIDE_PERIOD, 0)
    if issue_counts and strict:
        raise DirtyDataError(f"{export.file_name} needs repairs: {issue_counts}")
    write_csv(cleaned_df.where("kept").select(*export.table.columns), target_path)
    if issue_counts or outside_period_count:
        log.warning(
            "cleaning %s: %d outside the period; dropped or repaired: %s",
            export.file_name,
            outside_period_count,
            issue_counts,
        )
    return CleaningReport(
        cleaned_df.where("record IS NOT NULL").select("reason", "record"),
        issue_counts,
        outside_period_count,
    )
