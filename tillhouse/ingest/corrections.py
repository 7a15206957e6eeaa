"""Apply re-sent orders as corrections to the timestamp and payment status of existing orders."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tillhouse.functions.cells import cast_or_null
from tillhouse.ingest.journal import compute_batch_name, record_affected_days
from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.periods import collect_distinct_days
from tillhouse.scratch import materialize, temporary_stashes
from tillhouse.sources.exports import TRANSACTION_EXPORT
from tillhouse.sources.records import BROKEN_RECORD
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import TRANSACTIONS

log = logging.getLogger(__name__)


def get_consistent_corrections(raw_df: DataFrame) -> DataFrame:
    """Return ``new_time`` and ``new_status`` for each order whose valid correction rows do not conflict."""
    parsed_df = raw_df.select(
        cast_or_null("booking_id", "uuid").alias("booking_id"),
        cast_or_null("created_at", "timestamp_ntz").alias("new_time"),
        TRANSACTION_EXPORT.cell("payment_status").alias("new_status"),
    )
    valid_df = parsed_df.dropna(subset=["booking_id", "new_time"])
    return deduplicate_by_key(valid_df, "booking_id").where("agreed").drop("agreed")


def merge_corrections(warehouse: Warehouse, path: str) -> list[date]:
    """Update existing orders from the CSV at ``path``, ignoring unmatched booking IDs.

    Returns the days whose marts are now stale: the old and new dates of each changed order. The lookup
    scans only three columns of the table, and only the affected day partitions are rewritten.
    """
    warehouse.require([TRANSACTIONS])
    orders_table = warehouse.take_over(TRANSACTIONS)
    with temporary_stashes(warehouse.spark):
        raw_df = TRANSACTION_EXPORT.read(warehouse.spark, path).where(
            col(BROKEN_RECORD).isNull()
        )
        corrections_df = materialize(get_consistent_corrections(raw_df))
    existing_df = semi_join_on_ids(
        orders_table.read().select("booking_id", "created_at", "payment_status"),
        corrections_df,
        "booking_id",
    )
    matched_df = existing_df.join(corrections_df, "booking_id")
    changes_df = materialize(
        matched_df.where(
            "NOT (created_at <=> new_time AND payment_status <=> new_status)"
        )
    )

    timestamps_df = changes_df.select(
        explode(array("created_at", "new_time")).alias("time")
    )
    stale_days = record_affected_days(
        warehouse,
        compute_batch_name("corrections", corrections_df),
        TRANSACTIONS,
        collect_distinct_days(timestamps_df, "time"),
    )
    # Deduplicate because an interrupted run may have left an order in both its old and new partitions.
    corrected_df = (
        semi_join_on_ids(orders_table.read_around(changes_df), changes_df, "booking_id")
        .join(changes_df.select(*corrections_df.columns), "booking_id")
        .withColumns(
            {"created_at": col("new_time"), "payment_status": col("new_status")}
        )
        .dropDuplicates(["booking_id"])
    )
    orders_table.swap(changes_df, materialize(corrected_df))
    log.info(
        "corrections leave the marts stale on: %s",
        ", ".join(map(str, stale_days)) or "no day",
    )
    return stale_days
