"""Audit tables that record each load's quarantined rows and affected days.

Entries are keyed by a batch name derived only from the input's content, and are written before the data
changes. A rerun therefore finds its existing entries and neither duplicates nor loses them.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from tillhouse.periods import collect_distinct_days
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe, coalesce_if_single_partition
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import OPS, Table, by_label

QUARANTINE = Table(
    OPS,
    "quarantine",
    {
        "batch": "string",
        "table_name": "string",
        "reason": "string",
        "record": "json",
        "copies": "bigint",
    },
    key=("batch", "reason", "record"),
    partitioning=by_label("batch"),
)

TOUCHED_DAYS = Table(
    OPS,
    "touched_days",
    {"batch": "string", "table_name": "string", "day": "date"},
    key=("batch", "day"),
    partitioning=by_label("batch"),
)


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a JSON object of string values, the format of a quarantine record."""
    fields = ", ".join(f"CAST(`{name}` AS string) AS `{name}`" for name in columns)
    return expr(f"to_json(struct({fields}))")


def compute_batch_name(prefix: str, df: DataFrame) -> str:
    """Return a deterministic batch name from a checksum of the rows, independent of row order and file layout."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    return f"{prefix}-{int(df.agg(checksum).first()[0] or 0) % 2**64:016x}"


def quarantine(
    warehouse: Warehouse, batch: str, table: Table, rejected: DataFrame
) -> dict[str, int]:
    """Quarantine the ``(reason, record)`` rows rejected from ``table`` and return their counts by reason.

    Rows are weighted by the ``copies`` column, if present. Only a batch's first attempt is written, because
    a rerun would reject the previously loaded rows as already stored.
    """
    copy_count = F.sum("copies") if "copies" in rejected.columns else count("*")
    records_df = coalesce_if_single_partition(
        materialize(
            rejected.groupBy("reason", "record").agg(copy_count.alias("copies"))
        )
    )
    reason_counts = (
        records_df.groupBy("reason")
        .agg(F.sum("copies").alias("copies"), count("*").alias("rows"))
        .collect()
    )
    quarantine_table = warehouse.create(QUARANTINE)
    if batch not in quarantine_table.partitions():
        entries_df = records_df.withColumns(
            {"batch": lit(batch), "table_name": lit(table.name)}
        )
        if reason_counts:
            quarantine_table.append(
                entries_df, {batch: sum(row.rows for row in reason_counts)}
            )
        else:
            quarantine_table.add_partition(batch)
    return {row.reason: row.copies for row in reason_counts}


def record_affected_days(
    warehouse: Warehouse, batch: str, table: Table, days: Collection[date]
) -> list[date]:
    """Record the ``days`` that a batch changes in ``table``. Return them merged with those of earlier attempts."""
    days_table = warehouse.create(TOUCHED_DAYS)
    is_rerun = batch in days_table.partitions()
    previous_days = (
        collect_distinct_days(days_table.read().where(col("batch") == batch), "day")
        if is_rerun
        else []
    )
    affected_days = sorted({*previous_days, *days})
    if affected_days != previous_days:
        entries_df = create_small_dataframe(
            warehouse.spark,
            [(batch, table.name, day) for day in affected_days],
            TOUCHED_DAYS.ddl,
        )
        days_table.replace_partitions(entries_df, [batch], {batch: len(affected_days)})
    return affected_days
