"""Sink and checkpoint helpers shared by the streaming jobs."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.scratch import materialize
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

# The column that records which micro-batch wrote each row.
BATCH_ID = "batch_id"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that maintains ``target`` by passing each micro-batch's new or updated rows to ``process_batch``.

    ``every`` is the trigger interval, such as ``"10 minutes"``. Without it, the query processes all available
    data and stops. A restarted query resumes from its checkpoint, which is stored under the warehouse root.
    """
    warehouse.take_over(target)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", get_checkpoint_dir(warehouse, target))
        .trigger(**trigger)
        .start()
    )


def get_checkpoint_dir(warehouse: Warehouse, target: Table) -> str:
    """Return the checkpoint directory of the job that maintains ``target``. Dropping the table resets the job."""
    generation = warehouse[target].generation()
    return f"{warehouse.root}/streams/{target.name}" + (
        f"-{generation}" if generation else ""
    )


def log_changes(
    changelog: StoredTable, changes: DataFrame, batch_id: int, compact_every: int
) -> None:
    """Upsert full rows into a changelog partitioned by micro-batch, writing only the changed rows.

    Readers deduplicate with :func:`get_latest_rows`. Every ``compact_every`` batches, all partitions are
    compacted into the current batch's partition.
    """
    batch = changes.withColumn(BATCH_ID, lit(batch_id).cast("bigint")).select(
        *changelog.table.columns
    )
    if (batch_id + 1) % compact_every:
        changelog.replace_partitions(materialize(batch), [])
    else:
        latest = get_latest_rows(
            changelog.read().union(batch), changelog.table
        ).withColumn(BATCH_ID, lit(batch_id))
        changelog.replace(materialize(latest))


def get_latest_rows(changelog_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest row for each key in a changelog written by :func:`log_changes`."""
    key = [name for name in table.key if name != BATCH_ID]
    values = struct(*(name for name in table.columns if name not in table.key))
    return (
        changelog_df.groupBy(*key)
        .agg(max_by(values, BATCH_ID).alias("latest"))
        .select(*key, "latest.*")
    )


def append_idempotent(
    target: StoredTable, df: DataFrame, batch_id: int, days: Collection[date]
) -> None:
    """Append a micro-batch, skipping rows written by an earlier attempt. All rows must fall on ``days``."""
    batch = df.withColumn(BATCH_ID, lit(batch_id).cast("bigint")).select(
        *target.table.columns
    )
    already_written = target.read(days).where(col(BATCH_ID) == batch_id)
    target.append(
        batch if already_written.count() == 0 else batch.exceptAll(already_written)
    )
