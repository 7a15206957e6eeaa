"""An index from event ids to day partitions, so that a micro-batch avoids a full scan of the click table.

The index tracks the click table's data files. New files from any writer are indexed before the next lookup,
and a file is marked as indexed only after its ids are written. Entries can be stale, so a lookup only
returns candidate partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CLICKS, OPS, Partitioning, Table, by_shard

EVENT_DAYS = Table(
    OPS,
    "event_days",
    {"event_id": "uuid", "day": "date"},
    key=("event_id", "day"),
    partitioning=Partitioning("event_id", "prefix", "string", "left(event_id, 1)"),
    sorted_by=("event_id",),
)

INDEXED_FILES = Table(
    OPS,
    "indexed_click_files",
    {"file": "string"},
    key=("file",),
    partitioning=by_shard("file", 1),
)

# Up to this many ids are pushed down as a scan filter, enabling partition pruning and page skipping.
_MAX_PUSHDOWN_IDS = 1000
_UPDATES_BETWEEN_MERGES = 64


def find_existing_clicks(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return stored clicks whose id is in the materialized ``events``, scanning only the candidate partitions."""
    _refresh_index(warehouse)
    index = warehouse[EVENT_DAYS]
    ids = [
        row.event_id for row in events.select("event_id").take(_MAX_PUSHDOWN_IDS + 1)
    ]
    if len(ids) <= _MAX_PUSHDOWN_IDS:
        entries = index.read_partitions({event_id[0] for event_id in ids}).where(
            col("event_id").isin(ids)
        )
    else:
        entries = semi_join_on_ids(index.read(), events, "event_id")
    entries = materialize(entries.withColumnRenamed("day", "event_time"))
    return semi_join_on_ids(warehouse[CLICKS].read_around(entries), entries, "event_id")


def _refresh_index(warehouse: Warehouse) -> None:
    spark = warehouse.spark
    index = warehouse.take_over(EVENT_DAYS)
    manifest = warehouse.take_over(INDEXED_FILES)
    current_files = set(warehouse[CLICKS].read().inputFiles())
    if not (added := current_files - {row.file for row in manifest.read().collect()}):
        return
    index.append(
        spark.read.schema(CLICKS.ddl)
        .parquet(*added)
        .select("event_id", to_date("event_time").alias("day"))
    )
    if len(manifest.read().inputFiles()) < _UPDATES_BETWEEN_MERGES:
        manifest.append(create_small_dataframe(spark, zip(added), INDEXED_FILES.ddl))
    else:
        index.replace(materialize(index.read().distinct()))
        manifest.replace(
            create_small_dataframe(spark, zip(current_files), INDEXED_FILES.ddl)
        )
