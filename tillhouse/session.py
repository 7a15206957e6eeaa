"""Spark session setup and helpers for running jobs concurrently.

The settings below affect only performance and housekeeping, never results.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.scratch import is_local_mode

T = TypeVar("T")

_MIN_ROWS_PER_TASK = 10_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_for_local_mode(spark)
    return spark


def tune_for_local_mode(spark: SparkSession) -> list[str]:
    """In local mode, default to one shuffle partition per core and driver-side file listing.

    Explicitly configured values are preserved. Returns the config keys that were set.
    """
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
    }
    unset_keys = [
        key
        for key in local_defaults
        if is_local_mode(spark) and spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, local_defaults[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks for ``row_count`` rows, capped at the shuffle partition count."""
    return min(row_count // _MIN_ROWS_PER_TASK + 1, get_shuffle_partitions(spark))


def coalesce_if_single_partition(df: DataFrame) -> DataFrame:
    """Tell the planner when a materialized DataFrame has one partition, so aggregations avoid a shuffle."""
    return df.coalesce(1) if df.rdd.getNumPartitions() == 1 else df


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently. All jobs finish before any exception is propagated."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, embedded in the plan so that no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
