"""Read and write operations for a partitioned Parquet table in the catalog.

Every write is an append or a dynamic partition overwrite. Spark stages the new files and commits them
only after all tasks succeed, so a job that fails or loses executors leaves the existing data intact.
The commit itself is not atomic, so a job completes any interrupted commit before it starts.
"""

import math
import posixpath
import secrets
from collections.abc import Collection, Iterable
from datetime import date
from functools import cached_property, reduce
from itertools import accumulate
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tillhouse.periods import Period, is_on_days
from tillhouse.session import create_small_dataframe
from tillhouse.sources import files
from tillhouse.tables import Partitioning, Table, by_shard

# A partition is identified by its value as a string, or None for the null partition.
Partition = str | None
PartitionSizes = dict[Partition, int]

_MAX_ROWS_PER_TASK = 4_000_000
_MIN_ROWS_PER_TASK = 10_000

# Opening and committing a file takes about as long as writing this many rows.
_MIN_ROWS_PER_FILE = 2_500

# Hadoop commits every completed task in the staging folder for this attempt ID, which always defaults to 0.
_STAGING_ID_SETTING = "mapreduce.job.application.attempt.id"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or ``NULL`` for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


class StoredTable:
    """A partitioned Parquet table in a warehouse.

    Unless ``sizes`` is provided, write methods first count the rows per partition to size the write.
    Materialize DataFrames that are expensive to compute before passing them in.
    """

    def __init__(self, spark: SparkSession, table: Table, name: str, location: str):
        self.spark = spark
        self.table = table
        self.name = name
        self.location = location

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Register the table and recover any partitions written by an earlier session."""
        types = {**self.table.spark_types, self._layout.column: self._layout.type}
        columns = ", ".join(
            f"`{name}` {data_type}" for name, data_type in types.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (`{self._layout.column}`) "
            f"LOCATION {sql_literal(self.location)}"
        )
        if files.exists(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)
        else:
            files.make_dirs(self.spark, self.location)

    def finish_interrupted_overwrite(self) -> None:
        """Commit the remaining staged partitions of an overwrite whose application was killed mid-commit.

        Spark writes ``_SUCCESS`` to the staging folder before the first move and deletes the folder after the last.
        Only the table's sole writer may call this, since another writer's overwrite could still be in progress.
        """
        for marker in files.glob_paths(
            self.spark, f"{self.location}/.spark-staging-*/_SUCCESS"
        ):
            staging_dir = posixpath.dirname(marker)
            if not files.exists(self.spark, f"{staging_dir}/_FINISHED"):
                if pending_paths := files.glob_paths(
                    self.spark, f"{staging_dir}/{self._layout.column}=*"
                ):
                    staged_df = (
                        self.spark.read.schema(self.table.ddl)
                        .option("basePath", staging_dir)
                        .parquet(*pending_paths)
                    )
                    self.replace_partitions(staged_df, [])
                self.spark.catalog.recoverPartitions(self.name)
                files.make_dirs(self.spark, f"{staging_dir}/_FINISHED")

    def drop(self) -> None:
        """Delete the table's data and drop it from the catalog."""
        if self.exists():
            self._note("dropped", 1)
            self._clear(self.partitions())
            self.spark.sql(f"DROP TABLE {self.name}")

    def generation(self) -> int:
        """Return how many times the table has been dropped. Job state about its rows is valid for one generation."""
        return len(self._noted("dropped"))

    def reshard(self, num_shards: int) -> None:
        """Rewrite a hash-partitioned table into ``num_shards`` partitions and persist the count. Rerun if interrupted.

        An upsert rewrites every affected shard, so the shard count should grow with the table.
        """
        if self._layout.shards is None or num_shards < 1:
            raise ValueError(f"{self.name} cannot have {num_shards} shards")
        self._layout = by_shard(self._layout.source, num_shards)
        self.replace(self.read().dropDuplicates(list(self.table.key)))
        self._note("shards", num_shards)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (unquote(row.partition.partition("=")[2]) for row in partition_rows)
        return {None if value == _NULL_PARTITION else value for value in values}

    def add_partition(self, partition: str) -> None:
        """Register a partition in the catalog, even if it is empty."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {self._clause(partition)}"
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to ``days`` with partition pruning."""
        df = self.spark.table(self.name)
        if days is not None:
            if isinstance(days, Period):
                partition_dates = Period(
                    date.fromisoformat(*self._partitions_of_days([days.first])),
                    days.last,
                )
            else:
                partition_dates = set(
                    map(date.fromisoformat, self._partitions_of_days(days))
                )
            df = df.where(
                is_on_days(self._layout.column, partition_dates)
                & is_on_days(self._layout.source, days)
            )
        return df.select(*self.table.columns)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions."""
        return (
            self.spark.table(self.name)
            .where(self._is_in(partitions))
            .select(*self.table.columns)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read every partition that a row of ``df`` maps to."""
        return self.read_partitions(self._partitions_of_rows(df))

    def read_files(self) -> DataFrame:
        """Read the table's files directly, so the result does not depend on its catalog entry."""
        return (
            self.spark.read.schema(self.table.ddl)
            .parquet(self.location)
            .select(*self.table.columns)
        )

    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        """Count the rows of ``df`` per table partition."""
        return self._sizes(self._placed(df))

    def append(
        self, df: DataFrame, sizes: PartitionSizes | None = None
    ) -> PartitionSizes:
        """Append rows and return the row count per partition.

        Orphaned files from a killed job must not be committed with them, so unregistered partitions are
        overwritten and existing partitions are staged in a folder unique to this write.
        """
        output_df = self._placed(df)
        sizes, existing_partitions = (
            self._sizes(output_df) if sizes is None else sizes
        ), self.partitions()
        self._overwrite(
            output_df,
            {
                partition: size
                for partition, size in sizes.items()
                if partition not in existing_partitions
            },
        )
        if append_sizes := {
            partition: size
            for partition, size in sizes.items()
            if partition in existing_partitions
        }:
            writer = self._arranged(output_df, append_sizes).write.option(
                _STAGING_ID_SETTING, secrets.randbits(31)
            )
            writer.parquet(
                self.location, mode="append", partitionBy=self._layout.column
            )
            self.spark.catalog.refreshTable(self.name)
        return sizes

    def replace(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        sizes: PartitionSizes | None = None,
    ) -> PartitionSizes:
        """Overwrite the whole table, or only ``days``, with ``df``. Days with no rows in ``df`` are cleared."""
        if days is None:
            return self.replace_partitions(df, self.partitions(), sizes)
        partitions = self._partitions_of_days(days)
        is_requested_day = is_on_days(self._layout.source, days)
        df = df.where(is_requested_day).select(*self.table.columns)
        if self._layout.spans_days:
            df = df.unionByName(
                self.read_partitions(partitions).where(~is_requested_day)
            )
            sizes = None
        return self.replace_partitions(df, partitions, sizes)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any with the same key. The table must be partitioned by a key column."""
        if self._layout.source not in self.table.key:
            raise ValueError(
                f"a row of {self.name} can change partition; use swap() with the old rows"
            )
        self.swap(df, df)

    def swap(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the rows that match ``old_df`` by key and insert ``new_df``.

        Only the affected partitions are rewritten, in a single job.
        """
        source_column = self._layout.source
        key_columns = self.table.key
        partitions = self._partitions_of_rows(
            old_df.select(source_column).union(new_df.select(source_column))
        )
        join_condition = reduce(
            and_,
            (
                col(f"stored.{name}").eqNullSafe(col(f"old.{name}"))
                for name in key_columns
            ),
        )
        stored_df = self.read_partitions(partitions).alias("stored")
        retained_df = stored_df.join(
            old_df.select(*key_columns).alias("old"), join_condition, "left_anti"
        )
        self.replace_partitions(
            retained_df.unionByName(new_df.select(*self.table.columns)), partitions
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        sizes: PartitionSizes | None = None,
    ) -> PartitionSizes:
        """Overwrite the partitions present in ``df``, then clear any of ``partitions`` that received no rows."""
        output_df = self._placed(df)
        sizes = self._sizes(output_df) if sizes is None else sizes
        self._overwrite(output_df, sizes)
        if stale_partitions := set(partitions) - set(sizes):
            self._clear(stale_partitions & self.partitions())
        return sizes

    @cached_property
    def _layout(self) -> Partitioning:
        declared = self.table.partitioning
        shard_counts = self._noted("shards") if declared.shards else []
        return by_shard(declared.source, shard_counts[-1]) if shard_counts else declared

    def _note(self, marker_name: str, value: int) -> None:
        """Persist an integer in the name of a hidden marker folder, so it outlives a session-scoped catalog."""
        files.make_dirs(
            self.spark,
            f"{self.location}/_{marker_name}-{len(self._noted(marker_name)):06d}-{value}",
        )

    def _noted(self, marker_name: str) -> list[int]:
        folders = sorted(
            files.glob_paths(self.spark, f"{self.location}/_{marker_name}-*")
        )
        return [int(folder.rpartition("-")[2]) for folder in folders]

    def _placed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's types and column order, with the partition column last."""
        partition_column = self._layout.column
        data_columns = [name for name in self.table.columns if name != partition_column]
        conformed_df = self._conform(df.select(*self.table.columns))
        return conformed_df.select(
            *data_columns, self._partition_value().alias(partition_column)
        )

    def _overwrite(self, df: DataFrame, sizes: PartitionSizes) -> None:
        if sizes:
            self._arranged(df, sizes).write.insertInto(self.name, overwrite=True)
            self.spark.catalog.refreshTable(self.name)

    def _arranged(self, df: DataFrame, sizes: PartitionSizes) -> DataFrame:
        return self._spread_evenly(df, sizes).sortWithinPartitions(
            self._layout.column, *self.table.sorted_by
        )

    def _spread_evenly(self, df: DataFrame, sizes: PartitionSizes) -> DataFrame:
        """Balance the partitions in ``sizes`` by splitting their cumulative size into equal ranges, one per task.

        This handles skew: a high-volume sale day is spread across many tasks, while a low-volume day still
        produces a single file. The broadcast table has only one row per partition.
        """
        weights = [row_count + _MIN_ROWS_PER_FILE for row_count in sizes.values()]
        *offsets, total_weight = accumulate(weights, initial=0)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(total_weight / _MAX_ROWS_PER_TASK),
            min(num_cores, total_weight // _MIN_ROWS_PER_TASK),
        )
        if num_tasks == 1:
            return df.where(self._is_in(sizes)).repartition(1)

        ranges = zip(sizes, offsets, weights, strict=True)
        ranges_df = create_small_dataframe(
            df.sparkSession, ranges, "_partition string, _start bigint, _length bigint"
        )
        join_condition = col(self._layout.column).eqNullSafe(
            col("_partition").cast(self._layout.type)
        )
        hash_columns = ", ".join(
            f"`{name}`" for name in self.table.key or self.table.columns
        )
        task_id = expr(
            f"int((_start + pmod(xxhash64({hash_columns}), _length)) DIV {math.ceil(total_weight / num_tasks)})"
        )
        return (
            df.join(broadcast(ranges_df), join_condition)
            .repartitionById(num_tasks, task_id)
            .select(*df.columns)
        )

    def _clear(self, partitions: Iterable[Partition]) -> None:
        """Empty and then drop partitions. Dropping alone leaves files that a later session would recover."""
        nulls = ", ".join(
            "NULL" for name in self.table.columns if name != self._layout.column
        )
        clauses = list(map(self._clause, partitions))
        for clause in clauses:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} {clause} SELECT {nulls} WHERE false"
            )
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}"
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        types = self.table.spark_types
        return df.selectExpr(
            *(f"CAST(`{name}` AS {types[name]}) AS `{name}`" for name in df.columns)
        )

    def _sizes(self, df: DataFrame) -> PartitionSizes:
        counts_df = df.groupBy(self._layout.column).count()
        return dict(
            counts_df.select(col(self._layout.column).cast("string"), "count").collect()
        )

    def _is_in(self, partitions: Collection[Partition]) -> Column:
        column = self._layout.column
        data_type = self._layout.type
        values = [
            f"CAST({sql_literal(partition)} AS {data_type})"
            for partition in partitions
            if partition is not None
        ]
        predicates = [f"`{column}` IN ({', '.join(values)})"] if values else []
        if None in partitions:
            predicates.append(f"`{column}` IS NULL")
        return expr(" OR ".join(predicates) or "false")

    def _partitions_of_rows(self, df: DataFrame) -> set[Partition]:
        source_values_df = self._conform(df.select(self._layout.source))
        return set(
            self._sizes(
                source_values_df.withColumn(
                    self._layout.column, self._partition_value()
                )
            )
        )

    def _partitions_of_days(self, days: Collection[date]) -> set[str]:
        if self._layout.of_day is None:
            raise ValueError(f"{self.name} is not partitioned by time")
        return set(map(self._layout.of_day, days))

    def _partition_value(self) -> Column:
        return expr(self._layout.expression)

    def _clause(self, partition: Partition) -> str:
        return f"PARTITION (`{self._layout.column}` = {sql_literal(partition)})"
