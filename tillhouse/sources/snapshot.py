"""Snapshots: folders with one Parquet dataset per raw table and per pending export.

Reports read a snapshot directly. Jobs that write run against a snapshot inside a :func:`sandbox`, as a dry
run that leaves the real warehouse unchanged. A warehouse's root folder is also a valid snapshot, containing
only the raw tables.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.errors import MissingInputError
from tillhouse.scratch import new_folder
from tillhouse.session import tune_for_local_mode, run_concurrently
from tillhouse.sources.exports import EXPORTS, Export
from tillhouse.sources.files import exists, stream_parquet, write_csv
from tillhouse.sources.text_files import write_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BI,
    CLICKS,
    CUSTOMERS,
    OPS,
    PRODUCTS,
    RAW,
    RAW_TABLES,
    TRANSACTIONS,
    Table,
)

LANDING_LINES_SCHEMA = "delivery_id bigint, file_name string, line_no int, line string"


class Snapshot:
    """Access to the ``raw_<table>.parquet``, ``<export>.parquet``, landing line and customer change datasets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def products(self) -> DataFrame:
        return self.raw(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.raw(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.raw(TRANSACTIONS)

    @property
    def clicks(self) -> DataFrame:
        return self.raw(CLICKS)

    @property
    def landing_lines(self) -> DataFrame:
        return self.spark.read.schema(LANDING_LINES_SCHEMA).parquet(
            self.dataset("landing_lines")
        )

    def dataset(self, name: str) -> str:
        """Return the path of a snapshot-only dataset. Raises if the folder is a warehouse root."""
        if self._is_warehouse:
            raise MissingInputError("datasets", [name])
        return f"{self.folder}/{name}.parquet"

    def path(self, table: Table) -> str:
        """Return the path of a table's data."""
        if table not in RAW_TABLES:
            return self.dataset(table.name)
        return (
            f"{self.folder}/{RAW}/{table.name}"
            if self._is_warehouse
            else self.dataset(f"raw_{table.name}")
        )

    def raw(self, table: Table) -> DataFrame:
        """Read a raw table."""
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self.path(table))
            .drop(table.partitioning.column)
        )

    def raw_tables(self) -> dict[Table, DataFrame]:
        """Read all four raw tables."""
        return {table: self.raw(table) for table in RAW_TABLES}

    def stream(self, table: Table) -> DataFrame:
        """Read a raw table as a stream. A glob pattern allows the source to be a single file or a folder."""
        parent, _, name = self.dataset(f"raw_{table.name}").rpartition("/")
        return stream_parquet(self.spark, f"{parent}/{{{name}}}", table.ddl)

    def export(self, export: Export) -> DataFrame:
        """Read a pending export with all columns as strings."""
        schema = ", ".join(f"`{name}` string" for name in export.columns)
        return self.spark.read.schema(schema).parquet(self.dataset(export.name))

    def exports(self) -> dict[Export, DataFrame]:
        """Read all four pending exports with all columns as strings."""
        return {export: self.export(export) for export in EXPORTS}

    def deliver(self, export: Export, landing_dir: str | None = None) -> str:
        """Write a pending export as CSV to ``landing_dir`` or a new folder, and return its path."""
        path = export.path_in(landing_dir or new_folder(self.spark, "landing"))
        write_csv(self.export(export), path)
        return path

    def land(self) -> str:
        """Rebuild the source files from the landing lines in a new landing folder, and return its path.

        If a file's first line is missing, an empty line is written so that no record is mistaken for the header.
        """
        lines_df = self.landing_lines
        file_key = ["delivery_id", "file_name"]
        first_line = coalesce(F.max(when(col("line_no") == 1, col("line"))), lit(""))
        all_lines_df = lines_df.where("line_no > 1").union(
            lines_df.groupBy(*file_key).agg(lit(1), first_line)
        )
        return write_lines(all_lines_df, "landing", by=file_key, order="line_no")

    def copy_into(self, warehouse: Warehouse, table: Table) -> None:
        """Copy a raw table into a warehouse, for jobs that modify it."""
        warehouse.create(table).replace(self.raw(table))

    def stage(self, warehouse: Warehouse, *exports: Export) -> str:
        """Copy the exports' target tables into a warehouse and write the exports to a new landing folder."""
        landing_dir = new_folder(self.spark, "landing")
        copy_tasks = [
            partial(self.copy_into, warehouse, export.table) for export in exports
        ]
        run_concurrently(
            self.spark,
            [
                *copy_tasks,
                *(partial(self.deliver, export, landing_dir) for export in exports),
            ],
        )
        return landing_dir

    def attach_to(self, warehouse: Warehouse, *tables: Table) -> None:
        """Attach raw tables to a warehouse without copying them. Defaults to all four."""
        for table in tables or RAW_TABLES:
            warehouse.attach(table, self.path(table))

    @cached_property
    def _is_warehouse(self) -> bool:
        return exists(self.spark, f"{self.folder}/{RAW}")


@contextmanager
def sandbox(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse in the shared folder. On exit, drop its databases but keep its files."""
    warehouse = Warehouse(
        spark, new_folder(spark, "sandbox"), prefix=f"sandbox_{uuid.uuid4().hex}_"
    )
    applied_settings = tune_for_local_mode(spark)
    try:
        yield warehouse
    finally:
        for setting in applied_settings:
            spark.conf.unset(setting)
        for layer in (BI, OPS, RAW):
            spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database(layer)} CASCADE")
