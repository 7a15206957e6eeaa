"""The warehouse: catalog databases whose tables are stored under one root folder."""

import re
import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingInputError
from tillhouse.sources import files
from tillhouse.sources.stored import StoredTable, sql_literal
from tillhouse.tables import OPS, Table


class Warehouse:
    """The layers and tables under ``root``. Use ``warehouse[table]`` to read or write a table.

    A layer's database is named ``prefix`` plus the layer, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch("[a-z0-9_]*", prefix):
            raise ValueError(
                f"a prefix may hold only lower-case letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._creating = threading.Lock()

    def __getitem__(self, table: Table) -> StoredTable:
        name = f"{self.database(table.layer)}.{table.name}"
        return StoredTable(
            self.spark, table, name, f"{self.root}/{table.layer}/{table.name}"
        )

    def database(self, layer: str) -> str:
        """Return the database name for a layer."""
        return self.prefix + layer

    def create_layer(self, layer: str) -> None:
        """Create a layer's database if missing. Its location holds no table data, so dropping it loses no rows."""
        location = sql_literal(f"{self.root}/catalog/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {location}"
        )

    def create(self, table: Table) -> StoredTable:
        """Create a table and its layer if missing. Concurrent callers block until its partitions are registered."""
        stored_table = self[table]
        with self._creating:
            if not stored_table.exists():
                self.create_layer(table.layer)
                stored_table.create()
        return stored_table

    def take_over(self, table: Table) -> StoredTable:
        """Open a table as its sole writer, creating it if missing and completing any interrupted overwrite."""
        stored_table = self.create(table)
        stored_table.finish_interrupted_overwrite()
        return stored_table

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view."""
        self.create_layer(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database(layer)}.{name} AS {query}"
        )

    def attach(self, table: Table, path: str) -> None:
        """Expose external Parquet files as a read-only view in place of a table, without copying them.

        The schema is declared explicitly, since Spark would otherwise run a schema inference job on every use.
        """
        partitioning = table.partitioning
        external_table = f"{self.database(OPS)}.attached_{table.name}"
        location = sql_literal(files.qualify_path(self.spark, path))
        self.create_layer(OPS)
        self.spark.sql(f"DROP TABLE IF EXISTS {external_table}")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {external_table} ({table.ddl}) USING parquet LOCATION {location}"
        )
        columns = ", ".join(
            f"`{name}`" for name in table.columns if name != partitioning.column
        )
        query = f"SELECT {columns}, {partitioning.expression} AS `{partitioning.column}` FROM {external_table}"
        self.create_view(table.layer, table.name, query)

    def relation(self, layer: str, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(f"{self.database(layer)}.{name}")

    def relations(self, layer: str) -> dict[str, str]:
        """Map the name of each relation in a layer to its type, ``table`` or ``view``."""
        database = self.database(layer)
        if not self.spark.catalog.databaseExists(database):
            return {}
        tables = self.spark.sql(f"SHOW TABLES IN {database}").collect()
        views = self.spark.sql(f"SHOW VIEWS IN {database}").collect()
        relation_types = {
            row.tableName: "table" for row in tables if not row.isTemporary
        }
        return relation_types | {
            row.viewName: "view" for row in views if not row.isTemporary
        }

    def missing_tables(self, required: Iterable[Table]) -> list[str]:
        """Return the sorted names of the required tables that are missing from the catalog."""
        return sorted(table.name for table in required if not self[table].exists())

    def require(self, required: Iterable[Table]) -> None:
        """Raise :class:`MissingInputError` listing all missing required tables, if there are any."""
        if missing := self.missing_tables(required):
            raise MissingInputError("tables", missing)
