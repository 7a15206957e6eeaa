"""Helpers for building small tables and for comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.exports import EXPORTS, Export
from tillhouse.sources.snapshot import LANDING_LINES_SCHEMA
from tillhouse.tables import CUSTOMER_CHANGES, RAW_TABLES, Table

Rows = list[dict]


def make_uuid(number: int) -> str:
    """Build a deterministic test UUID that sorts by ``number``."""
    return f"abcdef00-0000-4000-8000-{number:012d}"


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def cart(*items: tuple) -> str:
    """Build a JSON cart from ``(product_id, quantity, item_price)`` tuples."""
    return json.dumps(
        [
            dict(zip(("product_id", "quantity", "item_price"), item, strict=True))
            for item in items
        ]
    )


def order(number: int, timestamp: str | None, **overrides) -> dict:
    """Build an order row, defaulting to a paid single-item order for customer 1."""
    defaults = {
        "customer_id": 1,
        "payment_status": "Success",
        "product_metadata": cart((10, 1, 100)),
        "total_amount": 100,
    }
    return {
        "booking_id": make_uuid(number),
        "created_at": at(timestamp),
        **defaults,
        **overrides,
    }


def click(
    number: int,
    session: int | None,
    timestamp: str | None,
    name: str | None = "HOME",
    **overrides,
) -> dict:
    """Build a click row, defaulting to a web click with empty event metadata."""
    ids = {
        "event_id": make_uuid(number),
        "session_id": None if session is None else make_uuid(session),
    }
    defaults = {"traffic_source": "WEB", "event_metadata": "{}"}
    return {
        **ids,
        "event_time": at(timestamp),
        "event_name": name,
        **defaults,
        **overrides,
    }


def build_string_ddl(export: Export) -> str:
    return ", ".join(f"`{name}` string" for name in export.columns)


def create_arrow_table(rows: Iterable[Mapping], ddl: str) -> pa.Table:
    """Create an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(
    spark: SparkSession, schema: Table | Export | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows, taking the schema from a table, an export or a DDL string."""
    ddl = (
        schema.ddl
        if isinstance(schema, Table)
        else build_string_ddl(schema) if isinstance(schema, Export) else schema
    )
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_snapshot(folder: Path, **datasets: Iterable[Mapping]) -> str:
    """Write the given rows to a snapshot folder and return its path. Omitted datasets are written empty."""
    schemas = {
        **{f"raw_{table.name}": table.ddl for table in RAW_TABLES},
        **{export.name: build_string_ddl(export) for export in EXPORTS},
        "landing_lines": LANDING_LINES_SCHEMA,
        "customer_changes": CUSTOMER_CHANGES.ddl,
    }
    assert set(datasets) <= set(schemas)
    folder.mkdir(exist_ok=True)
    for name, ddl in schemas.items():
        pq.write_table(
            create_arrow_table(datasets.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def write_export(path: Path, export: Export, rows: Iterable[Mapping]) -> str:
    """Write rows to a CSV file in the source system's export format and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, export.columns)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_rows(folder: str, dataset: str) -> Rows:
    return pq.read_table(f"{folder}/{dataset}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=nulls_last)


def nulls_last(values: Iterable) -> list[tuple]:
    return [(value is None, value) for value in values]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in the snapshot."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(folder: str, statement: str) -> Rows:
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_rows(rows: Rows) -> Rows:
    def non_float_sort_key(row: dict) -> list[tuple]:
        return nulls_last(
            None if isinstance(row[name], float) else row[name] for name in sorted(row)
        )

    return sorted(rows, key=non_float_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
