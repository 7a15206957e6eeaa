"""Check that every query with a SQL spec matches the result of running that spec in DuckDB."""

from importlib import resources

import pytest

from tests.support import assert_same_rows, run_sql
from tillhouse.named_queries import get_snapshot_queries
from tillhouse.specs import load_sql_spec

QUERIES = get_snapshot_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if resources.files(f"tillhouse.{package}").joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec_on_empty_tables(spark, empty, name):
    assert_same_rows(
        QUERIES[name](spark, empty),
        run_sql(empty, load_sql_spec(f"{PACKAGES[name]}/{name}")),
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_spec_handles_empty_tables(spark, empty, name):
    expected_row_counts = {
        "exports_to_marts": 856,
        "stored_warehouse_reports": 214,
        "type_violations": 24,
    }

    assert len(QUERIES[name](spark, empty).collect()) == expected_row_counts.get(
        name, 0
    )
