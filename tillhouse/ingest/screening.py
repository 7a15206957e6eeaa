"""Validate incoming rows against a table's column types, primary key and foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when

from tillhouse.functions.cells import cast_or_null
from tillhouse.ingest.journal import to_json_record, compute_batch_name
from tillhouse.operators.joins import (
    join_broadcast_or_salted,
    join_skewed,
    semi_join_on_ids,
)
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.scratch import materialize
from tillhouse.session import coalesce_if_single_partition
from tillhouse.sources.records import BROKEN_RECORD
from tillhouse.tables import Table

# Rejection reasons, in addition to ``missing_<column>``, ``invalid_<column>`` and a malformed CSV record.
CONFLICTING_KEY = "conflicting_key"
ALREADY_STORED = "already_stored"


@dataclass(frozen=True)
class ValidationResult:
    """Typed ``accepted`` rows, one per key, and ``rejected`` rows with ``reason``, ``record`` and ``copies``.

    ``accepted_copies`` holds the number of occurrences (``copies``) of each accepted row per origin.
    """

    batch: str
    accepted: DataFrame
    rejected: DataFrame
    accepted_copies: DataFrame


def cast_rows(
    df: DataFrame,
    table: Table,
    required: Sequence[str] = (),
    origin: Sequence[str] = (),
) -> DataFrame:
    """Cast string columns to the schema of ``table``. Missing values must already be null.

    A row with an invalid value, or a null key or ``required`` column, gets its first failed check as
    ``reason`` and keeps its original text in ``record``. The ``origin`` columns pass through.
    """
    columns_to_cast = [
        name for name, data_type in table.columns.items() if data_type != "string"
    ]
    typed_df = df.withColumns(
        {
            f"typed_{name}": cast_or_null(name, table.columns[name])
            for name in columns_to_cast
        }
    )
    rejection_rules = {
        **(
            {BROKEN_RECORD: f"{BROKEN_RECORD} IS NOT NULL"}
            if BROKEN_RECORD in df.columns
            else {}
        ),
        **{f"missing_{name}": f"`{name}` IS NULL" for name in (*table.key, *required)},
        **{
            f"invalid_{name}": f"`{name}` IS NOT NULL AND typed_{name} IS NULL"
            for name in columns_to_cast
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return typed_df.withColumn("reason", expr(f"CASE {when_clauses} END")).select(
        *(
            col(f"typed_{name}").alias(name) if name in columns_to_cast else name
            for name in table.columns
        ),
        *origin,
        "reason",
        when(col("reason").isNotNull(), to_json_record(df.columns)).alias("record"),
    )


def get_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the typed rows that :func:`validate_rows` would accept into an empty table, evaluated lazily."""
    valid_df = cast_rows(df, table).where("reason IS NULL").select(*table.columns)
    return (
        deduplicate_by_key(valid_df, *table.key).where("agreed").select(*table.columns)
    )


def validate_rows(
    df: DataFrame,
    table: Table,
    existing_df: DataFrame | None = None,
    parent_dfs: Mapping[str, DataFrame] | None = None,
    issues: DataFrame | None = None,
    origin: Sequence[str] = (),
) -> ValidationResult:
    """Split string rows into accepted and rejected rows. Upstream ``issues`` are added to the rejected rows.

    Rows with an invalid value or a null key are rejected first. Exact duplicates are then deduplicated, and
    conflicting rows with the same key are all rejected. So are rows whose key is already in ``existing_df``,
    and rows with an unmatched foreign key. ``parent_dfs`` maps each foreign key column to its parent table.

    Full rows are shuffled and materialized once, with duplicate counts. Rejections are resolved on keys alone.
    """
    (key,) = table.key
    rows_df = cast_rows(df, table, origin=origin)
    rows_df = (
        rows_df
        if issues is None
        else rows_df.unionByName(issues, allowMissingColumns=True)
    )
    rows_df = coalesce_if_single_partition(
        materialize(rows_df.groupBy(*rows_df.columns).agg(count("*").alias("copies")))
    )
    valid_df = rows_df.where("reason IS NULL").drop("reason", "record")

    def deduplicate(counted_df: DataFrame) -> DataFrame:
        return (
            counted_df.select(*table.columns).distinct()
            if origin
            else counted_df.select(*table.columns)
        )

    violations = {
        CONFLICTING_KEY: deduplicate(valid_df).groupBy(key).count().where("count > 1")
    }
    if existing_df is not None:
        violations[ALREADY_STORED] = semi_join_on_ids(existing_df, valid_df, key)
    for column, parent_df in (parent_dfs or {}).items():
        foreign_keys_df = valid_df.select(key, column).dropna()
        violations[f"unknown_{column}"] = join_skewed(
            foreign_keys_df, parent_df.select(column), column, spread_by=key, how="anti"
        )
    ranked_violations = (
        keys_df.select(key, lit(rank).alias("rank"), lit(reason).alias("reason"))
        for rank, (reason, keys_df) in enumerate(violations.items())
    )
    rejected_keys_df = (
        reduce(DataFrame.union, ranked_violations)
        .groupBy(key)
        .agg(min_by("reason", "rank").alias("reason"))
    )
    flagged_df = join_broadcast_or_salted(
        valid_df,
        materialize(rejected_keys_df),
        key,
        spread_by=F.hash(*valid_df.columns),
        how="left",
    )

    record = to_json_record([*origin, *table.columns]).alias("record")
    rejected_df = rows_df.select("reason", "record", "copies").union(
        flagged_df.select("reason", record, "copies")
    )
    accepted_df = flagged_df.where("reason IS NULL")
    return ValidationResult(
        compute_batch_name(table.name, rows_df),
        deduplicate(accepted_df),
        rejected_df.where("reason IS NOT NULL"),
        accepted_df,
    )
