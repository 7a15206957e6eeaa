"""Load CSV files into the raw tables.

A load checks the file's header, validates all rows and quarantines the rejected ones before writing to the
target table. A failed load leaves the table unchanged, and reruns are idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.ingest.cleaning import CART_REPLACED, write_cleaned
from tillhouse.ingest.journal import record_affected_days, quarantine
from tillhouse.ingest.screening import ValidationResult, validate_rows
from tillhouse.periods import ALL_TIME, Period
from tillhouse.scratch import temporary_stashes
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Export
from tillhouse.sources.files import read_csv_output, work_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CUSTOMERS, FACT_TABLES, PRODUCTS, TRANSACTIONS, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a table load: accepted row count, quarantined row counts by reason, and affected days.

    ``outside`` counts the records that were filtered out for falling outside the period.
    """

    table: str
    accepted: int
    quarantined: dict[str, int]
    days: list[date]
    outside: int = 0

    @property
    def rejected(self) -> dict[str, int]:
        """Rejected counts by reason. Excludes orders with a replaced cart: quarantined as received, but loaded."""
        return {
            reason: count
            for reason, count in self.quarantined.items()
            if reason != CART_REPLACED
        }

    def __str__(self) -> str:
        reasons = ", ".join(
            f"{count} {reason}" for reason, count in sorted(self.quarantined.items())
        )
        notes = [
            reasons and f"quarantined {reasons}",
            self.outside and f"{self.outside} outside the period",
        ]
        return "; ".join(
            [f"{self.table}: {self.accepted} accepted", *filter(None, notes)]
        )


def load_file(
    warehouse: Warehouse, export: Export, path: str, period: Period = ALL_TIME
) -> LoadReport:
    """Read a CSV file and load it with :func:`load_records`. Raise an error if the header is invalid."""
    with temporary_stashes(warehouse.spark):
        return load_records(
            warehouse, export, export.read(warehouse.spark, path), period
        )


def load_records(
    warehouse: Warehouse, export: Export, records_df: DataFrame, period: Period
) -> LoadReport:
    """Load an export's records. Clicks and orders are first staged as a cleaned CSV filtered to ``period``."""
    table = export.table
    if table not in FACT_TABLES:
        return store(warehouse, table, validate_for_table(warehouse, table, records_df))
    with work_folder(warehouse.spark, f"cleaned-{table.name}") as staging_dir:
        cleaning_result = write_cleaned(records_df, export, staging_dir, period)
        cleaned_df = read_csv_output(warehouse.spark, staging_dir, list(table.columns))
        validation = validate_for_table(
            warehouse, table, cleaned_df, cleaning_result.issues
        )
    return replace(store(warehouse, table, validation), outside=cleaning_result.outside)


def validate_for_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    issues: DataFrame | None = None,
    origin: Sequence[str] = (),
) -> ValidationResult:
    """Validate rows for a raw table. Fact keys must be new across all days, and an order's customer must exist."""
    parent_dfs = {}
    if table is TRANSACTIONS:
        warehouse.require([CUSTOMERS])
        parent_dfs["customer_id"] = warehouse[CUSTOMERS].read()
    target_table = warehouse.take_over(table)
    return validate_rows(
        df,
        table,
        target_table.read() if table in FACT_TABLES else None,
        parent_dfs,
        issues,
        origin,
    )


def store(
    warehouse: Warehouse, table: Table, validation: ValidationResult
) -> LoadReport:
    """Quarantine the rejected rows and record the affected days, then write the accepted rows.

    Products overwrite the whole table. Customers are upserted as full rows and never deleted. Clicks and
    orders are appended.
    """
    target_table = warehouse[table]
    quarantine_rejected = partial(
        quarantine, warehouse, validation.batch, table, validation.rejected
    )
    partition_sizes, quarantine_counts = run_concurrently(
        warehouse.spark,
        [partial(target_table.sizes_of, validation.accepted), quarantine_rejected],
    )
    affected_days = []
    if table is PRODUCTS:
        target_table.replace(validation.accepted, sizes=partition_sizes)
    elif table is CUSTOMERS:
        target_table.upsert(validation.accepted)
    else:
        affected_days = record_affected_days(
            warehouse,
            validation.batch,
            table,
            [date.fromisoformat(day) for day in partition_sizes if day],
        )
        target_table.append(validation.accepted, partition_sizes)
    report = LoadReport(
        table.name, sum(partition_sizes.values()), quarantine_counts, affected_days
    )
    log.info("loaded %s", report)
    return report
