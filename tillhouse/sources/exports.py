"""Definitions of the four CSV exports delivered by the shop's source systems."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring

from tillhouse.functions.cells import NULL_MARKERS, cast_or_null, null_if_missing
from tillhouse.periods import Period
from tillhouse.session import run_concurrently
from tillhouse.sources.files import read_csv
from tillhouse.tables import CLICKS, CUSTOMERS, PRODUCTS, TRANSACTIONS, Table

T = TypeVar("T")


@dataclass(frozen=True, eq=False)
class Export:
    """A CSV file of string columns that is loaded into ``table``.

    It has the same columns as the table, with ``leading`` moved to the front. Values that exactly match
    a null marker in ``missing_words`` are treated as empty.
    """

    name: str
    file_name: str
    table: Table
    leading: tuple[str, ...] = ()
    missing_words: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return [
            *self.leading,
            *(name for name in self.table.columns if name not in self.leading),
        ]

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.table.key[0]

    @property
    def time(self) -> str:
        """The timestamp column of a click or order export."""
        return self.table.partitioning.source

    def path_in(self, landing_dir: str) -> str:
        """Return the file's path under ``landing_dir``."""
        return f"{landing_dir}/{self.file_name}"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the CSV at ``path``, converting missing values to null and flagging malformed records."""
        return self.with_nulls(read_csv(spark, path, self.columns))

    def cell(self, column: str) -> Column:
        """Return the column's string value, or null if it is missing."""
        return null_if_missing(column, self.missing_words)

    def with_nulls(self, df: DataFrame) -> DataFrame:
        """Replace missing values with null in every export column."""
        return df.withColumns({name: self.cell(name) for name in self.columns})

    def within(self, df: DataFrame, period: Period) -> DataFrame:
        """Filter clicks or orders to those with a valid timestamp in ``period``."""
        date_prefix = substring(self.time, 1, len("YYYY-MM-DD"))
        is_in_period = date_prefix.between(
            period.first.isoformat(), period.last.isoformat()
        )
        return df.where(
            is_in_period & cast_or_null(self.time, "timestamp_ntz").isNotNull()
        )


PRODUCT_EXPORT = Export("product_export", "products.csv", PRODUCTS)
CUSTOMER_EXPORT = Export("customer_export", "customers.csv", CUSTOMERS)
TRANSACTION_EXPORT = Export(
    "transaction_export",
    "transactions.csv",
    TRANSACTIONS,
    leading=("created_at", "customer_id", "booking_id", "session_id"),
    missing_words=NULL_MARKERS,
)
CLICK_EXPORT = Export(
    "click_export",
    "click_stream.csv",
    CLICKS,
    leading=("session_id", "event_name", "event_time", "event_id"),
    missing_words=NULL_MARKERS,
)

EXPORTS = (PRODUCT_EXPORT, CUSTOMER_EXPORT, TRANSACTION_EXPORT, CLICK_EXPORT)


def load_in_dependency_order(
    spark: SparkSession, load: Callable[[Export], T]
) -> list[T]:
    """Call ``load`` on all four exports concurrently, except that transactions load after customers."""
    queues = [[PRODUCT_EXPORT], [CUSTOMER_EXPORT, TRANSACTION_EXPORT], [CLICK_EXPORT]]
    results_by_queue = run_concurrently(
        spark, [partial(list, map(load, queue)) for queue in queues]
    )
    return [result for results in results_by_queue for result in results]
