"""Warehouse table definitions: columns, keys and partitioning.

There are three layers. ``raw`` holds source data, ``bi`` holds reporting tables for dashboards, and ``ops``
holds the jobs' operational metadata.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

RAW, BI, OPS = "raw", "bi", "ops"

COORDINATE = "decimal(21,18)"
MONEY = "decimal(38,4)"

# Column types that are validated on ingestion and stored as strings.
_STRING_BACKED_TYPES = ("uuid", "json")


@dataclass(frozen=True)
class Partitioning:
    """A partition ``column`` of the given ``type``, computed from ``source`` by a SQL ``expression``.

    For time-partitioned tables, ``of_day`` maps a date to its partition value, and ``spans_days`` indicates
    whether a partition covers multiple days. For hash-partitioned tables, ``shards`` is the partition count.
    """

    source: str
    column: str
    type: str
    expression: str
    of_day: Callable[[date], str] | None = None
    spans_days: bool = False
    shards: int | None = None


def by_day(source: str, column: str = "day") -> Partitioning:
    """Partition by day, so that each day can be overwritten independently."""
    return Partitioning(
        source, column, "date", f"CAST({source} AS DATE)", date.isoformat
    )


def by_month(source: str) -> Partitioning:
    """Partition by month, for tables that have only a few rows per day."""
    expression = f"trunc(CAST({source} AS DATE), 'month')"
    return Partitioning(
        source,
        "month",
        "date",
        expression,
        lambda day: day.replace(day=1).isoformat(),
        spans_days=True,
    )


def by_shard(source: str, shards: int) -> Partitioning:
    """Partition by hash, for tables without a time column. Even a single shard lets Spark stage an overwrite.

    ``shards`` is the default shard count. A resharded table persists its own count, which takes precedence.
    """
    return Partitioning(
        source,
        "shard",
        "int",
        f"CAST(pmod(xxhash64({source}), {shards}) AS INT)",
        shards=shards,
    )


def by_label(column: str) -> Partitioning:
    """Partition by the value of a column that holds short identifiers."""
    return Partitioning(column, column, "string", column)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``columns`` maps each name to a Spark type, ``uuid`` or ``json``.

    Rows in each file are sorted by ``sorted_by``, so that filters on those columns can skip Parquet pages.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitioning: Partitioning
    sorted_by: tuple[str, ...] = ()

    @property
    def spark_types(self) -> dict[str, str]:
        """The Spark storage type of each column."""
        return {
            name: "string" if dtype in _STRING_BACKED_TYPES else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.spark_types.items()
        )


PRODUCTS = Table(
    RAW,
    "products",
    {
        "id": "bigint",
        "gender": "string",
        "mastercategory": "string",
        "subcategory": "string",
        "articletype": "string",
        "basecolour": "string",
        "season": "string",
        "year": "int",
        "usage": "string",
        "productdisplayname": "string",
    },
    key=("id",),
    partitioning=by_shard("id", 1),
)

CUSTOMERS = Table(
    RAW,
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "username": "uuid",
        "email": "string",
        "gender": "string",
        "birthdate": "date",
        "device_type": "string",
        "device_id": "uuid",
        "device_version": "string",
        "home_location_lat": COORDINATE,
        "home_location_long": COORDINATE,
        "home_location": "string",
        "home_country": "string",
        "first_join_date": "date",
    },
    key=("customer_id",),
    partitioning=by_shard("customer_id", 16),
)

CLICKS = Table(
    RAW,
    "clicks",
    {
        "event_id": "uuid",
        "session_id": "uuid",
        "event_name": "string",
        "event_time": "timestamp_ntz",
        "traffic_source": "string",
        "event_metadata": "json",
    },
    key=("event_id",),
    partitioning=by_day("event_time"),
)

TRANSACTIONS = Table(
    RAW,
    "transactions",
    {
        "booking_id": "uuid",
        "session_id": "uuid",
        "customer_id": "bigint",
        "created_at": "timestamp_ntz",
        "product_metadata": "json",
        "payment_method": "string",
        "payment_status": "string",
        "promo_amount": "int",
        "promo_code": "string",
        "shipment_fee": "int",
        "shipment_date_limit": "timestamp_ntz",
        "shipment_location_lat": COORDINATE,
        "shipment_location_long": COORDINATE,
        "total_amount": "int",
    },
    key=("booking_id",),
    partitioning=by_day("created_at"),
)

# A customer's attribute values before each update.
CUSTOMER_CHANGES = Table(
    RAW,
    "customer_changes",
    {
        "change_id": "bigint",
        "customer_id": "bigint",
        "changed_at": "timestamp_ntz",
        "old_gender": "string",
        "old_device_type": "string",
        "old_home_location": "string",
    },
    key=("change_id",),
    partitioning=by_month("changed_at"),
)

DAILY_SALES = Table(
    BI,
    "daily_sales",
    {
        "sales_date": "date",
        "total_orders": "bigint",
        "total_customers": "bigint",
        "total_revenue": MONEY,
        "avg_order_value": "decimal(18,2)",
        "successful_payments": "bigint",
        "failed_payments": "bigint",
    },
    key=("sales_date",),
    partitioning=by_day("sales_date", "sales_date"),
)

DAILY_PRODUCTS = Table(
    BI,
    "daily_product_performance",
    {
        "sales_date": "date",
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "article_type": "string",
        "total_quantity": "bigint",
        "total_revenue": MONEY,
        "total_orders": "bigint",
    },
    key=("sales_date", "product_id"),
    partitioning=by_day("sales_date", "sales_date"),
)

DAILY_CUSTOMERS = Table(
    BI,
    "daily_customer_metrics",
    {
        "sales_date": "date",
        "customer_id": "bigint",
        "gender": "string",
        "device_type": "string",
        "total_payments": "bigint",
        "successful_payments": "bigint",
        "failed_payments": "bigint",
        "total_spent": MONEY,
        "avg_payment_value": "double",
    },
    key=("sales_date", "customer_id"),
    partitioning=by_day("sales_date", "sales_date"),
)

DAILY_TRAFFIC = Table(
    BI,
    "daily_traffic_source_performance",
    {
        "event_date": "date",
        "traffic_source": "string",
        "total_sessions": "bigint",
        "total_events": "bigint",
        "unique_events": "bigint",
    },
    key=("event_date", "traffic_source"),
    partitioning=by_day("event_date", "event_date"),
)

FACT_TABLES = (CLICKS, TRANSACTIONS)
RAW_TABLES = (PRODUCTS, CUSTOMERS, *FACT_TABLES)
MART_TABLES = (DAILY_SALES, DAILY_PRODUCTS, DAILY_CUSTOMERS, DAILY_TRAFFIC)
LINE_ITEM_VIEW = "raw_transactions_v"
