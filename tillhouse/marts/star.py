"""Star schema for dashboards: a line-item fact with surrogate keys to date, product and customer dimensions.

Dimension members are never deleted and their keys are stable, so dimensions can be upserted without
rewriting the fact table. A late-arriving product gets a placeholder row, which a later catalogue load
fills in. Each dimension has one unknown member for fact rows with a null date, product or customer.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, month, struct, weekday, when, year

from tillhouse.errors import DirtyDataError
from tillhouse.marts.daily import product_attributes
from tillhouse.marts.line_items import item_facts
from tillhouse.operators.joins import HotKeys
from tillhouse.operators.ordering import with_running_totals
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, create_small_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BI,
    CUSTOMERS,
    PRODUCTS,
    TRANSACTIONS,
    Partitioning,
    Table,
    by_shard,
)

UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose first two columns are its surrogate ``key`` and its ``natural`` key."""

    table: Table
    key: str
    natural: str


def _define_dimension(
    name: str, columns: Mapping[str, str], num_shards: int
) -> Dimension:
    key, natural_key, *_ = columns
    return Dimension(
        Table(BI, name, columns, key=(key,), partitioning=by_shard(key, num_shards)),
        key,
        natural_key,
    )


DIM_DATE = _define_dimension(
    "dim_date",
    {
        "date_key": "bigint",
        "sales_date": "date",
        "year": "int",
        "month": "int",
        "weekday": "int",
    },
    1,
)
DIM_PRODUCT = _define_dimension(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
    },
    1,
)
DIM_CUSTOMER = _define_dimension(
    "dim_customer",
    {"customer_key": "bigint", "customer_id": "bigint", "home_country": "string"},
    16,
)
DIMENSIONS = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER)

# Date keys are assigned in date order, so each partition holds about a week.
SALES_FACT = Table(
    BI,
    "fact_sales",
    {
        "booking_id": "uuid",
        "item_no": "int",
        **{dimension.key: "bigint" for dimension in DIMENSIONS},
        "payment_status": "string",
        "quantity": "int",
        "allocated_amount": "bigint",
    },
    key=("booking_id", "item_no"),
    partitioning=Partitioning("date_key", "week", "bigint", "date_key DIV 7"),
)


def build_star_schema(warehouse: Warehouse) -> None:
    """Upsert the dimensions from the raw tables, rebuild the fact table, and validate referential integrity."""
    warehouse.require([PRODUCTS, CUSTOMERS, TRANSACTIONS])
    items = materialize(item_facts(warehouse[TRANSACTIONS].read()))
    date_parts = {
        "year": year("sales_date"),
        "month": month("sales_date"),
        "weekday": weekday("sales_date"),
    }
    sources = {
        DIM_DATE: items.select("sales_date")
        .dropna()
        .distinct()
        .withColumns(date_parts),
        DIM_PRODUCT: product_attributes(warehouse[PRODUCTS].read()),
        DIM_CUSTOMER: warehouse[CUSTOMERS].read(),
    }
    run_concurrently(
        warehouse.spark,
        [partial(_merge, warehouse, *entry, items) for entry in sources.items()],
    )

    facts = items
    for dimension in DIMENSIONS:
        key_lookup = (
            warehouse[dimension.table].read().select(dimension.natural, dimension.key)
        )
        facts = HotKeys.find(items, dimension.natural).join(
            facts, key_lookup, spread_by="booking_id", how="left"
        )
        is_unknown = col(dimension.natural).isNull()
        facts = facts.withColumn(
            dimension.key, when(is_unknown, UNKNOWN_KEY).otherwise(col(dimension.key))
        )
    warehouse.take_over(SALES_FACT).replace(
        materialize(facts.select(*SALES_FACT.columns))
    )
    validate_star_schema(warehouse)


def upsert_product_dimension(warehouse: Warehouse, products: DataFrame) -> None:
    """Upsert typed catalogue rows into the product dimension. Idempotent: a rerun writes nothing."""
    _merge(warehouse, DIM_PRODUCT, product_attributes(products))


def validate_star_schema(warehouse: Warehouse) -> None:
    """Raise ``DirtyDataError`` unless every foreign key in the fact table matches exactly one dimension row."""

    def validate_keys(dimension: Dimension) -> None:
        fact_keys = (
            warehouse[SALES_FACT]
            .read()
            .select(dimension.key, lit(False).alias("is_member"))
        )
        dim_keys = warehouse[dimension.table].read().select(dimension.key, lit(True))
        key_counts = (
            fact_keys.union(dim_keys)
            .groupBy(dimension.key)
            .agg(count_if("is_member").alias("members"))
        )
        if invalid_count := key_counts.where("members != 1").count():
            raise DirtyDataError(
                f"{invalid_count} value(s) of {dimension.key} do not have exactly one member"
            )

    run_concurrently(
        warehouse.spark, [partial(validate_keys, dimension) for dimension in DIMENSIONS]
    )


def join_sales_dimensions(warehouse: Warehouse) -> DataFrame:
    """Join the stored sales fact table to its dimensions."""
    sales = facts = warehouse[SALES_FACT].read_files()
    for dimension in DIMENSIONS:
        dimension_df = warehouse[dimension.table].read_files()
        sales = HotKeys.find(facts, dimension.key).join(
            sales, dimension_df, spread_by="booking_id"
        )
    return sales


def _merge(
    warehouse: Warehouse,
    dimension: Dimension,
    source_df: DataFrame,
    facts: DataFrame | None = None,
) -> None:
    """Upsert new or changed rows from ``source_df``, adding placeholders for natural keys found only in ``facts``."""
    target = warehouse.take_over(dimension.table)
    key = dimension.key
    natural_key = dimension.natural
    attributes = struct(*list(dimension.table.columns)[2:])
    incoming = source_df.select(natural_key, attributes.alias("new"))
    if facts is not None:
        incoming = incoming.join(
            facts.select(natural_key).dropna().distinct(), natural_key, "full"
        )
    joined = incoming.join(
        target.read().select(key, natural_key, attributes.alias("old")),
        natural_key,
        "left",
    )
    changes = materialize(joined.where(col(key).isNull() | (col("new") != col("old"))))

    max_key = target.read().agg(F.max(key)).first()[0]
    inserts = with_running_totals(
        changes.where(col(key).isNull()), [col(natural_key)], {"added": lit(1)}
    )
    inserts = inserts.withColumn(
        key, col("added_before") + (max_key or UNKNOWN_KEY) + 1
    ).select(changes.columns)
    upserts = (
        changes.where(col(key).isNotNull())
        .union(inserts)
        .select(key, natural_key, "new.*")
    )
    if max_key is None:
        unknown_member = create_small_dataframe(
            warehouse.spark, [(UNKNOWN_KEY,)], f"{key} bigint"
        )
        upserts = upserts.unionByName(unknown_member, allowMissingColumns=True)
    target.upsert(materialize(upserts))
