"""The four daily marts.

The sales and customer marts count *lines*. At item grain, which the dashboards use, an order has one line per
cart item and its total is counted on each line. At order grain it has exactly one line. Lines carry no item
attributes, so orders are weighted by their line count instead of being exploded.

Every builder returns its table's columns plus :data:`DEFECT`. If any row has a defect, the whole day is
considered invalid and is rejected when the mart is refreshed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions import carts
from tillhouse.functions.measures import (
    is_failed,
    is_paid,
    mean_to_cents,
    source_label,
    total,
)
from tillhouse.marts.line_items import (
    CART_NOT_ARRAY,
    MALFORMED_FIELD,
    NO_CUSTOMER,
    NO_PRODUCT,
    explode_items,
)
from tillhouse.tables import (
    CLICKS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DAILY_CUSTOMERS,
    DAILY_PRODUCTS,
    DAILY_SALES,
    DAILY_TRAFFIC,
    MONEY,
    PRODUCTS,
    TRANSACTIONS,
    Table,
)

DEFECT = "defect"


class Grain(Enum):
    """The grain of a line in the sales and customer marts."""

    ITEM = "item"
    ORDER = "order"


def daily_sales(orders: DataFrame, grain: Grain = Grain.ITEM) -> DataFrame:
    """Aggregate orders, customers, revenue, average order value and payment outcomes per day, across all statuses."""
    revenue, non_null_lines = _sum_and_count_over_lines(col("total_amount"))
    return (
        _with_line_counts(orders, grain)
        .groupBy("sales_date")
        .agg(
            count("booking_id").alias("total_orders"),
            count_distinct("customer_id").alias("total_customers"),
            revenue.cast(MONEY).alias("total_revenue"),
            mean_to_cents(revenue, non_null_lines).alias("avg_order_value"),
            *_payment_status_counts(),
            _first_defect({CART_NOT_ARRAY: col("bad_cart")}),
        )
    )


def daily_customer_metrics(
    orders: DataFrame, customers: DataFrame, grain: Grain = Grain.ITEM
) -> DataFrame:
    """Aggregate payments, outcomes and spend per day and customer. Unpaid lines count as 0 and lower the average."""
    total_spent, non_null_lines = _sum_and_count_over_lines(
        when(is_paid(), col("total_amount")).otherwise(0)
    )
    metrics = (
        _with_line_counts(orders, grain)
        .groupBy("sales_date", "customer_id")
        .agg(
            count("booking_id").alias("total_payments"),
            *_payment_status_counts(),
            total_spent.cast(MONEY).alias("total_spent"),
            try_divide(total_spent, non_null_lines).alias("avg_payment_value"),
            _first_defect(
                {
                    CART_NOT_ARRAY: col("bad_cart"),
                    NO_CUSTOMER: col("customer_id").isNull(),
                }
            ),
        )
    )
    attributes = customers.select("customer_id", "gender", "device_type")
    return metrics.join(attributes, "customer_id", "left").select(
        *DAILY_CUSTOMERS.columns, DEFECT
    )


def daily_customer_metrics_as_of(
    orders: DataFrame, customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the customer mart with point-in-time gender and device type, as of the end of each day.

    Uses the old values from the customer's first change on a later day, falling back to the current values.
    Changes are first deduplicated to one per customer and day, so even a hot key has at most two rows per day.
    """
    first_change = F.min(
        struct("changed_at", "change_id", "old_gender", "old_device_type")
    )
    daily_changes = (
        changes.dropna(subset=["customer_id", "changed_at"])
        .groupBy("customer_id", to_date("changed_at").alias("sales_date"))
        .agg(first_change.alias("change"))
    )
    metrics = daily_customer_metrics(orders, customers)
    date_desc_window = Window.partitionBy("customer_id").orderBy(
        desc("sales_date"), asc_nulls_first("change")
    )
    timeline = metrics.unionByName(daily_changes, allowMissingColumns=True)
    with_next_change = timeline.withColumn(
        "next", F.min("change").over(date_desc_window)
    ).where("change IS NULL")
    as_of_columns = {
        name: expr(f"IF(next IS NULL, {name}, next.old_{name})")
        for name in ("gender", "device_type")
    }
    return with_next_change.withColumns(as_of_columns).select(metrics.columns)


def daily_product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, item revenue and orders per day and product, from paid orders only."""
    paid_orders = (
        _with_sales_date(orders)
        .where(is_paid())
        .withColumn("bad_cart", carts.is_not_array())
    )
    items = explode_items(paid_orders, keep_empty=True).where(
        col("item_no").isNotNull() | col("bad_cart")
    )
    defect_checks = {
        CART_NOT_ARRAY: col("bad_cart"),
        MALFORMED_FIELD: col("malformed"),
        NO_PRODUCT: col("product_id").isNull(),
    }
    sales = items.groupBy("sales_date", "product_id").agg(
        *product_measures(), _first_defect(defect_checks)
    )
    enriched_sales = sales.join(product_attributes(products), "product_id", "left")
    return enriched_sales.select(*DAILY_PRODUCTS.columns, DEFECT)


def daily_traffic_source_performance(clicks: DataFrame) -> DataFrame:
    """Count sessions, events and distinct event names per day and traffic source."""
    return (
        clicks.where(col("event_time").isNotNull())
        .groupBy(
            to_date("event_time").alias("event_date"),
            source_label().alias("traffic_source"),
        )
        .agg(
            count_distinct("session_id").alias("total_sessions"),
            count("*").alias("total_events"),
            count_distinct("event_name").alias("unique_events"),
        )
        .withColumn(DEFECT, lit(None).cast("string"))
    )


def product_measures() -> list[Column]:
    """Return the product mart's aggregate expressions over line items."""
    return [
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount").cast(MONEY).alias("total_revenue"),
        count_distinct("booking_id").alias("total_orders"),
    ]


def product_attributes(products: DataFrame) -> DataFrame:
    """Select the product catalogue attributes, aliased to the reporting layer's column names."""
    return products.selectExpr(
        "id AS product_id",
        "productdisplayname AS product_name",
        "mastercategory AS category",
        "subcategory AS sub_category",
        "articletype AS article_type",
    )


def _with_sales_date(orders: DataFrame) -> DataFrame:
    return orders.where(col("created_at").isNotNull()).withColumn(
        "sales_date", to_date("created_at")
    )


def _with_line_counts(orders: DataFrame, grain: Grain) -> DataFrame:
    if grain is Grain.ORDER:
        return _with_sales_date(orders).withColumns(
            {"lines": lit(1).cast("bigint"), "bad_cart": lit(False)}
        )
    # Explode an array of at most one count to drop orders with no lines. A row filter would parse each cart twice.
    line_count = when(col("bad_cart"), 1).otherwise(carts.item_count()).cast("bigint")
    lines = explode(F.filter(array(line_count), lambda x: x > 0))
    return (
        _with_sales_date(orders)
        .withColumn("bad_cart", carts.is_not_array())
        .withColumn("lines", lines)
    )


def _sum_and_count_over_lines(value: Column) -> tuple[Column, Column]:
    """Return the sum of ``value`` weighted by line count, and the number of lines where it is not null."""
    return F.sum(value * col("lines")), F.sum(when(value.isNotNull(), col("lines")))


def _payment_status_counts() -> list[Column]:
    return [
        total("lines", where=is_paid()).alias("successful_payments"),
        total("lines", where=is_failed()).alias("failed_payments"),
    ]


def _first_defect(checks: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(bool_or(condition), name) for name, condition in checks.items())
    ).alias(DEFECT)


@dataclass(frozen=True)
class Mart:
    """Definition of a mart table. ``build`` takes rows from ``fact``, followed by the full ``dimensions`` tables.

    ``activity`` and ``total`` name the two key measures reported in refresh summaries.
    """

    table: Table
    build: Callable[..., DataFrame]
    fact: Table
    dimensions: tuple[Table, ...]
    activity: str
    total: str

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def day(self) -> str:
        """The name of the mart's date column."""
        return self.table.key[0]


SALES_MART = Mart(
    DAILY_SALES, daily_sales, TRANSACTIONS, (), "total_orders", "total_revenue"
)
PRODUCT_MART = Mart(
    DAILY_PRODUCTS,
    daily_product_performance,
    TRANSACTIONS,
    (PRODUCTS,),
    "total_orders",
    "total_revenue",
)
CUSTOMER_MART = Mart(
    DAILY_CUSTOMERS,
    daily_customer_metrics,
    TRANSACTIONS,
    (CUSTOMERS,),
    "total_payments",
    "total_spent",
)
TRAFFIC_MART = Mart(
    DAILY_TRAFFIC,
    daily_traffic_source_performance,
    CLICKS,
    (),
    "total_sessions",
    "total_events",
)

# Built on demand, for warehouses that maintain a customer change log.
CUSTOMER_MART_AS_OF = replace(
    CUSTOMER_MART,
    table=replace(DAILY_CUSTOMERS, name="daily_customer_metrics_as_of"),
    build=daily_customer_metrics_as_of,
    dimensions=(CUSTOMERS, CUSTOMER_CHANGES),
)

ORDER_MARTS = (SALES_MART, PRODUCT_MART, CUSTOMER_MART)
MARTS = (*ORDER_MARTS, TRAFFIC_MART)
