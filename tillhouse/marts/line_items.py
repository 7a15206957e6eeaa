"""Orders exploded into one row per cart item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    col,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    to_date,
    transform,
    when,
)

from tillhouse.errors import DirtyDataError
from tillhouse.functions import carts
from tillhouse.functions.measures import is_paid
from tillhouse.tables import BI, MONEY, TRANSACTIONS, Table, by_day

# The order columns, with the cart column replaced by the item fields.
LINE_ITEM_COLUMNS = [
    name
    for column in TRANSACTIONS.columns
    for name in (carts.ITEM_FIELDS if column == carts.CART else [column])
]

ITEM_FACTS = Table(
    BI,
    "order_item_fact",
    {
        "booking_id": "uuid",
        "item_no": "int",
        "sales_date": "date",
        "customer_id": "bigint",
        "payment_status": "string",
        "product_id": "bigint",
        "quantity": "int",
        "item_amount": MONEY,
        "allocated_amount": "bigint",
    },
    key=("booking_id", "item_no"),
    partitioning=by_day("sales_date", "sales_date"),
)

# Data quality defect codes for stored orders.
CART_NOT_ARRAY = "cart_not_array"
MALFORMED_FIELD = "malformed_field"
NO_PRODUCT = "no_product"
NO_CUSTOMER = "no_customer"


def explode_items(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the cart into ``item_no``, the three typed item fields, ``amount`` and a ``malformed`` flag.

    Orders without items are dropped unless ``keep_empty`` is set, which keeps one row with a null ``item_no``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        orders.select("*", explode(carts.items()).alias("item_no", "item"))
        .withColumns(
            {
                **carts.parse_item_fields("item"),
                "item_no": col("item_no") + 1,
                "malformed": expr(carts.malformed_sql("item")),
            }
        )
        .withColumn("amount", col("quantity") * col("item_price"))
        .drop(carts.CART, "item")
    )


def paid_items(orders: DataFrame) -> DataFrame:
    """Return the line items of paid orders, excluding items with a null ``product_id``."""
    return explode_items(orders.where(is_paid())).where(col("product_id").isNotNull())


def line_items(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per cart item, with the order's other columns repeated.

    With ``strict``, raise ``DirtyDataError`` if any cart is not an array or has a malformed field.
    """
    if strict and (malformed_order := find_malformed_carts(orders).first()):
        raise DirtyDataError(
            f"the cart of order {malformed_order.booking_id} cannot be read: {malformed_order.defect}"
        )
    return explode_items(orders).select(*LINE_ITEM_COLUMNS)


def line_items_sql(orders_table: str) -> str:
    """Return the SQL equivalent of :func:`line_items`, used to define the stored view."""
    columns = (
        (
            f"{carts.field_sql('item', name)} AS {name}"
            if name in carts.ITEM_FIELDS
            else name
        )
        for name in LINE_ITEM_COLUMNS
    )
    lateral_view = f"LATERAL VIEW explode({carts.items_sql()}) cart AS item"
    return f"SELECT {', '.join(columns)} FROM {orders_table} {lateral_view}"


def find_malformed_carts(orders: DataFrame) -> DataFrame:
    """Return ``booking_id``, ``defect`` and cart for orders whose cart is not an array or has a malformed field."""
    has_malformed_field = expr(
        f"exists({carts.items_sql()}, item -> {carts.malformed_sql('item')})"
    )
    defect = when(carts.is_not_array(), CART_NOT_ARRAY).when(
        has_malformed_field, MALFORMED_FIELD
    )
    return orders.select("booking_id", defect.alias("defect"), carts.CART).dropna(
        subset="defect"
    )


def item_facts(orders: DataFrame) -> DataFrame:
    """Allocate each order's total across its line items, so that sums do not double count it.

    Items are weighted by their positive amount, or equally if no amount is positive. Each allocation is the
    difference between consecutive floored cumulative shares, so the allocations sum to exactly the total.
    Shares are computed on the cart array to avoid a shuffle.
    """

    def accumulate_weight(acc: Column, item: Column) -> Column:
        return array_append(
            acc, (element_at(acc, -1) + greatest(item["amount"], lit(0))).cast(MONEY)
        )

    def cumulative_share(item_count: Column) -> Column:
        total_weight = element_at("running", -1)
        weighted_share = _share_of_total(col("running")[item_count], total_weight)
        return when(total_weight > 0, weighted_share).otherwise(
            _share_of_total(item_count, size("items"))
        )

    def build_item_fact(item: Column, index: Column) -> Column:
        allocation = cumulative_share(index + 1) - cumulative_share(index)
        return item.withField("item_no", index + 1).withField(
            "allocated_amount", allocation
        )

    running_weights = aggregate("items", array(lit(0).cast(MONEY)), accumulate_weight)
    weighted_orders = orders.withColumn("items", carts.parse_priced_items()).withColumn(
        "running", running_weights
    )
    allocated = weighted_orders.select(
        *orders.columns, inline(transform("items", build_item_fact))
    )
    facts = allocated.withColumns(
        {"sales_date": to_date("created_at"), "item_amount": col("amount").cast(MONEY)}
    )
    return facts.select(*ITEM_FACTS.columns)


def _share_of_total(weight: Column, total_weight: Column) -> Column:
    """Compute ``total_amount * weight / total_weight`` using floor division.

    Decimal division would round before flooring, which could cross an integer boundary.
    """
    numerator = col("total_amount").cast("bigint") * weight
    return call_function("div", numerator - pmod(numerator, total_weight), total_weight)
