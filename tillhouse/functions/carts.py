"""Expressions for parsing an order's JSON cart.

If the cart is an array, each element is one item. A field is null if it is missing or JSON null, or if
the item is not an object. A field that is invalid for its type, such as quantity ``2.0``, is *malformed*
and also parses to null. The expressions are SQL strings because the persistent line-item view uses them too.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_distinct, expr, json_array_length

from tillhouse.functions.cells import cast_or_null_sql

CART = "product_metadata"
EMPTY_CART = "[]"
ITEM_FIELDS = {"product_id": "bigint", "quantity": "int", "item_price": "decimal(18,4)"}

_RAW_ITEM_SCHEMA = "struct<product_id: string, quantity: string, item_price: string>"


def items_sql() -> str:
    """Return SQL that parses the cart into an array of items with string fields, or null if it is not an array."""
    # Spark parses unquoted decimals as doubles, losing precision. Quote them to preserve the exact digits.
    unquoted_price_pattern = r'("item_price"\s*:\s*)(-?[0-9]++[.eE][0-9eE+-]*+)'
    quoted_cart_sql = (
        f"""regexp_replace({CART}, r'{unquoted_price_pattern}', '$1"$2"')"""
    )
    parse_array_sql = f"from_json({quoted_cart_sql}, 'array<{_RAW_ITEM_SCHEMA}>')"

    # The parse above returns null if any element is not an object, so fall back to parsing each element.
    # Mask escaped quotes first so that a string containing JSON is not mistaken for an object.
    masked_cart_sql = (
        rf"""regexp_replace({quoted_cart_sql}, r'\\(?:["\\]|u0022)', '_')"""
    )
    parse_elements_sql = (
        f"transform(from_json({masked_cart_sql}, 'array<string>'), "
        f"element -> from_json(element, '{_RAW_ITEM_SCHEMA}', map('allowSingleQuotes', 'false')))"
    )
    return f"IF({_is_array_sql()}, coalesce({parse_array_sql}, {parse_elements_sql}), NULL)"


def field_sql(item: str, field: str) -> str:
    """Return SQL that casts ``field`` of ``item``, an element of :func:`items_sql`, to its declared type."""
    return cast_or_null_sql(f"{item}.{field}", ITEM_FIELDS[field])


def items() -> Column:
    """Parse the cart into an array of items with string fields."""
    return expr(items_sql())


def parse_item_fields(item: str) -> dict[str, Column]:
    """Return the three typed fields of the ``item`` column, keyed by field name."""
    return {field: expr(field_sql(item, field)) for field in ITEM_FIELDS}


def malformed_sql(item: str) -> str:
    """Return a SQL predicate that is true if any field of ``item`` is non-null but invalid."""
    conditions = (
        f"({item}.{field} IS NOT NULL AND {field_sql(item, field)} IS NULL)"
        for field in ITEM_FIELDS
    )
    return " OR ".join(conditions)


def item_count() -> Column:
    """Count the cart's items without building structs. Returns null if the cart is not an array."""
    return json_array_length(CART)


def item_amounts() -> Column:
    """Return quantity times price for each item. An amount is null if either value is null."""
    amount_sql = f"{field_sql('item', 'quantity')} * {field_sql('item', 'item_price')}"
    return expr(f"transform({items_sql()}, item -> {amount_sql})")


def parse_priced_items() -> Column:
    """Parse the cart into an array of structs with typed ``product_id``, ``quantity`` and ``amount``."""
    product_id, quantity, price = (field_sql("item", field) for field in ITEM_FIELDS)
    priced_item_sql = f"struct({product_id} AS product_id, {quantity} AS quantity, {quantity} * {price} AS amount)"
    return expr(f"transform({items_sql()}, item -> {priced_item_sql})")


def distinct_products() -> Column:
    """Return the distinct non-null product IDs in the cart."""
    product_ids = expr(
        f"transform({items_sql()}, item -> {field_sql('item', 'product_id')})"
    )
    return array_distinct(array_compact(product_ids))


def is_not_array() -> Column:
    """Check whether the cart is a JSON value other than an array. Returns false for a null cart."""
    return expr(f"coalesce(NOT {_is_array_sql()}, false)")


def _is_array_sql() -> str:
    return rf"({CART} RLIKE r'\A\s*\[')"
