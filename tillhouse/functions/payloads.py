"""Expressions for parsing a click's JSON payload, which may be any type of JSON value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    expr,
    from_json,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.functions.carts import field_sql

PAYLOAD = "event_metadata"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Fast path for the payload of most view and cart events. A regex match is much cheaper than a JSON parse.
_SIMPLE_PRODUCT_PAYLOAD_PATTERN = (
    r'\A\{"product_id": ([0-9]{1,18})(?:, "(?:quantity|item_price)": [0-9.]++)*+\}\z'
)

# Captures an entire key, the quotes around a string value, or the first digit of a number.
_KEY_OR_VALUE_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")|-?([0-9])[0-9.eE+-]*+'
)

# Maps a value's first character to its JSON type, after every string has been prefixed with "s".
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def extract_product_ids() -> Column:
    """Extract the payload's ``product_id``, quoted or unquoted, as an array that is empty if it is missing or invalid.

    Exploding the array keeps only clicks with a product ID and parses each payload once. A filter on
    a scalar column would be pushed below the projection and parse the payload again.
    """
    parsed_payload_sql = f"array(from_json({PAYLOAD}, 'product_id string'))"
    parsed_id = expr(
        f"transform({parsed_payload_sql}, payload -> {field_sql('payload', 'product_id')})"
    )[0]
    fast_path_id = regexp_extract(PAYLOAD, _SIMPLE_PRODUCT_PAYLOAD_PATTERN, 1).try_cast(
        "bigint"
    )
    return array_compact(array(coalesce(fast_path_id, parsed_id)))


def extract_strings(field: str) -> Column:
    """Extract the top-level ``field`` as an array that is empty unless the field is a JSON string."""
    variants = array(from_json(PAYLOAD, f"`{field}` variant")[field])
    string_variants = F.filter(
        variants, lambda variant: schema_of_variant(variant) == "STRING"
    )
    return transform(string_variants, lambda variant: variant.cast("string"))


def shape() -> Column:
    """Normalize the payload by emptying strings and truncating numbers to one digit, preserving fields and types."""
    return regexp_replace(PAYLOAD, _KEY_OR_VALUE_PATTERN, "$1$2$3$4")


def extract_field_types() -> Column:
    """Return ``(field_name, value_type)`` for each top-level field, or null if the payload is not an object.

    For duplicate keys, the last value is used.
    """
    prefixed_payload = regexp_replace(PAYLOAD, _JSON_STRING_PATTERN, '"s$1"')
    parsed = array(map_entries(from_json(prefixed_payload, "map<string, string>")))
    entries = transform(parsed, _deduplicate_keys)[0]
    return transform(
        entries,
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            _infer_value_type(entry["value"]).alias("value_type"),
        ),
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys, size = entries["key"], array_size(entries)
    last_entries = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size - index,
    )
    return when(array_size(array_distinct(keys)) == size, entries).otherwise(
        last_entries
    )


def _infer_value_type(prefixed_value: Column) -> Column:
    value_type = when(prefixed_value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        value_type = value_type.when(prefixed_value.startswith(first_char), type_name)
    return value_type.otherwise("number")
