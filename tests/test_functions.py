"""Value-level tests for parsing CSV fields, Python literals, carts and payloads. All corrupt data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, struct

from tests import plain
from tests.support import (
    create_df,
    order,
    collect_rows,
    collect_sorted_tuples,
    make_uuid,
)
from tillhouse.functions import payloads
from tillhouse.functions.cells import NULL_MARKERS, cast_or_null, null_if_missing
from tillhouse.functions.literals import literal_size, literal_to_json
from tillhouse.functions.measures import mean_to_cents
from tillhouse.marts.line_items import explode_items
from tillhouse.tables import TRANSACTIONS


def evaluate(
    spark: SparkSession, expression: Column, texts: list, column: str = "cell"
) -> list:
    input_df = create_df(spark, f"{column} string", [{column: text} for text in texts])
    return [
        row["value"] for row in collect_rows(input_df.select(expression.alias("value")))
    ]


TYPED_CELLS = {
    "int": {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12.0": None,
        "1\n": None,
        "٣": None,
    },
    "bigint": {"0" * 30 + "5": 5, "9223372036854775808": None, "1e3": None, "+": None},
    "decimal(18,4)": {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "0." + "3" * 60: Decimal("0.3333"),
        "100000000000000": None,
        ".5": None,
        "5.": None,
    },
    "uuid": {
        make_uuid(1).upper(): make_uuid(1),
        f"{make_uuid(1)} ": None,
        make_uuid(1).replace("-", ""): None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2022-02-29": None,
        "2022-6-1": None,
        "0000-01-01": None,
    },
    "timestamp_ntz": {
        "2022-10-02T02:30:00.5+07:00": datetime(2022, 10, 2, 2, 30, 0, 500000),
        "2022-12-31 23:59:59Z": datetime(2022, 12, 31, 23, 59, 59),
        "2022-12-31 23:59:60": None,
        "2022-11-31 10:00:00": None,
        "2022-12-31": None,
    },
    "json": {
        "null": "null",
        '{"a": 1, "a": 2}': '{"a": 1, "a": 2}',
        "{'a': 1}": None,
        "[1] x": None,
        "1, 2": None,
    },
}


@pytest.mark.parametrize("kind", TYPED_CELLS)
def test_cast_or_null(spark, kind):
    assert evaluate(spark, cast_or_null("cell", kind), list(TYPED_CELLS[kind])) == list(
        TYPED_CELLS[kind].values()
    )


def test_null_markers_require_exact_match(spark):
    values = ["", "NA", "na", " NA", None]

    assert evaluate(spark, null_if_missing("cell", NULL_MARKERS), values) == [
        None,
        None,
        "na",
        " NA",
        None,
    ]
    assert evaluate(spark, null_if_missing("cell"), values) == [
        None,
        "NA",
        "na",
        " NA",
        None,
    ]


# Generate inputs on both sides of the boundary between JVM conversion and the Python fallback.
_scalar_strategy = st.one_of(
    st.from_regex(r"-?[0-9]{1,18}(\.[0-9]{0,6})?", fullmatch=True),
    st.text("ab '\"\\{}[],:é\x7f", max_size=6).map(repr),
    st.sampled_from(
        ["True", "None", "true", "1e999", "2j", "b'x'", "{1}", "(1,)", "-0", "1_0"]
    ),
)
_pair_strategy = st.tuples(
    st.sampled_from(["'a'", "'b'", "'ab'", "'é'", "1"]), _scalar_strategy
).map(": ".join)
_dict_strategy = st.lists(_pair_strategy, max_size=3).map(
    lambda pairs: "{" + ", ".join(pairs) + "}"
)
_list_strategy = st.lists(_dict_strategy, max_size=3).map(
    lambda dicts: "[" + ", ".join(dicts) + "]"
)
_literal_strategy = st.tuples(
    _dict_strategy | _list_strategy | _scalar_strategy,
    st.sampled_from(["", "", "", " x", "\n", ","]),
).map("".join)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_literal_strategy, min_size=100, max_size=100))
def test_literal_conversion_matches_python(spark, texts):
    json_and_size = struct(
        literal_to_json(col("cell")).alias("json"),
        literal_size(col("cell")).alias("size"),
    )

    for text, actual in zip(texts, evaluate(spark, json_and_size, texts), strict=True):
        expected_json = plain.parse_cell(text, "json")
        value = plain.parse_literal(text)
        assert actual["json"] == (
            None if expected_json is plain.INVALID else expected_json
        ), text
        assert actual["size"] == (
            len(value) if isinstance(value, list | tuple | dict) else None
        ), text


def test_large_literal_is_converted_without_truncation(spark):
    text = repr(
        [{"product_id": product_id, "note": "x" * 50} for product_id in range(20_000)]
    )

    assert evaluate(spark, literal_to_json(col("cell")), [text, text[:-1]]) == [
        plain.parse_cell(text, "json"),
        None,
    ]


NULL_ITEM = (None, None, None, False)
CARTS = {
    '[{"product_id": "7", "quantity": " 2", "item_price": "1.5"}]': [
        (7, 2, Decimal("1.5"), False)
    ],
    '[{"item_price": 12345678901234.5678}]': [
        (None, None, Decimal("12345678901234.5678"), False)
    ],
    '[{"product_id": 1, "item_price": 1e3}]': [(1, None, None, True)],
    '[{"product_id": 1, "quantity": 2.0, "item_price": 3}]': [(1, None, 3, True)],
    '[{"product_id": 1, "product_id": 2, "quantity": {"quantity": 3}}]': [
        (2, None, None, True)
    ],
    '[{"Product_ID": 1, "options": {"quantity": 3}}]': [NULL_ITEM],
    '[1, null, "{\\"product_id\\": 5}", "{\'product_id\': 5}", [{"product_id": 5}]]': [
        NULL_ITEM
    ]
    * 5,
    '["\\\\", {"product_id": 6, "item_price": 12345678.5}]': [
        NULL_ITEM,
        (6, None, Decimal("12345678.5"), False),
    ],
    '{"product_id": 1}': [],
    '"[]"': [],
    "null": [],
}


def test_explode_items_parses_carts(spark):
    orders_df = create_df(
        spark,
        TRANSACTIONS,
        [
            order(order_id, None, product_metadata=text)
            for order_id, text in enumerate(CARTS)
        ],
    )
    columns = (
        "booking_id",
        "item_no",
        "product_id",
        "quantity",
        "item_price",
        "malformed",
    )

    assert collect_sorted_tuples(explode_items(orders_df), *columns) == [
        (make_uuid(order_id), item_no, *item)
        for order_id, items in enumerate(CARTS.values())
        for item_no, item in enumerate(items, 1)
    ]


def test_payload_fields_preserve_json_type_and_keep_last_duplicate_key(spark):
    payload = '{"a": 1, "s": "[1]", "a": "x", "\\u00e9": null, "": -1e999, "o": {"k": 1, "k": 2}, "t": "true"}'
    (fields,) = evaluate(
        spark, payloads.extract_field_types(), [payload], payloads.PAYLOAD
    )

    assert [tuple(field.values()) for field in fields] == [
        ("s", "string"),
        ("a", "string"),
        ("é", "null"),
        ("", "number"),
        ("o", "object"),
        ("t", "string"),
    ]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [(1, 201, "0.00"), (1, 200, "0.01"), (-1, 200, "-0.01"), (1275, 7, "182.14")],
)
def test_mean_rounds_half_away_from_zero_without_double_rounding(
    spark, total, count, mean
):
    assert evaluate(
        spark, mean_to_cents(lit(total), lit(count).cast("bigint")), [""]
    ) == [Decimal(mean)]
