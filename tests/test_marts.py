"""Tests for mart metrics using the hand-written sample shop dataset."""

from decimal import Decimal

import pytest

from tests.shop import FULL_DAY, SAMPLE_ROWS
from tests.support import (
    assert_same_rows,
    cart,
    create_df,
    order,
    collect_sorted_tuples,
    make_uuid,
)
from tillhouse.errors import DirtyDataError
from tillhouse.marts import daily
from tillhouse.marts.daily import DEFECT, Grain
from tillhouse.marts.line_items import item_facts, line_items, find_malformed_carts
from tillhouse.plans.setup import publish_line_items
from tillhouse.tables import (
    BI,
    CLICKS,
    CUSTOMERS,
    LINE_ITEM_VIEW,
    PRODUCTS,
    TRANSACTIONS,
)


@pytest.fixture
def raw(spark):
    return {table: create_df(spark, table, rows) for table, rows in SAMPLE_ROWS.items()}


def collect_full_day_rows(mart_df) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_tuples(mart_df.drop(DEFECT))
        if row[0] == FULL_DAY
    ]


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        (Grain.ITEM, (4, 3, 1275, Decimal("182.14"), 5, 1)),
        (Grain.ORDER, (5, 3, 622, Decimal("124.40"), 3, 1)),
    ],
)
def test_daily_sales_aggregates_at_requested_grain(raw, grain, expected):
    assert collect_full_day_rows(daily.daily_sales(raw[TRANSACTIONS], grain)) == [
        expected
    ]


def test_product_performance_counts_paid_items_and_keeps_unmatched_products(raw):
    assert collect_full_day_rows(
        daily.daily_product_performance(raw[TRANSACTIONS], raw[PRODUCTS])
    ) == [
        (10, "Boot", "Shoes", None, None, 4, 390, 2),
        (20, "Cap", "Extras", None, None, 1, 50, 1),
        (99, None, None, None, None, 3, 30, 1),
    ]


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        (Grain.ITEM, [(2, 2, 1, 520, 520 / 3), (1, 3, 0, 600, 200), (1, 0, 0, 0, 0)]),
        (Grain.ORDER, [(2, 1, 1, 260, 130), (1, 1, 0, 200, 200), (2, 1, 0, 7, 3.5)]),
    ],
)
def test_customer_average_includes_unpaid_rows_in_denominator(raw, grain, expected):
    rows = collect_full_day_rows(
        daily.daily_customer_metrics(raw[TRANSACTIONS], raw[CUSTOMERS], grain)
    )

    assert [row[:3] for row in rows] == [
        (1, "F", "Android"),
        (2, "M", "iOS"),
        (3, "F", "iOS"),
    ]
    assert [row[3:] for row in rows] == expected


def test_null_traffic_source_is_grouped_as_unknown(raw):
    assert collect_full_day_rows(
        daily.daily_traffic_source_performance(raw[CLICKS])
    ) == [
        ("MOBILE", 2, 3, 2),
        ("Unknown", 2, 2, 1),
        ("WEB", 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("items", "total", "shares"),
    [
        ([(1, 1, 1), (2, 1, 1), (3, 1, 1)], 100, [33, 33, 34]),
        ([(1, 1, 1), (2, 1, 1), (3, 1, 1)], -100, [-34, -33, -33]),
        ([(1, -1, 5), (2, None, 5), (3, 0, 5)], 10, [3, 3, 4]),
        ([(1, -1, 5), (2, 1, 5)], None, [None, None]),
        (
            [(1, 2**31 - 1, "99999999999999.9999"), (2, 1, "0.0001")],
            2**31 - 1,
            [2**31 - 2, 1],
        ),
    ],
)
def test_allocated_amounts_sum_to_order_total(spark, items, total, shares):
    orders_df = create_df(
        spark,
        TRANSACTIONS,
        [order(1, None, product_metadata=cart(*items), total_amount=total)],
    )

    assert collect_sorted_tuples(
        item_facts(orders_df), "item_no", "allocated_amount"
    ) == list(enumerate(shares, 1))


def test_published_view_matches_line_items(shop, raw):
    assert_same_rows(
        shop.relation(BI, LINE_ITEM_VIEW), line_items(raw[TRANSACTIONS], strict=True)
    )


@pytest.mark.parametrize(
    ("text", "defect"),
    [("{}", "cart_not_array"), (cart((1, 2.0, 3)), "malformed_field")],
)
def test_malformed_carts_are_reported_or_raise_in_strict_mode(
    spark, shop, text, defect
):
    shop[TRANSACTIONS].append(
        create_df(spark, TRANSACTIONS, [order(50, "2022-06-01", product_metadata=text)])
    )
    orders_df = shop[TRANSACTIONS].read()

    assert (
        collect_sorted_tuples(publish_line_items(shop))
        == collect_sorted_tuples(find_malformed_carts(orders_df))
        == [(make_uuid(50), defect, text)]
    )
    with pytest.raises(DirtyDataError, match=defect):
        line_items(orders_df, strict=True)
    with pytest.raises(DirtyDataError, match=defect):
        publish_line_items(shop, strict=True)
