"""Market basket analysis. A basket is the set of distinct items in one paid order, with no size limit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    try_divide,
)

from tillhouse.functions import carts
from tillhouse.functions.measures import is_paid, total
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize


def product_baskets(orders: DataFrame) -> DataFrame:
    """Return one row per paid order, with its ID as ``basket`` and its distinct products as ``items``."""
    paid_orders = orders.where(is_paid())
    return paid_orders.select(
        col("booking_id").alias("basket"), carts.distinct_products().alias("items")
    )


def product_pairs(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = materialize(product_baskets(orders))
    non_empty_count = baskets.where(array_size("items") > 0).count()
    return find_frequent_pairs(baskets, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "shared / baskets_a AS confidence",
        f"shared * double({non_empty_count}) / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_article_sets(
    orders: DataFrame,
    products: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return frequent itemsets of article types that meet both ``min_baskets`` and ``min_support``."""
    basket_items = materialize(product_baskets(orders)).select(
        "basket", explode("items").alias("id")
    )
    article_types = products.select("id", "articletype").dropna()
    baskets = materialize(
        join_skewed(basket_items, article_types, "id", spread_by="basket", how="inner")
        .groupBy("basket")
        .agg(sort_array(collect_set("articletype")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    total_baskets = baskets.agg(total("baskets")).first()[0]
    return find_frequent_itemsets(
        baskets, max_size, max(min_baskets, math.ceil(total_baskets * min_support))
    ).select(
        array_join("members", "|").alias("article_types"),
        array_size("members").alias("set_size"),
        col("baskets").alias("basket_count"),
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
