"""Approximate order-value quantiles, most viewed products and buyer overlap, each in one pass without a sort."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillhouse.functions.clock import month_start
from tillhouse.functions.measures import is_paid
from tillhouse.marts.daily import product_attributes
from tillhouse.marts.line_items import paid_items
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ordering import with_running_totals
from tillhouse.reports.sessions import product_clicks
from tillhouse.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the order count divided by this value.
QUANTILE_ACCURACY = 10_000

# The error in a product's view count is less than 3.5 / TRACKED_PRODUCTS of the month's total views.
TRACKED_PRODUCTS = 10_000

# 2**14 hashes per subcategory: at most 256 KB per sketch, and a standard error of 0.8%.
BUYER_SKETCH_BITS = 14


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of paid order totals per month and payment method."""
    estimates = percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.where(
            is_paid() & col("created_at").isNotNull() & col("total_amount").isNotNull()
        )
        .groupBy(month_start("created_at").alias("sales_month"), "payment_method")
        .agg(
            count("*").alias("order_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def most_viewed_products(clicks: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """For each month, return the products whose estimated share of views is at least ``min_share``."""
    top_k = expr(
        f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {TRACKED_PRODUCTS})"
    )
    return (
        product_clicks(clicks.where(col("event_time").isNotNull()), "VIEW")
        .groupBy(month_start("event_time").alias("view_month"))
        .agg(top_k.alias("frequent"), count("*").alias("month_views"))
        .select(
            "view_month",
            inline("frequent").alias("product_id", "approx_views"),
            "month_views",
        )
        .where(col("approx_views") >= col("month_views") * min_share)
    )


def estimate_buyer_overlap(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of subcategories.

    Customers are aggregated into one theta sketch per subcategory, so the self-join only pairs sketches,
    producing one pair per output row.
    """
    purchases = materialize(
        paid_items(orders).select("customer_id", "product_id").dropna().distinct()
    )
    subcategories = (
        product_attributes(products).select("product_id", "sub_category").dropna()
    )
    sketches = (
        join_skewed(
            purchases, subcategories, "product_id", spread_by="customer_id", how="inner"
        )
        .groupBy("sub_category")
        .agg(theta_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"))
    )
    indexed = with_running_totals(sketches, [asc("sub_category")], {"shelves": lit(1)})
    left = indexed.selectExpr(
        "shelves_before AS number", "sub_category AS sub_category_a", "buyers AS a"
    )
    right = indexed.where("shelves_before > 0").selectExpr(
        "explode(sequence(0, shelves_before - 1)) AS number",
        "sub_category AS sub_category_b",
        "buyers AS b",
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", BUYER_SKETCH_BITS))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return left.join(right, "number").select(
        "sub_category_a",
        "sub_category_b",
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )
