"""Reconcile related metrics across marts and source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, when

from tillhouse.functions.measures import is_event, is_paid, total
from tillhouse.marts.line_items import explode_items
from tillhouse.tables import MONEY


def revenue_reconciliation(orders: DataFrame) -> DataFrame:
    """Reconcile daily revenue between the sales and product marts.

    The sales mart counts an order's total once per item, regardless of status. The product mart sums the items
    of paid orders, excluding shipping and promotions. Any remaining difference is reported as ``unexplained``.
    """
    is_first_item = col("item_no") == 1
    daily_totals = (
        explode_items(orders.where(col("created_at").isNotNull()))
        .groupBy(to_date("created_at").alias("sales_date"))
        .agg(
            total("total_amount").alias("line_revenue"),
            total("total_amount", where=~is_first_item).alias("repeated_amount"),
            total("total_amount", where=is_first_item & ~is_paid()).alias(
                "unpaid_amount"
            ),
            total("shipment_fee", where=is_first_item & is_paid()).alias(
                "shipping_fees"
            ),
            total("promo_amount", where=is_first_item & is_paid()).alias("promotions"),
            total("amount", where=is_paid()).cast(MONEY).alias("item_revenue"),
        )
    )
    residual = expr(
        "line_revenue - repeated_amount - unpaid_amount - shipping_fees + promotions - item_revenue"
    )
    return daily_totals.withColumn("unexplained", residual.cast(MONEY))


def reconcile_checkouts_with_orders(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Find sessions whose checkout click count differs from their stored order count."""
    checkout_events = clicks.where(is_event("CHECKOUT")).selectExpr(
        "session_id", "event_time AS time", "true AS click"
    )
    order_events = orders.selectExpr(
        "session_id", "created_at AS time", "false AS click"
    )
    checkout_clicks = count_if("click")
    order_count = count_if(~col("click"))
    finding = when(order_count == 0, "no_order").when(
        checkout_clicks == 0, "no_checkout"
    )
    return (
        checkout_events.unionByName(order_events)
        .where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            checkout_clicks.alias("checkout_clicks"),
            order_count.alias("order_count"),
            finding.otherwise("count_differs").alias("finding"),
            F.min("time").alias("first_seen"),
        )
        .where(col("checkout_clicks") != col("order_count"))
    )
