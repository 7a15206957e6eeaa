"""Engagement, conversion and revenue reports by traffic source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    rank,
    struct,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.measures import is_event, is_paid, source_label, total
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import latest_at_or_before
from tillhouse.reports.sessions import paid_sessions, session_clicks
from tillhouse.scratch import materialize

NO_CLICK = "No_Click"


def engagement(traffic_mart: DataFrame) -> DataFrame:
    """Return clicks per session, share of daily clicks and daily engagement rank for each traffic mart row."""
    day_window = Window.partitionBy("event_date")
    rate = try_divide("total_events", "total_sessions")
    return traffic_mart.select(
        "event_date",
        "traffic_source",
        rate.alias("events_per_session"),
        (col("total_events") / F.sum("total_events").over(day_window)).alias(
            "event_share"
        ),
        when(
            rate.isNotNull(), rank().over(day_window.orderBy(rate.desc_nulls_last()))
        ).alias("engagement_rank"),
    )


def conversion_funnel(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage (view, cart, checkout, payment) by entry traffic source.

    View, cart and checkout events must occur in that order. One aggregation finds the earliest view and
    latest checkout. Only cart events need a second pass, to find the first one at or after that view.
    """

    def event_time_for(event_name: str) -> Column:
        return when(is_event(event_name), col("event_time"))

    first_click = F.min(
        struct("event_time", "event_id", source_label().alias("source"))
    )
    summaries = materialize(
        session_clicks(clicks)
        .groupBy("session_id")
        .agg(
            first_click["source"].alias("traffic_source"),
            F.min(event_time_for("VIEW")).alias("viewed_at"),
            F.max(event_time_for("CHECKOUT")).alias("last_checkout"),
        )
    )
    adds = (
        session_clicks(clicks)
        .where(is_event("CART"))
        .selectExpr("session_id", "event_time", "hash(event_id) AS id")
    )
    first_cart_adds = (
        join_skewed(
            adds,
            summaries.select("session_id", "viewed_at"),
            "session_id",
            spread_by="id",
            how="inner",
        )
        .where(col("event_time") >= col("viewed_at"))
        .groupBy("session_id")
        .agg(F.min("event_time").alias("carted_at"))
    )
    sessions = summaries.join(first_cart_adds, "session_id", "left")
    has_checked_out = col("last_checkout") >= col("carted_at")
    return (
        sessions.join(paid_sessions(orders), "session_id", "left")
        .groupBy("traffic_source")
        .agg(
            count("*").alias("session_count"),
            count("viewed_at").alias("viewed"),
            count("carted_at").alias("carted"),
            count_if(has_checked_out).alias("checked_out"),
            count_if(has_checked_out & col("paid_orders").isNotNull()).alias("paid"),
        )
    )


def last_click_revenue(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return daily paid orders and revenue by traffic source, using last-click attribution within each session."""
    paid_df = orders.where(is_paid() & col("created_at").isNotNull())
    attributed_df = latest_at_or_before(
        paid_df.select(
            "session_id", col("created_at").alias("time"), "booking_id", "total_amount"
        ),
        clicks.select(
            "session_id",
            col("event_time").alias("time"),
            "event_id",
            source_label().alias("source"),
        ),
        key="session_id",
        time="time",
        tiebreak="event_id",
    )
    source = coalesce("match.source", lit(NO_CLICK)).alias("traffic_source")
    return attributed_df.groupBy(to_date("time").alias("sales_date"), source).agg(
        count("*").alias("order_count"), total("total_amount").alias("revenue")
    )
