"""Revenue, payment, promotion and shipping reports. Each order counts once, regardless of its line items."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lag,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.clock import interval, month_start, seconds_between
from tillhouse.functions.measures import NO_PROMO, is_failed, is_paid, total
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import earliest_after
from tillhouse.periods import build_date_spine
from tillhouse.scratch import materialize

EARTH_RADIUS_KM = 6371
LOCAL_THRESHOLD_KM = 25
REGIONAL_THRESHOLD_KM = 500


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return paid revenue per calendar day with its 7-day average, month-to-date total and week-over-week change.

    The windows process only one row per day, regardless of order volume.
    """
    paid_orders = orders.where(is_paid() & col("created_at").isNotNull())
    orders_by_date = paid_orders.groupBy(to_date("created_at").alias("sales_date"))
    sales = materialize(orders_by_date.agg(F.sum("total_amount").alias("revenue")))
    daily_revenue = (
        build_date_spine(sales, "sales_date")
        .join(sales, "sales_date", "left")
        .fillna(0)
    )

    date_window = Window.orderBy("sales_date")
    month_window = Window.partitionBy(month_start("sales_date")).orderBy("sales_date")
    revenue_7d_ago = lag("revenue", 7).over(date_window)
    return daily_revenue.withColumns(
        {
            "mean_7d": avg("revenue").over(date_window.rowsBetween(-6, 0)),
            "month_to_date": F.sum("revenue").over(month_window),
            "week_change": try_divide(col("revenue") - revenue_7d_ago, revenue_7d_ago),
        }
    )


def payment_method_success(orders: DataFrame) -> DataFrame:
    """Return success and failure counts, success rate and total failed amount per payment method."""
    return orders.groupBy("payment_method").agg(
        count("*").alias("order_count"),
        count_if(is_paid()).alias("successful_orders"),
        count_if(is_failed()).alias("failed_orders"),
        (count_if(is_paid()) / count("*")).alias("success_rate"),
        total("total_amount", where=is_failed()).alias("failed_amount"),
    )


def failed_payment_recovery(
    orders: DataFrame, recovery_window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each failed payment with the customer's next paid order within ``recovery_window``, if any."""
    columns = ["booking_id", "customer_id", "created_at", "payment_method"]
    failures = orders.where(is_failed()).select(*columns)
    successes = orders.where(is_paid()).select(*columns)
    joined = earliest_after(
        failures, successes, "customer_id", "created_at", tiebreak="booking_id"
    )

    match = col("match")
    is_recovered = match["created_at"] <= col("created_at") + interval(recovery_window)
    return joined.select(
        "booking_id",
        "customer_id",
        col("created_at").alias("failed_at"),
        when(is_recovered, match["booking_id"]).alias("recovery_booking_id"),
        when(is_recovered, match["created_at"]).alias("recovered_at"),
        when(
            is_recovered, ~match["payment_method"].eqNullSafe(col("payment_method"))
        ).alias("method_changed"),
    )


def promo_code_performance(orders: DataFrame) -> DataFrame:
    """Return usage, discount total, revenue and first-purchase count for each promo code."""
    has_customer_and_timestamp = (
        col("customer_id").isNotNull() & col("created_at").isNotNull()
    )
    usage = (
        orders.where(is_paid())
        .groupBy(
            "customer_id", coalesce("promo_code", lit(NO_PROMO)).alias("promo_code")
        )
        .agg(
            count("*").alias("orders"),
            F.sum("promo_amount").alias("discount"),
            F.sum("total_amount").alias("revenue"),
            F.min(
                when(has_customer_and_timestamp, struct("created_at", "booking_id"))
            ).alias("earliest"),
        )
    )
    is_first_purchase = col("earliest") == F.min("earliest").over(
        Window.partitionBy("customer_id")
    )
    return (
        usage.withColumn("is_first", is_first_purchase)
        .groupBy("promo_code")
        .agg(
            F.sum("orders").alias("order_count"),
            count("customer_id").alias("customer_count"),
            total("discount").alias("discount_total"),
            total("revenue").alias("revenue"),
            count_if("is_first").alias("first_purchases"),
        )
    )


def shipping_distance_bands(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate fees and promised delivery times of paid orders by home location and distance from home."""
    shipments = orders.where(is_paid()).select(
        "customer_id",
        "shipment_fee",
        F.hash("booking_id").alias("order_hash"),
        _coordinates_in_radians("shipment_location").alias("destination"),
        seconds_between(col("created_at"), col("shipment_date_limit")).alias(
            "seconds_allowed"
        ),
    )
    locations = customers.select(
        "customer_id",
        "home_location",
        _coordinates_in_radians("home_location").alias("home"),
    )
    distance_km = col("km")
    band = (
        when(distance_km.isNull(), "unknown")
        .when(distance_km < LOCAL_THRESHOLD_KM, "local")
        .when(distance_km < REGIONAL_THRESHOLD_KM, "regional")
        .otherwise("far")
    )
    mean_seconds = try_divide(
        F.sum("seconds_allowed").cast("double"), count("seconds_allowed")
    )
    return (
        join_skewed(shipments, locations, "customer_id", spread_by="order_hash")
        .withColumn("km", _great_circle_km(col("home"), col("destination")))
        .groupBy("home_location", band.alias("band"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("shipment_fee") == 0).alias("free_orders"),
            avg("shipment_fee").alias("mean_fee"),
            (mean_seconds / 3600).alias("mean_hours_allowed"),
        )
    )


def _coordinates_in_radians(prefix: str) -> Column:
    """Return a latitude/longitude struct in radians, or null if either value is missing or out of range."""
    lat = col(f"{prefix}_lat")
    long = col(f"{prefix}_long")
    is_valid = lat.between(-90, 90) & long.between(-180, 180)
    return when(
        is_valid, struct(radians(lat).alias("lat"), radians(long).alias("long"))
    )


def _great_circle_km(start: Column, end: Column) -> Column:
    sin_half_dlat = sin((end["lat"] - start["lat"]) / 2)
    sin_half_dlong = sin((end["long"] - start["long"]) / 2)
    haversine = (
        sin_half_dlat**2 + cos(start["lat"]) * cos(end["lat"]) * sin_half_dlong**2
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
