"""Detect logical duplicates and inconsistent labels in stored rows, which key checks do not catch."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lit,
    lower,
    sha2,
    struct,
    to_date,
    trim,
)

from tillhouse.functions.clock import interval, seconds_between
from tillhouse.functions.measures import source_label
from tillhouse.operators.sequences import with_next
from tillhouse.reports.customers import purchases
from tillhouse.reports.sessions import session_clicks
from tillhouse.tables import CLICKS, CUSTOMERS, PRODUCTS, TRANSACTIONS, Table

# Categorical columns that marts and reports use as grouping keys or in exact string comparisons.
LABEL_COLUMNS = {
    PRODUCTS: ("mastercategory", "subcategory", "articletype"),
    CUSTOMERS: ("gender", "device_type"),
    CLICKS: ("event_name", "traffic_source"),
    TRANSACTIONS: ("payment_method", "payment_status", "promo_code"),
}


def find_duplicate_charges(
    orders: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find paid orders placed within ``max_gap`` of a previous one with the same customer, cart and total."""
    duplicate_key = struct(
        "customer_id", sha2("product_metadata", 256).alias("cart"), "total_amount"
    )
    charges = purchases(orders).select(
        duplicate_key.alias("content"), "created_at", "booking_id"
    )
    charge_pairs = with_next(
        charges, "content", "created_at", "booking_id", ["booking_id", "created_at"]
    )
    first_at = col("created_at")
    second_at = col("next.created_at")
    return charge_pairs.where(second_at <= first_at + interval(max_gap)).select(
        "next.booking_id",
        col("booking_id").alias("repeats_booking_id"),
        "content.customer_id",
        "content.total_amount",
        seconds_between(first_at, second_at).cast("double").alias("seconds_apart"),
    )


def count_duplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Count duplicate session clicks (identical except for their id) per day and traffic source."""
    duplicate_key = [
        "session_id",
        "event_time",
        "event_name",
        sha2("event_metadata", 256),
    ]
    return (
        session_clicks(clicks)
        .groupBy(*duplicate_key, source_label().alias("traffic_source"))
        .count()
        .groupBy(to_date("event_time").alias("event_date"), "traffic_source")
        .agg(
            F.sum("count").alias("click_count"),
            F.sum(col("count") - 1).alias("surplus_clicks"),
        )
        .withColumn("surplus_share", col("surplus_clicks") / col("click_count"))
    )


def find_label_variants(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Find labels that differ from a more common one only in case or surrounding spaces, splitting its group."""
    labels = (
        df.unpivot([], LABEL_COLUMNS[table], "column_name", "label").withColumn(
            "table_name", lit(table.name)
        )
        for table, df in tables.items()
    )
    label_counts = (
        reduce(DataFrame.unionByName, labels)
        .dropna(subset="label")
        .groupBy("table_name", "column_name", "label")
        .agg(count("*").alias("row_count"))
    )
    variant_window = Window.partitionBy(
        "table_name", "column_name", lower(trim("label"))
    )
    canonical_label = first("label").over(
        variant_window.orderBy(desc("row_count"), "label")
    )
    return label_counts.withColumn("usual_label", canonical_label).where(
        col("label") != col("usual_label")
    )
