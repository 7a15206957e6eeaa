"""Profile the raw string columns of the click and order exports over a period."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
)

from tillhouse.functions.carts import CART, EMPTY_CART
from tillhouse.functions.cells import cast_or_null
from tillhouse.functions.literals import literal_size, literal_to_json
from tillhouse.functions.measures import NO_PAYLOAD
from tillhouse.functions.payloads import PAYLOAD
from tillhouse.operators.ordering import get_top_rows
from tillhouse.periods import Period
from tillhouse.quality.incoming import run_check_per_export
from tillhouse.scratch import materialize
from tillhouse.sources.exports import CLICK_EXPORT, TRANSACTION_EXPORT, Export


def null_profile(exports: Mapping[Export, DataFrame], period: Period) -> DataFrame:
    """Count the missing values in each column, in one pass per export."""

    def count_nulls(export: Export, raw_df: DataFrame) -> DataFrame:
        null_counts = (
            count_if(export.cell(name).isNull()).alias(name) for name in export.columns
        )
        counts = export.within(raw_df, period).agg(
            count("*").alias("row_count"), *null_counts
        )
        unpivoted = counts.unpivot(
            "row_count", export.columns, "column_name", "missing_cells"
        )
        return unpivoted.select("column_name", "missing_cells", "row_count")

    return run_check_per_export(exports, count_nulls)


def cart_size_distribution(raw_orders: DataFrame, period: Period) -> DataFrame:
    """Count orders by cart size and flag the largest size. Malformed carts have a null size.

    The unpartitioned window has one row per size: fewer than ``sqrt(2n) + 2`` for ``n`` total cart entries.
    """
    sizes = TRANSACTION_EXPORT.within(raw_orders, period).select(
        literal_size(col(CART)).alias("cart_size")
    )
    size_counts = sizes.groupBy("cart_size").agg(count("*").alias("order_count"))
    is_largest = col("cart_size") == F.max("cart_size").over(Window.partitionBy())
    return size_counts.withColumn("is_largest", coalesce(is_largest, lit(False)))


def largest_carts(raw_orders: DataFrame, period: Period, limit: int = 10) -> DataFrame:
    """Return the carts with the most entries, breaking ties by earliest order."""
    cart_sizes = TRANSACTION_EXPORT.within(raw_orders, period).select(
        "booking_id",
        CART,
        literal_size(col(CART)).alias("cart_size"),
        cast_or_null("created_at", "timestamp_ntz").alias("time"),
    )
    sort_order = [
        desc_nulls_last("cart_size"),
        *map(asc_nulls_last, ("time", "booking_id", CART)),
    ]
    # Malformed carts sort last and are filtered out after ranking to avoid parsing each cart twice.
    ranked = get_top_rows(cart_sizes, sort_order, limit, "cart_rank").where(
        col("cart_size").isNotNull()
    )
    return ranked.select("cart_rank", "booking_id", CART, "cart_size")


def payload_counts(raw_clicks: DataFrame, period: Period) -> DataFrame:
    """Count clicks per payload string and rank payloads by frequency. Ties share a rank.

    Ranks are computed from a histogram of counts to avoid sorting payloads. It is safe to broadcast because
    ``n`` clicks yield fewer than ``sqrt(2n)`` distinct counts, about a million for a trillion clicks.
    """
    payload = coalesce(CLICK_EXPORT.cell(PAYLOAD), lit(NO_PAYLOAD)).alias(PAYLOAD)
    period_clicks = CLICK_EXPORT.within(raw_clicks, period)
    counts = materialize(
        period_clicks.groupBy(payload).agg(count("*").alias("click_count"))
    )
    histogram = counts.groupBy("click_count").agg(count("*").alias("payloads"))
    more_frequent_count = F.sum("payloads").over(
        Window.orderBy(desc("click_count"))
    ) - col("payloads")
    ranks = histogram.select(
        "click_count", (more_frequent_count + 1).alias("frequency_rank")
    )
    return counts.join(broadcast(ranks), "click_count").select(
        PAYLOAD, "click_count", "frequency_rank"
    )


def cart_counts(raw_orders: DataFrame, period: Period) -> DataFrame:
    """Count orders per cart, normalizing carts to JSON so that formatting differences are ignored."""
    cart = coalesce(
        literal_to_json(TRANSACTION_EXPORT.cell(CART)), lit(EMPTY_CART)
    ).alias(CART)
    normalized_carts = TRANSACTION_EXPORT.within(raw_orders, period).select(cart)
    return normalized_carts.groupBy(CART).agg(count("*").alias("order_count"))
