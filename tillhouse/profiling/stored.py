"""Profile the stored clicks and orders."""

from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    inline,
    lit,
    to_date,
)

from tillhouse.functions import payloads
from tillhouse.operators.ordering import with_running_totals
from tillhouse.periods import is_on_days
from tillhouse.session import create_small_dataframe


def profile_payload_fields(clicks: DataFrame) -> DataFrame:
    """Return the click count and date range per event name, top-level payload field and JSON type.

    Clicks are pre-aggregated by payload shape, so only the few distinct shapes are parsed.
    """
    shape_counts = (
        clicks.where(col(payloads.PAYLOAD) != "{}")
        .groupBy("event_name", payloads.shape().alias(payloads.PAYLOAD))
        .agg(
            F.count("*").alias("clicks"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    return (
        shape_counts.select("*", inline(payloads.extract_field_types()))
        .groupBy("event_name", "field_name", "value_type")
        .agg(
            F.sum("clicks").alias("click_count"),
            to_date(F.min("first")).alias("first_date"),
            to_date(F.max("last")).alias("last_date"),
        )
    )


def orders_at_positions(
    orders: DataFrame, positions: Collection[int], fractions: Collection[float] = ()
) -> DataFrame:
    """Return the orders at each zero-based ``row_position`` when sorted by time (nulls last), then id.

    ``fractions`` selects additional positions relative to the total row count. Daily order counts identify
    the days that contain the requested rows, so only those days are sorted.
    """
    dated_orders = orders.withColumn("_day", to_date("created_at"))
    daily_counts = sorted(
        dated_orders.groupBy("_day").count().collect(),
        key=lambda row: (row[0] is None, row[0]),
    )
    offsets = list(accumulate((count for _, count in daily_counts), initial=0))
    target_positions = sorted(
        {*positions, *(int(offsets[-1] * fraction) for fraction in fractions)}
    )

    skipped_by_day, selected_count = {}, 0
    for (day, count), start in zip(daily_counts, offsets[:-1], strict=True):
        if any(start <= position < start + count for position in target_positions):
            skipped_by_day[day] = start - selected_count
            selected_count += count

    is_target_day = is_on_days("created_at", [day for day in skipped_by_day if day])
    if None in skipped_by_day:
        is_target_day |= col("created_at").isNull()
    sort_order = [asc_nulls_last("created_at"), asc("booking_id")]
    numbered_orders = with_running_totals(
        dated_orders.where(is_target_day), sort_order, {"orders": lit(1)}
    )
    skipped_counts = create_small_dataframe(
        orders.sparkSession, skipped_by_day.items(), "_wanted_day date, _skipped bigint"
    )
    return (
        numbered_orders.join(
            broadcast(skipped_counts), col("_day").eqNullSafe(col("_wanted_day"))
        )
        .select(
            (col("_skipped") + col("orders_before")).alias("row_position"),
            *orders.columns
        )
        .where(col("row_position").isin(target_positions))
    )
