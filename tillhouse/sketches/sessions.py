"""Estimate distinct sessions over any date range from one stored HyperLogLog sketch per day and source."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    to_date,
)

from tillhouse.functions.clock import month_start
from tillhouse.functions.measures import source_label
from tillhouse.reports.sessions import session_clicks
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BI, CLICKS, Table, by_month

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14

SESSION_SKETCHES = Table(
    BI,
    "daily_session_sketches",
    {
        "event_date": "date",
        "traffic_source": "string",
        "sessions": "binary",
        "total_events": "bigint",
    },
    key=("event_date", "traffic_source"),
    partitioning=by_month("event_date"),
)


def build_daily_sketches(clicks: DataFrame) -> DataFrame:
    """Build a sketch of session IDs and an exact click count per day and traffic source."""
    return (
        session_clicks(clicks)
        .groupBy(
            to_date("event_time").alias("event_date"),
            source_label().alias("traffic_source"),
        )
        .agg(
            hll_sketch_agg("session_id", REGISTER_BITS).alias("sessions"),
            count("*").alias("total_events"),
        )
    )


def refresh_sketches(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Rebuild the stored sketches for ``days``, or for all days if omitted."""
    warehouse.take_over(SESSION_SKETCHES).replace(
        materialize(build_daily_sketches(warehouse[CLICKS].read(days))), days
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, monthly and all-time session estimates per traffic source."""
    starts = {
        "day": col("event_date"),
        "month": month_start("event_date"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "traffic_source")
        .agg(
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
            F.sum("total_events").alias("total_events"),
        )
    )
