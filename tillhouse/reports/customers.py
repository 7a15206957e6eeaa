"""Customer value, retention and activity reports. Orders are aggregated per customer before any join or window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    lead,
    least,
    lit,
    mode,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    to_date,
    transform,
    try_divide,
    when,
)

from tillhouse.functions.clock import month_start, calendar_months_between
from tillhouse.functions.measures import is_paid, total
from tillhouse.operators.ordering import with_running_totals
from tillhouse.periods import build_date_spine
from tillhouse.scratch import materialize

ACTIVITY_WINDOWS = (1, 7, 28)
MAX_RFM_SCORE = 5


def purchases(orders: DataFrame) -> DataFrame:
    """Return paid orders with a non-null customer id and timestamp."""
    return orders.where(
        is_paid() & col("customer_id").isNotNull() & col("created_at").isNotNull()
    )


def segment_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, paying customers and spend by gender and device type."""
    customer_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count_if(is_paid()).alias("paid"),
        total("total_amount", where=is_paid()).alias("spent"),
    )
    return (
        customer_totals.join(customers, "customer_id", "left")
        .groupBy("gender", "device_type")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("paid").alias("paid_orders"),
            count_if(col("customer_id").isNotNull() & (col("paid") > 0)).alias(
                "paying_customers"
            ),
            F.sum("spent").alias("total_spent"),
        )
        .withColumn("spend_per_customer", try_divide("total_spent", "paying_customers"))
    )


def lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's purchase count, spend, median days between purchases and most used payment method.

    Only a customer's distinct purchase dates and payment methods are held in memory, regardless of order count.
    """
    profiles = (
        purchases(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            F.sum("total_amount").alias("total_spent"),
            F.min("created_at").alias("first_purchase_at"),
            F.max("created_at").alias("last_purchase_at"),
            sort_array(collect_set(to_date("created_at"))).alias("days"),
            mode("payment_method", deterministic=True).alias("favourite_method"),
        )
        .withColumn("gaps", _sorted_gaps(col("days")))
        .withColumn("median_gap_days", _median_gap(col("gaps"), col("purchases")))
    )
    return (
        customers.select("customer_id")
        .join(profiles, "customer_id", "left")
        .fillna(0, ["purchases", "total_spent"])
        .select(
            "customer_id",
            "purchases",
            "total_spent",
            "first_purchase_at",
            "last_purchase_at",
            "median_gap_days",
            "favourite_method",
        )
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``frequency`` and ``monetary`` as of the latest purchase overall."""
    buyers = materialize(
        purchases(orders)
        .groupBy("customer_id")
        .agg(
            F.max(to_date("created_at")).alias("last_day"),
            count("*").alias("frequency"),
            total("total_amount").alias("monetary"),
        )
    )
    as_of_date = lit(buyers.agg(F.max("last_day")).first()[0]).cast("date")
    return buyers.select(
        "customer_id",
        datediff(as_of_date, "last_day").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM measure, based on the exact share of buyers who rank strictly lower.

    Each score increases at no more than four thresholds. These are computed once and applied as literals,
    which avoids a skewed join on the frequency values that many customers share.
    """
    buyers = rfm_measures(orders)
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = buyers.select(
        posexplode(array(*measures.values())).alias("measure", "merit")
    )
    ranked = with_running_totals(
        values.groupBy("measure", "merit").count(),
        [asc("measure"), asc("merit")],
        {"values": col("count")},
    )
    buyer_count = f"(values_overall DIV {len(measures)})"
    score = expr(
        f"1 + {MAX_RFM_SCORE} * (values_before - measure * {buyer_count}) DIV {buyer_count}"
    )
    thresholds = sorted(
        ranked.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for threshold in thresholds:
        name = list(measures)[threshold.measure]
        scores[name] = when(
            measures[name] >= threshold.least, threshold.score
        ).otherwise(scores[name])
    return buyers.withColumns(scores)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by monthly signup cohort and months since signup."""
    cohort_members = customers.where(col("first_join_date").isNotNull()).select(
        "customer_id", month_start("first_join_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        purchases(orders)
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .agg(total("total_amount").alias("spent"))
        .join(cohort_members, "customer_id")
        .where(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since_join"),
        )
        .agg(count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_join",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def rolling_active_customers(orders: DataFrame) -> DataFrame:
    """Return exact daily counts of new customers and of distinct customers ordering in the last 1, 7 and 28 days.

    Each order date starts an activity interval that ends before the customer's next order date. The intervals
    do not overlap, so the distinct counts reduce to sums over a table of at most 56 rows per day.
    """
    max_days = max(ACTIVITY_WINDOWS)
    window = Window.partitionBy("customer_id").orderBy("activity_date")
    days_to_next = datediff(lead("activity_date").over(window), "activity_date")
    intervals = materialize(
        orders.select("customer_id", to_date("created_at").alias("activity_date"))
        .dropna()
        .distinct()
        .withColumns(
            {
                "length": least(days_to_next, lit(max_days)),
                "is_new": row_number().over(window) == 1,
            }
        )
        .groupBy("activity_date", "length", "is_new")
        .count()
    )
    days_since_order = col("age")
    active_counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("activity_date", days_since_order).alias("activity_date"))
        .agg(
            *(
                total("count", where=days_since_order < days).alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            ),
            total("count", where=col("is_new") & (days_since_order == 0)).alias(
                "new_customers"
            ),
        )
    )
    return (
        build_date_spine(intervals, "activity_date")
        .join(active_counts, "activity_date", "left")
        .fillna(0)
    )


def _sorted_gaps(days: Column) -> Column:
    next_days = F.slice(days, 2, array_size(days))
    return sort_array(
        transform(next_days, lambda day, index: datediff(day, get(days, index)))
    )


def _median_gap(gaps: Column, purchase_count: Column) -> Column:
    """Return the median of the sorted ``gaps``, including a zero gap for each additional same-day purchase."""
    gap_count = purchase_count - 1
    zero_count = gap_count - array_size(gaps)
    lower, upper = (
        when(
            index >= zero_count, get(gaps, (index - zero_count).cast("int"))
        ).otherwise(0)
        for index in (shiftright(gap_count - 1, 1), shiftright(gap_count, 1))
    )
    return when(gap_count > 0, (lower + upper) / 2)
