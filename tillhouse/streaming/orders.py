"""Streaming jobs over orders: product sales, customer totals, payment alerts and cart activity."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import interval
from tillhouse.functions.measures import is_event, is_failed, is_paid, total
from tillhouse.marts.daily import product_attributes, product_measures
from tillhouse.marts.line_items import paid_items
from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.operators.sequences import trailing_marks
from tillhouse.periods import collect_distinct_days, is_on_days
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import BATCH_ID, append_idempotent, log_changes, start
from tillhouse.tables import (
    BI,
    MONEY,
    OPS,
    PRODUCTS,
    Partitioning,
    Table,
    by_day,
    by_month,
)

CART_LOOKBACK = timedelta(minutes=60)
MIN_ORDERS_TO_ALERT = 5

PRODUCT_SALES = Table(
    BI,
    "live_product_sales",
    {
        "sales_date": "date",
        "product_id": "bigint",
        "category": "string",
        "total_quantity": "bigint",
        "total_revenue": MONEY,
        "total_orders": "bigint",
        BATCH_ID: "bigint",
    },
    key=("sales_date", "product_id"),
    partitioning=by_day("sales_date", "sales_date"),
)

# Changelog of customer totals since the last compaction. The view ``bi.customer_totals`` shows the latest version.
CUSTOMER_TOTALS = Table(
    BI,
    "customer_totals_log",
    {
        "customer_id": "bigint",
        "order_count": "bigint",
        "paid_orders": "bigint",
        "total_spent": "bigint",
        "last_order_at": "timestamp_ntz",
        "last_booking_id": "uuid",
        "last_status": "string",
        BATCH_ID: "bigint",
    },
    key=("customer_id", BATCH_ID),
    partitioning=Partitioning(BATCH_ID, BATCH_ID, "bigint", BATCH_ID),
)

PAYMENT_ALERTS = Table(
    BI,
    "payment_failure_alerts",
    {
        "window_start": "timestamp_ntz",
        "payment_method": "string",
        "order_count": "bigint",
        "failed_orders": "bigint",
        "alert": "boolean",
    },
    key=("window_start", "payment_method"),
    partitioning=by_month("window_start"),
)

CART_ACTIVITY = Table(
    BI,
    "order_cart_activity",
    {
        "booking_id": "uuid",
        "created_at": "timestamp_ntz",
        "cart_clicks": "bigint",
        "first_cart_at": "timestamp_ntz",
        "last_cart_at": "timestamp_ntz",
    },
    key=("booking_id",),
    partitioning=by_day("created_at"),
)

# All orders and cart clicks received so far. Clicks have a null booking id.
CART_LEDGER = Table(
    OPS,
    "order_cart_ledger",
    {
        "session_id": "uuid",
        "time": "timestamp_ntz",
        "booking_id": "uuid",
        BATCH_ID: "bigint",
    },
    key=(),
    partitioning=by_day("time"),
)


def maintain_product_sales(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain units, revenue and order counts per day and product, enriched with the product category.

    Each order arrives exactly once, so a micro-batch's aggregates are added to the stored totals for its days.
    """
    warehouse.require([PRODUCTS])
    key = list(PRODUCT_SALES.key)
    measures = ("total_quantity", "total_revenue", "total_orders")
    items = paid_items(orders.where(col("created_at").isNotNull())).select(
        to_date("created_at").alias("sales_date"),
        "product_id",
        "booking_id",
        "quantity",
        "amount",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = materialize(
            batch.groupBy(*key)
            .agg(*product_measures())
            .withColumn(BATCH_ID, lit(batch_id))
        )
        days = collect_distinct_days(increments, "sales_date")
        stored = warehouse[PRODUCT_SALES].read(days).drop("category")
        unapplied = increments.join(
            stored.where(col(BATCH_ID) == batch_id), key, "left_anti"
        )
        merged = (
            stored.unionByName(unapplied)
            .groupBy(*key)
            .agg(
                *(F.sum(name).alias(name) for name in measures),
                F.max(BATCH_ID).alias(BATCH_ID),
            )
            .join(product_attributes(warehouse[PRODUCTS].read()), "product_id", "left")
        )
        warehouse[PRODUCT_SALES].replace(
            materialize(merged.select(*PRODUCT_SALES.columns)), days
        )

    return start(items, warehouse, PRODUCT_SALES, process_batch, every)


def maintain_customer_totals(
    warehouse: Warehouse,
    orders: DataFrame,
    every: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Maintain each customer's running totals and latest order in the view ``bi.customer_totals``.

    State is one row per customer. Each micro-batch writes only the changed customers, except that every
    ``compact_every`` batches the changelog is compacted to drop superseded versions.
    """
    changelog = warehouse.create(CUSTOMER_TOTALS)
    latest_sql = f"SELECT max_by(struct(* EXCEPT ({BATCH_ID})), {BATCH_ID}) AS newest FROM {changelog.name}"
    warehouse.create_view(
        BI,
        "customer_totals",
        f"SELECT newest.* FROM ({latest_sql} GROUP BY customer_id)",
    )
    order_struct = when(
        col("created_at").isNotNull(),
        struct("created_at", "booking_id", "payment_status"),
    )
    latest_order = F.max(order_struct)
    totals = (
        orders.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            count_if(is_paid()).alias("paid_orders"),
            total("total_amount", where=is_paid()).alias("total_spent"),
            latest_order["created_at"].alias("last_order_at"),
            latest_order["booking_id"].alias("last_booking_id"),
            latest_order["payment_status"].alias("last_status"),
        )
    )
    process_batch = partial(log_changes, changelog, compact_every=compact_every)
    return start(totals, warehouse, CUSTOMER_TOTALS, process_batch, every)


def watch_payment_failures(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Flag a payment method when at least half of its orders fail in a 24-hour sliding window.

    State is four rows per day and payment method.
    """
    order_count = count("*")
    failed_count = count_if(is_failed())
    stats = orders.groupBy(
        window("created_at", "24 hours", "6 hours"), "payment_method"
    ).agg(
        order_count.alias("order_count"),
        failed_count.alias("failed_orders"),
        (
            (order_count >= MIN_ORDERS_TO_ALERT) & (failed_count * 2 >= order_count)
        ).alias("alert"),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        warehouse[PAYMENT_ALERTS].upsert(materialize(batch))

    return start(
        stats.withColumn("window_start", col("window.start")),
        warehouse,
        PAYMENT_ALERTS,
        process_batch,
        every,
    )


def match_carts_to_orders(
    warehouse: Warehouse, orders: DataFrame, clicks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match each order to its session's cart clicks in the preceding hour, regardless of arrival order.

    Both streams are appended to one ledger. Each micro-batch recomputes the matches for its sessions from
    that ledger, limited to the days it can affect.
    """
    order_events = orders.select(
        "session_id", col("created_at").alias("time"), "booking_id"
    )
    carts = clicks.where(is_event("CART") & col("session_id").isNotNull())
    events = order_events.unionByName(
        carts.selectExpr("session_id", "event_time AS time"), allowMissingColumns=True
    )
    is_order = col("booking_id").isNotNull()
    time = col("time")
    lookback = interval(CART_LOOKBACK)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch)
        ledger = warehouse.create(CART_LEDGER)
        time_bounds = explode(array(time, when(~is_order, time + lookback))).alias(
            "time"
        )
        days = collect_distinct_days(new_events.select(time_bounds), "time")
        append_idempotent(ledger, new_events, batch_id, days)
        candidates = ledger.read(
            {*days, *(day - timedelta(days=1) for day in days)}
        ).drop(BATCH_ID)
        session_events = semi_join_on_ids(
            candidates, new_events, "session_id", spread_by=F.hash("time", "booking_id")
        )
        history = materialize(
            session_events.unionByName(new_events.where("session_id IS NULL"))
        )
        affected = history.where(is_order & is_on_days("time", days))
        matched = trailing_marks(
            affected,
            history.where(~is_order),
            "session_id",
            "time",
            "booking_id",
            CART_LOOKBACK,
        )
        matched = materialize(matched.toDF(*CART_ACTIVITY.columns))
        warehouse[CART_ACTIVITY].swap(matched, matched)

    return start(
        events.where(time.isNotNull()), warehouse, CART_ACTIVITY, process_batch, every
    )
