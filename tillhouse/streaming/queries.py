"""Run the streaming jobs in a sandbox until they have processed all data in a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.periods import REPORTING_PERIOD
from tillhouse.sources.exports import CLICK_EXPORT
from tillhouse.sources.snapshot import Snapshot, sandbox
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming import clicks, orders
from tillhouse.streaming.sinks import BATCH_ID, get_latest_rows
from tillhouse.tables import CLICKS, PRODUCTS, TRANSACTIONS


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending click files into an empty click table and return its contents."""
    with sandbox(spark) as warehouse:
        query = clicks.ingest_clicks(
            warehouse, Snapshot(spark, data_dir).deliver(CLICK_EXPORT), REPORTING_PERIOD
        )
        return _run_and_read_result(query, warehouse[CLICKS])


def stream_traffic_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session, click and event type counts per hour and traffic source."""
    with sandbox(spark) as warehouse:
        query = clicks.maintain_hourly_traffic(
            warehouse, Snapshot(spark, data_dir).stream(CLICKS)
        )
        return _run_and_read_result(query, warehouse[clicks.HOURLY_TRAFFIC])


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps of more than 30 minutes."""
    with sandbox(spark) as warehouse:
        query = clicks.maintain_visits(
            warehouse, Snapshot(spark, data_dir).stream(CLICKS)
        )
        return _run_and_read_result(query, warehouse[clicks.VISITS])


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and order counts per day and product."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        snapshot.attach_to(warehouse, PRODUCTS)
        query = orders.maintain_product_sales(warehouse, snapshot.stream(TRANSACTIONS))
        return _run_and_read_result(query, warehouse[orders.PRODUCT_SALES])


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running totals and latest order."""
    with sandbox(spark) as warehouse:
        query = orders.maintain_customer_totals(
            warehouse, Snapshot(spark, data_dir).stream(TRANSACTIONS)
        )
        return _run_and_read_result(query, warehouse[orders.CUSTOMER_TOTALS])


def stream_payment_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per payment method and sliding window, with likely outages flagged."""
    with sandbox(spark) as warehouse:
        query = orders.watch_payment_failures(
            warehouse, Snapshot(spark, data_dir).stream(TRANSACTIONS)
        )
        return _run_and_read_result(query, warehouse[orders.PAYMENT_ALERTS])


def stream_cart_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each order, its session's cart activity in the preceding hour."""
    snapshot = Snapshot(spark, data_dir)
    with sandbox(spark) as warehouse:
        query = orders.match_carts_to_orders(
            warehouse, snapshot.stream(TRANSACTIONS), snapshot.stream(CLICKS)
        )
        return _run_and_read_result(query, warehouse[orders.CART_ACTIVITY])


def _run_and_read_result(query: StreamingQuery, target: StoredTable) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    df = target.read_files()
    return (
        get_latest_rows(df, target.table)
        if BATCH_ID in target.table.key
        else df.drop(BATCH_ID)
    )
