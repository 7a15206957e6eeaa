"""Entry points for running the business reports against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.daily import daily_traffic_source_performance
from tillhouse.reports import customers, products, sales, traffic
from tillhouse.sources.snapshot import Snapshot


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its 7-day moving average, month-to-date total and week-over-week change."""
    return sales.revenue_trend(Snapshot(spark, data_dir).orders)


def payment_method_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and failure metrics for each payment method."""
    return sales.payment_method_success(Snapshot(spark, data_dir).orders)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed payment with the customer's next paid order within 24 hours, if any."""
    return sales.failed_payment_recovery(Snapshot(spark, data_dir).orders)


def promo_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount total, revenue and first-purchase count for each promo code."""
    return sales.promo_code_performance(Snapshot(spark, data_dir).orders)


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping fees and promised delivery times by home location and distance band."""
    snapshot = Snapshot(spark, data_dir)
    return sales.shipping_distance_bands(snapshot.orders, snapshot.customers)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue across the category hierarchy, with subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return products.category_performance(snapshot.orders, snapshot.products)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    snapshot = Snapshot(spark, data_dir)
    return products.top_products(snapshot.orders, snapshot.products)


def monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each month and category."""
    snapshot = Snapshot(spark, data_dir)
    return products.monthly_category_leaders(snapshot.orders, snapshot.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.abc_classes(Snapshot(spark, data_dir).orders)


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer value by gender and device segment."""
    snapshot = Snapshot(spark, data_dir)
    return customers.segment_value(snapshot.orders, snapshot.customers)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime purchase metrics for each customer."""
    snapshot = Snapshot(spark, data_dir)
    return customers.lifetime_value(snapshot.orders, snapshot.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.rfm_scores(Snapshot(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers and revenue by signup month and months since signup."""
    snapshot = Snapshot(spark, data_dir)
    return customers.cohort_retention(snapshot.orders, snapshot.customers)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-day, 7-day and 28-day active customer counts for each day."""
    return customers.rolling_active_customers(Snapshot(spark, data_dir).orders)


def traffic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks per session and share of daily clicks for each traffic source."""
    return traffic.engagement(
        daily_traffic_source_performance(Snapshot(spark, data_dir).clicks)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel stage (view, cart, checkout, payment) by traffic source."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.conversion_funnel(snapshot.clicks, snapshot.orders)


def traffic_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by traffic source, using last-click attribution."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.last_click_revenue(snapshot.orders, snapshot.clicks)
