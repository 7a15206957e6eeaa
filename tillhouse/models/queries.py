"""Model queries that train on a snapshot's earlier data and score its later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, demand, propensities, recommendations, segments
from tillhouse.periods import Period
from tillhouse.sources.snapshot import Snapshot

HOLDOUT_START_DATE = date(2022, 12, 1)
CHURN_WINDOW = Period(date(2022, 11, 1), date(2022, 12, 31))
FORECAST_HORIZON = Period(date(2022, 12, 18), date(2022, 12, 31))
NEW_PRODUCT_MIN_YEAR = 2022


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten not-yet-purchased products to each customer who bought before December."""
    return recommendations.recommend_products(
        Snapshot(spark, data_dir).orders, before=HOLDOUT_START_DATE
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments."""
    return segments.cluster_customers(Snapshot(spark, data_dir).orders)


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each December session's conversion probability from its first three clicks."""
    snapshot = Snapshot(spark, data_dir)
    return propensities.predict_session_conversion(
        snapshot.clicks, snapshot.orders, score_from=HOLDOUT_START_DATE
    )


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each December payment's failure probability."""
    return propensities.predict_payment_failure(
        Snapshot(spark, data_dir).orders, score_from=HOLDOUT_START_DATE
    )


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing buyer's probability of making no purchase in November and December."""
    snapshot = Snapshot(spark, data_dir)
    return propensities.predict_customer_churn(
        snapshot.orders, snapshot.customers, CHURN_WINDOW
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual units for the last two weeks of the year."""
    snapshot = Snapshot(spark, data_dir)
    return demand.forecast_category_units(
        snapshot.orders, snapshot.products, FORECAST_HORIZON
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every new or uncategorised product."""
    return categories.predict_categories(
        Snapshot(spark, data_dir).products, NEW_PRODUCT_MIN_YEAR
    )
