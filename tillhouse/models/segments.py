"""Behavioural customer segmentation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tillhouse.reports.customers import rfm_measures
from tillhouse.session import run_concurrently

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def cluster_customers(
    orders: DataFrame, num_clusters: int = 5, num_inits: int = 4
) -> DataFrame:
    """Assign each buyer a ``cluster_id`` using k-means on log-transformed, standardised RFM features.

    K-means can converge to a poor local optimum, so the lowest-cost model from ``num_inits`` runs is used.
    """
    rfm_df = rfm_measures(orders).withColumn("monetary", greatest("monetary", lit(0)))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", lit(0))

    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*_standardised_logs(rfm_df)))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id", tol=0.01)
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        orders.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _standardised_logs(rfm_df: DataFrame) -> list[Column]:
    log_cols = [log1p(name) for name in RFM_COLUMNS]
    stats = rfm_df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    )
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            log_cols, stats.first(), strict=True
        )
    ]
