"""Market basket and graph mining queries that run on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining import baskets, networks
from tillhouse.sources.snapshot import Snapshot


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three paid orders, with confidence and lift."""
    return baskets.product_pairs(Snapshot(spark, data_dir).orders)


def frequent_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of up to four article types that are frequently bought together."""
    snapshot = Snapshot(spark, data_dir)
    return baskets.frequent_article_sets(snapshot.orders, snapshot.products)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared devices and email addresses."""
    return networks.find_linked_accounts(Snapshot(spark, data_dir).customers)


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the graph of consecutive product views."""
    return networks.compute_product_page_rank(Snapshot(spark, data_dir).clicks)
