"""Product recommendations using cluster-based collaborative filtering.

A mixture model assigns customers to preference clusters (the ``taste`` column), and products are ranked once
per cluster. Customers get their cluster's top products, excluding those they have already purchased. The cost
is linear in the number of purchases: there is no customer-product cross join or pairwise product comparison.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    to_date,
)

from tillhouse.marts.line_items import paid_items
from tillhouse.operators.joins import HotKeys, join_skewed
from tillhouse.operators.ordering import with_running_totals, get_top_rows_per_group
from tillhouse.reports.customers import purchases
from tillhouse.scratch import materialize

# Smoothing pseudo-count added to each cluster, distributed in proportion to overall product popularity.
PRIOR_PURCHASES = 200


def recommend_products(
    orders: DataFrame,
    before: date,
    top_k: int = 10,
    num_clusters: int = 32,
    iterations: int = 5,
) -> DataFrame:
    """Recommend each buyer's ``top_k`` products among those that only other customers have purchased.

    Uses only orders earlier than ``before``. The ``score`` is the product's estimated share of purchases
    in the customer's cluster.
    """
    history = purchases(orders).where(to_date("created_at") < before)
    purchased = _assign_preference_clusters(
        paid_items(history).select("customer_id", "product_id").distinct(),
        num_clusters,
        iterations,
    )
    num_products = purchased.select("product_id").distinct().count()

    # For a customer with n purchased products, the top n + top_k ranks contain enough new candidates.
    first_slot = col("taste").cast("bigint") * num_products
    slots = sequence(
        first_slot, first_slot + least(count("*") + top_k, lit(num_products)) - 1
    )
    candidate_slots = materialize(
        purchased.groupBy("customer_id", "taste").agg(explode(slots).alias("slot"))
    )
    candidates = join_skewed(
        candidate_slots,
        _rank_products_per_cluster(purchased, num_clusters),
        "slot",
        spread_by="customer_id",
        how="inner",
    )
    new_candidates = candidates.join(
        purchased, ["customer_id", "product_id"], "left_anti"
    )
    ranked = get_top_rows_per_group(
        new_candidates, ["customer_id"], ["slot"], top_k, "product_rank"
    )
    return ranked.select("customer_id", "product_rank", "product_id", "score")


def _assign_preference_clusters(
    purchased: DataFrame, num_clusters: int, iterations: int
) -> DataFrame:
    """Initialise clusters by hash, then iteratively reassign each customer by leave-one-out log-likelihood."""
    purchased = materialize(
        purchased.withColumn("taste", pmod(F.hash("customer_id"), lit(num_clusters)))
    )
    hot_products = HotKeys.find(purchased, "product_id")
    hot_customers = HotKeys.find(purchased, "customer_id")
    for _ in range(iterations):
        counts, totals = _count_buyers_by_cluster(purchased, num_clusters)
        shares = (
            _smoothed_share_sql(f"buyers[{i}] - int(taste = {i})", i, totals)
            for i in range(num_clusters)
        )
        # Integer sums are order-independent, so the result does not depend on partitioning.
        log_likelihoods_sql = ", ".join(
            f"sum(bigint(1e6 * ln({share})))" for share in shares
        )
        assignments = (
            hot_products.join(purchased, counts, spread_by="customer_id")
            .groupBy("customer_id")
            .agg(expr(f"array({log_likelihoods_sql})").alias("fits"))
            .selectExpr(
                "customer_id", "int(array_position(fits, array_max(fits)) - 1) AS taste"
            )
        )
        purchased = materialize(
            hot_customers.join(
                purchased.drop("taste"), assignments, spread_by="product_id"
            )
        )
    return purchased


def _rank_products_per_cluster(purchased: DataFrame, num_clusters: int) -> DataFrame:
    """Rank all products within each cluster. ``slot`` is a global index that encodes both cluster and rank."""
    counts, totals = _count_buyers_by_cluster(purchased, num_clusters)
    shares_sql = ", ".join(
        _smoothed_share_sql(f"buyers[{i}]", i, totals) for i in range(num_clusters)
    )
    scores = counts.selectExpr(
        "product_id", f"posexplode(array({shares_sql})) AS (taste, score)"
    )
    ranked = with_running_totals(
        scores, [asc("taste"), desc("score"), asc("product_id")], {"slots": lit(1)}
    )
    return ranked.selectExpr("slots_before AS slot", "product_id", "score")


def _count_buyers_by_cluster(
    purchased: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Return each product's per-cluster ``buyers`` and ``overall`` counts, and the total purchases per cluster."""
    sql = ", ".join(f"count_if(taste = {i})" for i in range(num_clusters))
    counts = purchased.groupBy("product_id").agg(
        expr(f"array({sql}) AS buyers"), count("*").alias("overall")
    )
    totals = dict(purchased.groupBy("taste").count().collect())
    return counts, [totals.get(i, 0) for i in range(num_clusters)]


def _smoothed_share_sql(
    buyer_count_sql: str, cluster_id: int, cluster_totals: list[int]
) -> str:
    """Return SQL for a product's smoothed share of a cluster's purchases, given its buyer count expression."""
    pseudo_count_sql = (
        f"overall * double({PRIOR_PURCHASES / max(sum(cluster_totals), 1)})"
    )
    return f"({buyer_count_sql} + {pseudo_count_sql}) / {cluster_totals[cluster_id] + PRIOR_PURCHASES}"
