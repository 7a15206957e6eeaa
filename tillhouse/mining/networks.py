"""Graph analysis of accounts that share identifiers and of navigation between products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    nullif,
    trim,
)

from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import with_next
from tillhouse.reports.sessions import product_clicks, session_clicks
from tillhouse.scratch import materialize


def find_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared devices and email addresses.

    Accounts that share an identifier are linked only to the one with the lowest ``customer_id``. This gives
    the same components as linking every pair, with just one edge per account and identifier.
    """
    email = nullif(lower(trim("email")), lit(""))
    identifiers = array(
        concat(lit("device "), "device_id"), concat(lit("email "), email)
    )
    accounts = customers.select(
        col("customer_id").alias("a"), explode(identifiers).alias("identifier")
    ).dropna()
    identifier_stats = accounts.groupBy("identifier").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    edges = join_skewed(
        accounts,
        identifier_stats.where("holders > 1"),
        "identifier",
        spread_by="a",
        how="inner",
    )

    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    group_stats = components.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("size")
    )
    account_groups = join_skewed(
        components, group_stats, "component", spread_by="customer_id"
    )
    return customers.join(account_groups, "customer_id", "left").select(
        "customer_id",
        coalesce("lowest", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def compute_product_page_rank(
    clicks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each viewed product's PageRank, using in-session transitions between products as edges."""
    views = product_clicks(session_clicks(clicks), "VIEW")
    transitions = with_next(
        views.select("session_id", "event_time", "event_id", "product_id"),
        key="session_id",
        time="event_time",
        tiebreak="event_id",
        columns=["product_id"],
    )
    edges = materialize(
        transitions.groupBy(
            col("product_id").alias("node"), col("next.product_id").alias("target")
        ).agg(count("*").alias("weight"))
    )
    scores = page_rank(
        edges.select("node").distinct(),
        edges.where("node != target"),
        iterations,
        damping,
    )
    return scores.withColumnRenamed("node", "product_id")
