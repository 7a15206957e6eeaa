"""Exact co-occurrence counts for item pairs that appear together in multiple baskets.

This uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that shares ``t`` baskets still
shares one after each item's ``t - 1`` largest baskets are excluded. Candidates are generated from the
remaining baskets, and the excluded baskets are only probed for those candidates. This helps when an item
is in few large baskets. If it is in many, nearly all are expanded, at a cost quadratic in basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import HotKeys
from tillhouse.operators.ordering import get_top_rows_per_group
from tillhouse.scratch import materialize
from tillhouse.session import estimate_task_count

LARGE_BASKET_THRESHOLD = 16

_ITEMS_PER_CHUNK = 64


def find_frequent_pairs(
    baskets: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support`` of the baskets ``(basket, items)``.

    ``items`` is an array without duplicates. The result has ``item_a`` < ``item_b``, their co-occurrence
    count ``shared``, and each item's total basket count in ``baskets_a`` and ``baskets_b``. Prefix filtering
    only excludes baskets larger than ``large_basket_threshold``; the threshold does not affect the result.
    """
    basket_items = materialize(
        baskets.select(
            "basket", array_size("items").alias("size"), explode("items").alias("item")
        )
    )
    frequent_items = materialize(
        _find_frequent_items(basket_items, min_support, large_basket_threshold)
    )
    candidates = materialize(
        _generate_candidate_pairs(basket_items, frequent_items, min_support)
    )

    enriched = candidates
    for side, other_side in (("a", "b"), ("b", "a")):
        item_stats = frequent_items.select(
            *(col(name).alias(f"{name}_{side}") for name in frequent_items.columns)
        )
        enriched = HotKeys.find(candidates, f"item_{side}").join(
            enriched, item_stats, spread_by=f"item_{other_side}"
        )

    # Every shared basket not yet counted is among the excluded baskets of the item with the lower cutoff.
    a_has_lower_cutoff = col("cut_b").isNull() | (col("cut_a") <= col("cut_b"))
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes = enriched.select(
        *pair_columns,
        "counted",
        when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a")).alias("item"),
        explode_outer(
            when(a_has_lower_cutoff, col("aside_a")).otherwise(col("aside_b"))
        ).alias("basket"),
    )
    complete_counts = probes.where(col("basket").isNull()).select(
        *pair_columns, col("counted").alias("shared")
    )
    probed_counts = (
        probes.where(col("basket").isNotNull())
        .join(basket_items, ["basket", "item"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("counted") + count("size")).alias("shared"))
    )
    return complete_counts.unionByName(probed_counts).where(
        col("shared") >= min_support
    )


def _find_frequent_items(
    basket_items: DataFrame, min_support: int, large_basket_threshold: int
) -> DataFrame:
    """Return frequent items with their excluded baskets (``aside``) and the smallest of those as cutoff (``cut``)."""
    counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_support)
    )
    large_basket_items = basket_items.where(col("size") > large_basket_threshold)
    largest_baskets = get_top_rows_per_group(
        large_basket_items,
        ["item"],
        [desc("size"), desc("basket")],
        min_support - 1,
        "rank",
    )
    excluded_baskets = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("aside"),
        F.min(struct("size", "basket")).alias("cut"),
    )
    return counts.join(excluded_baskets, "item", "left")


def _generate_candidate_pairs(
    basket_items: DataFrame, frequent_items: DataFrame, min_support: int
) -> DataFrame:
    """Return the pairs that can still reach ``min_support``, with their partial count in ``counted``."""
    cutoffs = frequent_items.select(
        "item", "cut", coalesce(array_size("aside"), lit(0)).alias("spare")
    )
    pairable_items = basket_items.where(col("size") > 1)
    hot_keys = HotKeys.find(pairable_items, "item")
    with_cutoffs = hot_keys.join(pairable_items, cutoffs, spread_by="basket")
    prefix_items = with_cutoffs.where(
        col("cut").isNull() | (struct("size", "basket") < col("cut"))
    )
    filtered_baskets = prefix_items.groupBy("basket").agg(
        sort_array(collect_list(struct("item", "spare"))).alias("rest")
    )

    # Split baskets into chunks so that one that is still large is expanded across multiple tasks.
    size = array_size("rest")
    chunks = (
        filtered_baskets.withColumn(
            "start", explode(sequence(lit(1), size, lit(_ITEMS_PER_CHUNK)))
        )
        .withColumn("rest", F.slice("rest", col("start"), size))
        .repartition(
            estimate_task_count(basket_items.sparkSession, hot_keys.rows),
            "basket",
            "start",
        )
    )
    left_items = chunks.select(
        "rest", posexplode(F.slice("rest", 1, _ITEMS_PER_CHUNK)).alias("at", "a")
    )
    pairs = left_items.select(
        "a", explode(F.slice("rest", col("at") + 2, size)).alias("b")
    )
    counts = pairs.groupBy(
        col("a.item").alias("item_a"), col("b.item").alias("item_b")
    ).agg(
        count("*").alias("counted"),
        F.max(greatest("a.spare", "b.spare")).alias("spare"),
    )
    return counts.where(col("counted") + col("spare") >= min_support).drop("spare")
