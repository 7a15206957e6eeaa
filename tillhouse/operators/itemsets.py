"""Frequent itemset mining with a size limit, using pattern growth (Pei et al., 2001).

MLlib's FP-growth has no size limit, so a few very large baskets would make it enumerate every subset. Its
PrefixSpan has a limit but does not support weights, so it rescans every basket even when most are duplicates.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    collect_list,
    explode,
    posexplode,
    sha2,
    sort_array,
    to_json,
    xxhash64,
)

from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_support: int
) -> DataFrame:
    """Return itemsets of up to ``max_size`` items found in at least ``min_support`` baskets, as sorted ``members``.

    Each input row is a sorted set of ``items`` with its count in ``baskets``. Each pattern tracks its
    basket suffixes; identical suffixes are merged, and only frequent patterns are extended.
    """
    prefixes = _drop_infrequent_items(baskets, min_support).selectExpr(
        "slice(rest, 1, 0) AS members", "rest", "baskets"
    )
    levels = []
    for size in range(1, max_size + 1):
        suffix = F.slice(
            "rest", col("at") + 2, array_size("rest") if size < max_size else 0
        )
        candidates = materialize(
            prefixes.select("*", posexplode("rest").alias("at", "item"))
            .groupBy(
                array_append("members", col("item")).alias("members"),
                suffix.alias("rest"),
            )
            .agg(F.sum("baskets").alias("baskets"))
            .withColumn("pattern", xxhash64("members"))
        )
        frequent_patterns = _filter_by_min_support(
            candidates, ["pattern", "members"], min_support
        )
        levels.append(frequent_patterns.drop("pattern"))
        if size < max_size:
            # A hash collision is harmless: it only extends an infrequent pattern, whose supersets are also infrequent.
            prefixes = join_skewed(
                candidates,
                frequent_patterns.select("pattern"),
                "pattern",
                spread_by="rest",
                how="left_semi",
            )
    return reduce(DataFrame.unionByName, levels)


def _drop_infrequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    keyed_baskets = baskets.withColumn("basket", sha2(to_json("items"), 256))
    basket_items = keyed_baskets.select(
        "basket", "baskets", explode("items").alias("item")
    )
    frequent_items = _filter_by_min_support(basket_items, ["item"], min_support).select(
        "item"
    )
    filtered_items = join_skewed(
        basket_items, frequent_items, "item", spread_by="basket", how="left_semi"
    )
    return filtered_items.groupBy("basket", "baskets").agg(
        sort_array(collect_list("item")).alias("rest")
    )


def _filter_by_min_support(
    df: DataFrame, key_columns: list[str], min_support: int
) -> DataFrame:
    return (
        df.groupBy(*key_columns)
        .agg(F.sum("baskets").alias("baskets"))
        .where(col("baskets") >= min_support)
    )
