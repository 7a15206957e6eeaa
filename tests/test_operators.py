"""Test that the skew-resistant operators exactly match their naive single-task equivalents."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, sequence

from tests import plain
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    collect_sorted_tuples,
)
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import SALT_COLUMN, HotKeys, join_skewed
from tillhouse.operators.ordering import with_running_totals

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

EVENTS_SCHEMA = "key int, time timestamp_ntz, id int"


def generate_events(seed: int, count: int, burst_size: int = 0) -> list[dict]:
    """Generate events with a hot key, many ties and long gaps. The first ``burst_size`` share a key and timestamp."""
    rng = random.Random(seed)
    times = [
        datetime(2022, 10, 2) + timedelta(minutes=minutes)
        for minutes in (0, 29, 30, 150, 151, 152, 400, 9000)
    ]
    keys = [rng.choice([1, rng.randint(2, 40), None]) for _ in range(count)]
    random_events = [{"key": key, "time": rng.choice([*times, None])} for key in keys]
    return [
        row | {"id": i}
        for i, row in enumerate(
            [{"key": 1, "time": times[4]}] * burst_size + random_events
        )
    ]


@pytest.fixture(params=[0, 200], ids=["calm", "flooded"])
def flood(request) -> int:
    return request.param


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = [random.Random(seed).randint(-5, 50) for seed in range(1000)]
    df = create_df(
        spark,
        "id int, amount int",
        [{"id": i, "amount": amount} for i, amount in enumerate(amounts)],
    )

    result_df = with_running_totals(
        df, [asc("id")], {"rows": lit(1), "amount": col("amount")}
    )

    prefix_sums = list(accumulate(amounts, initial=0))
    assert collect_sorted_tuples(
        result_df, "id", "rows_before", "amount_before", "amount_overall"
    ) == [(i, i, prefix_sums[i], prefix_sums[-1]) for i in range(1000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = create_df(spark, EVENTS_SCHEMA, generate_events(4, 600))
    dim_df = create_df(
        spark,
        "key int, label string",
        [{"key": key, "label": f"k{key}"} for key in [*range(30), None]],
    )

    assert_same_rows(
        join_skewed(fact_df, dim_df, "key", "id", how), fact_df.join(dim_df, "key", how)
    )


def test_salting_splits_hot_keys_below_average_partition_size(spark):
    fact_df = create_df(spark, EVENTS_SCHEMA, generate_events(5, 6000))
    hot_keys = HotKeys.find(fact_df, "key")

    assert set(hot_keys.ways) == {1, None}
    assert (
        hot_keys.spread(fact_df, "id")
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000 / 8
    )


def test_connected_components_handles_long_chain_star_and_extreme_ids(spark):
    chain = random.Random(6).sample(range(1000), 400)
    edges = [
        *pairwise(chain),
        *((5000, 5001 + n) for n in range(300)),
        (2**63 - 1, -(2**63)),
        (-7, -8),
        (-8, -7),
    ]
    edges_df = create_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    )

    components = {}
    for row in collect_rows(connected_components(edges_df, edges_per_pass=40)):
        components.setdefault(row["component"], []).append(row["node"])

    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, plain.find_connected_components(edges))
    )


@pytest.mark.parametrize(("min_baskets", "large_basket"), [(1, 2), (3, 0), (3, 16)])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, large_basket):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(160), size) for size in (150, 150, 150, 140, 70, 70, 20, 0)
    ]
    baskets += [
        list({0, *rng.sample(range(200), rng.randint(0, 5))}) for _ in range(300)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    df = create_df(
        spark,
        "basket int, items array<int>",
        [{"basket": i, "items": b} for i, b in enumerate(baskets)],
    )

    result_df = find_frequent_pairs(df, min_baskets, large_basket)

    assert collect_sorted_tuples(
        result_df, "item_a", "item_b", "shared", "baskets_a", "baskets_b"
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_two_large_baskets_are_not_exploded_into_pairs(spark):
    """Exploding the large baskets would generate five billion pairs each."""
    large_df = spark.range(2).select(
        col("id").alias("basket"), sequence(lit(0), lit(100_000)).alias("items")
    )
    small_df = create_df(
        spark, "basket bigint, items array<int>", [{"basket": 2, "items": [7, 9]}]
    )

    assert collect_sorted_tuples(
        find_frequent_pairs(large_df.union(small_df), 3), "item_a", "item_b", "shared"
    ) == [(7, 9, 3)]
