import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import create_df, table_rows
from tillhouse.llm import queries
from tillhouse.llm.neighbours import CollisionIndex, LSHConfig, find_nearest_neighbours
from tillhouse.llm.top_k import MAX_SCORE, top_inner_products
from tillhouse.specs import load_sql_spec

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [None, 1.0, 1.0]),
    (902, [math.nan, 1.0, 1.0]),
    (903, [-math.inf, 1.0, 1.0]),
]
CONFLICTING_COLUMNS = ["score", "rank", "query_id", "length", "low", "bin"]


def reference_top_k(
    rows: list[tuple], query_ids: set[int], k: int, score_fn, sign: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(row for row in rows if row[0] in query_ids):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_matches = sorted(
            (sign * score_fn(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, sign * value)
            for rank, (value, vec_id) in enumerate(top_matches, 1)
        ]
    return results


def inner_product(a: list[float], b: list[float]) -> int:
    unclamped = sum(
        math.floor(64 * x) * math.floor(64 * y) for x, y in zip(a, b, strict=True)
    )
    return max(-MAX_SCORE, min(unclamped, MAX_SCORE))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def tied_rows() -> list[tuple]:
    """Return 3-D vectors, a third of them identical, plus two 2-D vectors and a single 1-D vector."""
    random_vectors = np.random.default_rng(1).normal(size=(150, 3)).tolist()
    rows = [
        (i, [0.5, -1.0, 2.0] if i % 3 == 0 else vector)
        for i, vector in enumerate(random_vectors, -10)
    ]
    return [*rows, (200, [1.0, 2.0]), (201, [2.0, 1.0]), (210, [1.0])]


@pytest.mark.parametrize(
    ("extra", "bins"),
    [([(300, [0.0, 0.0, 0.0])], 64), ([(300, [1e30, -1e9, 1.0])], 1 << 16)],
)
def test_top_inner_products_match_brute_force_on_ties_and_edge_cases(
    spark, tied_rows, extra, bins
):
    rows = [*tied_rows, *extra]
    vectors_df = create_df(
        spark,
        [*rows, *rows[:12], *INVALID_VECTORS, (None, [9.0, 9.0, 9.0])],
        VECTORS_SCHEMA,
        CONFLICTING_COLUMNS,
    )
    queries_df = vectors_df.where("vec_id % 10 = 0 OR vec_id > 900")
    result_df = top_inner_products(
        queries_df, vectors_df, 7, 64, bins, queries_per_tile=10, vectors_per_tile=60
    )
    assert sorted(result_df.collect()) == reference_top_k(
        rows, set(range(-10, 900, 10)), 7, inner_product, -1
    )


def test_nearest_neighbours_match_brute_force_on_ties_and_edge_cases(spark, tied_rows):
    zero_vectors = [(910, [0.0, -0.0, 0.0]), (920, [])]
    vectors_df = create_df(
        spark,
        [*tied_rows, *tied_rows[:12], *INVALID_VECTORS, *zero_vectors],
        VECTORS_SCHEMA,
        CONFLICTING_COLUMNS,
    )
    queries_df = vectors_df.where("vec_id % 10 = 0 OR vec_id > 900")
    actual = sorted(
        find_nearest_neighbours(
            queries_df, vectors_df, 7, LSHConfig(miss_rate=1e-9), 10, 60
        ).collect()
    )
    expected = reference_top_k(tied_rows, set(range(-10, 900, 10)), 7, math.dist, 1)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


def test_empty_input_returns_no_matches(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, empty_df, 3, 64).collect() == []


def test_lsh_prunes_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 30, axis=0) + rng.normal(
        scale=0.3, size=(3000, 32)
    )
    index = CollisionIndex(np.arange(3000), vectors, LSHConfig())
    matches = index.search(np.arange(0, 3000, 100), vectors[::100], 10)
    assert len(matches) == 300 and index.verified < 0.02 * 30 * 3000


def test_radius_bound_prunes_distance_computations_and_excludes_farther_matches():
    ids = np.arange(2000)
    vectors = np.random.default_rng(3).normal(size=(2000, 16))
    unbounded, bounded = (
        CollisionIndex(ids, vectors, LSHConfig(miss_rate=1e-6)) for _ in range(2)
    )
    top_ten = unbounded.search(ids[:20], vectors[:20], 10)
    second_nearest = top_ten["score"].to_numpy()[1::10]
    assert bounded.search(ids[:20], vectors[:20], 10, second_nearest) == top_ten.filter(
        np.arange(200) % 10 < 2
    )
    assert bounded.verified < 0.7 * unbounded.verified


def test_recall_stays_high_when_most_blocks_use_an_estimated_radius(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(4000, 24)).tolist()))
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, 10, vectors_per_tile=100
    ).collect()
    expected = reference_top_k(rows, set(range(0, 4000, 100)), 10, math.dist, 1)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95


def test_approximate_neighbours_query_has_at_least_90_percent_recall(
    spark, large_sample
):
    rows = table_rows(large_sample, "embeddings", "vec_id", "embedding")
    expected = reference_top_k(
        rows, {row[0] for row in rows if row[0] % 100 == 0}, 10, math.dist, 1
    )
    actual = queries.approximate_neighbours(spark, large_sample).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_exact_top_matches_query_matches_sql_spec(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'")
    expected = connection.execute(load_sql_spec("llm/exact_top_matches")).fetchall()
    assert expected and sorted(
        queries.exact_top_matches(spark, sample).collect()
    ) == sorted(expected)
