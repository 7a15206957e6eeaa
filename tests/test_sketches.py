"""Test that sketch estimates match the exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support import collect_rows, run_sql, collect_sorted_tuples
from tillhouse.sketches import queries, sales, sessions
from tillhouse.specs import load_sql_spec


@pytest.fixture(params=["large_sample", "awkward"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], num_key_cols: int) -> dict[tuple, dict]:
    rows_by_key = {tuple(row.values())[:num_key_cols]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_session_rollup(spark, snapshot):
    sql = """
        SELECT grain, CASE grain WHEN 'day' THEN day WHEN 'month' THEN date_trunc('month', day)::DATE END,
               coalesce(traffic_source, 'Unknown'), count(DISTINCT session_id) AS sessions, count(*) AS clicks
        FROM (SELECT *, event_time::DATE AS day, unnest(['day', 'month', 'all']) AS grain FROM raw_clicks)
        WHERE day IS NOT NULL AND session_id IS NOT NULL
        GROUP BY 1, 2, 3
    """
    exact = index_by_key(run_sql(snapshot, sql), 3)
    estimated = index_by_key(
        collect_rows(queries.approx_session_rollup(spark, snapshot)), 3
    )

    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["total_events"] == row["clicks"]
        assert abs(estimated[key]["approx_sessions"] - row["sessions"]) <= max(
            2, 0.05 * row["sessions"]
        )


def test_order_value_quantiles(spark, snapshot):
    sql = """
        SELECT date_trunc('month', created_at)::DATE, payment_method, list_sort(list(total_amount)) AS amounts
        FROM raw_transactions
        WHERE payment_status = 'Success' AND created_at IS NOT NULL AND total_amount IS NOT NULL
        GROUP BY 1, 2
    """
    exact = index_by_key(run_sql(snapshot, sql), 2)
    estimated = index_by_key(
        collect_rows(queries.approx_order_value_quantiles(spark, snapshot)), 2
    )

    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        amounts = exact[key]["amounts"]
        assert row["order_count"] == len(amounts)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            lower = math.floor((quantile - 0.005) * len(amounts))
            upper = math.ceil((quantile + 0.005) * len(amounts))
            assert row[column] in amounts[max(lower - 1, 0) : upper]


def test_most_viewed_products(spark, snapshot):
    sql = f"""
        SELECT date_trunc('month', event_time)::DATE AS month, product_id, count(*) AS views,
               sum(count(*)) OVER (PARTITION BY month)::BIGINT AS month_views
        FROM ({load_sql_spec("reports/product_clicks")})
        WHERE event_name = 'VIEW' AND event_time IS NOT NULL
        GROUP BY 1, 2
    """
    exact = index_by_key(run_sql(snapshot, sql), 2)
    estimated = index_by_key(
        collect_rows(queries.approx_most_viewed_products(spark, snapshot)), 2
    )

    def get_heavy_hitters(min_share: float) -> set:
        return {
            key
            for key, row in exact.items()
            if row["views"] >= min_share * row["month_views"]
        }

    assert get_heavy_hitters(0.005) <= estimated.keys() <= get_heavy_hitters(0.004)
    for key, row in estimated.items():
        assert row["month_views"] == exact[key]["month_views"]
        assert (
            abs(row["approx_views"] - exact[key]["views"]) <= 0.001 * row["month_views"]
        )


def test_buyer_overlap(spark, snapshot):
    sql = f"""
        SELECT subcategory, list(DISTINCT customer_id) AS buyers
        FROM ({load_sql_spec("reports/paid_items")})
        WHERE subcategory IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY 1
    """
    buyers = {row["subcategory"]: set(row["buyers"]) for row in run_sql(snapshot, sql)}
    estimated = index_by_key(
        collect_rows(queries.approx_category_buyer_overlap(spark, snapshot)), 2
    )

    assert estimated.keys() == {(a, b) for a in buyers for b in buyers if a < b}
    for (a, b), row in estimated.items():
        union = len(buyers[a] | buyers[b])
        intersection = len(buyers[a] & buyers[b])
        assert max(
            abs(row["approx_either"] - union), abs(row["approx_both"] - intersection)
        ) <= max(2, 0.05 * union)


def test_session_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    clicks_df = spark.range(600_000).selectExpr(
        "string(id DIV 2) AS session_id",
        "make_timestamp_ntz(2022, 7, 1 + int(id % 2), 0, 0, 0) AS event_time",
        "'WEB' AS traffic_source",
    )
    sketches_df = sessions.build_daily_sketches(clicks_df)

    assert sketches_df.agg(F.max(length("sessions"))).first()[0] < 17_000
    assert (
        collect_sorted_tuples(sessions.roll_up_sketches(sketches_df), "approx_sessions")
        == [(pytest.approx(300_000, rel=0.05),)] * 4
    )


def test_buyer_sketches_stay_accurate_at_high_cardinality(spark):
    orders_df = spark.range(200_000).selectExpr(
        "id DIV 2 + 60000 * (id % 2) AS customer_id",
        "'Success' AS payment_status",
        """concat('[{"product_id": ', id % 2, '}]') AS product_metadata""",
    )
    products_df = spark.range(2).selectExpr(
        "id",
        "string(id) AS subcategory",
        "'' AS mastercategory",
        "'' AS articletype",
        "'' AS productdisplayname",
    )

    assert collect_sorted_tuples(
        sales.estimate_buyer_overlap(orders_df, products_df)
    ) == [("0", "1", pytest.approx(160_000, abs=8000), pytest.approx(40_000, abs=8000))]
