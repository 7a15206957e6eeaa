"""Test model accuracy on held-out data, scoring coverage, and the absence of temporal data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    order,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_snapshot,
)
from tillhouse.models import queries
from tillhouse.models.categories import predict_categories
from tillhouse.specs import load_sql_spec


def area_under_roc(predictions: pd.DataFrame, label_col: str) -> float:
    positives = predictions[label_col].sum()
    negatives = (~predictions[label_col]).sum()
    rank_sum = predictions.probability.rank()[predictions[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


# Maps each classifier to its label column and the SQL for the rows it must score, with ground-truth labels.
CLASSIFIERS = {
    queries.session_conversion_model: (
        "converted",
        """
        SELECT session_id, EXISTS (
            FROM raw_transactions o WHERE o.session_id = c.session_id AND payment_status = 'Success') AS outcome
        FROM raw_clicks c WHERE session_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
        HAVING count(*) >= 3 AND min(event_time) >= '2022-12-01'
           AND NOT list_contains(list(event_name ORDER BY event_time, event_id)[:3], 'CHECKOUT')
        """,
    ),
    queries.payment_failure_model: (
        "failed",
        """
        SELECT booking_id, payment_status = 'Failed' AS outcome
        FROM raw_transactions WHERE payment_status IN ('Success', 'Failed') AND created_at >= '2022-12-01'
        """,
    ),
    queries.customer_churn_model: (
        "churned",
        f"""
        SELECT customer_id, NOT bool_or(created_at::DATE BETWEEN '2022-11-01' AND '2022-12-31') AS outcome
        FROM ({load_sql_spec("reports/purchases")}) GROUP BY 1 HAVING min(created_at) < '2022-11-01'
        """,
    ),
}


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifier_scores_every_row_including_edge_cases(spark, awkward, query):
    predictions = collect_sorted_tuples(query(spark, awkward))

    expected = run_sql(awkward, CLASSIFIERS[query][1])
    assert [row[:2] for row in predictions] == sorted(
        tuple(row.values()) for row in expected
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)


@pytest.mark.parametrize(
    ("query", "least_area", "most_bias"),
    [
        (queries.session_conversion_model, 0.75, 0.05),
        (queries.payment_failure_model, 0.70, 0.04),
        (queries.customer_churn_model, 0.78, 0.10),
    ],
)
def test_classifier_meets_holdout_auc_and_calibration_thresholds(
    spark, large_sample, query, least_area, most_bias
):
    predictions = query(spark, large_sample).toArrow().to_pandas()
    label_col = CLASSIFIERS[query][0]

    assert area_under_roc(predictions, label_col) >= least_area
    assert (
        abs(predictions.probability.mean() - predictions[label_col].mean()) <= most_bias
    )


@pytest.mark.parametrize(
    ("query", "cut_off", "columns"),
    [
        (
            queries.customer_churn_model,
            datetime(2022, 11, 1),
            ("customer_id", "probability"),
        ),
        (
            queries.payment_failure_model,
            datetime(2022, 12, 1),
            ("booking_id", "probability"),
        ),
        (
            queries.category_demand_forecast,
            datetime(2022, 12, 18),
            ("category", "sales_date", "forecast_units"),
        ),
        (
            queries.product_recommendations,
            datetime(2022, 12, 1),
            ("customer_id", "product_id", "score"),
        ),
    ],
)
def test_labels_after_cutoff_do_not_leak_into_predictions(
    spark, awkward, tmp_path, query, cut_off, columns
):
    tables = {
        name: read_rows(awkward, name)
        for name in ("raw_transactions", "raw_customers", "raw_products")
    }
    for row in tables["raw_transactions"]:
        if row["created_at"] and row["created_at"] >= cut_off:
            row["payment_status"] = {"Success": "Failed", "Failed": "Success"}.get(
                row["payment_status"]
            )
    modified_dir = write_snapshot(tmp_path, **tables)

    before, after = (
        collect_sorted_tuples(query(spark, path), *columns)
        for path in (awkward, modified_dir)
    )

    assert before
    assert after == [(*row[:-1], pytest.approx(row[-1], abs=1e-9)) for row in before]


def test_session_score_depends_only_on_first_three_clicks(spark, sample, tmp_path):
    before = dict(
        collect_sorted_tuples(
            queries.session_conversion_model(spark, sample), "session_id", "probability"
        )
    )
    clicks = read_rows(sample, "raw_clicks")
    click_counts = Counter()
    scored_clicks = (
        row for row in clicks if row["session_id"] in before and row["event_time"]
    )
    for row in sorted(
        scored_clicks, key=lambda row: (row["event_time"], row["event_id"])
    ):
        click_counts[row["session_id"]] += 1
        if click_counts[row["session_id"]] > 3:
            row |= {
                "event_name": "CHECKOUT",
                "traffic_source": "ADS",
                "event_time": datetime(2023, 2, 1),
            }
    orders = [
        row
        for row in read_rows(sample, "raw_transactions")
        if row["session_id"] not in before
    ]
    modified_dir = write_snapshot(tmp_path, raw_clicks=clicks, raw_transactions=orders)

    after = dict(
        collect_sorted_tuples(
            queries.session_conversion_model(spark, modified_dir),
            "session_id",
            "probability",
        )
    )

    assert before
    assert after == pytest.approx(before, abs=1e-9)


def get_purchased_products(snapshot_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"""
        SELECT customer_id, list(product_id) AS products FROM ({load_sql_spec("reports/paid_items")})
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {condition} GROUP BY 1
    """
    return {
        row["customer_id"]: set(row["products"]) for row in run_sql(snapshot_dir, sql)
    }


def validate_and_get_recommendations(spark, snapshot_dir: str) -> dict[int, set[int]]:
    purchased = get_purchased_products(snapshot_dir, "created_at < '2022-12-01'")
    catalogue = set().union(*purchased.values())
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_tuples(
        queries.product_recommendations(spark, snapshot_dir)
    ):
        recommendations[customer].append(entry)

    assert recommendations.keys() == {
        customer for customer, products in purchased.items() if products != catalogue
    }
    for customer, entries in recommendations.items():
        ranks, products, scores = zip(*entries, strict=True)
        assert ranks == tuple(
            range(1, min(10, len(catalogue - purchased[customer])) + 1)
        )
        assert len(set(products) & catalogue - purchased[customer]) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        customer: {product for _, product, _ in entries}
        for customer, entries in recommendations.items()
    }


def test_recommendations_are_complete_with_few_candidate_products(spark, awkward):
    assert validate_and_get_recommendations(spark, awkward)


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    recommendations = validate_and_get_recommendations(spark, large_sample)
    train_purchases = get_purchased_products(large_sample, "created_at < '2022-12-01'")
    holdout_purchases = get_purchased_products(
        large_sample, "created_at >= '2022-12-01'"
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_best_sellers(customer: int) -> set[int]:
        return set(
            [
                product
                for product in best_sellers
                if product not in train_purchases[customer]
            ][:10]
        )

    repeat_buyers = train_purchases.keys() & holdout_purchases
    hits = sum(
        bool(recommendations[customer] & holdout_purchases[customer])
        for customer in repeat_buyers
    )
    baseline = sum(
        bool(recommend_best_sellers(customer) & holdout_purchases[customer])
        for customer in repeat_buyers
    )
    assert hits >= 1.1 * baseline


def test_within_cluster_variance_is_low(spark, large_sample):
    customers = queries.customer_clusters(spark, large_sample).toArrow().to_pandas()
    log_features = np.log1p(customers[["recency_days", "frequency", "monetary"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster_id).transform("mean")

    assert set(customers.cluster_id) == set(range(5))
    assert ((scaled_features - centroids) ** 2).to_numpy().sum() <= 0.35 * (
        scaled_features**2
    ).to_numpy().sum()


def test_identical_customers_share_a_cluster(spark, tmp_path):
    orders = [order(i, "2022-07-01", customer_id=i, total_amount=-5) for i in range(3)]

    result_df = queries.customer_clusters(
        spark, write_snapshot(tmp_path, raw_transactions=orders)
    )

    assert collect_sorted_tuples(result_df) == [(i, 0, 1, 0, 0) for i in range(3)]


def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample):
    sql = f"""
        SELECT mastercategory AS category, created_at::DATE AS day, coalesce(sum(quantity), 0)::INT AS units
        FROM ({load_sql_spec("reports/paid_items")}) WHERE category IS NOT NULL GROUP BY 1, 2
    """
    units = Counter(
        {
            (row["category"], row["day"]): row["units"]
            for row in run_sql(large_sample, sql)
        }
    )
    lookback_dates = [
        queries.FORECAST_HORIZON.first - timedelta(days=lag) for lag in range(1, 29)
    ]
    means = {
        category: sum(units[category, day] for day in lookback_dates) / 28
        for category, _ in units
    }

    rows = collect_sorted_tuples(queries.category_demand_forecast(spark, large_sample))

    actuals = [
        (category, day, units[category, day])
        for category in sorted(means)
        for day in queries.FORECAST_HORIZON
    ]
    assert [row[:3] for row in rows] == actuals
    total_abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert total_abs_error < sum(
        abs(actual - means[category]) for category, _, actual, _ in rows
    )


def test_category_model_meets_accuracy_threshold(spark, large_sample):
    labelled = [
        row
        for row in collect_rows(queries.product_category_model(spark, large_sample))
        if row["mastercategory"]
    ]

    assert (
        np.mean(
            [row["mastercategory"] == row["predicted_category"] for row in labelled]
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        (
            {"Red Boot": "Shoes", "Blue Boot": "Shoes", "Red Cap": " Hats"},
            [" Hats", "Shoes", "Shoes"],
        ),
        ({None: "Shoes"}, ["Shoes"] * 3),
        ({}, [None] * 3),
    ],
)
def test_category_model_scores_every_unlabelled_product(
    spark, tmp_path, examples, expected
):
    products = [{"productdisplayname": name} for name in ("  CAP ", None, "never seen")]
    products += [
        {"productdisplayname": name, "mastercategory": label, "year": 2020}
        for name, label in examples.items()
    ]
    snapshot_dir = write_snapshot(
        tmp_path, raw_products=[row | {"id": i} for i, row in enumerate(products)]
    )

    assert [
        row[2]
        for row in collect_sorted_tuples(
            queries.product_category_model(spark, snapshot_dir)
        )
    ] == expected


def test_category_model_does_not_cap_vocabulary_size(spark):
    words = 300_000
    products_df = spark.range(words + 3000).selectExpr(
        "id",
        f"concat('w', id * 97 % {words}) AS productdisplayname",
        "concat('c', id % 3) AS mastercategory",
        f"IF(id < {words}, 2020, 2022) AS year",
    )

    assert (
        predict_categories(products_df, 2022)
        .where("mastercategory = predicted_category")
        .count()
        == 3000
    )
