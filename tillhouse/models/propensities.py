"""Propensity models for session conversion, payment failure and customer churn."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    exists,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    sort_array,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import is_failed, is_paid, source_label
from tillhouse.operators.ordering import get_top_rows_per_group
from tillhouse.periods import Period, is_on_days
from tillhouse.reports.customers import purchases
from tillhouse.reports.sessions import paid_sessions, session_clicks
from tillhouse.scratch import materialize
from tillhouse.sources.files import work_folder

INITIAL_CLICK_COUNT = 3
RECENT_DAYS = 30

_NUM_HASHED_FEATURES = 4096


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit logistic regression on ``train_df`` and add the ``probability`` of boolean ``label_col`` to ``scoring_df``.

    String features are categorical and the rest numeric; nulls and unseen categories are allowed. Rows with
    identical features and label become one weighted row, in a fixed order, so training is cheap and reproducible.
    """
    feature_cols = {f"feature_{name}": feature for name, feature in features.items()}
    label = col(label_col).cast("double").alias("label")
    weighted_df = (
        train_df.withColumns(feature_cols)
        .groupBy(*feature_cols, label)
        .agg(count("*").alias("weight"))
    )
    examples = materialize(weighted_df.sortWithinPartitions(*feature_cols, "label"))
    label_counts = dict(examples.groupBy("label").agg(F.sum("weight")).collect())
    num_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        return scoring_df.withColumn(
            "probability", lit((label_counts.get(1.0, 0) + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    # Regularisation equivalent to a few examples prevents overfitting to rare categories.
    estimator = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=3 / num_examples,
        standardization=False,
        tol=1e-5,
    )
    # Save and reload the model to drop its SparkSession reference, which can break task serialisation.
    with work_folder(train_df.sparkSession, "model") as model_path:
        estimator.fit(hasher.transform(examples)).save(model_path)
        model = LogisticRegressionModel.load(model_path)
    scored = model.transform(hasher.transform(scoring_df.withColumns(feature_cols)))
    return scored.select(
        *scoring_df.columns, vector_to_array("chances")[1].alias("probability")
    )


def predict_session_conversion(
    clicks: DataFrame, orders: DataFrame, score_from: date
) -> DataFrame:
    """Predict conversion for sessions starting on or after ``score_from``, using their first three clicks.

    Sessions with fewer clicks, or with a checkout among those three, are excluded as there is nothing to predict.
    """
    initial_clicks = get_top_rows_per_group(
        session_clicks(clicks),
        ["session_id"],
        ["event_time", "event_id"],
        INITIAL_CLICK_COUNT,
        "position",
    )
    click = struct(
        "position", "event_time", "event_name", source_label().alias("source")
    )
    sessions = materialize(
        initial_clicks.groupBy("session_id")
        .agg(sort_array(collect_list(click)).alias("opening"))
        .where(array_size("opening") == INITIAL_CLICK_COUNT)
        .where(~exists("opening.event_name", lambda name: name.eqNullSafe("CHECKOUT")))
        .join(paid_sessions(orders), "session_id", "left")
        .select(
            "session_id", "opening", col("paid_orders").isNotNull().alias("converted")
        )
    )
    events = [col("opening")[i] for i in range(INITIAL_CLICK_COUNT)]
    event_names = [_normalize_category(event["event_name"]) for event in events]
    features = {
        **{f"click_{i}": name for i, name in enumerate(event_names)},
        "path": concat_ws(">", *event_names),
        "source": _normalize_category(events[0]["source"]),
        "pace": _rounded_log1p(
            seconds_between(events[0]["event_time"], events[-1]["event_time"]), 0
        ).cast("string"),
    }
    is_train = to_date(events[0]["event_time"]) < score_from
    scored = predict_probability(
        sessions.where(is_train), sessions.where(~is_train), "converted", features
    )
    return scored.select("session_id", "converted", "probability")


def predict_payment_failure(orders: DataFrame, score_from: date) -> DataFrame:
    """Predict payment failure for paid or failed orders from ``score_from`` on, using features known at checkout."""
    payments = orders.where(is_paid() | is_failed()).withColumn("failed", is_failed())
    features = {
        "method": _normalize_category(col("payment_method")),
        "time_of_day": floor(hour("created_at") / 3).cast("string"),
        "amount": _rounded_log1p(col("total_amount")),
        "has_amount": coalesce(col("total_amount") > 0, lit(False)),
    }
    is_train = to_date("created_at") < score_from
    scored = predict_probability(
        payments.where(is_train), payments.where(~is_train), "failed", features
    )
    return scored.select("booking_id", "failed", "probability")


def predict_customer_churn(
    orders: DataFrame, customers: DataFrame, window: Period
) -> DataFrame:
    """Predict whether customers who purchased before ``window`` will make no purchase during it.

    The model is trained on the preceding window of the same length. Purchase histories are shorter
    at that point, so the features include rates as well as counts.
    """
    train_window = Period(
        window.first - timedelta(days=len(window)), window.first - timedelta(days=1)
    )
    features = {
        "buying_rate": _rounded_log1p(
            col("buying_days") * 365 / (col("known_for") + RECENT_DAYS)
        ),
        "buying_days": _rounded_log1p(col("buying_days")),
        "recent_days": _rounded_log1p(col("recent_days")),
        "silence": F.round(col("silent_for") / RECENT_DAYS, 1),
        "device": _normalize_category(col("device_type")),
    }
    train_df, scoring_df = (
        _build_churn_features(orders, customers, period)
        for period in (train_window, window)
    )
    return predict_probability(train_df, scoring_df, "churned", features).select(
        "customer_id", "churned", "probability"
    )


def _build_churn_features(
    orders: DataFrame, customers: DataFrame, window: Period
) -> DataFrame:
    """Build each existing buyer's features as of the start of ``window``, with a ``churned`` label for that window."""
    age_days = col("age")
    purchase_days = purchases(orders).select(
        "customer_id",
        datediff(lit(window.first), to_date("created_at")).alias("age"),
        is_on_days("created_at", window).alias("in_window"),
    )
    purchase_stats = materialize(
        purchase_days.distinct()
        .groupBy("customer_id")
        .agg(
            count_if(age_days > 0).alias("buying_days"),
            count_if(age_days.between(1, RECENT_DAYS)).alias("recent_days"),
            F.min(when(age_days > 0, age_days)).alias("silent_for"),
            F.max(age_days).alias("buying_for"),
            (~bool_or("in_window")).alias("churned"),
        )
        .where(col("buying_days") > 0)
    )
    max_history_days = lit(purchase_stats.agg(F.max("buying_for")).first()[0])
    tenure_days = least(
        datediff(lit(window.first), "first_join_date"), max_history_days
    )
    return purchase_stats.join(customers, "customer_id", "left").select(
        *purchase_stats.columns,
        "device_type",
        greatest("buying_for", tenure_days).alias("known_for"),
    )


def _normalize_category(text: Column) -> Column:
    return coalesce(upper(trim(text)), lit(""))


def _rounded_log1p(value: Column, decimals: int = 1) -> Column:
    return F.round(log1p(greatest(value.cast("double"), lit(0.0))), decimals)
