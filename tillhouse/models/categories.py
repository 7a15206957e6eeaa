"""Product category classification based on product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    regexp_extract_all,
    struct,
    upper,
)

from tillhouse.operators.joins import join_broadcast_or_salted, join_skewed
from tillhouse.scratch import materialize

# Sentinel token added to every name. Its counts give the category sizes, and it makes every category a candidate.
_ANY_NAME = "*"


def predict_categories(
    products: DataFrame, cutoff_year: int, smoothing: float = 0.1
) -> DataFrame:
    """A ``predicted_category`` for products that lack one, lack a year, or date from ``new_from_year`` on.

    Naive Bayes learns from the words in the names of all other products. The model is a table with a row
    for every word, so the vocabulary has no limit. A name without a known word gets the most common category.
    """
    words = regexp_extract_all(upper("productdisplayname"), lit(r"[\p{L}\p{N}]+"), 0)
    word = explode(array_union(coalesce(words, array()), lit([_ANY_NAME]))).alias(
        "word"
    )
    is_train = (
        col("mastercategory").isNotNull() & (col("year") < cutoff_year)
    ).eqNullSafe(True)
    train_df = products.where(is_train)
    scoring_df = products.where(~is_train)
    model = _fit_naive_bayes(
        train_df.select(col("mastercategory").alias("category"), word), smoothing
    )

    matched_words = join_skewed(
        scoring_df.select("id", word), model, "word", spread_by="id", how="inner"
    )
    totals = (
        matched_words.select("id", posexplode("categories").alias("place", "seen"))
        .groupBy("id", "seen.category", "seen.prior", "seen.per_word")
        .agg(
            F.sum("seen.gain").alias("gain"), count_if(col("place") == 0).alias("words")
        )
    )
    match_count = F.sum("words").over(Window.partitionBy("id"))
    scored = totals.withColumn(
        "score", F.round(col("prior") + match_count * col("per_word") + col("gain"), 9)
    )
    predictions = scored.groupBy("id").agg(
        F.max(struct("score", "category"))["category"].alias("predicted_category")
    )
    return scoring_df.select("id", "mastercategory").join(predictions, "id", "left")


def _fit_naive_bayes(category_words: DataFrame, smoothing: float) -> DataFrame:
    """Fit naive Bayes and return one row per word, with per-category weights in ``categories``.

    A category's score is its log ``prior``, plus ``per_word`` for each known word, plus each word's ``gain``.
    """
    counts = materialize(category_words.groupBy("word", "category").count())
    vocab_size = counts.select("word").distinct().count()
    category_stats = counts.groupBy("category").agg(
        log(F.max("count") + smoothing).alias("prior"),
        log(smoothing / (F.sum("count") + smoothing * vocab_size)).alias("per_word"),
    )
    weights = struct(
        "category", "prior", "per_word", log1p(col("count") / smoothing).alias("gain")
    )
    joined = join_broadcast_or_salted(
        counts, materialize(category_stats), "category", spread_by="word", how="inner"
    )
    return joined.groupBy("word").agg(collect_list(weights).alias("categories"))
