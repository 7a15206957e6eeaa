"""URL filtering with an allow/block list, falling back to association rules mined from labelled URLs.

Everything runs in the JVM, using DataFrame operations and Spark's FP-growth.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    getbit,
    greatest,
    inline,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
)

from tillhouse.operators.joins import join_broadcast_or_salted
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ListRule(NamedTuple):
    """Allow/block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens, is supported by at least a ``min_support`` fraction of the labelled
    URLs and at least ``min_urls`` URLs, and has a confidence of at least ``min_confidence``. Mining is exhaustive.

    FP-growth enumerates every subset of a frequent itemset, however long. For URLs with more than
    ``longest_basket`` frequent tokens, the short subsets are counted directly instead. The rules are the same.
    """

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.95
    max_tokens: int = 3
    longest_basket: int = 12


def classify_urls(
    pages: DataFrame,
    list_rules: Sequence[ListRule],
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each distinct ``(page_id, url)``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching list rule takes precedence and is reported in ``rule``. Otherwise the highest-confidence
    matching rule from :func:`mine_rules` applies and is reported in ``tokens`` and ``confidence``; ties go to the
    higher support, then to blocking. If no rule matches, the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path and matches no rule. Null ids are treated like any other id. Other
    columns are ignored.
    """
    urls = materialize(
        apply_list_rules(pages.select("page_id", "url").distinct(), list_rules)
    )
    postings = (
        urls.where("rule IS NULL")
        .withColumn("held", url_tokens())
        .withColumn("token", explode("held"))
    )
    matches = _match_rules(postings, mined_rules, "page_id")
    priority = struct("confidence", "support", "conclusion", "tokens").alias("best")
    candidates = urls.unionByName(
        matches.select(*urls.columns, priority), allowMissingColumns=True
    )
    return (
        candidates.groupBy(*urls.columns)
        .agg(F.max("best").alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", "best.conclusion", lit(default)).alias("verdict"),
            array_join("best.tokens", " ").alias("tokens"),
            "best.confidence",
        )
    )


def apply_list_rules(pages: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Add or replace the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` with its ``verdict``.

    The rules are broadcast as a lookup table keyed by host, and joined once per distinct number of host labels.
    """
    parts = [
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    ]
    parsed = pages.withColumns(
        {"host": translate(parts[0], _UPPER, _UPPER.lower()), "path": parts[1]}
    )
    rules_json = json.dumps([rule._asdict() for rule in rules])
    entries = from_json(
        lit(rules_json), "array<struct<verdict: string, host: string, path: string>>"
    )
    rule_name = concat("host", "path")
    entry = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    rules_df = pages.sparkSession.range(0, 1, 1, 1).select(inline(entries))
    rules_by_host = rules_df.groupBy(col("host").alias("suffix")).agg(
        collect_list(entry).alias("entries")
    )

    best_match = lit(None).cast(
        "struct<length: int, verdict: string, name: string, path: string>"
    )
    classified = parsed.select(struct("*").alias("page"), best_match.alias("best"))
    for num_labels in sorted({rule.host.count(".") + 1 for rule in rules}):
        with_suffix = classified.withColumn(
            "suffix", substring_index("page.host", ".", -num_labels)
        )
        matches = F.filter(
            "entries", lambda rule: col("page.path").startswith(rule["path"])
        )
        longest_match = greatest("best", array_max(matches)).alias("best")
        classified = with_suffix.join(
            broadcast(rules_by_host), "suffix", "left"
        ).select("page", longest_match)
    page = (
        col("page")
        .withField("rule", col("best.name"))
        .withField("verdict", col("best.verdict"))
    )
    return classified.select(page.alias("page")).select("page.*")


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from ``(url, verdict)`` pairs.

    Returns ``tokens``, ``conclusion``, ``confidence``, ``support`` and ``token``, the rule's rarest token and its
    key in the inverted index. Pairs are deduplicated, and rows whose verdict is neither "allow" nor "block" are
    ignored. With no labels, the result is empty.
    """
    examples = apply_list_rules(
        labelled_urls.select("url", col("verdict").alias("label")).distinct(), []
    )
    examples = examples.where(col("label").isin(ALLOW, BLOCK)).select(
        "url", "label", url_tokens().alias("held")
    )
    examples = materialize(examples)
    min_count = max(
        config.min_urls, math.ceil(config.min_support * examples.count()), 1
    )
    postings = examples.withColumn("token", explode("held"))

    frequent = materialize(
        postings.groupBy("token")
        .agg(count("*").alias("urls"))
        .where(col("urls") >= min_count)
    )
    baskets = join_broadcast_or_salted(
        postings.drop("held"), frequent, "token", "url", "inner"
    ).groupBy("url", "label")
    baskets = materialize(
        baskets.agg(sort_array(collect_list("token")).alias("held")).drop("url")
    )
    candidates = _generate_candidate_rules(baskets, min_count, config)
    rule_index = (
        candidates.withColumn("token", explode("tokens"))
        .join(frequent, "token")
        .groupBy("tokens", "conclusion")
    )
    rule_index = materialize(
        rule_index.agg(min_by("token", struct("urls", "token")).alias("token"))
    )

    support = count_if(col("label") == col("conclusion"))
    stats = _match_rules(postings, rule_index, "url").groupBy(
        "token", "tokens", "conclusion"
    )
    stats = stats.agg(
        (support / count("*")).alias("confidence"), support.alias("support")
    )
    strong_rules = materialize(
        stats.where(
            (col("support") >= min_count) & (col("confidence") >= config.min_confidence)
        )
    )
    return materialize(_drop_redundant_rules(strong_rules))


def url_tokens() -> Column:
    """Tokenize ``host`` and ``path`` into domain suffixes of one to three labels and the words of both columns."""

    def tokenize(column: str) -> Column:
        words = regexp_extract_all(lower(column), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{column}:"), word))

    domains = [
        concat(lit("domain:"), substring_index("host", ".", -num_labels))
        for num_labels in (1, 2, 3)
    ]
    return array_remove(
        array_distinct(concat(array(*domains), tokenize("host"), tokenize("path"))),
        "domain:",
    )


def _generate_candidate_rules(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Return ``(tokens, conclusion)`` pairs from short or long baskets whose total count could reach ``min_count``."""
    is_long = size("held") > config.longest_basket
    num_short, num_long = baskets.agg(count_if(~is_long), count_if(is_long)).first()
    half_min_count = min_count // 2
    min_support = min(
        (min_count - min(num_long, half_min_count) - 0.5) / max(num_short, 1), 1.0
    )
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    model = fp_growth.fit(
        baskets.where(~is_long).select(
            array_append("held", col("label")).alias("items")
        )
    )
    itemset_rules = model.freqItemsets.select(
        array_sort(array_except("items", lit([ALLOW, BLOCK]))).alias("tokens"),
        explode(array_intersect("items", lit([ALLOW, BLOCK]))).alias("conclusion"),
    )
    candidate_dfs = [itemset_rules.where(size("tokens").between(1, config.max_tokens))]

    subsets = (
        baskets.where(is_long)
        .groupBy("held", "label")
        .count()
        .withColumn("tokens", F.slice("held", 1, 0))
    )
    for _ in range(config.max_tokens if num_long > half_min_count else 0):
        subsets = subsets.select("*", posexplode("held").alias("at", "token")).select(
            "label",
            "count",
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("held", col("at") + 2, size("held")).alias("held"),
        )
        subset_counts = subsets.groupBy("tokens", "label").agg(
            F.sum("count").alias("urls")
        )
        candidate_dfs.append(
            subset_counts.where(col("urls") > half_min_count).drop("urls")
        )
    return reduce(DataFrame.union, candidate_dfs)


def _match_rules(postings: DataFrame, rules: DataFrame, salt_col: str) -> DataFrame:
    """Join URL tokens to the rule index and keep the rules whose tokens all appear in the URL."""
    candidates = join_broadcast_or_salted(postings, rules, "token", salt_col, "inner")
    return candidates.where(size(array_except("tokens", "held")) == 0)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if one on a proper subset of its tokens has the same conclusion and equal or higher confidence."""
    bitmasks = expr("sequence(0, shiftleft(1, size(tokens)) - 2)")
    subsets = transform(
        bitmasks, lambda mask: F.filter("tokens", lambda _, i: getbit(mask, i) == 1)
    )
    general_rules = rules.select(
        col("tokens").alias("subset"), "conclusion", col("confidence").alias("rival")
    )
    rule_pairs = rules.withColumn("subset", explode(subsets)).join(
        general_rules, ["subset", "conclusion"]
    )
    redundant = rule_pairs.where("rival >= confidence").select("tokens", "conclusion")
    return rules.join(redundant, ["tokens", "conclusion"], "anti")
