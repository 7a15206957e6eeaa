import random

import pytest

from tests.llm.corpus import create_df, table_rows
from tillhouse.llm import queries
from tillhouse.llm.urls import ALLOW, BLOCK, RuleMiningConfig, classify_urls, mine_rules

PAGES_SCHEMA = "page_id bigint, url string"
LABELS_SCHEMA = "url string, verdict string"

# All URLs in this file are synthetic.
LIST_RULE_CASES = {
    "https://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?/en/": ("example.net", "", None, ALLOW),
    "http://planet/": ("planet", "/", None, ALLOW),
    "http://m.example.com/de/a\nb#/x": (
        "m.example.com",
        "/de/a\nb",
        "example.com/de/",
        BLOCK,
    ),
    "x://É.org/fr/http://b.net/": ("É.org", "/fr/http://b.net/", "org/fr/", ALLOW),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
    "http://a.org/" + "long/" * 20_000: ("a.org", "/" + "long/" * 20_000, None, ALLOW),
    "example.net/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_longest_matching_list_rule_applies_without_labels(spark):
    rows = [*enumerate(LIST_RULE_CASES), (0, next(iter(LIST_RULE_CASES))), (None, None)]
    pages_df = create_df(
        spark, rows, PAGES_SCHEMA, clashing=["host", "rule", "verdict", "token", "best"]
    )
    empty_rules_df = mine_rules(create_df(spark, [], LABELS_SCHEMA))
    classified = classify_urls(pages_df, queries.URL_RULES, empty_rules_df).collect()
    assert len(classified) == len(LIST_RULE_CASES) + 1
    assert {row.page_id: row[1:5] for row in classified} == {
        page_id: LIST_RULE_CASES[url] for page_id, url in rows
    }
    assert (
        classify_urls(
            create_df(spark, [], PAGES_SCHEMA), queries.URL_RULES, empty_rules_df
        ).collect()
        == []
    )


@pytest.mark.parametrize("long_share", [0.2, 0.8])
def test_mines_block_rule_combining_benign_tokens_from_short_and_long_urls(
    spark, long_share
):
    rng = random.Random(1)

    def make_url(host_token: str, path_token: str) -> str:
        padding = "/".join("qrstuvwxyz" if rng.random() < long_share else "")
        return f"https://{host_token}-{''.join(rng.choices('bcdfghklm', k=8))}.test/{path_token}/{padding}"

    pairs = [
        (host_token, path_token)
        for host_token in ("free", "city")
        for path_token in ("prizes", "maps")
    ]
    verdicts = {pair: BLOCK if pair == ("free", "prizes") else ALLOW for pair in pairs}
    labelled_urls = [(make_url(*pair), verdicts[pair]) for pair in pairs * 30] + [
        (None, BLOCK),
        (make_url(*pairs[0]), None),
    ]
    rules_df = mine_rules(
        create_df(spark, labelled_urls, LABELS_SCHEMA, clashing=["host", "label"]),
        RuleMiningConfig(min_urls=30),
    )
    block_rules = [
        (row.tokens, row.support, row.confidence)
        for row in rules_df.collect()
        if row.conclusion == BLOCK
    ]
    assert block_rules == [(["host:free", "path:prizes"], 30, 1.0)]

    pages = [
        *enumerate(make_url(*pair) for pair in pairs),
        (4, "https://free.org/fr/prizes"),
    ]
    classified = sorted(
        classify_urls(
            create_df(spark, pages, PAGES_SCHEMA), queries.URL_RULES, rules_df
        ).collect()
    )
    assert [row.verdict for row in classified] == [*verdicts.values(), ALLOW]
    assert (classified[0].tokens, classified[4].tokens) == (
        "host:free path:prizes",
        None,
    )


def test_url_verdicts_query_classifies_every_page_by_list_or_mined_rules(spark, sample):
    classified = queries.url_verdicts(spark, sample).collect()
    assert sorted((row.page_id,) for row in classified) == sorted(
        table_rows(sample, "pages", "page_id")
    )
    for row in classified:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (
            (row.rule, row.verdict) == max(matching_rules)[1:]
            if matching_rules
            else row.rule is None
        )
    assert {row.verdict for row in classified if row.tokens} == {ALLOW, BLOCK}
