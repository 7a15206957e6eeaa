"""Tests comparing frequent itemsets, linked accounts and product PageRank with brute-force implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests import plain
from tests.support import read_rows, run_sql, collect_sorted_tuples
from tillhouse.mining import queries
from tillhouse.specs import load_sql_spec


def test_frequent_article_sets(spark, snapshot):
    query = f"""
        SELECT list(DISTINCT articletype) AS types
        FROM ({load_sql_spec("reports/paid_items")}) WHERE articletype IS NOT NULL GROUP BY booking_id
    """
    baskets = [sorted(row["types"]) for row in run_sql(snapshot, query)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(basket, size)
    )

    assert collect_sorted_tuples(
        queries.frequent_article_sets(spark, snapshot)
    ) == sorted(
        ("|".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in support_counts.items()
        if count >= 5 and count * 200 >= len(baskets)
    )


def test_linked_accounts(spark, snapshot):
    edges = []
    for row in read_rows(snapshot, "raw_customers"):
        identifiers = {"own": row["customer_id"], "device": row["device_id"]}
        identifiers["email"] = (row["email"] or "").strip(" ").lower() or None
        edges += [
            (row["customer_id"], (id_type, value))
            for id_type, value in identifiers.items()
            if value is not None
        ]
    components = [
        [node for node in component if isinstance(node, int)]
        for component in plain.find_connected_components(edges)
    ]

    assert collect_sorted_tuples(queries.linked_accounts(spark, snapshot)) == sorted(
        (account, min(component), len(component))
        for component in components
        for account in component
    )


def test_product_browse_rank(spark, snapshot):
    query = f"""
        SELECT list(product_id ORDER BY event_time, event_id) AS path
        FROM ({load_sql_spec("reports/product_clicks")})
        WHERE event_name = 'VIEW' AND session_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY session_id
    """
    paths = [row["path"] for row in run_sql(snapshot, query)]
    products = {product for path in paths for product in path}
    out_links = defaultdict(list)
    for source, target in (
        edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]
    ):
        out_links[source].append(target)

    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contributions = dict.fromkeys(
            products,
            sum(scores[dangling_node] for dangling_node in products - out_links.keys())
            / len(products),
        )
        for source, targets in out_links.items():
            for target in targets:
                contributions[target] += scores[source] / len(targets)
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }

    assert dict(
        collect_sorted_tuples(queries.product_browse_rank(spark, snapshot))
    ) == pytest.approx(scores, rel=1e-9)
