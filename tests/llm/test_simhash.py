import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, table_rows
from tillhouse.llm import queries
from tillhouse.llm.gray_index import Tree, find_close_pairs, traverse_trees
from tillhouse.llm.simhash import find_near_duplicates, without_near_duplicates


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups = [groups[a] if group == groups[b] else group for group in groups]
    min_ids = {}
    for doc_id, group in sorted(
        (row[0], group)
        for row, group in zip(rows, groups, strict=True)
        if row[0] is not None
    ):
        min_ids.setdefault(group, doc_id)
    return [
        (row[0], fingerprint, min_ids.get(group))
        for row, fingerprint, group in zip(rows, fingerprints, groups, strict=True)
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints from random walks of single-bit flips, which cross every Gray code order boundary."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(40):
            value ^= 1 << rng.choice([*range(64), *range(56, 64), *range(56, 64)])
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def reference_pairs(values: list[int], distance: int) -> list[list[int]]:
    return sorted(
        sorted([a, b])
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_tree_traversal_finds_each_close_pair_once(distance):
    values = generate_clustered_fingerprints(distance)
    tree = Tree.of(np.array(values))
    pairs = [
        sorted(pair)
        for a, b in traverse_trees(tree, tree, distance, same=True)
        for pair in zip(a, b, strict=True)
    ]
    assert sorted(pairs) == reference_pairs(values, distance)


def test_finds_all_close_pairs_across_multilevel_blocks(spark):
    values = generate_clustered_fingerprints(7)
    pairs_df = find_close_pairs(
        create_df(spark, [(value,) for value in values], "fingerprint bigint"),
        2,
        block_size=16,
    )
    assert sorted(map(sorted, pairs_df.collect())) == reference_pairs(values, 2)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(rng, 900)
    long_text = generate_text(rng, 20_000)
    suffixes = [base_text[25 * step :] for step in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        base_text.replace("ta", "TA"),
        *suffixes,
        long_text,
        f"{long_text} more",
        "two words",
        "Two\n words",
    ]
    return [
        *enumerate(texts, -3),
        (None, base_text),
        (None, "nobody's text"),
        (99, "twice"),
        (99, "twice"),
    ]


def test_edge_case_rows_match_brute_force(spark, odd_rows):
    actual = find_near_duplicates(
        create_df(spark, odd_rows, clashing=["fingerprint", "component_id"])
    ).collect()
    expected = reference_groups(odd_rows)
    assert len({(row[1], row[2]) for row in expected}) > len(
        {row[2] for row in expected}
    )
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_document_per_group(spark, odd_rows):
    unique_rows = [(None, "nobody's text"), (99, "another text under a used id")]
    conflicting_columns = ["place", "document", "member", "leader"]
    deduplicated = without_near_duplicates(
        create_df(spark, [*odd_rows, *unique_rows], clashing=conflicting_columns)
    ).collect()
    canonical_ids = {row[2] for row in reference_groups(odd_rows)} - {None}
    expected = {row for row in odd_rows if row[0] in canonical_ids} | set(unique_rows)
    assert Counter(map(tuple, deduplicated)) == Counter(
        (*row, *["mine"] * len(conflicting_columns)) for row in expected
    )


def test_simhash_groups_query_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    groups = reference_groups(table_rows(folder, "documents", "doc_id", "text"))
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in groups]
    assert sorted(queries.simhash_groups(spark, folder).collect()) == sorted(expected)
