import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, table_rows
from tillhouse.llm import bwt, queries
from tillhouse.llm.anchors import find_anchored_runs
from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.llm.repeats import remove_repeats, deduplicate_substrings


def reference_remove_repeats(rows: list[tuple], window: int = 50) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[pos : pos + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[data[pos : pos + window]] < doc_id:
                removal_mask[pos : pos + window] = b"\1" * window
        runs = [
            list(positions)
            for removed, positions in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if removed
        ]
        remaining = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), remaining)
        )
    return results


def outcomes(result_df) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
    st.integers(21, 70),
)
def test_merged_bwt_order_and_lcp_match_naive_sort(values, depth, shard_bytes):
    data = np.array(values, np.uint8)
    shards = [
        (pos, data[pos : pos + shard_bytes]) for pos in range(0, len(data), shard_bytes)
    ]
    positions, lcp = bwt.merge(
        [bwt.transform(shard, depth, pos) for pos, shard in shards], depth
    )

    rotations = sorted(
        (shard.tobytes() * 21)[pos : pos + depth]
        for _, shard in shards
        for pos in range(len(shard))
    )
    exact_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(rotations)]
    assert lcp[1:].tolist() == [
        max(length - (depth - length) % 2, 0) for length in exact_lcp
    ]
    for pos, rotation in zip(positions, rotations, strict=True):
        assert pos < 0 or data[pos : pos + depth].tobytes() == rotation


def test_finds_repeats_across_shard_boundaries():
    data = np.frombuffer(random.Random(1).randbytes(333) * 2, np.uint8)
    positions, intervals = bwt.find_repeated_intervals(data, 50, shard_bytes=64)
    assert sorted(positions) == [*range(284), *range(333, 617)]
    assert (
        len(set(zip(positions % 333, intervals, strict=True)))
        == len(set(intervals))
        == 284
    )


def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor():
    rng = random.Random(2)
    base_text = generate_text(rng, 6000).encode()
    texts = [b"", base_text, b"short", base_text[777:], b"x" * 50, b"x" * 90, b""]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([len(text) for text in texts])
    anchors, covered = {}, []
    for text_index, start, n_windows, anchor in zip(
        *find_anchored_runs(data, offsets, 50, 25), strict=True
    ):
        for pos in range(start, start + n_windows):
            covered.append((text_index, pos))
            assert (
                anchors.setdefault(texts[text_index][pos : pos + 50], anchor) == anchor
            )
    assert covered == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 49)
    ]


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        base_text.replace(" ", "_", 9),
        passage * 3,
        f"é{passage}è",
        long_text,
    ]
    texts += [
        long_text[5:] + passage,
        "q" * 49,
        "q" * 49,
        "r" * 50,
        "r" * 50,
        "r" * 50 + "a" * 50,
    ]
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    rows += [
        (None, base_text),
        (2**62, base_text),
        (2**62, base_text),
        (2**62, passage),
        (-99, "z" * 60),
        (-99, "z" * 70),
    ]
    rng.shuffle(rows)
    conflicting_columns = [
        "kept",
        "removed",
        "bytes",
        "part",
        "spans",
        "cut",
        "document",
        "shelf",
        "a.b",
    ]

    result_df = remove_repeats(create_df(spark, rows, clashing=conflicting_columns))
    assert result_df.columns == ["doc_id", "text", *conflicting_columns]
    assert outcomes(result_df) == Counter(reference_remove_repeats(rows))


def test_splits_skewed_routes_without_missing_repeats(spark):
    rng = random.Random(4)
    line = generate_text(rng, 7)
    base_text = generate_text(rng, 40)
    rows = [
        (
            i,
            (
                f"{generate_text(rng, 2)} {line} {generate_text(rng, 2)}"
                if i % 3
                else base_text + str(i)
            ),
        )
        for i in range(900)
    ]
    assert outcomes(remove_repeats(create_df(spark, rows), route_bytes=200)) == Counter(
        reference_remove_repeats(rows)
    )


def test_deduplication_keeps_valid_utf8_and_drops_emptied_documents(spark):
    shared = "x" * 60
    rows = [(1, f"{shared}é"), (2, f"{shared}è tail"), (3, shared), (4, None), (5, "")]
    result_df = deduplicate_substrings(
        create_df(spark, rows, clashing=["kept", "touched"])
    )
    expected = [rows[0], (2, " tail"), rows[3], rows[4]]
    assert sorted(result_df.collect()) == [(*row, "mine", "mine") for row in expected]


def test_drops_partial_utf8_characters_without_losing_or_creating_others(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, "é" and "è" their first, and the two emoji their first three.
    shared = "x" * 60
    replacement_text = "\N{REPLACEMENT CHARACTER} stays"
    rows = [
        (1, f"é{shared}é"),
        (2, f"aĩ{shared}èz"),
        (3, f"{shared}🙂"),
        (4, f"{shared}🙃{replacement_text}"),
    ]
    assert sorted(deduplicate_substrings(create_df(spark, rows)).collect()) == [
        rows[0],
        (2, "az"),
        (3, "🙂"),
        (4, replacement_text),
    ]


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in reference_remove_repeats(
            table_rows(sf_dir, "documents", "doc_id", "text")
        )
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert sorted(queries.repeated_passages(spark, sf_dir).collect()) == sorted(
        expected
    )
