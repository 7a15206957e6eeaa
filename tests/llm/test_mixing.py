import random
import re
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import create_df, generate_text
from tillhouse.llm.mixing import WORD_PATTERN, golden_stride, mix_sources

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = (5, 2, 1)
CONFLICTING_COLUMNS = [
    "size",
    "target",
    "taken",
    "doc_key",
    "words",
    "document",
    "epoch",
]


def words(text: str | None) -> int:
    return len(re.findall(WORD_PATTERN, text or ""))


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in set(rows):
        sizes[source] += words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(WEIGHTS))
    )
    targets = {}
    while weights:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["web"] * 120 + ["Books"] * 40 + [None] * 30 + ["", "é", "\uffff", "😀"] * 9
    )
    generated = [
        (i, generate_text(rng, rng.randint(1, 90)), source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "blank"),
        (-2, " \n", "blank"),
        (-3, "", "web"),
        (None, "a\u00a0b\vc", "tiny"),
        (-5, "x y", "zz"),
    ]
    return [
        *generated,
        *edge_cases,
        generated[0],
        (-6, generate_text(rng, 20_000), "web"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS),
        WEIGHTS,
        block_words=32,
    )


def test_sources_meet_targets_with_at_most_three_epochs_per_document(mix, rows):
    usage = mix.usage().collect()
    targets = reference_targets(rows)
    documents = {doc_id: (text, source) for doc_id, text, source in rows}
    assert Counter(row.doc_id for row in usage) == Counter(list(documents))
    sampled_words, sizes = Counter(), Counter()
    for row in usage:
        text, source = documents[row.doc_id]
        assert row.size == words(text) and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[source])
        sampled_words[source] += row.taken
        sizes[source] += row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert all(row.source_size == sizes[documents[row.doc_id][1]] for row in usage)


def test_every_schedule_prefix_is_balanced(mix, rows):
    sources = {doc_id: source for doc_id, _, source in rows}
    schedule = mix.schedule.collect()
    slots = sorted({(row.slot, sources[row.doc_id]) for row in schedule})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    assert all(row.position + row.words <= 32 for row in schedule)
    total_counts = Counter(source for _, source in slots)
    prefix_counts = Counter()
    for slot, source in slots:
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - total_counts[name] * (slot + 1) / len(slots)) < 5
            for name in total_counts
        )


def test_mixed_documents_match_schedule_and_usage_regardless_of_input_order(
    spark, mix, rows
):
    reversed_df = create_df(
        spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS
    )
    mixed = mix_sources(reversed_df, WEIGHTS, block_words=32).apply(reversed_df)
    assert mixed.columns == reversed_df.columns
    texts, word_counts, mixed = (
        {doc_id: text for doc_id, text, _ in rows},
        Counter(),
        mixed.collect(),
    )
    doc_starts = (
        mix.schedule.where("first_word = 0").orderBy("slot", "position").collect()
    )
    assert [row.doc_id for row in mixed] == [row.doc_id for row in doc_starts]
    for row in mixed:
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += words(row.text)
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 89, 1000, 4096])
def test_golden_stride_generates_a_permutation(slots):
    stride = golden_stride(slots)
    assert sorted(slot * stride % slots for slot in range(slots)) == list(range(slots))
