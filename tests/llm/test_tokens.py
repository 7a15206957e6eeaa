import base64
import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, table_rows
from tillhouse.llm import bpe, queries
from tillhouse.llm.token_files import ParquetLayout, TextEncoder, TokenStore
from tillhouse.llm.words import SPLIT_PATTERN, WordCache, resolve_tokenizer_file

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\r\v'stlaZ1.é数\u00a0\u2003\u3000\x1c\x85", max_size=25)
    | st.text(max_size=10)
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(resolve_tokenizer_file(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = map(
        bytes.split, resolve_tokenizer_file(queries.BPE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.read(resolve_tokenizer_file(queries.STORE_TOKENIZER))


@pytest.fixture(scope="module")
def by_tokenizers():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_file(queries.STORE_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, derandomize=True)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_per_word_encoding_matches_reference_libraries(
    vocabulary, by_tiktoken, encoder, by_tokenizers, texts
):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == [
        by_tiktoken(text) for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        by_tokenizers(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_divide_and_conquer_bpe_matches_naive_bpe_for_any_ranks(merges, text):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    parts = [char.encode() for char in text]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert [
        list(bpe.Vocabulary(ranks, leaf_size).reduce(text.encode()))
        for leaf_size in (1, 100)
    ] == [parts, parts]


@pytest.mark.parametrize(
    "text",
    ["b" + "a" * 30_000, " " + "=" * 30_001, "ha" * 15_001, "é" * 9_999],
    ids=len,
)
def test_boundary_merges_cascade_through_long_repeated_text(
    vocabulary, by_tiktoken, text
):
    assert vocabulary.encode(pa.array([text])).to_pylist() == [by_tiktoken(text)]


def test_word_cache_encodes_correctly_after_eviction():
    cache = WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), pa.list_(pa.int32())),
        capacity=10,
    )
    for seed in range(5):
        text = generate_text(random.Random(seed % 3), 50)
        assert cache.encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, by_tiktoken):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 30_000),
        "xy" * 40_000,
        "one",
    ]
    df = create_df(
        spark,
        [(None, text) for text in texts],
        clashing=["token_ids", "decoded", "ids"],
    )
    expected = [
        (None, text, by_tiktoken(text or ""), (text or "").encode(), "mine")
        for text in texts
    ]
    assert bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect() == expected
    assert bpe.round_trip(df, vocabulary).collect() == expected
    assert bpe.round_trip(create_df(spark, []), vocabulary).collect() == []
    assert bpe.decode(
        create_df(spark, [(None,)], "token_ids array<int>"), vocabulary
    ).collect() == [(None, b"")]


def test_round_trip_query_matches_tiktoken(spark, sample, by_tiktoken):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text in table_rows(sample, "documents", "doc_id", "text")
        for ids in [by_tiktoken(text)]
    ]
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == sorted(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_token_store_sorts_edge_case_rows_and_supports_range_reads(
    spark, tmp_path, encoder, by_tokenizers
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 200) for _ in range(200)),
    ]
    rows = [(None, "no id"), (-4, "a"), (-4, "a"), (-4, "b"), *enumerate(texts)]
    store = TokenStore(spark, str(tmp_path / "store"))
    shuffled_df = create_df(
        spark, rng.sample(rows, len(rows)), clashing=["shard", "offset", "token_ids"]
    )
    store.write(
        shuffled_df,
        encoder,
        end_id=7,
        layout=ParquetLayout(row_group_bytes=16_000, page_bytes=4_000, page_rows=4),
    )

    encoded_docs = [[*by_tokenizers(text), 7] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, ids, start in zip(rows, encoded_docs, offsets, strict=False)
    ]
    assert store.read().orderBy("start").collect() == expected

    all_tokens = list(chain(*encoded_docs))
    for offset, count in [
        (0, 1),
        (5000, 100_000),
        (len(all_tokens) - 3, 10),
        (len(all_tokens), 5),
    ]:
        range_rows = store.read_stretch(offset, count).orderBy("start").collect()
        assert [
            token_id for row in range_rows for token_id in row.token_ids
        ] == all_tokens[offset : offset + count]

    files = [
        pq.ParquetFile(path)
        for path in sorted((tmp_path / "store" / "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    assert 1 < len(files) < sum(file.num_row_groups for file in files)
    row_group = files[-1].metadata.row_group(0)
    assert (
        "DELTA_BINARY_PACKED" in row_group.column(0).encodings
        and row_group.column(0).has_column_index
    )
    assert (
        "RLE_DICTIONARY" in row_group.column(4).encodings
        and row_group.column(4).has_offset_index
    )


def test_empty_input_creates_empty_token_store(spark, tmp_path, encoder):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(create_df(spark, []), encoder, end_id=0)
    assert store.read().collect() == []


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_file("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Hello, big World", add_special_tokens=False)
        .ids
    )
    assert TextEncoder.read(path).encode(
        pa.array(["Hello, big World"])
    ).to_pylist() == [expected]


def test_token_store_query_matches_tokenizers_library(spark, sample, by_tokenizers):
    offset, expected = 0, []
    for doc_id, text in sorted(table_rows(sample, "documents", "doc_id", "text")):
        ids = np.array([*by_tokenizers(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert Counter(queries.token_store(spark, sample).collect()) == Counter(expected)
