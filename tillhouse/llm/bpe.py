"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid under :meth:`Vocabulary.join`, which combines the tokens of two strings into the tokens
of their concatenation. A regex match of any length can therefore be encoded by divide and conquer, re-encoding
only a local window at each boundary.

Why a join can stop early: a token sequence is the encoding of its bytes if and only if every adjacent pair is
the encoding of its own bytes, because the first merge across a boundary in the full sequence would also occur
in that pair alone. If re-encoding a window preserves its first and last tokens, every adjacent pair in the
result comes from the left side, the window or the right side, so the result is correct.
"""

import base64
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.batches import (
    to_binary_array,
    chunked_udf,
    flatten,
    flatten_lists,
    sizes_to_offsets,
    share,
    sanitize_utf8,
)
from tillhouse.llm.words import BYTES_PER_CALL, SPLIT_PATTERN, WordCache

Tokens = tuple[bytes, ...]

_LEAF_BYTES = 8
_LEAF_TOKENS = 1 << 14
_MAX_CACHE_ENTRIES = 1 << 16
_MAX_CACHED_LENGTH = 64


class Vocabulary:
    """A mapping from byte strings to ranks, which serve as both merge priorities and token ids."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int = _LEAF_BYTES):
        self._ranks = dict(ranks)
        self._leaf_bytes = leaf_bytes

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._leaf_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A split-pattern match that is already a token is not split further."""
        return self._cache.encode(texts)

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, offsets = flatten_lists(token_ids)
        return to_binary_array(
            self._concatenated(ids), sizes_to_offsets(self._sizes[ids])[offsets]
        )

    def reduce(self, piece: bytes) -> Tokens:
        """Encode both halves of ``piece`` and join them. Splitting at a power of two keeps byte runs aligned."""
        if len(piece) <= self._leaf_bytes:
            return self._merged(piece)
        middle = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Re-encode a window around the boundary, doubling each side until its outermost token is unchanged."""
        left_width = right_width = 1
        while left and right:
            window = self._merged(b"".join(left[-left_width:] + right[:right_width]))
            left_stable = left_width >= len(left) or window[0] == left[-left_width]
            right_stable = (
                right_width >= len(right) or window[-1] == right[right_width - 1]
            )
            if left_stable and right_stable:
                return left[:-left_width] + window + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2
        return left + right

    def _merged(self, piece: bytes) -> Tokens:
        return (
            self._remembered(piece)
            if len(piece) <= _MAX_CACHED_LENGTH
            else self._merge(piece)
        )

    def _merge(self, piece: bytes) -> Tokens:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no pair has a rank."""
        # Indexed by start offset: the token's end (0 if no token starts there) and the previous token's start.
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        merge_heap = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := self._ranks.get(piece[start:end])) is not None:
                heappush(merge_heap, (rank, start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if 0 < (middle := ends[start]) < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_candidate(prev_starts[start], end)
                if end < len(piece):
                    push_candidate(start, ends[end])
        return tuple(piece[start:end] for start, end in enumerate(ends) if end)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        ranks = self._ranks
        split = regex.compile(SPLIT_PATTERN).findall

        def encode_word(word: bytes) -> list[int]:
            pieces = map(str.encode, split(word.decode()))
            return [
                ranks[token]
                for piece in pieces
                for token in ((piece,) if piece in ranks else self.reduce(piece))
            ]

        return pa.array(
            map(encode_word, words.to_numpy(zero_copy_only=False)), pa.list_(pa.int32())
        )

    def _concatenated(self, ids: np.ndarray) -> np.ndarray:
        if len(ids) <= _LEAF_TOKENS:
            return flatten(self._tokens.take(ids))[0]
        middle = len(ids) // 2
        return np.concatenate(
            [self._concatenated(ids[:middle]), self._concatenated(ids[middle:])]
        )

    @cached_property
    def _remembered(self) -> Callable[[bytes], Tokens]:
        return lru_cache(_MAX_CACHE_ENTRIES)(self._merge)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.diff(flatten(self._tokens)[1])


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of the full ``text``, without special tokens.

    Each row is encoded independently, including duplicates, with no shuffle. Null or empty text produces no
    ids. Invalid UTF-8 bytes are read as replacement characters.
    """
    broadcast_vocab = share(documents.sparkSession, vocabulary)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts)

    encode_udf = chunked_udf(encode_texts, "array<int>", BYTES_PER_CALL)
    return documents.withColumn("token_ids", encode_udf(sanitize_utf8("text")))


def decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``token_ids``.

    A null or empty list produces no bytes. A null or out-of-range id fails the job.
    """
    broadcast_vocab = share(documents.sparkSession, vocabulary)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(token_ids)

    return documents.withColumn(
        "decoded", chunked_udf(decode_ids, "binary")("token_ids")
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to avoid sending the ids back to Python."""
    broadcast_vocab = share(documents.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, broadcast_vocab.value.decode(token_ids)], ["ids", "bytes"]
        )

    result = chunked_udf(
        encode_and_decode, "ids array<int>, bytes binary", BYTES_PER_CALL
    )(sanitize_utf8("text"))
    fields = {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.bytes")}
    return documents.withColumn("token_ids", result).withColumns(fields)
