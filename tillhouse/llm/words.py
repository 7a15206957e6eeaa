"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE splits text with :data:`SPLIT_PATTERN` and encodes each match independently. Text can therefore be
split at any guaranteed match boundary, and the tokens of the resulting words can be cached.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import to_binary_array, flatten, to_list_array

# The pre-tokenization pattern used to train the byte-level BPE vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A full cache of words and their tokens uses about 50 MB.
MAX_CACHED_WORDS = 1_200_000
# Target input size per call, to amortize the full cache scan that each call performs.
BYTES_PER_CALL = 6 << 20

_UNSURE, _SPACE, _BREAK, _LETTER, _MARK, _FOREIGN = range(6)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _MARK
_BYTE_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
_BYTE_CLASSES[ord(" ")] = _SPACE
_BYTE_CLASSES[list(b"\t\n\r")] = _BREAK
# UTF-8 lead bytes that never start a whitespace character.
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _FOREIGN


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Text encoder that caches the per-word token ids returned by ``encode_words``.

    When the cache is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.ListArray],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.chunked_array([], pa.binary())
        self._tokens = pa.chunked_array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null, valid UTF-8."""
        data, offsets = flatten(texts)
        boundaries = find_word_boundaries(data, offsets)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        tokens = self._look_up(encoded.dictionary).take(encoded.indices)
        return to_list_array(
            tokens.values,
            tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._capacity:
            self._words, self._tokens = (
                self._words[: self._capacity // 2],
                self._tokens[: self._capacity // 2],
            )
        matches = pc.index_in(self._words, words)
        hits = matches.drop_null().to_numpy()
        cached_tokens = self._tokens.filter(matches.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_tokens = self._encode_words(new_words)
        self._tokens, self._words = (
            pa.chunked_array([*self._tokens.chunks, new_tokens]),
            pa.chunked_array([*self._words.chunks, new_words]),
        )
        return pa.concat_arrays([*cached_tokens.chunks, new_tokens]).take(
            np.argsort(np.append(hits, misses))
        )


def join_words_into_chunks(words: pa.BinaryArray, max_words: int) -> list[str]:
    """Concatenate adjacent words where pre-tokenization is unaffected: before a space followed by non-whitespace."""
    data, offsets = flatten(words)
    starts = offsets[:-1]
    can_join = (data[starts] == ord(" ")) & (
        _BYTE_CLASSES[data[np.minimum(starts + 1, offsets[1:] - 1)]] >= _LETTER
    )
    can_join[::max_words] = False
    return (
        to_binary_array(data, offsets[np.append(~can_join, True)])
        .cast(pa.string())
        .to_pylist()
    )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets, including text boundaries, where splitting preserves all matches of the split pattern.

    It is safe to split before the last whitespace character preceding a visible one; also after it, unless it is
    a space, which attaches to the next word; and between an ASCII letter and an ASCII digit or punctuation mark.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_break_before_word = (prev_class == _BREAK) & (next_class >= _LETTER)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_break_before_word | (prev_class == _SPACE) & (
        next_class >= _LETTER
    )
    is_boundary[1:-1] |= is_break_before_word | (prev_class == _LETTER) & (
        next_class == _MARK
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
