"""Document quality classifier using attention-based multiple-instance learning over passages.

Labels are at the document level. Each passage is represented by structural features, which transfer across
languages, and by hashed word features. :mod:`~tillhouse.llm.attention` weights and scores the passages.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.llm.attention import TrainingConfig, GatedAttention
from tillhouse.llm.batches import (
    chunked_udf,
    chunks,
    flatten,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tillhouse.llm.training import SampleLimits

PASSAGE_BYTES = 512
KEEP_THRESHOLD = 0.3

# Character classes. All other ASCII bytes are symbols; bytes of multi-byte characters count as lowercase letters.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    " \t\v\f",
    "\n\r",
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "'\"():;-",
]
_LOWER = 0
_BLANK = 1
_BREAK = 2
_SYMBOL = len(_CHAR_CLASSES)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_LOWER] * 128,
    np.uint8,
)
_NUM_CLASS_PAIRS = (_SYMBOL + 1) ** 2
_NUM_WORD_LENGTHS = 16
_NUM_WORD_BUCKETS = 32
_NUM_FEATURES = _NUM_CLASS_PAIRS + _NUM_WORD_LENGTHS + _NUM_WORD_BUCKETS + 4
_BATCH_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A trained attention network and the mean passage feature vector used to centre its inputs."""

    network: GatedAttention
    centre: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(),
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on ``labels.quality`` (1 for good, 0 for bad) using a sample bounded by ``sample_limits``.

        Sampling and feature extraction run in Spark. With no labels, every score is 0.5.
        """

        def featurize_texts(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts)
            return to_list_array(features.ravel(), offsets * _NUM_FEATURES)

        features_col = chunked_udf(featurize_texts, "array<float>")(
            to_utf8_bytes("text")
        ).alias("passages")
        sample = sample_limits.draw(
            documents, labels.select("doc_id", "quality"), "quality"
        )
        bags = (
            sample.select("doc_id", "quality", "weight", features_col)
            .toArrow()
            .sort_by("doc_id")
        )
        values, offsets = flatten_lists(bags["passages"].combine_chunks())
        features = values.reshape(-1, _NUM_FEATURES)
        feature_means = features.sum(axis=0) / max(len(features), 1)
        labels_and_weights = bags["quality"].to_numpy(), bags["weight"].to_numpy()
        return cls(
            GatedAttention.fit(
                features - feature_means,
                offsets // _NUM_FEATURES,
                *labels_and_weights,
                config
            ),
            feature_means,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``attention`` (one weight per passage, in order).

        Uses only ``text``, which is read in full, row by row and without a shuffle. Null or empty text is treated
        as one empty passage. Identical texts get identical scores.
        """
        network, feature_means = self.network, self.centre

        def score_texts(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts)
            result = network.forward(features - feature_means, offsets)
            fields = [
                result.scores.round(9),
                to_list_array(result.attention.astype(np.float32), offsets),
            ]
            return pa.StructArray.from_arrays(fields, ["value", "attention"])

        prediction = chunked_udf(score_texts, "value double, attention array<float>")(
            to_utf8_bytes("text")
        )
        fields = {"score": col("score.value"), "attention": col("score.attention")}
        return documents.withColumn("score", prediction).withColumns(fields)

    def keep_good(
        self, documents: DataFrame, min_score: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score at least ``min_score``, with their columns unchanged."""
        scored = self.score(documents.select("text", struct("*").alias("document")))
        return scored.where(col("score") >= min_score).select("document.*")


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of up to :data:`PASSAGE_BYTES`; return their feature rows and per-text offsets."""
    data, offsets = flatten(texts)
    sizes = np.diff(offsets)
    passage_counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    text_indices = np.repeat(np.arange(len(sizes)), passage_counts)
    passage_offsets = np.append(
        offsets[text_indices]
        + concat_ranges(0, passage_counts)
        * sizes[text_indices]
        // passage_counts[text_indices],
        len(data),
    )
    sizes = np.diff(passage_offsets)
    batches = chunks(sizes + _NUM_FEATURES, _BATCH_BYTES)
    features = [
        _compute_features(
            data[passage_offsets[batch.start] : passage_offsets[batch.stop]],
            sizes[batch],
        )
        for batch in batches
    ]
    return np.concatenate(features, dtype=np.float32), sizes_to_offsets(passage_counts)


def _compute_features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute square-root-scaled features for each passage.

    The features are the relative frequencies of character-class bigrams, word lengths, hashed words and
    repetitions, plus the relative passage size.
    """

    def relative_frequencies(
        row_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + values, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(word_passage_ids << 40 | (hashes >> 24).astype(np.int64))
        return relative_frequencies(keys >> 40, np.diff(keys, prepend=-1) == 0, 2)[
            :, 1:
        ]

    byte_passage_ids = np.repeat(np.arange(len(sizes)), sizes)
    passage_starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    char_classes = _CHAR_CLASS_BY_BYTE.take(data)
    prev_classes = np.roll(char_classes, 1)
    prev_classes[passage_starts] = _BLANK

    is_word_byte = (char_classes != _BLANK) & (char_classes != _BREAK)
    is_word_start = is_word_byte & ((prev_classes == _BLANK) | (prev_classes == _BREAK))
    word_starts = np.flatnonzero(is_word_start)
    word_ends = np.flatnonzero(
        is_word_byte & np.roll(is_word_start | ~is_word_byte, -1)
    )
    word_passage_ids = byte_passage_ids[word_starts]
    word_lengths = word_ends - word_starts + 1
    word_hashes = _hash_words(data, word_starts, word_lengths)
    prev_hashes = np.where(
        np.diff(word_passage_ids, prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )

    features = [
        relative_frequencies(
            byte_passage_ids,
            prev_classes * (_SYMBOL + 1) + char_classes,
            _NUM_CLASS_PAIRS,
        ),
        relative_frequencies(
            word_passage_ids,
            np.minimum(word_lengths, _NUM_WORD_LENGTHS) - 1,
            _NUM_WORD_LENGTHS,
        ),
        relative_frequencies(
            word_passage_ids,
            (word_hashes >> 32).astype(np.int64) % _NUM_WORD_BUCKETS,
            _NUM_WORD_BUCKETS,
        ),
        relative_frequencies(word_passage_ids, word_hashes == prev_hashes, 2)[:, 1:],
        duplicate_fraction(word_hashes),
        duplicate_fraction((word_hashes ^ prev_hashes >> 1) * _HASH_MULTIPLIER),
        sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for positions in (starts, starts + np.maximum(lengths - 8, 0)):
        hashes = (
            hashes ^ hashes >> 32 ^ uint64_view[positions] << unused_bits >> unused_bits
        ) * _HASH_MULTIPLIER
    return hashes
