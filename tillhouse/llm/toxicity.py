"""Per-category toxicity scoring with a linear classifier chain, where each category feeds into the next."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    chunked_udf,
    to_list_array,
    find_run_starts,
    sanitize_utf8,
)
from tillhouse.llm.chains import (
    ChainConfig,
    LogisticModel,
    SparseWordCounts,
    fit_chain,
    predict_chain,
)
from tillhouse.llm.training import SampleLimits

FLAG_THRESHOLD = 0.5
# Truncating words to a fixed-length prefix acts as a language-independent stemmer.
STEM_LENGTH = 5

# Common English keywords that identify the abuse category of a text already known to be toxic.
CATEGORY_KEYWORDS = {
    "threat": ["die", "hurt", "kill", "murder", "shoot", "stab"],
    "insult": [
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ],
    "contempt": [
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ],
}


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier chain with one model per category. ``vocabulary`` holds the words and stems with nonzero weight."""

    categories: Sequence[str]
    vocabulary: pa.Array
    links: list[LogisticModel]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        cues: Mapping[str, Sequence[str]] | None = None,
        sample_limits: SampleLimits = SampleLimits(),
        chain_config: ChainConfig = ChainConfig(),
    ) -> Self:
        """Fit the binary ``categories`` columns of ``labels``, in order, on a sample bounded by ``sample_limits``.

        The last category is the overall toxicity label. When fine-grained labels are unavailable, ``cues``
        prepends weakly supervised categories to the chain: a toxic text is positive for each category whose
        keywords it uses. Keywords only label the sample; the word weights used for scoring are learned. Null
        labels are ignored, and with no labels every probability is 0.5.
        """
        cues = cues or {}
        sample = sample_limits.draw(
            documents, labels.select("doc_id", *categories), categories[-1]
        )
        sample = sample.withColumn(
            "text", chunked_udf(_distinct_words, "array<string>")(sanitize_utf8("text"))
        )
        examples = sample.toArrow().sort_by("doc_id")
        words = examples["text"].combine_chunks()
        vocabulary = _append_stems(words.flatten().unique()).drop_null().unique()
        features = _find_term_occurrences(words, vocabulary)

        targets = [examples[name].cast(pa.float64()).to_numpy() for name in categories]
        cue_masks = [
            pc.is_in(vocabulary, pa.array(terms, pa.string())).to_numpy(False)
            for terms in cues.values()
        ]
        weak_targets = [
            targets[-1]
            * (
                np.bincount(
                    features.texts[mask[features.words]], minlength=features.size
                )
                > 0
            )
            for mask in cue_masks
        ]
        models = fit_chain(
            features,
            len(vocabulary),
            np.column_stack([*weak_targets, *targets]),
            chain_config,
        )

        active_terms = np.flatnonzero(
            np.any([model.word_weights for model in models], axis=0)
        )
        models = [
            LogisticModel(model.word_weights[active_terms], model.other_weights)
            for model in models
        ]
        return cls([*cues, *categories], vocabulary.take(active_terms), models)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``toxicity``, a struct of per-category probabilities that assume equal class priors.

        Reads only ``text``, in full, row by row and without a shuffle. Each word counts once regardless of
        position, so long texts do not dilute it. Stems are also features, which covers word forms not seen in
        training. A null or empty text has no words, and duplicate rows are each scored.
        """
        categories = self.categories
        vocabulary = self.vocabulary
        models = self.links

        def score_texts(texts: pa.Array) -> pa.Array:
            features = _find_term_occurrences(_words(texts), vocabulary)
            return pa.StructArray.from_arrays(
                list(predict_chain(models, features).T), categories
            )

        fields = ", ".join(f"`{name}` double" for name in categories)
        return documents.withColumn(
            "toxicity",
            chunked_udf(score_texts, f"struct<{fields}>")(sanitize_utf8("text")),
        )


def _words(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")


def _append_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their hyphen-suffixed stems. Words shorter than ``STEM_LENGTH`` get a null stem."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "-", ""
    )
    return pa.concat_arrays(
        [words, pc.if_else(pc.less(pc.utf8_length(words), STEM_LENGTH), None, stems)]
    )


def _find_term_occurrences(
    words: pa.ListArray, vocabulary: pa.Array
) -> SparseWordCounts:
    """Build sparse features from each text's distinct words and their stems, dropping out-of-vocabulary terms."""
    encoded = words.flatten().dictionary_encode()
    term_ids = (
        pc.index_in(_append_stems(encoded.dictionary), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(2, -1)
    )
    rows, codes = _distinct_text_word_pairs(
        words, encoded, wanted=(term_ids >= 0).any(axis=0)
    )
    features = SparseWordCounts(
        len(words), np.tile(rows, 2), term_ids.take(codes, axis=1).ravel()
    )
    return features.where(features.words >= 0)


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    words = _words(texts)
    encoded = words.flatten().dictionary_encode()
    rows, codes = _distinct_text_word_pairs(
        words, encoded, wanted=np.ones(len(encoded.dictionary), bool)
    )
    return to_list_array(
        encoded.dictionary.take(codes), np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _distinct_text_word_pairs(
    words: pa.ListArray, encoded: pa.DictionaryArray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, dictionary code) pairs for words selected by the ``wanted`` mask."""
    codes = encoded.indices.to_numpy()
    mask = wanted[codes]
    keys = np.sort(words.value_parent_indices().to_numpy()[mask] << 32 | codes[mask])
    keys = keys[find_run_starts(keys)]
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)
