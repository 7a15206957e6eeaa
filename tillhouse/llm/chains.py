"""Classifier chains (Read et al., 2009) of sparse logistic regression models over bag-of-words features.

Each model also takes the probabilities from all earlier models as features. It is trained on out-of-fold
probabilities, so it learns how reliable they are on texts the earlier models have not seen.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.attention import sigmoid
from tillhouse.llm.batches import find_run_starts


@dataclass(frozen=True)
class ChainConfig:
    """Training settings. Each model is fitted on the words selected for its label, with an L2 ``penalty``.

    A word is selected if its positive association with the label has a log-likelihood ratio of at least
    ``evidence``.
    """

    folds: int = 4
    evidence: float = 6.0
    penalty: float = 0.5
    steps: int = 300


@dataclass(frozen=True)
class SparseWordCounts:
    """A sparse count matrix with ``size`` rows. Entry i is one occurrence of ``words[i]`` in text ``texts[i]``."""

    size: int
    texts: np.ndarray
    words: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return type(self)(self.size, self.texts[mask], self.words[mask])


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with weights for words, earlier models' probabilities and the intercept."""

    word_weights: np.ndarray
    other_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        counts: SparseWordCounts,
        vocab_size: int,
        prev_probs: np.ndarray,
        labels: np.ndarray,
        config: ChainConfig,
    ) -> Self:
        """Fit by accelerated projected gradient descent, scaling step sizes by feature frequency for stability.

        The positive class gets at least as much total sample weight as the negative class, and NaN labels get
        zero weight. Only the intercept may be negative, so padding a text with benign words cannot lower its score.
        """
        is_positive = labels == 1
        is_negative = labels == 0
        weights = is_negative + is_positive * max(
            is_negative.sum() / max(is_positive.sum(), 1), 1.0
        )
        selected = _select_word_features(
            counts.where(weights[counts.texts] > 0),
            vocab_size,
            is_positive,
            config.evidence,
        )
        feature_indices = np.full(vocab_size, -1, np.int32)
        feature_indices[selected] = np.arange(len(selected))
        counts = SparseWordCounts(
            counts.size, counts.texts, feature_indices[counts.words]
        )
        counts = counts.where(counts.words >= 0)
        dense_features = np.column_stack([prev_probs, np.ones(counts.size)])
        sum_by_word = _make_group_sum(counts.texts, counts.words, len(selected))
        sum_by_text = _make_group_sum(counts.words, counts.texts, counts.size)

        def sum_by_feature(text_values: np.ndarray) -> np.ndarray:
            return np.append(sum_by_word(text_values), text_values @ dense_features)

        row_sums = np.bincount(
            counts.texts, minlength=counts.size
        ) + dense_features.sum(axis=1)
        penalties = np.append(
            np.full(len(selected) + prev_probs.shape[1], config.penalty), 1e-9
        )
        step_sizes = 1 / (sum_by_feature(weights * row_sums) / 4 + penalties)
        coefs = lookahead = np.zeros(len(step_sizes))
        for step in range(config.steps):
            errors = (
                sigmoid(
                    sum_by_text(lookahead) + dense_features @ lookahead[len(selected) :]
                )
                - is_positive
            )
            new_coefs = lookahead - step_sizes * (
                sum_by_feature(weights * errors) + penalties * lookahead
            )
            new_coefs[:-1] = np.maximum(new_coefs[:-1], 0)
            coefs, lookahead = new_coefs, new_coefs + (new_coefs - coefs) * step / (
                step + 3
            )
        return cls(
            np.bincount(selected, coefs[: len(selected)], vocab_size),
            coefs[len(selected) :],
        )

    def predict(self, counts: SparseWordCounts, prev_probs: np.ndarray) -> np.ndarray:
        word_logits = np.bincount(
            counts.texts, self.word_weights[counts.words], counts.size
        )
        return sigmoid(
            word_logits + prev_probs @ self.other_weights[:-1] + self.other_weights[-1]
        )


def fit_chain(
    counts: SparseWordCounts, vocab_size: int, labels: np.ndarray, config: ChainConfig
) -> list[LogisticModel]:
    """Fit one model per column of ``labels``, in order. NaN labels are treated as missing and ignored."""
    fold_ids = np.arange(counts.size) % config.folds
    models = []
    out_of_fold_probs = np.zeros(labels.shape)
    for i, targets in enumerate(labels.T):
        prev_probs = out_of_fold_probs[:, :i]
        models.append(
            LogisticModel.fit(counts, vocab_size, prev_probs, targets, config)
        )
        for fold in range(config.folds if i + 1 < labels.shape[1] else 0):
            fold_model = LogisticModel.fit(
                counts,
                vocab_size,
                prev_probs,
                np.where(fold_ids == fold, np.nan, targets),
                config,
            )
            out_of_fold_probs[fold_ids == fold, i] = fold_model.predict(
                counts, prev_probs
            )[fold_ids == fold]
    return models


def predict_chain(models: list[LogisticModel], counts: SparseWordCounts) -> np.ndarray:
    """Return predicted probabilities, with one column per model in the chain."""
    probabilities = np.zeros((counts.size, len(models)))
    for i, model in enumerate(models):
        probabilities[:, i] = model.predict(counts, probabilities[:, :i])
    return probabilities


def _make_group_sum(
    indices: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums ``values[indices]`` by group. Sorting up front makes each call a single pass."""
    order = np.argsort(group_ids, kind="stable")
    group_starts = find_run_starts(group_ids[order])
    nonempty_groups, indices = group_ids[order[group_starts]], indices[order].astype(
        np.intp
    )

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(num_groups)
        totals[nonempty_groups] = np.add.reduceat(
            values.take(indices, mode="wrap"), group_starts
        )
        return totals

    return sum_by_group


def _select_word_features(
    counts: SparseWordCounts, vocab_size: int, is_positive: np.ndarray, min_llr: float
) -> np.ndarray:
    totals = np.bincount(counts.words, minlength=vocab_size)
    pos_counts = np.bincount(
        counts.words[is_positive[counts.texts]], minlength=vocab_size
    )
    expected = totals * pos_counts.sum() / max(totals.sum(), 1)
    candidates = np.flatnonzero(pos_counts > expected)
    totals = totals[candidates]
    pos_counts = pos_counts[candidates]
    expected = expected[candidates]
    neg_counts = totals - pos_counts
    llr = pos_counts * np.log(pos_counts / expected) + neg_counts * np.log(
        np.maximum(neg_counts, 1) / (totals - expected)
    )
    return candidates[llr >= min_llr]
