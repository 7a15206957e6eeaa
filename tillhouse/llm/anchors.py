"""Compute anchors (winnowing fingerprints) that route identical text windows to the same partition.

A window's anchor is the minimum hash of its substrings of a fixed, shorter length (Schleimer, Wilkerson and
Aiken, 2003). Identical windows share an anchor, and adjacent windows usually do, so a text splits into few
runs of windows. A hash collision only co-locates unrelated windows and does not affect correctness.
"""

import numpy as np

from tillhouse.llm.batches import find_run_starts

WORD_BYTES = 8

_STRIPE_BYTES = 1 << 15
# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's text index, start offset within that text, window count and anchor."""
    num_windows = len(data) - window_bytes + 1
    text_boundaries = np.concatenate(
        [offsets, np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])]
    )
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[text_boundaries] = True
    anchors = [np.empty(0, np.uint64)]
    for stripe_start in range(0, num_windows, _STRIPE_BYTES):
        hashes = _hash_windows(
            data[stripe_start : stripe_start + _STRIPE_BYTES + window_bytes - 1],
            anchor_bytes,
        )
        min_hashes = _sliding_minimum(hashes, window_bytes - anchor_bytes + 1)
        is_run_start[stripe_start + find_run_starts(min_hashes)] = True
        anchors.append(
            min_hashes[is_run_start[stripe_start : stripe_start + len(min_hashes)]]
        )

    run_starts = np.flatnonzero(is_run_start[: max(num_windows, 0)])
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(run_starts, offsets))
    )
    in_bounds = run_starts + window_bytes <= offsets[text_indices + 1]
    run_lengths = np.diff(run_starts, append=num_windows)
    return (
        text_indices[in_bounds],
        (run_starts - offsets[text_indices])[in_bounds],
        run_lengths[in_bounds],
        _mix_bits(np.concatenate(anchors)[in_bounds]),
    )


def _hash_windows(data: np.ndarray, window_bytes: int) -> np.ndarray:
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
    words = _mix_bits(words)
    num_windows = len(data) - window_bytes + 1
    hashes = words[-num_windows:] * _HASH_MULTIPLIERS[2]
    for offset in range(0, window_bytes - WORD_BYTES, WORD_BYTES):
        hashes += words[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIERS[2]
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> 32
    values *= _HASH_MULTIPLIERS[1]
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
