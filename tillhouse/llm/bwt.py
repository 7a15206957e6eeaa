"""Per-task index for suffix-array deduplication, built by merging shard BWTs without re-sorting.

Each shard is treated as a cyclic string, so it needs no sentinel and may contain any byte. Its rotations are
sorted by their first ``depth`` bytes, which is enough to find repeats of that length. The merge uses the
interleave refinement of Holt and McMillan (2014) and computes longest common prefix (LCP) lengths as a
by-product, as in Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, find_run_starts

SHARD_BYTES = 1 << 14

# Three 16-bit ranks and a 16-bit position are packed into one 64-bit sort key.
_POSITION_BITS = 16


@dataclass(frozen=True)
class Shard:
    """The preceding byte (the BWT) and start position of each sorted rotation. The position is -1 on wraparound."""

    preceding: np.ndarray
    positions: np.ndarray


def find_repeated_intervals(
    data: np.ndarray, depth: int, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and interval ids of all repeated ``depth``-byte substrings.

    Equal substrings share an id and are adjacent in the result. ``data`` must contain at least ``depth`` bytes.
    """
    starts = range(0, len(data) - depth + 1, shard_bytes - depth + 1)
    positions, lcp = merge(
        [
            transform(data[start : start + shard_bytes], depth, start)
            for start in starts
        ],
        depth,
    )
    interval_ids = np.cumsum(lcp < depth, dtype=np.int32)[positions >= 0]
    is_repeated = np.bincount(interval_ids)[interval_ids] > 1
    return positions[positions >= 0][is_repeated], interval_ids[is_repeated]


def transform(text: np.ndarray, depth: int, offset: int = 0) -> Shard:
    """Compute the BWT of a shard of at most :data:`SHARD_BYTES` bytes starting at ``offset`` in a longer text."""
    order = _sort_rotations(text, depth)
    return Shard(
        text[order - 1], np.where(order + depth <= len(text), order + offset, -1)
    )


def merge(shards: Sequence[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shards' positions in merged sort order, and their LCP array capped at ``depth``.

    The original texts are never read. ``rows`` interleaves the shards' rows by their first h bytes. Stably
    sorting the rows by BWT byte and applying each shard's LF mapping gives the order by h + 1 bytes. Adjacent
    rows then share h + 1 bytes if that BWT byte matches and they previously shared h bytes. Each pass performs
    two such steps at once, so LCP lengths grow two bytes at a time.
    """
    bwt = np.concatenate([shard.preceding for shard in shards])
    offsets = sizes_to_offsets([len(shard.preceding) for shard in shards])[:-1].tolist()
    lf = np.concatenate(
        [
            _compute_lf_mapping(shard) + offset
            for shard, offset in zip(shards, offsets, strict=True)
        ]
    )
    bwt_pairs = bwt[lf].astype(np.uint16) << 8 | bwt

    rows = np.arange(len(bwt), dtype=np.int32)
    block_ids = np.zeros(len(rows), np.int32)
    lcp = np.zeros(len(rows), np.min_scalar_type(depth))
    is_boundary = np.ones(len(rows), bool)
    strides = [(1, bwt, lf, depth % 2), (2, bwt_pairs, lf[lf], depth // 2)]
    for stride, symbols, stride_lf, num_passes in strides:
        bucket_starts = find_run_starts(np.sort(symbols, kind="stable"))
        for _ in range(num_passes):
            order = np.argsort(_gather(symbols, rows), kind="stable")
            rows = _gather(stride_lf, _gather(rows, order))
            block_ids = _gather(block_ids, order)
            np.not_equal(block_ids[1:], block_ids[:-1], out=is_boundary[1:])
            is_boundary[bucket_starts] = True
            lcp += ~is_boundary * np.uint8(stride)
            np.cumsum(is_boundary, out=block_ids)
    return np.concatenate([shard.positions for shard in shards])[rows], lcp


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, skipping the expensive bounds check. Indices must be in range."""
    return values.take(indices, mode="wrap")


def _compute_lf_mapping(shard: Shard) -> np.ndarray:
    """Compute the LF mapping from each row to the row of the rotation that starts one byte earlier."""
    lf = np.empty(len(shard.preceding), np.int32)
    lf[np.argsort(shard.preceding, kind="stable")] = np.arange(len(lf))
    return lf


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by 6-byte prefix, then combine three ranks per pass until ``depth`` bytes are covered."""
    ranks = text.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        ranks_per_key = (64 - _POSITION_BITS) // rank_bits
        next_prefix_len = min(prefix_len * ranks_per_key, depth)
        keys = np.zeros(len(text), np.uint64)
        for i in range(ranks_per_key):
            keys = keys << rank_bits | np.roll(
                ranks, -min(i * prefix_len, next_prefix_len - prefix_len)
            )
        keys = np.sort(keys << _POSITION_BITS | np.arange(len(text), dtype=np.uint64))
        order = keys.astype(np.uint16).astype(np.int32)
        if next_prefix_len == depth:
            return order
        keys >>= _POSITION_BITS
        ranks[order] = sizes_to_offsets(keys[1:] != keys[:-1])
        rank_bits = _POSITION_BITS
        prefix_len = next_prefix_len
