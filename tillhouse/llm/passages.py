"""Extract passages that may be duplicated across documents, and assign each a routing key that selects its index.

Windows whose anchor occurs in only one document cannot be duplicates and are filtered out. The rest are routed by
the smallest ``doc_id`` with that anchor, so a copied page stays contiguous and is co-located with its original.
Identical windows always get the same route.

A passage is a row of ``route``, ``doc_id``, ``part``, ``start``, ``end`` and ``bytes``. Passages are deduplicated
within each task: only the earliest document's copy keeps its ``bytes``; the others have it set to null.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, octet_length

from tillhouse.llm.anchors import find_anchored_runs
from tillhouse.llm.batches import (
    Batches,
    chunks,
    extract_slices,
    flatten,
    get_lengths,
    find_run_starts,
    share,
    spread,
    to_utf8_bytes,
)
from tillhouse.operators.joins import join_broadcast_or_salted
from tillhouse.scratch import freeing_shuffles, materialize, materialize_as_parquet
from tillhouse.session import get_shuffle_partitions

Ids = TypeVar("Ids", Column, np.ndarray)

BUCKET_BYTES = 4 << 20

_PASSAGES_SCHEMA = (
    "route bigint, doc_id bigint, part int, start int, end int, bytes binary"
)
_PACKED_RUNS_SCHEMA = "shelf int, runs binary"
_RUN_FIELDS = [("doc_id", "<i8"), ("part", "<i4"), ("start", "<i4"), ("windows", "<i4")]
_ANCHORED_RUN_DTYPE = np.dtype([*_RUN_FIELDS, ("anchor", "<u4"), ("frequent", "?")])
_ROUTED_RUN_DTYPE = np.dtype([*_RUN_FIELDS, ("route", "<i8")])

# An anchor is frequent if it has at least this many runs in a sample of the texts. The sample size is clamped.
_FREQUENT_RUN_THRESHOLD = 32
_SAMPLED_SHARE = 1 / 256
_MOST_SAMPLED_BYTES = 1 << 30
_MAX_FREQUENT_ANCHORS = 4_000_000
# Modulus and multiplier of a Lehmer random number generator.
_PRIME, _MULTIPLIER = 2**31 - 1, 742938285


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages of the ``(doc_id, bytes)`` input that cover every window shared by two or more documents.

    Texts and anchors are each hash-partitioned into buckets (the ``shelf`` column), one per :data:`BUCKET_BYTES`
    of text. Runs are shuffled between buckets in packed blocks, at about eight bytes per run.
    """
    total_bytes = texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    num_buckets = max(
        total_bytes // BUCKET_BYTES + 1, get_shuffle_partitions(texts.sparkSession)
    )
    router = _PassageRouter(
        window,
        num_buckets,
        share(texts.sparkSession, _find_frequent_anchors(texts, window, total_bytes)),
    )
    bucketed = texts.withColumn(
        "shelf", router.shelf_of(col("doc_id")).cast("int")
    ).repartition("shelf")
    bucketed = add_part_numbers(bucketed, "shelf").withColumn(
        "bytes", to_utf8_bytes("bytes")
    )
    anchored = bucketed.mapInArrow(router.anchor, _PACKED_RUNS_SCHEMA)
    routed = anchored.groupBy("shelf").applyInArrow(
        lambda blocks: router.route(blocks), _PACKED_RUNS_SCHEMA
    )
    cogrouped = bucketed.groupBy("shelf").cogroup(routed.groupBy("shelf"))
    with freeing_shuffles(texts.sparkSession):
        return materialize_as_parquet(
            cogrouped.applyInArrow(
                lambda bucket, blocks: router.cut_out(bucket, blocks), _PASSAGES_SCHEMA
            ),
            "passages",
        )


def add_part_numbers(texts: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``part``, the dense rank of ``bytes`` within each ``doc_id``. Most documents have a single part."""
    return texts.withColumn(
        "part",
        dense_rank().over(
            Window.partitionBy(*partition_cols, "doc_id").orderBy("bytes")
        ),
    )


def split_skewed_routes(
    passages: DataFrame, window: int, route_bytes: int
) -> DataFrame:
    """Split routes larger than ``route_bytes`` by rerouting their passages on longer anchors, then whole windows.

    Each pass also sorts and deduplicates within partitions, reducing the copies of a passage found in every bucket.
    """
    for anchor_bytes in (window * 4 // 5, window):
        candidates = passages.where("bytes IS NOT NULL")
        route_sizes = candidates.groupBy("route").agg(
            F.sum(col("end") - col("start")).alias("size")
        )
        skewed_routes = materialize(
            route_sizes.where(col("size") > route_bytes).select("route")
        )
        if skewed_routes.isEmpty():
            break
        skewed, unskewed = (
            join_broadcast_or_salted(candidates, skewed_routes, "route", "doc_id", how)
            for how in ("semi", "anti")
        )
        rerouted = skewed.sortWithinPartitions("bytes").mapInArrow(
            _PassageRerouter(window, anchor_bytes).cut_anew, _PASSAGES_SCHEMA
        )
        passages = (
            passages.where("bytes IS NULL")
            .unionByName(unskewed)
            .unionByName(materialize_as_parquet(rerouted, "passages"))
        )
    return passages


def flag_duplicate_passages(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the passages that exactly duplicate a passage from an earlier document."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_frequent_anchors(
    texts: DataFrame, window: int, total_bytes: int
) -> np.ndarray:
    """Return the anchors frequent enough to skew a bucket, sorted. The choice does not affect which repeats are found."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for rows in chunks(get_lengths(batch[0]), BUCKET_BYTES):
                *_, anchors = find_anchored_runs(
                    *flatten(batch[0][rows]), window, window // 2
                )
                yield pa.record_batch({"anchor": anchors.view(np.int64)})

    sampled_bytes = min(
        max(total_bytes * _SAMPLED_SHARE, BUCKET_BYTES), _MOST_SAMPLED_BYTES
    )
    sample = texts.sample(
        sampled_bytes / max(total_bytes, sampled_bytes), seed=0
    ).select(to_utf8_bytes("bytes"))
    counts = (
        sample.mapInArrow(extract_anchors, "anchor bigint").groupBy("anchor").count()
    )
    frequent = (
        counts.where(col("count") >= _FREQUENT_RUN_THRESHOLD)
        .select("anchor")
        .limit(_MAX_FREQUENT_ANCHORS)
    )
    return np.sort(frequent.toArrow()["anchor"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _PassageRouter:
    window: int
    shelves: int
    frequent: Broadcast

    def shelf_of(self, doc_ids: Ids) -> Ids:
        """Hash document ids to buckets. Gives the same result in Spark and NumPy, including for negative ids."""
        return (doc_ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % self.shelves

    def anchor(self, batches: Batches) -> Batches:
        """Bucket runs by anchor. Frequent anchors need no co-location, so they use ``doc_id`` instead to avoid skew."""
        frequent_anchors = np.append(self.frequent.value, ~np.uint64(0))
        for batch in batches:
            for rows in chunks(get_lengths(batch["bytes"]), BUCKET_BYTES):
                chunk = batch[rows]
                text_indices, starts, window_counts, anchors = find_anchored_runs(
                    *flatten(chunk["bytes"]), self.window, self.window // 2
                )
                doc_ids = chunk["doc_id"].to_numpy()[text_indices]
                parts = chunk["part"].to_numpy()[text_indices]
                is_frequent = (
                    frequent_anchors[frequent_anchors.searchsorted(anchors)] == anchors
                )
                bucket_ids = (anchors >> 32) % self.shelves
                bucket_ids[is_frequent] = self.shelf_of(doc_ids[is_frequent])
                runs = np.rec.fromarrays(
                    [doc_ids, parts, starts, window_counts, anchors, is_frequent],
                    dtype=_ANCHORED_RUN_DTYPE,
                )
                yield _pack(runs, bucket_ids)

    def route(self, blocks: pa.Table) -> pa.Table:
        """Assign routes to runs with shared anchors and rebucket by ``doc_id``. A frequent anchor gets its own route."""
        runs = _unpack(blocks, _ANCHORED_RUN_DTYPE)
        keys = np.sort(
            runs["anchor"].astype(np.uint64) << 32
            | np.arange(len(runs), dtype=np.uint64)
        )
        order = keys.astype(np.uint32)
        group_starts = find_run_starts(keys >> 32)
        doc_ids = runs["doc_id"][order]
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        max_doc_ids = np.maximum.reduceat(doc_ids, group_starts)
        is_frequent = np.logical_or.reduceat(runs["frequent"][order], group_starts)
        routes = spread(
            np.where(
                is_frequent, ~(keys[group_starts] >> 32).view(np.int64), min_doc_ids
            ),
            group_starts,
            len(runs),
        )
        is_shared = spread(
            is_frequent | (min_doc_ids < max_doc_ids), group_starts, len(runs)
        )
        runs = runs.take(order[is_shared])
        routed = np.rec.fromarrays(
            [*(runs[name] for name, _ in _RUN_FIELDS), routes[is_shared]],
            dtype=_ROUTED_RUN_DTYPE,
        )
        return pa.Table.from_batches([_pack(routed, self.shelf_of(runs["doc_id"]))])

    def cut_out(self, texts: pa.Table, blocks: pa.Table) -> pa.Table:
        """Merge adjacent runs with the same route and extract them as passages."""
        texts = texts.sort_by([("doc_id", "ascending"), ("part", "ascending")])
        texts = texts.take(
            find_run_starts(texts["doc_id"].to_numpy(), texts["part"].to_numpy())
        )
        runs = _unpack(blocks, _ROUTED_RUN_DTYPE)
        rows = (
            np.searchsorted(texts["doc_id"].to_numpy(), runs["doc_id"])
            + runs["part"]
            - 1
        )
        data, offsets = flatten(texts["bytes"].combine_chunks())

        starts = offsets[rows] + runs["start"]
        order = np.argsort(starts)
        starts, stops, routes = (
            starts[order],
            (starts + runs["windows"])[order],
            runs["route"][order],
        )
        segment_ids = np.cumsum(starts > np.roll(stops, 1))
        group_starts = find_run_starts(routes, segment_ids)
        rows = rows[order][group_starts]
        ends = np.maximum.reduceat(stops, group_starts) + self.window - 1
        source_rows = texts.select(["doc_id", "part"]).take(rows)
        passages = _build_passage_batch(
            routes[group_starts],
            source_rows,
            starts[group_starts] - offsets[rows],
            extract_slices(data, starts[group_starts], ends),
        )
        return pa.Table.from_batches([passages])


@dataclass(frozen=True)
class _PassageRerouter:
    window: int
    anchor_bytes: int

    def cut_anew(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows in chunks(
                get_lengths(batch["bytes"]), BUCKET_BYTES // self.window
            ):
                chunk = batch[rows]
                data, offsets = flatten(chunk["bytes"])
                text_indices, starts, window_counts, anchors = find_anchored_runs(
                    data, offsets, self.window, self.anchor_bytes
                )
                source_rows = chunk.drop_columns("bytes").take(text_indices)
                buffer_starts = offsets[text_indices] + starts
                slices = extract_slices(
                    data, buffer_starts, buffer_starts + window_counts + self.window - 1
                )
                yield _build_passage_batch(
                    anchors.view(np.int64),
                    source_rows,
                    source_rows["start"].to_numpy() + starts,
                    slices,
                )


def _build_passage_batch(
    routes: np.ndarray,
    source_rows: pa.Table | pa.RecordBatch,
    starts: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    doc_ids = source_rows["doc_id"].to_numpy()
    return pa.record_batch(
        {
            "route": routes,
            "doc_id": doc_ids,
            "part": source_rows["part"].to_numpy(),
            "start": starts.astype(np.int32),
            "end": (starts + get_lengths(texts)).astype(np.int32),
            "bytes": texts.take(
                pa.array(
                    np.arange(len(texts)), mask=flag_duplicate_passages(texts, doc_ids)
                )
            ),
        }
    )


def _pack(runs: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize runs into one block per bucket, byte-transposed for better shuffle compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_starts = find_run_starts(bucket_ids[order])
    matrix = (
        np.asarray(runs).view(np.uint8).reshape(-1, runs.itemsize).take(order, axis=0)
    )
    blocks = [block.T.tobytes() for block in np.split(matrix, bucket_starts)[1:]]
    return pa.record_batch(
        {
            "shelf": bucket_ids[order[bucket_starts]].astype(np.int32),
            "runs": pa.array(blocks, pa.binary()),
        }
    )


def _unpack(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    packed = blocks["runs"].to_pylist() or [b""]
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1) for block in packed
    ]
    return np.concatenate(byte_planes, axis=1).T.ravel().view(dtype)
