"""Exact substring deduplication with suffix arrays: remove text that already appears in an earlier document.

Spark partitions the candidate passages so that identical strings are co-located in one index of bounded size
(:mod:`~tillhouse.llm.passages`). Each index is built by merging the Burrows-Wheeler transforms of its shards
(:mod:`~tillhouse.llm.bwt`). Hashes are used only for routing; every removal is based on an exact byte match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.anchors import WORD_BYTES
from tillhouse.llm.batches import (
    to_binary_array,
    chunked_udf,
    chunks,
    flatten,
    get_lengths,
    to_list_array,
    sizes_to_offsets,
    find_run_starts,
    spread,
    to_utf8_bytes,
)
from tillhouse.llm.bwt import SHARD_BYTES, find_repeated_intervals
from tillhouse.llm.passages import (
    find_candidate_passages,
    flag_duplicate_passages,
    split_skewed_routes,
    add_part_numbers,
)

MIN_BYTES = 50
ROUTE_BYTES = 2 << 20

# Small routes are combined into an index of about this size, which fits in the CPU cache.
_INDEX_BYTES = 2 * SHARD_BYTES
_GROUP_BYTES = 4 * _INDEX_BYTES
_MAX_CONTINUATION_BYTES = 3
_SPAN_COLUMNS = ["doc_id", "part", "start", "end"]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    route_bytes: int = ROUTE_BYTES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns every row with ``removed``, the sorted, maximal ``(start, end)`` byte spans removed from ``text``,
    and ``kept``, the remaining bytes. Existing columns with those names are replaced. A span may split a UTF-8
    character unless ``whole_characters`` expands it to character boundaries. Matching uses the original input,
    and repeats within a single document are retained.

    Null text is treated as empty. Rows that share an id are parts of one document and are not deduplicated
    against each other. Rows with a null id cannot be ordered, so they are excluded from matching and keep all
    their bytes. ``route_bytes`` limits the size of an index and does not affect the result.
    """
    if not 2 * WORD_BYTES <= min_bytes <= SHARD_BYTES // 2:
        raise ValueError(
            f"min_bytes must lie between {2 * WORD_BYTES} and {SHARD_BYTES // 2}"
        )

    def remove_batch_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        return _remove_spans(texts, spans, whole_characters)

    rows = documents.select(
        col("doc_id").cast("bigint"),
        col("text").cast("binary").alias("bytes"),
        _pack_row_without_text(),
    )
    with_id = rows.where("doc_id IS NOT NULL")
    without_id = rows.where("doc_id IS NULL")

    spans = _find_repeated_spans(
        with_id.select("doc_id", "bytes"), min_bytes, route_bytes
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("part", "start", "end")).alias("spans")
    )
    with_spans = (
        add_part_numbers(with_id)
        .join(spans_by_doc, "doc_id", "left")
        .unionByName(without_id, allowMissingColumns=True)
    )
    remove_spans_udf = chunked_udf(
        remove_batch_spans, "removed array<struct<start: int, end: int>>, kept binary"
    )
    part_spans = F.filter("spans", lambda span: span["part"] == col("part"))
    document = col("document").withField("text", col("bytes").cast("string"))
    document = document.withField("removed", col("cut.removed")).withField(
        "kept", col("cut.kept")
    )
    return (
        with_spans.withColumn(
            "cut", remove_spans_udf(to_utf8_bytes("bytes"), part_spans)
        )
        .withColumn("document", document)
        .select("document.*")
    )


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_repeats`, preserving the input columns.

    A character is removed entirely if any of its bytes is removed; all others are unchanged. Documents whose
    text is fully removed are dropped. Documents with no removals are returned as is, even if they are empty.
    """
    wrapped = documents.select("doc_id", "text", _pack_row_without_text())
    deduplicated = remove_repeats(wrapped, min_bytes, whole_characters=True).withColumn(
        "touched", size("removed") > 0
    )
    text = when(col("touched"), col("kept").cast("string")).otherwise(col("text"))
    retained = deduplicated.withColumn("text", text).where(
        ~col("touched") | (col("text") != "")
    )
    return retained.withColumn(
        "document", col("document").withField("text", col("text"))
    ).select("document.*")


def _pack_row_without_text() -> Column:
    """Pack the row into a struct to avoid column name collisions, with an empty placeholder for ``text``."""
    return struct("*").withField("text", lit("")).alias("document")


def _find_repeated_spans(texts: DataFrame, window: int, route_bytes: int) -> DataFrame:
    passages = split_skewed_routes(
        find_candidate_passages(texts, window), window, route_bytes
    )
    known_duplicates = passages.where("bytes IS NULL")
    candidates = passages.where("bytes IS NOT NULL")
    num_groups = (
        candidates.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    ) // _GROUP_BYTES + 1

    def search_routes(group: pa.Table) -> pa.Table:
        is_duplicate = flag_duplicate_passages(
            group["bytes"].combine_chunks(), group["doc_id"].to_numpy()
        )
        distinct = group.filter(~is_duplicate).sort_by("route")
        route_offsets = np.append(
            find_run_starts(distinct["route"].to_numpy()), len(distinct)
        )
        route_sizes = np.diff(
            sizes_to_offsets(get_lengths(distinct["bytes"]))[route_offsets]
        )
        index_batches = (
            distinct[route_offsets[routes.start] : route_offsets[routes.stop]]
            for routes in chunks(route_sizes, _INDEX_BYTES)
        )
        return pa.concat_tables(
            [
                group.select(_SPAN_COLUMNS).filter(is_duplicate),
                *(_search_repeats(batch, window) for batch in index_batches),
            ]
        )

    grouped = candidates.withColumn(
        "group", pmod(xxhash64("route"), lit(num_groups))
    ).groupBy("group")
    matched_spans = grouped.applyInArrow(
        search_routes, known_duplicates.select(_SPAN_COLUMNS).schema
    )
    return matched_spans.unionByName(known_duplicates.select(_SPAN_COLUMNS))


def _search_repeats(passages: pa.Table, window: int) -> pa.Table:
    """Return the spans of repeated windows, excluding the earliest document's occurrences in each suffix interval."""
    data, offsets = flatten(passages["bytes"].combine_chunks())
    positions, intervals = find_repeated_intervals(data, window)
    byte_passage_ids = spread(
        np.arange(len(passages), dtype=np.int32), offsets[:-1], len(data)
    )
    within_passage = (
        byte_passage_ids[positions] == byte_passage_ids[positions + window - 1]
    )
    positions = positions[within_passage]
    group_starts = find_run_starts(intervals[within_passage])
    doc_ids = passages["doc_id"].to_numpy()[byte_passage_ids[positions]]
    repeat_positions = np.sort(
        positions[
            doc_ids
            > spread(
                np.minimum.reduceat(doc_ids, group_starts), group_starts, len(doc_ids)
            )
        ]
    )

    group_starts = find_run_starts(repeat_positions - np.arange(len(repeat_positions)))
    rows = byte_passage_ids[repeat_positions[group_starts]]
    starts = (
        passages["start"].to_numpy()[rows]
        + repeat_positions[group_starts]
        - offsets[rows]
    )
    ends = starts + np.diff(group_starts, append=len(repeat_positions)) + window - 1
    source_rows = passages.select(["doc_id", "part"]).take(rows)
    return pa.table(
        [*source_rows.columns, starts.astype(np.int32), ends.astype(np.int32)],
        names=_SPAN_COLUMNS,
    )


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data, offsets = flatten(texts)
    rows = np.repeat(np.arange(len(texts)), get_lengths(spans))
    starts, ends = (
        spans.flatten().field(name).to_numpy() + offsets[rows]
        for name in ("start", "end")
    )
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(_MAX_CONTINUATION_BYTES):
            starts, ends = (
                starts - is_continuation[starts],
                ends + is_continuation[ends],
            )
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    group_starts = find_run_starts(rows, np.cumsum(starts > np.roll(ends, 1)))
    rows, starts, ends = (
        rows[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )

    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
    keep_mask = spread(np.arange(len(boundaries)) % 2 == 0, boundaries, len(data))
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    relative_bounds = [
        (bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)
    ]
    removed = to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
    )
    remaining = to_binary_array(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays([removed, remaining], ["removed", "kept"])
