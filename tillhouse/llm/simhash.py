"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a Gray-order index."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import chunked_udf, to_utf8_bytes
from tillhouse.llm.gray_index import BLOCK_SIZE, find_close_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_broadcast_or_salted
from tillhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# Lookup table: row v holds the bits of byte value v, least significant first.
_BITS_BY_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents match if their fingerprints are within Hamming distance ``max_distance``; groups are the connected
    components. Fingerprints are deduplicated before the search, so exact duplicates generate no pairs.
    ``block_size`` limits how much of the index one task processes and does not affect the result.

    Null, empty and whitespace-only texts have fingerprint zero and are matched normally. Duplicate input rows
    are preserved. Rows with a null id are also matched; a component with only null ids has a null
    ``component_id``. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(
        documents, col("doc_id"), shingle_words, max_distance, block_size
    )
    return groups.toDF("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` group, preserving the input columns.

    A row with a null id is kept only if all ids in its group are null. Rows that share an id are matched
    independently on their own text. Ties within a group are broken by a hash of the text, then by the other columns.
    """
    member_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    groups = _assign_duplicate_groups(
        documents, member_key, shingle_words, max_distance, BLOCK_SIZE
    )
    keyed = documents.select(
        member_key.alias("member"), struct("*").alias("document")
    ).repartition("member")
    representatives = keyed.join(
        groups.where("member = leader").select("member"), "member", "semi"
    )
    tiebreaker = col("document").withField("text", lit("")).cast("string")
    row_number = F.row_number().over(Window.partitionBy("member").orderBy(tiebreaker))
    return (
        representatives.withColumn("place", row_number)
        .where("place = 1")
        .select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, _SEED) for shingle in map(b" ".join, shingles)), "<u8"
    )
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(bin_indices.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BITS_BY_BYTE
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    member_key: Column,
    shingle_words: int,
    max_distance: int,
    block_size: int,
) -> DataFrame:
    """Return each row's ``member`` key, its ``fingerprint``, and the smallest key in its group as ``leader``."""

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_col = chunked_udf(fingerprint_texts, "bigint")(to_utf8_bytes("text"))
    fingerprints = materialize(
        documents.select(
            member_key.alias("member"), fingerprint_col.alias("fingerprint")
        )
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("smallest"), count("*").alias("rows")
    )
    distinct_fingerprints = materialize(distinct_fingerprints)
    components = connected_components(
        find_close_pairs(distinct_fingerprints, max_distance, block_size)
    )
    with_component = join_broadcast_or_salted(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "smallest",
        "left",
    )
    duplicates = with_component.where("component IS NOT NULL OR rows > 1")
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )

    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("smallest").alias("leader"))
    )
    with_representative = materialize(
        join_broadcast_or_salted(
            duplicates, representatives, "component", "fingerprint", "inner"
        )
    )
    joined = join_broadcast_or_salted(
        fingerprints,
        with_representative.select("fingerprint", "leader"),
        "fingerprint",
        "member",
        "left",
    )
    return joined.select(
        "member", "fingerprint", coalesce("leader", "member").alias("leader")
    )
