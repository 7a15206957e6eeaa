"""Corpus preprocessing pipeline: quality filtering, near-duplicate and substring removal, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All but the
last preserve the input schema. Handling of null, empty and duplicate rows is documented on
the operator that each stage calls.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillhouse.llm import bpe
from tillhouse.llm.batches import to_utf8_bytes
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.queries import BPE_RANKS, SOURCE_WEIGHTS, quality_model, read_table
from tillhouse.llm.repeats import deduplicate_substrings
from tillhouse.llm.simhash import without_near_duplicates
from tillhouse.llm.words import resolve_tokenizer_file
from tillhouse.scratch import new_folder, temporary_stashes
from tillhouse.sources.files import glob_paths


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return quality_model(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with nearly equal SimHash fingerprints."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in an earlier document, and drop documents that become empty."""
    return _recompute_n_chars(deduplicate_substrings(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, emitting one row each time a document is sampled."""
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS).apply(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding reproduces the original text)."""
    encoded_df = bpe.round_trip(
        docs, bpe.Vocabulary.read(resolve_tokenizer_file(BPE_RANKS))
    )
    new_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == to_utf8_bytes("text"),
    }
    return encoded_df.withColumns(new_cols).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Checkpoints go to ``work_dir``, or to a new directory in shared scratch storage. Rerunning with the same
    ``work_dir`` and documents resumes after the last completed stage. Each attempt writes to its own directory,
    so partial output from an interrupted attempt is never read and does not block a retry.
    """
    work_dir = work_dir or new_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if success_markers := glob_paths(spark, f"{work_dir}/{name}/*/_SUCCESS"):
            stage_dir = posixpath.dirname(min(success_markers))
        else:
            stage_dir = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            with temporary_stashes(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir, compression="zstd")
        docs = spark.read.parquet(stage_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
