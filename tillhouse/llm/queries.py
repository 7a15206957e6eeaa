"""Queries that run the corpus operators with production settings on a directory of ``documents``, ``labels``,
``pages`` and ``embeddings`` tables. Large outputs, such as texts and token ids, are reported as digests.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import bpe
from tillhouse.llm.batches import Batches, flatten_lists
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.quality import KEEP_THRESHOLD, QualityModel
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.token_files import TextEncoder, TokenStore
from tillhouse.llm.top_k import top_inner_products
from tillhouse.llm.toxicity import CATEGORY_KEYWORDS, FLAG_THRESHOLD, ToxicityModel
from tillhouse.llm.training import held_out
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    ListRule,
    apply_list_rules,
    classify_urls,
    mine_rules,
)
from tillhouse.llm.words import resolve_tokenizer_file
from tillhouse.scratch import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ListRule(BLOCK, "net"),
    ListRule(ALLOW, "example.net", "/en/"),
    ListRule(BLOCK, "example.com", "/de/"),
    ListRule(ALLOW, "org", "/fr/"),
)
STORE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mixture, with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using pages matched by the list rules as labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, mine_rules(apply_list_rules(pages, URL_RULES))
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours for every 100th vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector id, with components quantized to multiples of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.where(col("vec_id") % 20 == 0), vectors, k=20, scale=64
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a new store, and read back each document's offset, length and checksum."""
    store = TokenStore(spark, new_folder(spark, "token-store"))
    encoder = TextEncoder.read(resolve_tokenizer_file(STORE_TOKENIZER))
    store.write(read_table(spark, data_dir, "documents"), encoder, END_OF_DOCUMENT)
    return store.read().mapInArrow(
        _add_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= KEEP_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        documents, bpe.Vocabulary.read(resolve_tokenizer_file(BPE_RANKS))
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities."""
    documents = read_table(spark, data_dir, "documents")
    scored = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels"), cues=CATEGORY_KEYWORDS
    ).score(documents)
    score = col("toxicity.toxic")
    category_scores = (
        col("toxicity")[category].alias(f"p_{category}")
        for category in CATEGORY_KEYWORDS
    )
    return scored.select(
        "doc_id",
        (score > FLAG_THRESHOLD).alias("toxic"),
        score.alias("score"),
        *category_scores,
    )


def _add_checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_ids, offsets = flatten_lists(batch["token_ids"])
        checksums = [
            zlib.crc32(doc_tokens.astype("<u4"))
            for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
