"""Parquet storage for token ids, with selective reads by document or token range for training.

A store is a directory containing two tables:

``tokens``
    One row per document, sorted by id within and across files: ``doc_id``, ``shard``, ``offset`` (token offset
    within the shard), ``n_tokens`` and the ``token_ids`` array. Token ids are dictionary-encoded, at two bytes
    each or less; the other columns are delta-encoded. Row groups and pages have a configured size and every page
    is indexed, so filters on ``doc_id`` or ``offset`` scan few pages, and metadata queries read no token ids.
``shards``
    One row per file, written last: ``shard``, ``shard_start`` (global token offset) and ``shard_tokens``.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    Batches,
    chunks,
    flatten_lists,
    get_lengths,
    to_list_array,
    sizes_to_offsets,
    share,
    sanitize_utf8,
)
from tillhouse.llm.words import BYTES_PER_CALL, WordCache, join_words_into_chunks

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
_WORDS_PER_CHUNK = 128
_CHUNKS_PER_CALL = 64


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet size settings. A task reads at least one row group, and a lookup at least one page."""

    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": "true",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def read(cls, path: str | Path) -> Self:
        return cls(Path(path).read_text("utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. With plain byte-level BPE, only uncached words are tokenized."""
        if self._cache:
            return self._cache.encode(texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in chunks (twice as fast as one by one), then split the ids per word by token byte length."""
        chunk_batches = batched(
            join_words_into_chunks(words, _WORDS_PER_CHUNK), _CHUNKS_PER_CALL
        )
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in chunk_batches
        )
        ids = np.fromiter(
            chain.from_iterable(
                encoding.ids for result in results for encoding in result
            ),
            np.int32,
        )
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                sizes_to_offsets(get_lengths(words)),
            ),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(i))
                for i in range(self._tokenizer.get_vocab_size())
            ]
        )

    @cached_property
    def _cache(self) -> WordCache | None:
        config = json.loads(self._definition)
        byte_level_config = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        is_plain_byte_level = (
            byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        )
        is_split_only = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        return (
            WordCache(self._encode_words)
            if is_plain_byte_level and is_split_only
            else None
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token store in ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        layout: ParquetLayout = ParquetLayout(),
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id`` and write a new store. Never overwrites an existing one.

        Texts are shuffled once, into at most one shard per shuffle partition; token ids are never shuffled. A
        null or empty text is stored as just ``end_id``. No rows are dropped: null ids sort first, and duplicate
        ids are ordered by text. Other columns are ignored. Empty input produces an empty store.
        """
        shared_encoder = share(self.spark, encoder)

        def encode_shard(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in batches:
                for rows in chunks(get_lengths(batch["text"]), BYTES_PER_CALL):
                    ids, offsets = flatten_lists(
                        shared_encoder.value.encode(batch["text"][rows])
                    )
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "shard": batch["shard"][rows],
                            "offset": tokens_written + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "token_ids": to_list_array(ids, offsets),
                        }
                    )
                    tokens_written += len(ids)

        texts = documents.select(col("doc_id").cast("bigint"), "text")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        shards = sorted_texts.withColumns(
            {"text": sanitize_utf8("text"), "shard": spark_partition_id()}
        )
        encoded = shards.mapInArrow(encode_shard, _TOKENS_SCHEMA)
        encoded.write.options(**layout.options()).parquet(f"{self.folder}/tokens")

        sizes = (
            self._tokens().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        sizes.select("shard", start.alias("shard_start"), "shard_tokens").write.parquet(
            f"{self.folder}/shards"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for each document."""
        return self._placed(self._tokens())

    def read_stretch(self, range_start: int, num_tokens: int) -> DataFrame:
        """Like :meth:`read`, but return only ``num_tokens`` tokens from offset ``range_start``, split by document."""
        range_end = range_start + num_tokens
        predicate = lit(False)
        overlaps = (col("shard_start") < range_end) & (
            col("shard_start") + col("shard_tokens") > range_start
        )
        if shards := sorted(self._shards().where(overlaps).collect()):
            shard, offset = col("shard"), col("offset")
            (first_shard, first_shard_start, _), (last_shard, last_shard_start, _) = (
                shards[0],
                shards[-1],
            )
            leading_docs = self._tokens().where(
                (shard == first_shard) & (offset <= range_start - first_shard_start)
            )
            from_offset = leading_docs.agg(F.max("offset")).first()[0] or 0
            predicate = (shard > first_shard) | (shard == first_shard) & (
                offset >= from_offset
            )
            predicate &= (shard < last_shard) | (shard == last_shard) & (
                offset < range_end - last_shard_start
            )

        start = greatest("start", lit(range_start))
        size = least(col("start") + col("n_tokens"), lit(range_end)) - start
        ids = F.slice(
            "token_ids", (start - col("start") + 1).cast("int"), size.cast("int")
        )
        overlapping_docs = self._placed(self._tokens().where(predicate)).where(size > 0)
        return overlapping_docs.withColumns(
            {"start": start, "n_tokens": size, "token_ids": ids}
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        start = (col("shard_start") + col("offset")).alias("start")
        return tokens.join(broadcast(self._shards()), "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")
