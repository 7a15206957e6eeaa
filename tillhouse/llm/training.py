"""Train/test splitting and sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.scratch import materialize, materialize_as_parquet
from tillhouse.session import create_small_dataframe


def held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes into the test fold, one of ``num_folds`` folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits. Each of the two classes gets at most half of ``documents`` and of ``text_bytes``."""

    documents: int = 8000
    text_bytes: int = 48 << 20

    def draw(
        self, documents: DataFrame, labels: DataFrame, label_col: str
    ) -> DataFrame:
        """Draw a stratified sample of whole documents, selected in order of their id hash.

        Returns the columns of ``labels``, plus ``text`` and a ``weight`` that restores the class proportions.
        Labels other than 0 and 1, and labels with no matching document, are ignored. If an id has multiple
        labels or texts, the maximum is used.
        """
        label_aggs = [
            F.max(name).alias(name) for name in labels.columns if name != "doc_id"
        ]
        valid_labels = (
            labels.where(col(label_col).isin(0, 1)).groupBy("doc_id").agg(*label_aggs)
        )
        valid_labels = materialize(
            valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
        )
        class_counts = dict(valid_labels.groupBy(label_col).count().collect())
        sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)

        def sample_class(label: int) -> DataFrame:
            """Sample one class, prefiltering to about twice the target size to keep the sort small at any scale."""
            candidates = valid_labels.where(
                (col(label_col) == label)
                & (sample_key * class_counts.get(label, 0) < self.documents)
            )
            return candidates.orderBy(sample_key, "doc_id").limit(self.documents // 2)

        texts = documents.select("doc_id", "text").join(
            broadcast(sample_class(0).union(sample_class(1))), "doc_id"
        )
        texts = materialize_as_parquet(
            texts.groupBy(*valid_labels.columns).agg(
                coalesce(F.max("text"), lit("")).alias("text")
            ),
            "sample",
        )

        remaining_bytes = dict.fromkeys(class_counts, self.text_bytes // 2)
        sampled_ids = {label: [] for label in class_counts}
        for _, doc_id, label, size in sorted(
            texts.select(
                sample_key, "doc_id", label_col, octet_length("text")
            ).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                sampled_ids[label].append(doc_id)
        weights = [
            (doc_id, class_counts[label] / len(doc_ids))
            for label, doc_ids in sampled_ids.items()
            for doc_id in doc_ids
        ]
        weights_df = create_small_dataframe(
            documents.sparkSession, weights, "doc_id bigint, weight double"
        )
        return texts.join(broadcast(weights_df), "doc_id")
