"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The mix is a
sequence of slots. Slot i maps to the golden-ratio point i / phi mod 1, the unit interval is divided among the
sources in proportion to their targets, and the k-th slot assigned to a source gets its k-th block. This keeps
the sources close to their target proportions in every contiguous range of the mix, not just overall.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    md5,
    min_by,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_broadcast_or_salted
from tillhouse.operators.ordering import with_running_totals
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Points and source intervals are binned into cells of this width to turn a range join into an equi-join.
_CELL_POINTS = 64


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``sizes`` has ``doc_id``, ``size``, ``source_size`` and ``target`` for each document. ``schedule`` has one row
    per document segment in a block: ``slot`` and ``position`` define the order, while ``doc_id``, ``epoch``,
    ``first_word`` and ``words`` identify the segment. ``doc_key`` is the join key between the two.
    """

    sizes: DataFrame
    schedule: DataFrame
    slots: int

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of words sampled from each document, including repeats."""
        word_counts = self.schedule.groupBy("doc_key").agg(
            F.sum("words").alias("taken")
        )
        return (
            self.sizes.join(word_counts, "doc_key", "left")
            .fillna({"taken": 0})
            .drop("doc_key")
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed documents with their original columns, one row for each time a document is sampled.

        Rows are ordered by their start position in the schedule. The document that completes a source's target
        is truncated after the last sampled word.
        """
        samples = self.schedule.groupBy("doc_key", "epoch").agg(
            F.sum("words").alias("words"),
            F.min("slot").alias("slot"),
            min_by("position", "slot").alias("position"),
        )
        samples = samples.join(self.sizes.select("doc_key", "size"), "doc_key")
        keyed_docs = documents.select(
            _doc_key().alias("doc_key"), struct("*").alias("document")
        )
        mixed_docs = (
            keyed_docs.repartition("doc_key")
            .dropDuplicates(["doc_key"])
            .join(samples, "doc_key")
        )
        num_partitions = get_shuffle_partitions(documents.sparkSession)
        partition_id = expr(f"int(slot div {self.slots // num_partitions + 1})")
        mixed_docs = mixed_docs.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("slot", "position")
        prefix = array_join(
            F.slice(
                split("document.text", _WORD_END_PATTERN), 1, col("words").cast("int")
            ),
            "",
        )
        text = when(col("words") < col("size"), prefix).otherwise(col("document.text"))
        return mixed_docs.select(
            col("document").withField("text", text).alias("document")
        ).select("document.*")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixResult:
    """Mix ``(doc_id, text, source)`` rows, allocating ``fraction`` of the total word count to sources by weight.

    The positive ``weights`` are assigned to sources round-robin, in code-point order with the null source last.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Each source contributes its target, rounded to whole words, and is reshuffled every epoch.
    The result depends only on the rows and the ``seed``.

    Null or blank text has no words and is never sampled. Rows are deduplicated on all three columns. A null id
    is treated like any other id. Empty input produces an empty mix.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    source_key = coalesce(md5("source"), lit(""))
    doc_sizes = documents.select(
        _doc_key().alias("doc_key"),
        "doc_id",
        "source",
        source_key.alias("source_key"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sources = _plan_sources(doc_sizes, weights, fraction, max_epochs, block_words)
    doc_plan = join_broadcast_or_salted(
        doc_sizes, sources, "source_key", "doc_key", "inner"
    )
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    schedule = (
        _assign_slots(sources, num_slots)
        .join(_build_blocks(doc_plan, block_words, seed), "block")
        .drop("block")
    )
    return MixResult(
        doc_plan.select("doc_key", "doc_id", "size", "source_size", "target"),
        schedule,
        num_slots,
    )


def golden_stride(num_slots: int) -> int:
    """Return the stride near ``num_slots / phi`` that visits every point once with the most even spacing.

    Picks the coprime stride whose continued fraction has the smallest sum of terms, mimicking the golden ratio.
    """

    def expand_continued_fraction(numerator: int, denominator: int) -> Iterator[int]:
        while denominator:
            yield numerator // denominator
            numerator, denominator = denominator, numerator % denominator

    target = num_slots * (math.sqrt(5) - 1) / 2
    candidates = range(max(round(target) - 64, 1), round(target) + 64)
    strides = [stride for stride in candidates if math.gcd(stride, num_slots) == 1]
    return min(
        strides,
        key=lambda stride: (
            sum(expand_continued_fraction(num_slots, stride)),
            abs(stride - target),
        ),
    )


def _doc_key() -> Column:
    return struct(
        col("doc_id"), xxhash64("text", isnull("text"), "source").alias("content")
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Sequence[float],
    fraction: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target``, its ``quota`` in whole words, and its range of ``blocks``."""
    source_sizes = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    measures = {"sources": lit(1), "words": col("source_size")}
    numbered_sources = with_running_totals(
        source_sizes, [asc_nulls_last("source")], measures
    )
    weight_index = (col("sources_before") % len(weights)).cast("int")
    weighted_sources = numbered_sources.select(
        "source_key",
        "source_size",
        col("sources_before").alias("source_no"),
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
        (col("source_size") * max_epochs).alias("cap"),
        (col("words_overall") * fraction).alias("budget"),
    )

    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume that exactly the
    # preceding sources are capped and compute the words per unit weight left for the rest. None of these
    # estimates exceeds the true water level, so their maximum is exact.
    order = [expr("cap / weight"), col("source_no")]
    cumulative = with_running_totals(
        weighted_sources, order, {"caps": col("cap"), "weights": col("weight")}
    )
    water_level = cumulative.agg(
        expr("max((budget - caps_before) / (weights_overall - weights_before))")
    ).first()[0]
    targets = cumulative.select(
        "source_key",
        "source_no",
        "source_size",
        least("cap", col("weight") * (water_level or 0.0)).alias("target"),
    )
    quotas = targets.withColumn("quota", F.round("target").cast("bigint")).withColumns(
        {
            "blocks": expr(f"(quota + {block_words - 1}) div {block_words}"),
            "epochs": expr("IF(quota > 0, (quota - 1) div source_size + 1, 0)"),
        }
    )
    measures = {"blocks": col("blocks"), "laid": expr("epochs * source_size")}
    return materialize(with_running_totals(quotas, [col("source_no")], measures))


def _assign_slots(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign a ``block`` to each ``slot``. With one grid point per slot, each source gets exactly its block count."""
    point = (
        col("id").cast("decimal(19)")
        * golden_stride(max(num_slots, 1))
        % max(num_slots, 1)
    ).cast("bigint")
    points = sources.sparkSession.range(num_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    cells = expr(
        f"sequence(blocks_before div {_CELL_POINTS}, (blocks_before + blocks - 1) div {_CELL_POINTS})"
    )
    intervals = sources.where("blocks > 0").withColumn("cell", explode(cells))
    assigned = points.withColumn("cell", expr(f"point div {_CELL_POINTS}")).join(
        intervals.hint("merge"), "cell"
    )
    assigned = assigned.where(
        "point >= blocks_before AND point < blocks_before + blocks"
    ).select("source_no", "slot")
    ranked = with_running_totals(
        assigned, [col("source_no"), col("slot")], {"slots": lit(1)}
    )
    return ranked.select("slot", col("slots_before").alias("block"))


def _build_blocks(doc_plan: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split documents at block boundaries."""
    doc_epochs = doc_plan.where("size > 0 AND epochs > 0").select(
        "doc_key",
        "size",
        "source_no",
        "quota",
        "blocks_before",
        "laid_before",
        explode(expr("sequence(0, int(epochs) - 1)")).alias("epoch"),
    )
    sort_keys = [
        col("source_no"),
        col("epoch"),
        xxhash64("doc_key", "epoch", lit(seed)),
        col("doc_key"),
    ]
    spans = with_running_totals(doc_epochs, sort_keys, {"words": col("size")})
    spans = spans.withColumn("low", expr("words_before - laid_before")).where(
        "low < quota"
    )
    spans = spans.withColumn("high", expr("least(low + size, quota)"))
    segments = spans.withColumn(
        "nth",
        explode(expr(f"sequence(low div {block_words}, (high - 1) div {block_words})")),
    )
    block_start = col("nth") * block_words
    start = greatest("low", block_start)
    stop = least("high", block_start + block_words)
    return segments.select(
        (col("blocks_before") + col("nth")).alias("block"),
        (start - block_start).alias("position"),
        "doc_key",
        "doc_key.doc_id",
        "epoch",
        (start - col("low")).alias("first_word"),
        (stop - start).alias("words"),
    )
