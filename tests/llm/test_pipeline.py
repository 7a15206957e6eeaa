import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.llm.corpus import create_df, table_rows
from tillhouse.llm import bpe
from tillhouse.llm.queries import BPE_RANKS
from tillhouse.llm.words import resolve_tokenizer_file
from tillhouse.scratch import materialize_as_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark, sample):
    good_ids = {
        doc_id
        for doc_id, quality in table_rows(sample, "labels", "doc_id", "quality")
        if quality
    }
    corpus_text = " ".join(
        text
        for doc_id, text in table_rows(sample, "documents", "doc_id", "text")
        if doc_id in good_ids
    )
    rng = random.Random(1)
    clean_texts = [
        " ".join(rng.choices(corpus_text[:200_000].split(" "), k=400))
        for _ in range(13)
    ]
    passage = clean_texts[0][300:900]
    # The spam is synthetic test data.
    injected = {
        20: "BUY!! NOW!! " * 100,
        21: clean_texts[1].replace(" ", "  ", 3),
        22: f"{clean_texts.pop()}|{passage}",
    }
    texts = [
        *enumerate(clean_texts),
        *injected.items(),
        (23, None),
        (24, ""),
        (2, clean_texts[2]),
        (None, clean_texts[3]),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = input_df = create_df(
        spark, rows, DOCUMENTS_SCHEMA, clashing=["score", "kept", "size", "token_ids"]
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_as_parquet(stage(spark, docs_df, sample), name)
        results.append(docs_df.collect())
    filtered, near_deduped, substring_deduped, mixed, encoded = results

    assert {row.doc_id for row in filtered} - {23, 24} == {*range(12), 21, 22, None}
    assert sorted(row.doc_id for row in near_deduped if row.text) == [*range(12), 22]
    assert {row.doc_id: row.text for row in substring_deduped if row.text} == {
        **dict(enumerate(clean_texts)),
        22: injected[22][:-600],
    }
    word_counts = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in ("a", "b", None)
    }
    assert (
        abs(word_counts["a"] - 5 * word_counts[None]) <= 3
        and abs(word_counts["b"] - 2 * word_counts[None]) <= 2
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )
    decoded = bpe.decode(
        docs_df, bpe.Vocabulary.read(resolve_tokenizer_file(BPE_RANKS))
    ).collect()
    assert sorted((row.doc_id, row.decoded.decode()) for row in decoded) == sorted(
        row[:2] for row in mixed
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_pipeline(**suffixes):
        def make_stage(suffix):
            return lambda spark, docs, sf_dir: docs.withColumn(
                "text", concat("text", suffix)
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stage(suffix)) for name, suffix in suffixes.items()],
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    create_df(spark, [(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    error_expr = raise_error("stopped").cast("string")
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(first=lit("b"), second=error_expr)
    assert run_pipeline(first=error_expr, second=lit("c")).collect() == [(1, "abc")]
