import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, table_rows
from tillhouse.llm import queries
from tillhouse.llm.attention import TrainingConfig, GatedAttention
from tillhouse.llm.chains import ChainConfig, SparseWordCounts, fit_chain
from tillhouse.llm.quality import QualityModel
from tillhouse.llm.toxicity import CATEGORY_KEYWORDS, ToxicityModel
from tillhouse.llm.training import SampleLimits, held_out

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])
    network = GatedAttention.fit(
        instances,
        offsets,
        labels,
        np.ones(3),
        TrainingConfig(hidden=4, gates=3, steps=20),
    )

    def loss() -> float:
        scores = network.forward(instances, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, gradient in zip(
        network, network.gradients(instances, offsets, labels), strict=True
    ):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            param[index] -= 1e-7


def test_attention_detects_spam_passage_at_any_position(spark):
    rng = random.Random(2)

    def generate_spam_text(words_before: int, words_after: int) -> str:
        # The spam is synthetic test data.
        return f"{generate_text(rng, words_before)} {'$$$ WIN ### ' * 45}{generate_text(rng, words_after)}"

    texts = [
        (
            generate_text(rng, 600)
            if i % 2
            else generate_spam_text(*rng.sample(range(500), 2))
        )
        for i in range(120)
    ]
    labels_df = create_df(
        spark,
        [*((i, i % 2, 0) for i in range(120)), (0, 0, 0), (1, None, 0), (None, 1, 0)],
        LABELS_SCHEMA,
    )
    model = QualityModel.fit(
        create_df(spark, list(enumerate(texts)), clashing=["quality", "weight"]),
        labels_df,
    )

    test_texts = [
        generate_text(rng, 3000),
        generate_spam_text(3000, 0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    test_df = create_df(
        spark,
        [(None, text) for text in test_texts],
        clashing=["score", "attention", "document"],
    )
    clean, spam, *edge_cases = model.score(test_df).collect()
    assert clean.score > 0.9 and spam.score < 0.1
    assert sum(spam.attention[-2:]) > 0.5 and sum(spam.attention) == pytest.approx(1)
    assert (
        all(0 <= row.score <= 1 for row in edge_cases)
        and edge_cases[0].score == edge_cases[1].score
    )
    assert [row.score for row in edge_cases[: len(EDGE_CASE_TEXTS)]] == [
        row.score for row in edge_cases[len(EDGE_CASE_TEXTS) :]
    ]
    assert model.keep_good(test_df.limit(2)).collect() == [
        (None, test_texts[0], "mine", "mine", "mine")
    ]


@pytest.mark.parametrize(
    "size", ["sf0.01", pytest.param("sf0.1", marks=pytest.mark.exhaustive)]
)
def test_predicts_quality_on_held_out_documents(spark, data_root, size):
    scored = queries.quality_scores(spark, str(data_root / size)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    true_labels = dict(table_rows(str(data_root / size), "labels", "doc_id", "quality"))
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_sampling_respects_limits_and_reweights_to_class_proportions(spark):
    docs_df = create_df(spark, [(i, "x" * 100) for i in range(1000)])
    labels_df = create_df(
        spark, [(i, 1, int(i < 10)) for i in range(2000)], LABELS_SCHEMA
    )
    for limits, n_negatives in [
        (SampleLimits(documents=100), 50),
        (SampleLimits(text_bytes=4000), 20),
    ]:
        sampled = limits.draw(docs_df, labels_df, "toxic").collect()
        assert (
            sorted((row.toxic, row.weight) for row in sampled)
            == [(0, 990 / n_negatives)] * n_negatives + [(1, 1)] * 10
        )


def test_chain_weights_earlier_model_by_out_of_fold_performance():
    # Each positive text shares its word only with texts in the same fold, so the word has no out-of-fold signal.
    text_ids = np.arange(400)
    positive = (text_ids < 80).astype(float)
    labels = np.column_stack([positive, positive])

    def fit_chain_weight(word_ids: np.ndarray) -> float:
        return fit_chain(
            SparseWordCounts(400, text_ids, word_ids), 5, labels, ChainConfig(folds=4)
        )[1].other_weights[0]

    assert fit_chain_weight(np.where(positive, text_ids % 4, 4)) == pytest.approx(
        0, abs=1e-5
    )
    assert fit_chain_weight(np.where(positive, text_ids // 20, 4)) > 1


def test_predicts_categories_in_order_on_long_and_edge_case_texts(spark):
    # The toxic words are synthetic test data.
    rng = random.Random(3)
    category_flags = [(i % 5 == 0, i % 7 == 0) for i in range(300)]
    texts = [
        generate_text(rng, 20) + " Grobnik!" * rude + " vexxor" * menacing
        for rude, menacing in category_flags
    ]
    labels = [
        (i, int(rude), None if i % 11 == 0 else int(menacing), int(rude or menacing))
        for i, (rude, menacing) in enumerate(category_flags)
    ]
    labels_df = create_df(
        spark, labels, "doc_id bigint, rude int, menacing int, toxic int"
    )
    model = ToxicityModel.fit(
        create_df(spark, list(enumerate(texts))),
        labels_df,
        ["rude", "menacing", "toxic"],
    )

    test_texts = [
        f"{generate_text(rng, 30_000)} “GROBNIK”",
        "vexxor",
        "vexxor",
        generate_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = model.score(
        create_df(spark, [(None, text) for text in test_texts], clashing=["toxicity"])
    ).collect()
    predictions = [
        tuple(round(probability) for probability in row.toxicity) for row in scored
    ]
    assert predictions == [(1, 0, 1), (0, 1, 1), (0, 1, 1)] + [(0, 0, 0)] * (
        len(EDGE_CASE_TEXTS) + 1
    )


def test_detects_unseen_toxic_word_form_by_stem(spark):
    # The toxic word is synthetic test data. No two texts use the same form of it.
    rng = random.Random(4)
    texts = [generate_text(rng, 20) + f" grübn{i}ik" * (i % 4 == 0) for i in range(200)]
    labels_df = create_df(
        spark, [(i, 1, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(create_df(spark, list(enumerate(texts))), labels_df)
    scored = model.score(
        create_df(spark, list(enumerate(["GRÜBNIKOWIE", "grüb", "grübeln"])))
    ).collect()
    assert [round(row.toxicity.toxic) for row in scored] == [1, 0, 0]


def test_predicts_toxicity_on_held_out_documents(spark, large_sample):
    docs_df, labels_df = (
        queries.read_table(spark, large_sample, name)
        for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(
        docs_df, labels_df.where(~held_out()), cues=CATEGORY_KEYWORDS
    )
    scored = (
        model.score(docs_df.join(labels_df.where(held_out()), "doc_id"))
        .select("toxic", "toxicity")
        .collect()
    )
    assert np.mean([row.toxicity.toxic > 0.5 for row in scored if row.toxic]) > 0.9
    assert np.mean([row.toxicity.toxic > 0.5 for row in scored if not row.toxic]) < 0.01


def test_models_fitted_without_labels_return_neutral_scores(spark):
    docs_df = create_df(spark, [(1, "some text")])
    empty_df = create_df(spark, [])
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    quality = QualityModel.fit(docs_df, empty_labels_df)
    toxicity = ToxicityModel.fit(empty_df, empty_labels_df, cues=CATEGORY_KEYWORDS)
    assert (
        quality.score(docs_df).first().score
        == toxicity.score(docs_df).first().toxicity.toxic
        == 0.5
    )
    assert quality.score(empty_df).collect() == toxicity.score(empty_df).collect() == []
