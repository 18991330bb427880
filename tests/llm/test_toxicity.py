import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    random_text,
    with_conflicting_columns,
)
from tierfolio.llm.text_cnn import HashedTexts, TextCnn
from tierfolio.llm.toxicity import ToxicityModel, calibrate_thresholds, flag_toxic

# Made-up insults.
INSULTS = ["grobnak", "fiztle", "yurgh"]
LABEL_SCHEMA = "doc_id long, toxic int"


def random_text_with_phrase(
    rng: random.Random, phrase: str, max_context_words: int = 60
) -> str:
    return f" {phrase} ".join(
        random_text(rng, rng.randint(0, max_context_words)) for _ in range(2)
    )


def test_gradients_match_finite_differences():
    network = TextCnn(buckets=64, dimensions=3, filters=2)
    for name in ("embeddings", "filters", "biases", "output", "intercept"):
        setattr(network, name, getattr(network, name).astype(float) * 5)
    network.biases += 0.1
    texts = HashedTexts.of(pa.array(["a b c d e", "", "f g"]))
    labels = np.array([1, 0, 0])
    *dense_grads, (buckets, sparse_grads) = network.gradients(texts, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, buckets, sparse_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    params = [
        network.filters,
        network.biases,
        network.output,
        network.intercept,
        network.embeddings,
    ]
    for param, gradient in zip(params, [*dense_grads, embedding_grads]):
        base_loss = compute_loss()
        direction = np.random.default_rng(0).normal(size=param.shape)
        direction *= param != 0 if param is network.filters else 1
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    rng = random.Random(0)
    labels = np.arange(3400) % 2
    texts = [
        random_text_with_phrase(rng, "go away" if toxic else "away ka go", 8)
        for toxic in labels
    ]
    network = TextCnn(buckets=2**14)
    network.train(HashedTexts.of(pa.array(texts[:3000])), labels[:3000])
    predictions = network.probabilities(HashedTexts.of(pa.array(texts[3000:]))) >= 0.5
    assert (predictions == labels[3000:]).mean() > 0.95


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        random_text_with_phrase(rng, rng.choice(INSULTS) * (n % 8 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(402)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, texts[0], None]), "toxic", "bytes"
    )
    return ToxicityModel.fit(
        docs,
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA), "text"),
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = [
        random_text_with_phrase(rng, f"“{rng.choice(INSULTS).upper()}!”" * (n % 2))
        for n in range(200)
    ]
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in model.score(documents(spark, texts)).collect()
    )


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(3), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} yurgh"),
        (None, "fiztle"),
        (None, "fiztle"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    results = model.score(docs).drop("text").collect()
    assert [row.score >= 0.5 for row in results] == [False] * 3 + [True] * 3
    assert results[0].score == results[1].score > 0
    assert_conflicting_columns_unchanged(results)
    assert model.score(docs.limit(0)).collect() == []
    untrained_model = ToxicityModel.fit(
        docs.limit(0), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert untrained_model.score(docs.limit(1)).first().score == pytest.approx(
        0.08, abs=0.005
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"shy": (0.105, 0.305), "loud": (0.705, 0.905), None: (0.105, 1.0)}
    rows = [
        (lang, score, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 10
    rows = [
        (n, *row) for n, row in enumerate([*rows, ("rare", 0.6, 1), ("rare", 0.4, 0)])
    ]
    scored_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, lang string, score double, toxic int"
        ),
        "threshold",
    )
    results = flag_toxic(
        scored_df, calibrate_thresholds(scored_df, scored_df)
    ).collect()
    assert {row.lang: row.threshold for row in results} == {
        "shy": 0.3,
        "loud": 0.71,
        None: 0.5,
        "rare": 0.5,
    }
    assert all(row.flagged == row.toxic for row in results)
    assert_conflicting_columns_unchanged(results)
