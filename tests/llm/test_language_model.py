import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tierfolio.llm.attention import Architecture, AttentionNetwork
from tierfolio.llm.batches import Ragged
from tierfolio.llm.language_model import (
    Vocabulary,
    cluster_symbols,
    log10_probabilities,
    score_with_attention,
)
from tierfolio.llm.unigram import score_with_unigrams

TINY_ARCHITECTURE = Architecture(
    symbols=6, classes=3, dimensions=4, context=5, overlap=2
)


@pytest.fixture
def network():
    return AttentionNetwork(
        TINY_ARCHITECTURE, TINY_ARCHITECTURE.random_weights(0).astype(float) * 8
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    symbols = rng.integers(6, size=(4, 5))
    classes = rng.integers(3, size=(4, 3))
    mask = rng.random((4, 3)) < 0.7
    gradient = network.gradient(symbols, classes, mask)
    finite_diffs = []
    for i in range(len(gradient)):
        before = network.log_probabilities(symbols, classes)[mask].mean()
        network.weights[i] += 1e-7
        finite_diffs.append(
            (before - network.log_probabilities(symbols, classes)[mask].mean()) / 1e-7
        )
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


def test_float32_approximates_float64_and_stays_normalized(network):
    float32_network = AttentionNetwork(
        TINY_ARCHITECTURE, network.weights.astype(np.float32)
    )
    symbols = np.random.default_rng(0).integers(6, size=(50, 5))
    targets = [np.full((50, 3), class_id) for class_id in range(3)]
    mask = np.ones((50, 3), bool)
    actual_probs, expected_probs = (
        np.exp([model.log_probabilities(symbols, classes) for classes in targets])
        for model in (float32_network, network)
    )
    assert actual_probs.sum(axis=0) == pytest.approx(np.ones((50, 3)), abs=1e-5)
    assert actual_probs == pytest.approx(expected_probs, abs=0.04)
    expected_grad = network.gradient(symbols, targets[0], mask)
    assert float32_network.gradient(symbols, targets[0], mask) == pytest.approx(
        expected_grad, abs=0.02
    )


def test_attention_is_causal_over_full_context(network):
    symbols = np.vstack([np.zeros((1, 5), int), np.eye(5, dtype=int)])
    baseline, *perturbed = network.log_probabilities(symbols, np.zeros((6, 3), int))
    assert (~np.isclose(perturbed, baseline)).T.tolist() == np.tri(
        3, 5, 2, bool
    ).tolist()


def test_probabilities_sum_to_one_across_overlapping_windows(spark, network):
    token_ids = [[0, 1, 1, 2, 7], [3, 1, 2, 5, 4, 7], [7]]
    train_df = spark.createDataFrame(
        [(np.array(ids, "<u2").tobytes(),) for ids in token_ids], "ids binary"
    )
    all_sequences = np.array(list(np.ndindex(*[8] * 5)))
    batch = Ragged.of_lengths(all_sequences.ravel(), np.full(len(all_sequences), 5))
    scores = log10_probabilities(
        batch, network, Vocabulary.count(train_df, 8, TINY_ARCHITECTURE)
    )
    assert (10**scores).sum() == pytest.approx(1, abs=1e-5)


def test_clusters_symbols_with_same_predecessors():
    bigram_counts = np.zeros((6, 6))
    bigram_counts[0, [0, 3, 4]], bigram_counts[1, [1, 2, 5]] = [90, 9, 8], [30, 10, 7]
    assert cluster_symbols(bigram_counts, bigram_counts.sum(axis=0), 2).tolist() == [
        0,
        1,
        1,
        0,
        0,
        1,
    ]
    assert set(cluster_symbols(np.zeros((6, 6)), np.ones(6), 3)) == {0, 1, 2}


def test_network_learns_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def make_text(word_pairs: dict) -> str:
        return " ".join(
            f"{word} and {word_pairs[word]}"
            for word in rng.choices(list(word_pairs), k=200)
        )

    train_pairs = {"cat": "dog", "sun": "moon"}
    swapped_pairs = {"cat": "moon", "sun": "dog"}
    docs = documents(
        spark,
        [
            make_text(train_pairs),
            make_text(swapped_pairs),
            *(make_text(train_pairs) for _ in range(1200)),
        ],
    )
    result = score_with_attention(docs, col("doc_id") > 1).orderBy("doc_id").take(2)
    # Only the first word of each pair is random; a bigram model would have to guess both.
    assert (
        result[1].score
        < 200 * math.log10(1 / 4)
        < 200 * math.log10(1 / 2.5)
        < result[0].score
    )


def create_edge_case_corpus(spark):
    rng = random.Random(1)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Ka  LO"),
        (4, "ka\tlo "),
        (4, "ka\tlo "),
        (None, "unseen É"),
        (5, random_text(rng, 200_000)),
        (6, "x" * 99),
        *((n, random_text(rng, 40, "bb")) for n in range(7, 40)),
    ]
    return rows, with_conflicting_columns(
        documents(spark, rows), "score", "n_tokens", "serial", "words"
    )


def test_attention_scoring_handles_edge_cases(spark):
    rows, docs = create_edge_case_corpus(spark)
    result = score_with_attention(docs, col("doc_id") % 2 == 0).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert all(-math.inf < row.score < 0 for row in result)
    for equivalent_rows in (result[:3], result[3:6]):
        assert [row.score for row in equivalent_rows] == pytest.approx(
            [equivalent_rows[0].score] * 3
        )
    assert result[0].n_subwords == 1 and result[7].n_subwords > 200_000
    assert_conflicting_columns_unchanged(result)
    assert score_with_attention(docs.limit(1), lit(False)).first().score < 0
    assert score_with_attention(docs.limit(0), lit(True)).collect() == []


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_unigram_scores_are_exact_for_any_common_word_limit(spark, common_words):
    rows, docs = create_edge_case_corpus(spark)
    tokens = {doc_id: [*words_of(text), None] for doc_id, text in rows}
    counts = Counter(
        token for n, _ in rows if n is not None and n % 2 == 0 for token in tokens[n]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    result = score_with_unigrams(docs, col("doc_id") % 2 == 0, common_words).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_unchanged(result)
    for row in result:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts), rel=1e-9
        )


def test_unigram_scoring_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, ["a b"])
    row = score_with_unigrams(docs, lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
    assert score_with_unigrams(docs.limit(0), lit(True)).collect() == []
