import itertools
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tierfolio.llm import joins
from tierfolio.llm.chosen_path import ForestConfig
from tierfolio.llm.components import connected_components
from tierfolio.llm.near_dedup import drop_near_duplicates, near_duplicates
from tierfolio.llm.shingles import sketch


def reference_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(texts, width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = (
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    labels = reference_component_labels(len(shingle_sets), edges)
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffle"]
)
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    rng = random.Random(1)
    base_text = random_text(rng, 200)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 100)]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(200)),
        *(f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(100)),
        *[random_text(rng, 30)] * 200,
        *(random_text(rng, rng.randint(1, 80)) for _ in range(60)),
        *chain,
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(documents(spark, texts), 3, 0.85, block_shingles=2**13)
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        texts, 3, 85
    )


def test_matches_all_pairs_at_threshold_and_none_below(spark):
    lengths = [100, 80, 100, 79] * 500
    texts = [
        " ".join(f"{row // 2}.{n}" for n in range(length + 4))
        for row, length in enumerate(lengths)
    ]
    results = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in results] == [
        n - (n % 4 == 1) for n in range(len(texts))
    ]


def test_deduplication_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 400_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (5, "One two"),
        (6, "one\tTWO "),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
        (10, f"{long_text} more"),
        (None, "one two"),
        (-1, "É"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "component_id")
    components_df = near_duplicates(docs)
    pairs = sorted(
        ((row.doc_id, row.component_id) for row in components_df.collect()), key=str
    )
    canonical_ids = {6: 5, 7: -1, 10: 9}
    assert pairs == sorted(((n, canonical_ids.get(n, n)) for n, _ in rows), key=str)
    deduplicated_rows = drop_near_duplicates(docs, components_df).drop("text").collect()
    assert {row.doc_id for row in deduplicated_rows} == {1, 2, 3, 4, 5, 8, 9, None, -1}
    assert_conflicting_columns_unchanged(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sketch_token_match_rate_estimates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}.{n}" for n in range(start, start + 90))
        for pair in range(200)
        for start in (0, 10)
    ]
    tokens = (
        sketch(pa.array(texts), 1, seed=0)["tokens"]
        .flatten()
        .to_numpy()
        .reshape(200, 2, -1)
    )
    match_rates = (tokens[:, 0] == tokens[:, 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_forest_config_adapts_to_recall_and_threshold():
    assert (
        ForestConfig(1.0).trees
        == 1
        < ForestConfig(0.85, 0.9).trees
        < ForestConfig(0.85).trees
    )
    assert [
        ForestConfig(threshold).tokens_per_level for threshold in (0.85, 0.83, 0.8)
    ] == [4, 3, 3]
    assert ForestConfig(0.83).trees < ForestConfig(0.8).trees


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [*itertools.pairwise(path), *((n, 199) for n in range(100, 199))]
    edges += [rng.sample(range(200, 400), 2) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low long, high long"
    )
    expected = {
        n: root
        for n, root in enumerate(reference_component_labels(400, edges))
        if root < n
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
