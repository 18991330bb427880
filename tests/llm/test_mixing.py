import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tierfolio.llm import joins
from tierfolio.llm.mixing import cycling_weights, mix_documents, named_weights, plan_mix


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while remaining_weight := sum(weights[name] for name in sizes.keys() - capped):
        budget_per_weight = (budget - sum(capped.values())) / remaining_weight
        shares = {
            name: budget_per_weight * weights[name] for name in sizes.keys() - capped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in shares
            if shares[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "B": 20,
        "a10": 150,
        "a9": 300,
        "é": 260,
        "😀": 90,
        "￿": 400,
        None: 200,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "w " * rng.randint(1, 99), None, s) for n, s in enumerate(sources)]
    )


def test_targets_match_water_filling_and_are_met_within_half_a_document(docs):
    plan_df = plan_mix(docs, cycling_weights([3, 1, 2]), 1.5, 2)
    assert not re.search(
        "Python|Pandas|Arrow", plan_df._jdf.queryExecution().toString()
    )
    rows = plan_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    expected = reference_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sizes.total(), 2
    )
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert sampled_sizes == pytest.approx(expected, abs=99 / 2)
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in rows)
    assert all(abs(row.copies - row.target / sizes[row.source]) < 1 for row in rows)


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_plan(df, seed):
        return set(plan_mix(df, cycling_weights([1]), 0.5, seed=seed).collect())

    assert (
        collect_plan(docs, 0)
        == collect_plan(docs.repartition(5), 0)
        != collect_plan(docs, 1)
    )


def test_documents_are_repeated_as_planned_without_a_shuffle(docs):
    mix_args = (cycling_weights([3, 1, 2]), 1.5, 2)
    mixed_df = mix_documents(docs, *mix_args)
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    planned_copies = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs, *mix_args).collect()}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_plan_is_unchanged_when_sources_exceed_broadcast_threshold(docs, monkeypatch):
    expected = set(plan_mix(docs, cycling_weights([3, 1, 2]), 1.5).collect())
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert set(plan_mix(docs, cycling_weights([3, 1, 2]), 1.5).collect()) == expected


@pytest.mark.parametrize(
    "volume, copies", [(0.4, 0), (0.6, 1), (1, 1), (1.5, 1), (1.6, 2)]
)
def test_adds_copy_when_over_half_of_document_fits_budget(spark, volume, copies):
    docs = documents(spark, ["w " * 10])
    assert mix_documents(docs, cycling_weights([1]), volume).count() == copies


def test_handles_edge_case_rows_and_volume_above_epoch_caps(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (3, "w " * 500_000, None, "a"),
        (4, "", None, "empty"),
        (5, "w", None, "unwanted"),
        (None, "w", None, None),
        *[(6, "w w", None, None)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "copies", "origin", "target"
    )
    weight_fn = named_weights({"unwanted": 0}, default=1.0)
    plan_df = plan_mix(docs, weight_fn, volume=9, max_epochs=3)
    assert Counter(row.taken for row in plan_df.collect()) == {
        0: 4,
        1_500_000: 1,
        3: 1,
        6: 2,
    }
    mixed_rows = (
        mix_documents(docs, weight_fn, volume=9, max_epochs=3).drop("text").collect()
    )
    assert Counter(row.doc_id for row in mixed_rows) == {
        1: 3,
        2: 3,
        3: 3,
        None: 3,
        6: 6,
    }
    assert_conflicting_columns_unchanged(mixed_rows)
    assert plan_mix(docs.limit(0), named_weights({})).collect() == []
