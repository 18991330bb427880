"""Tests that histogram subtraction builds the same trees as direct aggregation at lower cost."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.builders import create_df
from tierfolio.kernels import boosting
from tierfolio.kernels.boosting import BoostingSettings
from tierfolio.operators import tree_fitting

FEATURE_NAMES = list("abcde")
N_ROWS = 4000


@pytest.fixture(scope="module")
def train(spark):
    rows = np.random.default_rng(0).normal(size=(N_ROWS, 6))
    rows[:, 5] += rows[:, 0] * rows[:, 1] + rows[:, 2]
    schema = ", ".join(f"{name} double" for name in [*FEATURE_NAMES, "label"])
    return create_df(spark, schema, rows.tolist()).withColumn(
        "key", xxhash64(*FEATURE_NAMES)
    )


def fit(train_df, settings):
    return tree_fitting.fit_boosted_trees(
        train_df,
        FEATURE_NAMES,
        "label",
        col("key"),
        settings,
        trees_per_pass=settings.trees,
    )


@pytest.mark.parametrize("trees", [3, 18])
def test_trees_fitted_in_same_pass_match_direct_aggregation(train, trees):
    settings = BoostingSettings(trees, learning_rate=0.3)
    model = fit(train, settings)
    train_pdf = train.toPandas()
    edges = tree_fitting.compute_bin_edges(train, FEATURE_NAMES)
    bins = boosting.to_bins(edges, train_pdf[FEATURE_NAMES].to_numpy())
    keys = train_pdf.key.to_numpy().view(np.uint64)
    rng = np.random.default_rng(settings.seed)
    initial_residuals = residuals = tree_fitting._quantize(
        train_pdf.label.to_numpy() - model.intercept
    )
    for tree_idx in range(trees):
        sampled_features = settings.draw_features(rng, len(FEATURE_NAMES))
        salt = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        row_mask = (keys * salt) >> 32 < int(settings.row_sampling * 2**32)
        leaf_ids, split_features, split_bins, _ = boosting._grow_tree(
            bins[sampled_features], (initial_residuals + 1j) * row_mask, 4
        )
        leaf_values = 0.3 * boosting.leaf_value(
            boosting.totals(leaf_ids, (residuals + 1j) * row_mask, 16)
        )
        assert np.array_equal(
            model.features[tree_idx, 1:], sampled_features[split_features]
        )
        assert np.array_equal(
            model.thresholds[tree_idx, 1:],
            edges[sampled_features[split_features], split_bins],
        )
        np.testing.assert_allclose(model.leaves[tree_idx], leaf_values, atol=1e-12)
        residuals = residuals - leaf_values[leaf_ids]


def test_histograms_aggregate_under_half_of_rows_per_feature_and_level(
    train, monkeypatch
):
    def make_mock_rdd(blocks):
        return Mock(
            blocks=blocks, map=lambda func: make_mock_rdd(list(map(func, blocks)))
        )

    original_blocks = tree_fitting._blocks
    totals_spy = Mock(wraps=boosting.totals)
    monkeypatch.setattr(
        tree_fitting,
        "_blocks",
        lambda *args: make_mock_rdd(original_blocks(*args).collect()),
    )
    monkeypatch.setattr(tree_fitting, "_add_up", lambda arrays: sum(arrays.blocks))
    monkeypatch.setattr(boosting, "totals", totals_spy)
    fit(train, BoostingSettings(trees=10, depth=4, feature_sampling=0.8))
    n_aggregated_rows = sum(len(call.args[0]) for call in totals_spy.call_args_list)
    assert 0 < n_aggregated_rows < 10 * 4 * 4 * N_ROWS / 2
