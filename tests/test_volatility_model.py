from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import column, day, create_df, create_panel_df, random_returns
from tests.comparing import assert_same_rows
from tierfolio import runtime
from tierfolio.kernels.boosting import BoostingSettings, fit_trees
from tierfolio.operators import evaluation, tree_fitting
from tierfolio.operators.features import FEATURES, LABEL, assign_train_test_split
from tierfolio.operators.vol_model import VolatilityModel
from tierfolio.operators.walk_forward import run_walk_forward
from tierfolio.plans.forecasting import prepare_features


def test_stump_split_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 20, (300, 3)).astype(float)
    labels = np.sin(features[:, 1] / 3) + rng.normal(size=300) / 10
    stump = fit_trees(features, labels, BoostingSettings(1, 1, 1.0, 1.0, 1.0))

    def compute_gain(split):
        right_mask = features[:, split[0]] >= split[1]
        return sum(
            (labels[mask] - labels.mean()).sum() ** 2 / (mask.sum() + 1)
            for mask in (right_mask, ~right_mask)
        )

    best_split = max(np.ndindex(3, 20), key=compute_gain)
    assert (stump.features[0, 1], stump.thresholds[0, 1]) == best_split
    assert stump.gains.sum() == pytest.approx(compute_gain(best_split))


def test_model_fitted_on_constant_input_predicts_mean():
    trees = fit_trees(np.ones((3, 5)), np.full(3, 2.0), BoostingSettings())
    assert trees.predict(np.array([[-1e9] * 5, [1e9] * 5])).tolist() == [2.0, 2.0]


@pytest.fixture(scope="module")
def sets(spark):
    returns = random_returns(700, [f"T{i}" for i in range(12)])
    split_df = assign_train_test_split(
        prepare_features(create_panel_df(spark, returns))
    )
    return split_df.where("split = 'train'"), split_df.where("split = 'test'")


@pytest.fixture(scope="module")
def model(sets):
    return VolatilityModel.fit(sets[0], BoostingSettings(trees=20, learning_rate=0.2))


def training_table(spark, features, labels):
    train_pdf = pd.DataFrame(features, columns=FEATURES).assign(
        **{LABEL: labels}, price_date=day(1)
    )
    return spark.createDataFrame(
        pa.table(train_pdf.assign(ticker=train_pdf.index.astype(str)))
    )


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    monkeypatch.setattr(tree_fitting, "_LEAST_ROWS_PER_TASK", 500)
    rng = np.random.default_rng(0)
    features = rng.integers(1, 9, (2000, 5)).astype(float)
    labels = features[:, 0] * features[:, 3] + features[:, 4] + rng.normal(size=2000)
    settings = BoostingSettings(4, 3, 0.5, row_sampling=1.0, feature_sampling=1.0)
    distributed_model = VolatilityModel.fit(
        training_table(spark, features, labels), settings, trees_per_pass=1
    )
    expected = fit_trees(features, labels, settings)
    np.testing.assert_allclose(
        distributed_model.trees.predict(features), expected.predict(features), rtol=1e-6
    )
    np.testing.assert_allclose(distributed_model.trees.gains, expected.gains, rtol=1e-6)


def test_learns_momentum_tail_signal_comparably_to_sequential_boosting(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 5))
    signal = (
        0.2
        + 0.05 * features[:, 0]
        + 0.4 * (features[:, 2] < np.quantile(features[:, 2], 0.05))
    )
    labels = signal + rng.normal(0, 0.01, 12_000)
    train = slice(9000)
    test = slice(9000, None)
    fitted_model = VolatilityModel.fit(
        training_table(spark, features[train], labels[train])
    )

    def compute_rmse(trees):
        return np.sqrt(np.mean((trees.predict(features[test]) - labels[test]) ** 2))

    assert compute_rmse(fitted_model.trees) < 1.1 * compute_rmse(
        fit_trees(features[train], labels[train], BoostingSettings())
    )
    importances = dict(fitted_model.importances())
    assert (
        importances["mom_21"] > 0.5
        and importances["mom_21"] + importances["vol_21"] > 0.97
    )


def test_spark_forecasts_match_local_predictions(sets, model):
    scored_pdf = sets[1].withColumn("prediction", model.forecast()).toPandas()
    assert (
        scored_pdf.prediction
        == model.trees.predict(scored_pdf[list(FEATURES)].to_numpy())
    ).all()


def test_fit_is_independent_of_partitioning(sets, model, monkeypatch):
    monkeypatch.setattr(tree_fitting, "_LEAST_ROWS_PER_TASK", 1000)
    settings = BoostingSettings(trees=20, learning_rate=0.2)
    refitted_model = VolatilityModel.fit(sets[0].repartition(7), settings)
    assert np.array_equal(refitted_model.trees.thresholds, model.trees.thresholds)
    assert np.array_equal(refitted_model.trees.leaves, model.trees.leaves)


def test_high_shuffle_partition_count_does_not_increase_tasks_per_pass(
    spark, sets, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    aggregate_spy = Mock(wraps=tree_fitting._add_up)
    original_partitions = spark.conf.get(conf_key)
    monkeypatch.setattr(runtime, "_on_one_machine", lambda spark: False)
    monkeypatch.setattr(tree_fitting, "_LEAST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(tree_fitting, "_add_up", aggregate_spy)
    spark.conf.set(conf_key, 3 * cores)
    try:
        VolatilityModel.fit(sets[0], BoostingSettings(trees=1, depth=1))
    finally:
        spark.conf.set(conf_key, original_partitions)
    assert {
        call.args[0].getNumPartitions() for call in aggregate_spy.call_args_list
    } == {cores}


@pytest.mark.parametrize("depth", [1, 4, 9])
def test_predictions_match_naive_tree_traversal(depth):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (200, 3)).astype(float)
    trees = fit_trees(features, rng.normal(size=200), BoostingSettings(3, depth))

    def predict_row(row):
        prediction = trees.intercept
        for split_features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 1
            while node < len(leaves):
                node = 2 * node + int(row[split_features[node]] >= thresholds[node])
            prediction += leaves[node - len(leaves)]
        return prediction

    assert trees.predict(features).tolist() == list(map(predict_row, features))


def test_empty_training_set_gives_uniform_importances_and_zero_predictions(sets):
    empty_model = VolatilityModel.fit(sets[0].limit(0))
    assert [importance for _, importance in empty_model.importances()] == [0.2] * 5
    assert set(column(empty_model.score(sets[1]), "prediction")) == {0.0}


SCORED_SCHEMA = "ticker string, target double, baseline double, prediction double"


def test_forecast_errors_are_pooled_by_row_and_handle_division_by_zero(spark):
    scored_df = create_df(
        spark, SCORED_SCHEMA, [("FLAT", 0.0, 0.0, 2.0)] + [("A", 4.0, 8.0, 2.0)] * 3
    )
    pooled_rmse = 12**0.5
    assert_same_rows(
        evaluation.forecast_errors(scored_df).drop("pooled"),
        [
            ("FLAT", 1, 0, 0, 0, 2, 2, 0, None),
            ("A", 3, 4, 4, 4, 2, 2, 50, 0.5),
            ("POOLED", 4, 3, pooled_rmse, 3, 2, 2, 100 - 200 / pooled_rmse, 2 / 3),
        ],
    )


def test_hybrid_forecast_uses_baseline_on_tie_or_missing_test_data(spark, model):
    returns = random_returns(130, ["WON", "TIED", "UNTESTED", "SHORT"])
    returns.iloc[:5, 3] = np.nan
    features_df = prepare_features(create_panel_df(spark, returns))
    scored_df = create_df(
        spark, SCORED_SCHEMA, [("WON", 1.0, 3.0, 2.0), ("TIED", 1.0, 2.0, 0.0)]
    )
    latest_pdf = (
        features_df.where(col("price_date") == day(130)).toPandas().set_index("ticker")
    )
    (ml_prediction,) = model.trees.predict(
        latest_pdf.loc[["WON"], list(FEATURES)].to_numpy()
    )
    hybrid_df = evaluation.hybrid_forecast(features_df, scored_df, model)
    assert_same_rows(
        hybrid_df.select("ticker", "n_test", "source", "vol_hat"),
        [
            ("WON", 1, "ml", ml_prediction),
            ("TIED", 1, "baseline", latest_pdf.vol_21["TIED"]),
            ("UNTESTED", 0, "baseline", latest_pdf.vol_21["UNTESTED"]),
        ],
    )


@pytest.mark.parametrize("purge_labels", [True, False])
def test_forecasts_avoid_lookahead_bias_only_with_label_purging(spark, purge_labels):
    base_returns = random_returns(330)
    shocked_returns = base_returns.copy()
    shocked_returns.loc[day(281) :] *= 5

    def compute_forecasts(returns):
        features_df = prepare_features(create_panel_df(spark, returns))
        return column(
            run_walk_forward(features_df, [day(280)], purge_labels), "vol_hat", "ticker"
        )

    assert (
        compute_forecasts(base_returns) == compute_forecasts(shocked_returns)
    ) is purge_labels
