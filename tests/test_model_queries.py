"""Test ML and numerical optimization queries against invariants and brute-force solutions."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.comparing import assert_same_rows, run_sql
from tierfolio.domain import ASSETS, TIER_NAMES
from tierfolio.operators.dimensions import dim_risk_tier
from tierfolio.operators.features import LABEL
from tierfolio.plans.lake import Lake
from tierfolio.plans.model import publish_optimal_weights, run_portfolio_model
from tierfolio.plans.model_report import COMPARISON_METRICS, publish_model_report
from tierfolio.queries import (
    checks,
    checks_sql,
    curation_sql,
    forecasting,
    inputs,
    portfolios,
    screening,
)
from tierfolio.queries import forecasting_sql as sql
from tierfolio.sources import storage
from tierfolio.sources.tables import read_table

KEY_COLUMNS = ["ticker", "price_date"]


def sql_to_pandas(data_dir, statement):
    return run_sql(data_dir, statement).to_pandas()


def to_asset_matrix(df, value_column):
    return (
        df.pivot(index="ticker_i", columns="ticker_j")[value_column]
        .loc[[*ASSETS], [*ASSETS]]
        .values
    )


def to_asset_vector(df, value_column):
    return df.set_index("ticker")[value_column][[*ASSETS]].to_numpy()


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return forecasting.vol_model_holdout(spark, data_dir)


@pytest.fixture(scope="module")
def stock_holdout(spark, data_dir):
    return forecasting.stock_vol_model(spark, data_dir)


@pytest.fixture(scope="module")
def forecasts(spark, data_dir):
    return forecasting.walk_forward_volatility(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def covariances(spark, data_dir):
    return forecasting.forecast_covariance(spark, data_dir)


@pytest.fixture(scope="module")
def standard_weights(spark, data_dir):
    return portfolios.fact_tier_weights(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def custom_weights(spark, small_data):
    return portfolios.min_variance_weights(spark, small_data).toPandas()


def trailing_matrices(data_dir):
    features = sql_to_pandas(data_dir, sql.VOL_FEATURES)
    for rebal_date, group in sql_to_pandas(data_dir, sql.SHRUNK_CORRELATION).groupby(
        "rebal_date"
    ):
        vols = to_asset_vector(features[features.price_date == rebal_date], "vol_21")
        correlation = to_asset_matrix(group, "correlation")
        yield rebal_date, correlation, correlation * np.outer(vols, vols)


def held_out_rows(data_dir, split_sql):
    columns = f"ticker, price_date, {LABEL} AS target, vol_21 AS baseline"
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({split_sql}) WHERE split = 'test'"
    )


def test_holdout_predictions_outperform_mean_training_label(holdout, data_dir):
    assert_same_rows(
        holdout.drop("prediction"), held_out_rows(data_dir, sql.TRAINING_SPLIT)
    )
    scored = holdout.toPandas()
    mean_label = (
        sql_to_pandas(data_dir, sql.TRAINING_SPLIT)
        .query("split == 'train'")[LABEL]
        .mean()
    )
    assert np.isfinite(scored.prediction).all()
    assert (scored.prediction - scored.target).abs().mean() < (
        mean_label - scored.target
    ).abs().mean()


def test_forecast_error_by_asset_matches_holdout_errors(spark, holdout, data_dir):
    scored, expected = holdout.toPandas(), []
    for ticker, group in [*scored.groupby("ticker"), ("POOLED", scored)]:
        base_errors = group.baseline - group.target
        model_errors = group.prediction - group.target
        base_rmse = (base_errors**2).mean() ** 0.5
        model_rmse = (model_errors**2).mean() ** 0.5
        mean_target = group.target.mean()
        error_metrics = (
            base_rmse,
            base_errors.abs().mean(),
            model_rmse,
            model_errors.abs().mean(),
        )
        ratios = (100 - 100 * model_rmse / base_rmse, model_rmse / mean_target)
        expected.append((ticker, len(group), mean_target, *error_metrics, *ratios))
    assert_same_rows(forecasting.forecast_error_by_asset(spark, data_dir), expected)


def test_volatility_features_have_highest_combined_importance(spark, data_dir):
    ranked = (
        forecasting.feature_importance(spark, data_dir).toPandas().sort_values("place")
    )
    importances = ranked.set_index("feature").importance
    assert ranked.place.tolist() == [1, 2, 3, 4, 5]
    assert importances.is_monotonic_decreasing and importances.min() >= 0
    assert importances.sum() == pytest.approx(1)
    assert importances.filter(like="vol").sum() > importances.filter(like="mom").max()


def assert_walk_forward_results(actual, data_dir, purged):
    features = sql_to_pandas(data_dir, sql.VOL_FEATURES).sort_values(KEY_COLUMNS)
    features["known_on"] = features.groupby("ticker").price_date.shift(-30)
    complete, expected = features.dropna(), []
    for rebal_date in sql_to_pandas(data_dir, sql.REBALANCE_DATES).rebal_date:
        train = complete[
            (
                complete.known_on <= rebal_date
                if purged
                else complete.price_date < rebal_date
            )
        ]
        scoring_rows = features[
            (features.price_date == rebal_date) & features.mom_126.notna()
        ]
        if len(train) >= 2000 and len(scoring_rows) == 5:
            expected.append(
                scoring_rows.assign(
                    rebal_date=rebal_date, rows=len(train), naive=train[LABEL].mean()
                )
            )
    merged = pd.concat(expected).merge(
        actual, "outer", ["rebal_date", "ticker"], validate="1:1"
    )
    assert (merged.n_train == merged.rows).all()
    ml_rows = merged[merged.source == "ml"]
    baseline_rows = merged[merged.source == "baseline"]
    assert (set(ml_rows.ticker), set(baseline_rows.ticker)) == (
        {"SPY", "GLD", "VXUS"},
        {"AGG", "BIL"},
    )
    np.testing.assert_allclose(baseline_rows.vol_hat, baseline_rows.vol_21)
    assert np.isfinite(ml_rows.vol_hat).all()
    mae = ml_rows[["vol_hat", "naive"]].sub(ml_rows[LABEL], axis=0).abs().mean()
    assert mae.vol_hat < mae.naive


def test_walk_forward(forecasts, data_dir):
    assert_walk_forward_results(forecasts, data_dir, purged=False)


def test_purged_walk_forward(spark, data_dir):
    actual = forecasting.purged_walk_forward(spark, data_dir).toPandas()
    assert_walk_forward_results(actual, data_dir, purged=True)


def test_covariance_combines_forecasts_and_correlations(
    covariances, forecasts, data_dir
):
    vols = forecasts.set_index(["rebal_date", "ticker"]).vol_hat
    expected = [
        (day, i, j, c, vols[day, i], vols[day, j], vols[day, i] * c * vols[day, j])
        for day, i, j, c, _ in sql_to_pandas(
            data_dir, sql.SHRUNK_CORRELATION
        ).itertuples(index=False)
    ]
    assert_same_rows(covariances, expected)


def test_matrix_checks(spark, data_dir):
    expected = [
        (
            rebal_date,
            min(np.linalg.eigvalsh(corr)),
            min(np.linalg.eigvalsh(cov)),
            True,
            True,
            0,
        )
        for rebal_date, corr, cov in trailing_matrices(data_dir)
    ]
    assert_same_rows(checks.check_matrices(spark, data_dir), expected, absolute=1e-12)


def test_standard_tier_weights_match_brute_force(spark, standard_weights, covariances):
    tiers = dim_risk_tier(spark).toPandas()
    covariance_df = covariances.toPandas()
    assert len(standard_weights) == len(covariance_df)
    for (rebal_date, tier_name), group in standard_weights.groupby(
        ["rebal_date", "tier_name"]
    ):
        bounds = [
            to_asset_vector(tiers[tiers.tier_name == tier_name], col)
            for col in ("min_weight", "max_weight")
        ]
        expected = by_hand.brute_force_min_variance(
            to_asset_matrix(
                covariance_df[covariance_df.rebal_date == rebal_date], "covariance"
            ),
            *bounds,
        )
        np.testing.assert_allclose(
            to_asset_vector(group, "weight"), expected, atol=1e-7
        )


def test_feasible_custom_tier_weights_match_brute_force(custom_weights, small_data):
    bounds = sql_to_pandas(small_data, checks_sql.EFFECTIVE_BOUNDS)
    feasible_keys = (
        sql_to_pandas(small_data, checks_sql.CHECK_TIER_FEASIBILITY)
        .query("feasible")
        .tier_key
    )
    matrices = {
        rebal_date: covariance
        for rebal_date, _, covariance in trailing_matrices(small_data)
    }
    assert set(custom_weights.tier_key) == set(feasible_keys)
    assert len(custom_weights) == 5 * len(feasible_keys) * len(matrices)
    for (rebal_date, tier_key), group in custom_weights.groupby(
        ["rebal_date", "tier_key"]
    ):
        tier_bounds = [
            to_asset_vector(bounds[bounds.tier_key == tier_key], col)
            for col in ("lo", "hi")
        ]
        expected = by_hand.brute_force_min_variance(matrices[rebal_date], *tier_bounds)
        np.testing.assert_allclose(
            to_asset_vector(group, "weight"), expected, atol=1e-7
        )
        np.testing.assert_allclose(
            group.variance, expected @ matrices[rebal_date] @ expected, rtol=1e-9
        )


def assert_metrics_match(metrics, weights, data_dir, metric_names=None):
    actual = metrics.set_index("tier_key")
    if weights.empty:
        assert actual.empty
        return
    panel = sql_to_pandas(data_dir, sql.RETURN_PANEL)
    returns = panel.pivot(index="price_date", columns="ticker").daily_return.dropna()
    benchmark_weights = pd.DataFrame(
        {"ticker": ASSETS, "weight": [1.0, 0, 0, 0, 0], "tier_key": 0}
    )
    weights = pd.concat(
        [weights, benchmark_weights.assign(rebal_date=weights.rebal_date.min())]
    )
    assert sorted(actual.index) == sorted(set(weights.tier_key))
    for tier_key, group in weights.groupby("tier_key"):
        target_weights = group.pivot(
            index="rebal_date", columns="ticker", values="weight"
        )
        expected = by_hand.ledger_metrics(
            by_hand.simulate_portfolio(returns, target_weights)
        )
        expected = {name: expected[name] for name in metric_names or expected}
        assert actual.loc[tier_key, list(expected)].to_dict() == pytest.approx(expected)


def test_optimized_metrics_match_reference_backtest(spark, custom_weights, small_data):
    metrics = portfolios.optimized_tier_metrics(spark, small_data).toPandas()
    assert_metrics_match(metrics, custom_weights, small_data)


@pytest.fixture(scope="module")
def model_run(spark, data_dir):
    lake = Lake.scratch(spark)
    questionnaires = read_table(spark, data_dir, "questionnaires")
    panel = inputs.load_asset_returns(spark, data_dir)
    return lake, run_portfolio_model(lake, panel, dim_risk_tier(spark), questionnaires)


def test_model_run_metrics_match_reference_backtest(
    model_run, standard_weights, data_dir
):
    metrics = model_run[1].tables["fact_metrics"].toPandas().sort_values("sort_key")
    assert_metrics_match(metrics, standard_weights, data_dir)
    assert metrics.empty or metrics.tier_name.tolist() == [
        *TIER_NAMES,
        "SPY (benchmark)",
    ]
    assert (metrics.cost_drag >= 0).all()


def test_published_reports_match_model_run(model_run, holdout, data_dir):
    lake, run = model_run
    report = (
        publish_model_report(lake, run).toPandas().set_index(["section", "subject"])
    )
    assert report.n["tables"].to_dict() == {
        name: df.count() for name, df in run.tables.items()
    }
    statuses = sql_to_pandas(data_dir, checks_sql.CHECK_FORECAST_COVERAGE).status
    assert report.n["dates"].to_dict() == statuses.value_counts().to_dict()
    orphan_count = (
        0 if "usable" in set(statuses) else report.n["tables", "dim_user_profile"]
    )
    assert dict(report.n["checks"]) == {
        "matrices": 0,
        "solves": 0,
        "bounds": 0,
        "orphans": orphan_count,
    }
    assert report.model["importance"].sum() == pytest.approx(1)

    scored = holdout.toPandas()
    base_mae, model_mae = (
        (scored[name] - scored.target).abs().mean()
        for name in ("baseline", "prediction")
    )
    expected = [
        len(scored),
        base_mae,
        model_mae,
        100 * (base_mae - model_mae) / base_mae,
    ]
    assert report.loc["mae", "POOLED"].tolist() == pytest.approx(expected)
    summary = json.loads(
        storage.read_text(lake.spark, f"{lake.model_reports}/holdout.json")
    )
    assert summary["model_mae"] == pytest.approx(model_mae)
    assert summary["vol_21_importance"] == report.model["importance", "vol_21"]


def test_lookahead_comparison_uses_same_date_range_for_both_variants(
    spark, lake, standard_weights, data_dir
):
    features = inputs.load_asset_features(spark, data_dir)
    weights = publish_optimal_weights(
        lake, features, dim_risk_tier(spark), purge_labels=True
    )
    lagged_weights = weights.withColumn("rebal_date", weights.rebal_date + 1).toPandas()
    actual = portfolios.leak_free_model_run(spark, data_dir).toPandas()
    assert actual.empty == lagged_weights.empty
    if not actual.empty:
        start_date = lagged_weights.rebal_date.min()
        lookahead_weights = standard_weights[
            standard_weights.rebal_date >= start_date - timedelta(1)
        ]
        lookahead_weights = lookahead_weights.assign(
            rebal_date=lookahead_weights.rebal_date.clip(lower=start_date)
        )
        for variant, variant_weights in (
            ("leak_free", lagged_weights),
            ("with_lookahead", lookahead_weights),
        ):
            metrics = actual.pivot(index="tier_key", columns="measure", values=variant)
            assert_metrics_match(
                metrics.reset_index(), variant_weights, data_dir, COMPARISON_METRICS
            )
    assert (actual.difference == actual.with_lookahead - actual.leak_free).all()
    assert (actual.difference[actual.tier_key == 0] == 0).all()


def test_stock_model_has_positive_rank_correlation_on_holdout(stock_holdout, data_dir):
    expected = held_out_rows(data_dir, sql.STOCK_TRAINING_SPLIT)
    assert_same_rows(stock_holdout.drop("prediction"), expected)
    scored = stock_holdout.toPandas()
    assert np.isfinite(scored.prediction).all()
    assert scored.prediction.rank().corr(scored.target.rank()) > 0


def test_stock_hybrid_uses_model_only_when_rmse_is_below_baseline(
    spark, stock_holdout, data_dir
):
    scored = stock_holdout.toPandas()
    squared_errors = (
        scored[["baseline", "prediction"]].sub(scored.target, axis=0).pow(2)
    )
    ticker_metrics = squared_errors.groupby(scored.ticker).mean().pow(0.5)
    ticker_metrics["n"] = scored.groupby("ticker").size()
    features = (
        sql_to_pandas(data_dir, sql.STOCK_VOL_FEATURES)
        .dropna(subset="mom_126")
        .sort_values(KEY_COLUMNS)
    )
    latest_rows = (
        features.groupby("ticker")
        .tail(1)
        .join(ticker_metrics, "ticker")
        .fillna({"n": 0})
    )
    column_mapping = {
        "price_date": "as_of_date",
        "baseline": "base_rmse",
        "prediction": "model_rmse",
    }
    expected = latest_rows.rename(columns=column_mapping).assign(
        n_test=latest_rows.n.astype(int),
        source=np.where(
            latest_rows.prediction < latest_rows.baseline, "ml", "baseline"
        ),
    )
    hybrid_df = forecasting.stock_hybrid_forecast(spark, data_dir)
    assert_same_rows(hybrid_df.drop("vol_hat"), expected)
    actual = hybrid_df.toPandas()
    assert np.isfinite(actual.vol_hat).all()
    assert ((actual.vol_hat == actual.vol_21) == (actual.source == "baseline")).all()


def test_factor_exposures_match_least_squares(spark, data_dir):
    observations = sql_to_pandas(
        data_dir,
        f"""
        SELECT ticker, 100 * growth - 100 - rf AS y, 1.0::DOUBLE AS one, mkt_rf, smb, hml
        FROM (
          SELECT ticker, last_day(price_date) AS month_end_date, product(1 + daily_return) AS growth
          FROM ({curation_sql.FACT_PRICES}) WHERE daily_return IS NOT NULL GROUP BY ALL
        ) JOIN (
          SELECT month_end_date, avg(mkt_rf) mkt_rf, avg(smb) smb, avg(hml) hml, avg(rf) rf
          FROM ({curation_sql.FACT_FACTOR_RETURNS})
          WHERE -99.99::DOUBLE NOT IN (mkt_rf, smb, hml, rf) GROUP BY ALL
        ) USING (month_end_date)
        """,
    )
    expected = [
        (
            ticker,
            len(group),
            *np.linalg.lstsq(group[["one", "mkt_rf", "smb", "hml"]], group.y)[0],
        )
        for ticker, group in observations.groupby("ticker")
        if len(group) >= 12
    ]
    assert_same_rows(screening.stock_factor_exposures(spark, data_dir), expected)


def test_approx_feed_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sql_to_pandas(
        data_dir,
        """
        SELECT coalesce(ingestion_date[:7], 'ALL') AS period, count(*) AS n_rows,
               count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS bars
        FROM raw_nightly GROUP BY ROLLUP (ingestion_date[:7]) ORDER BY period
        """,
    )
    actual = checks.approx_feed_profile(spark, data_dir).orderBy("period").toPandas()
    assert actual[["period", "n_rows"]].equals(exact[["period", "n_rows"]])
    np.testing.assert_allclose(actual.approx_tickers, exact.tickers, rtol=0.05)
    np.testing.assert_allclose(actual.approx_bars, exact.bars, rtol=0.05)
