"""Test features, the rebalance schedule and correlations against reference definitions."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import column, day, create_df, create_panel_df, random_returns
from tests.comparing import assert_same_rows
from tierfolio.domain import ASSETS
from tierfolio.operators import correlation, features, model_checks, schedule
from tierfolio.operators.walk_forward import forecast_trailing_volatility
from tierfolio.plans.forecasting import prepare_features


@pytest.mark.parametrize(
    ("vols", "momenta", "horizon"),
    [((21, 63), (21, 63, 126), 30), ((5, 12), (7,), 4), ((2,), (1,), 6)],
)
def test_features_match_reference_on_edge_case_series(spark, vols, momenta, horizon):
    returns = random_returns(200, ["WIPED", "SPIKED", "SHORT"])
    returns.iloc[10, 0] = -1.0
    returns.iloc[:, 1] = [1e6] + [0.0] * 99 + [0.1] * 100
    returns.iloc[3::2, 2] = np.nan

    def aggregate_window(agg_fn, series, start, size):
        return (
            agg_fn(series[start : start + size])
            if 0 <= start <= len(series) - size
            else None
        )

    def annualized_vol(window):
        return np.std(window, ddof=1) * 252**0.5

    expected = []
    for ticker, ticker_returns in returns.items():
        series = ticker_returns.dropna().to_numpy()
        for i, price_date in enumerate(ticker_returns.dropna().index):
            trailing = [
                aggregate_window(annualized_vol, series, i + 1 - n, n) for n in vols
            ]
            trailing += [
                aggregate_window(lambda r: np.prod(1 + r) - 1, series, i + 1 - n, n)
                for n in momenta
            ]
            expected.append(
                (
                    ticker,
                    price_date,
                    series[i],
                    *trailing,
                    aggregate_window(annualized_vol, series, i + 1, horizon),
                )
            )
    result_df = features.add_vol_features(
        create_panel_df(spark, returns), vols, momenta, horizon
    )
    assert_same_rows(result_df, expected, absolute=1e-13)


def test_train_test_split_uses_quantile_of_rows_not_dates(spark):
    returns = random_returns(200, ["LONG", "B", "C", "D"])
    returns.iloc[165:, 1:] = np.nan
    split_df = features.assign_train_test_split(
        prepare_features(create_panel_df(spark, returns))
    )
    # Days 126 to 135 have four complete rows each and days 136 to 170 have one, for 75 in total.
    assert_same_rows(split_df.groupBy("split").count(), [("train", 60), ("test", 15)])
    assert_same_rows(
        features.compute_split_cutoff(create_panel_df(spark, returns)),
        [(75, day(155), 60, 15)],
    )


def test_no_cutoff_or_schedule_without_complete_rows(spark):
    short_panel_df = create_panel_df(spark, random_returns(155))
    assert_same_rows(features.compute_split_cutoff(short_panel_df), [(0, None, 0, 0)])
    assert schedule.compute_forecast_coverage(
        prepare_features(short_panel_df)
    ).isEmpty()


def test_lookahead_audit_detects_label_starting_one_day_early(spark):
    panel_df = create_panel_df(spark, random_returns(170, ["A"]))
    valid_df = prepare_features(panel_df)
    lagged_label = expr(
        f"lag({features.LABEL}) OVER (PARTITION BY ticker ORDER BY price_date)"
    )
    leaky_df = valid_df.withColumn(features.LABEL, lagged_label)
    assert (
        column(model_checks.audit_lookahead(panel_df, valid_df), "passed")
        == [True] * 15
    )
    assert (
        column(model_checks.audit_lookahead(panel_df, leaky_df), "passed")
        == [False] * 16
    )


def test_coverage_reports_reason_for_each_skipped_month(spark):
    returns = random_returns(420)
    returns.loc[day(213), "GLD"] = np.nan
    coverage_df = schedule.compute_forecast_coverage(
        prepare_features(create_panel_df(spark, returns)), min_train=200
    )
    assert column(coverage_df, "rebal_date", "rebal_date")[-2:] == [day(366), day(390)]
    assert column(coverage_df, "status", "rebal_date") == [
        *["too_few_rows", "usable", "asset_missing"],
        *["window_gap"] * 4,
        *["usable"] * 2,
    ]


def test_shrinkage_matches_ledoit_wolf_definition(spark):
    returns = random_returns(130)
    z_scores = (
        (returns[-126:] - returns[-126:].mean())
        .div(returns[-126:].std(ddof=0))
        .to_numpy()
    )
    sample_corr = z_scores.T @ z_scores / 126
    identity = np.eye(5)
    dispersion = np.linalg.norm(sample_corr - identity) ** 2
    error = (
        sum(np.linalg.norm(np.outer(z, z) - sample_corr) ** 2 for z in z_scores)
        / 126**2
    )
    intensity = min(error, dispersion) / dispersion
    shrunk_corr = intensity * identity + (1 - intensity) * sample_corr
    expected = [
        (day(130), ASSETS[i], ASSETS[j], c, intensity)
        for (i, j), c in np.ndenumerate(shrunk_corr)
    ]
    result_df = correlation.asset_correlation(
        create_panel_df(spark, returns), [day(125), day(130)]
    )
    assert_same_rows(result_df, expected, absolute=1e-13)


def test_asset_correlation_skips_windows_with_gaps_or_constant_returns(spark):
    returns = random_returns(30)
    returns.loc[day(1), "AGG"] = np.nan
    returns.loc[day(21) :, "BIL"] = 0.1
    dates = [day(10), day(11), day(29), day(30)]
    result_df = correlation.asset_correlation(
        create_panel_df(spark, returns), dates, days=10
    )
    assert set(column(result_df, "rebal_date")) == {day(11), day(29)}


def test_sector_correlation_deduplicates_tickers_and_excludes_invalid_series(spark):
    returns = random_returns(10, ["A", "B", "C", "GAPPY", "FROZEN", "UNLISTED"]).assign(
        FROZEN=0.0
    )
    returns.loc[day(5), "GAPPY"] = np.nan
    ticker_sectors = [
        ("A", "x"),
        ("A", "x"),
        ("B", "x"),
        ("B", "z"),
        ("C", "y"),
        ("C", None),
    ]
    ticker_sectors += [("GAPPY", "g"), ("FROZEN", "f"), ("UNLISTED", None), (None, "x")]
    securities_df = create_df(
        spark, "ticker string, gics_sector string", ticker_sectors
    )
    result_pdf = correlation.sector_correlation(
        create_panel_df(spark, returns), securities_df, days=10
    ).toPandas()
    assert sorted(result_pdf.sector_i + result_pdf.sector_j) == ["xx", "xy", "yx", "yy"]
    cross_sector_pdf = result_pdf[result_pdf.sector_i != result_pdf.sector_j]
    sample_corr = (returns.A + returns.B).corr(returns.C)
    np.testing.assert_allclose(
        cross_sector_pdf.correlation, (1 - cross_sector_pdf.shrinkage) * sample_corr
    )


def test_matrix_checks_detect_invalid_correlations_and_negative_vols(spark):
    features_df = prepare_features(create_panel_df(spark, random_returns(130)))
    valid_df = correlation.asset_correlation(features_df, [day(130)])
    invalid_df = valid_df.withColumn(
        "correlation", expr("if(ticker_i = ticker_j, 0.9D, -0.9D)")
    )
    negated_vol = expr("if(ticker = 'GLD', -vol_hat, vol_hat)")
    vols_df = forecast_trailing_volatility(features_df).withColumn(
        "vol_hat", negated_vol
    )
    for correlation_df, expected in (
        (valid_df, (True, True, 1)),
        (invalid_df, (False, False, 1)),
    ):
        checks_df = model_checks.check_matrices(
            correlation.covariance(correlation_df, vols_df)
        )
        assert (
            checks_df.select("diagonal_ok", "psd", "n_nonpositive_vols").first()
            == expected
        )
