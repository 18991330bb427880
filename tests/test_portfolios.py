"""Tests for portfolio weights, optimization, backtesting and investor scoring."""

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.builders import (
    PANEL_SCHEMA,
    column,
    day,
    create_df,
    create_panel_df,
    random_returns,
    table,
)
from tests.comparing import assert_same_rows
from tierfolio.domain import ASSETS
from tierfolio.kernels import min_variance
from tierfolio.operators import investors, performance, weights
from tierfolio.operators.backtest import Backtest
from tierfolio.plans.model import optimize_tiers


def test_solves_two_uncorrelated_assets_with_and_without_lower_bounds():
    covariance = np.array([np.diag([0.04, 0.01])] * 3)
    lower = np.array([[0, 0], [0.3, 0], [0.6, 0.6]])
    upper = np.ones((3, 2))
    expected = [[0.2, 0.8], [0.3, 0.7], [np.nan, np.nan]]
    np.testing.assert_allclose(min_variance.solve(covariance, lower, upper), expected)


def test_solver_matches_brute_force_on_degenerate_problems():
    """Cover singular matrices, equal bounds, and vols that are 0 or span six orders of magnitude."""
    rng, n_problems = np.random.default_rng(3), 300
    loadings = rng.normal(size=(n_problems, 5, 6)) * (
        rng.random((n_problems, 1, 6)) < 0.8
    )
    loadings *= 10 ** rng.uniform(-4, 2, (n_problems, 5, 1)) * (
        rng.random((n_problems, 5, 1)) < 0.9
    )
    covariance = loadings @ loadings.transpose(0, 2, 1)
    feasible_weights = rng.multinomial(10, [0.2] * 5, n_problems) / 10
    lower = (feasible_weights - rng.choice([0, 0, 0.1, 1], (n_problems, 5))).clip(0, 1)
    upper = (feasible_weights + rng.choice([0, 0, 0.1, 1], (n_problems, 5))).clip(0, 1)

    solutions = min_variance.solve(covariance, lower, upper)
    np.testing.assert_allclose(solutions.sum(axis=1), 1)
    assert (
        (solutions >= np.maximum(lower - 1e-9, 0)) & (solutions <= upper + 1e-9)
    ).all()
    for actual, matrix, *bounds in zip(
        solutions, covariance, lower, upper, strict=True
    ):
        expected = by_hand.brute_force_min_variance(matrix, *bounds)
        assert (
            actual @ matrix @ actual
            <= (1 + 1e-6) * (expected @ matrix @ expected) + 1e-15 * matrix.max()
        )


def bounds(tier_key, least, greatest, tickers=ASSETS):
    row = {
        "tier_key": tier_key,
        "tier_name": "t",
        "min_weight": least,
        "max_weight": greatest,
    }
    return [{**row, "ticker": ticker} for ticker in tickers]


TIERS = [
    *bounds(1, 0.2, 0.9, ASSETS[::-1]),
    *bounds(2, 0.0, 1.0) + bounds(2, 0.6, None, ["GLD"]),
    *bounds(3, 0.0, 1.0, ASSETS[:4]),
    *bounds(4, 0.1, 1.0) + bounds(4, None, 0.05, ["SPY"]),
    *bounds(5, 0.0, 0.19),
    *bounds(6, 0.0, 0.19, [*ASSETS, "OTHER"]),
]


def test_feasibility_uses_strictest_bounds(spark):
    report_df = weights.get_tier_feasibility(table(spark, "tier_bounds", TIERS))
    assert column(report_df, "feasible", "tier_key") == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]


def test_unsolvable_tiers_are_logged_and_excluded(spark, caplog):
    rows = [(day(1), i, j, float(i == j)) for i in ASSETS for j in ASSETS]
    covariance_df = create_df(
        spark,
        "rebal_date date, ticker_i string, ticker_j string, covariance double",
        rows,
    )
    result_df = optimize_tiers(covariance_df, table(spark, "tier_bounds", TIERS))
    expected = [(1, 0.2, 0.2, 0.2), (2, 0.1, 0.6, 0.4)]
    assert_same_rows(result_df.select("tier_key", "spy", "gld", "variance"), expected)
    assert {"tiers whose bounds cannot be met: 3", "failed solves: 1"} <= set(
        caplog.messages
    )


def portfolios(spark, *rebalances):
    rows = [
        {"tier_key": 1, "tier_name": "t", "rebal_date": day(n), **w}
        for n, w in rebalances
    ]
    return weights.normalize_portfolios(table(spark, "target_weights", rows))


def test_target_weights_are_normalized_and_round_trip_through_long_format(spark):
    percent_rebalance = (1, {"spy": 60.0, "agg": 20.0, "gld": -1.0})
    wide_df = portfolios(
        spark, percent_rebalance, percent_rebalance, (2, {"spy": 0.0, "tier_name": "a"})
    )
    assert_same_rows(wide_df, [(day(1), 1, "a", 0.75, 0.25, 0.0, 0.0, 0.0)])
    assert_same_rows(weights.to_wide(weights.to_long(wide_df)), wide_df)


def test_deduplicates_portfolios_by_tier_and_date(spark):
    conflicting_rebalances = [(1, {"spy": 1.0}), (1, {"agg": 1.0})]
    assert column(portfolios(spark, *conflicting_rebalances), "spy") == [1.0]
    assert column(portfolios(spark, *conflicting_rebalances[::-1]), "spy") == [1.0]


def two_asset_panel(spark, spy, agg):
    returns = pd.DataFrame(0.0, [day(n + 1) for n in range(len(spy))], list(ASSETS))
    return create_panel_df(spark, returns.assign(SPY=spy, AGG=agg))


def test_backtest_matches_manual_calculation(spark):
    equal_weights = {"spy": 0.5, "agg": 0.5}
    panel_df = two_asset_panel(spark, spy=[0.1, 0.2, -0.1], agg=[-0.1, 0.0, 0.0])
    backtest = Backtest.of(
        panel_df, portfolios(spark, (1, equal_weights), (3, equal_weights))
    )
    curve_df = backtest.curves().where("tier_key = 1").drop("tier_key", "tier_name")
    expected = [
        (day(1), 0, 1, 0),
        (day(2), 0.11, 1.11, 0),
        (day(3), -0.050189, 1.05429, -0.050189),
    ]
    assert_same_rows(curve_df, expected, absolute=1e-6)
    assert column(backtest.trades(), "turnover", "rebal_date") == [
        0,
        pytest.approx(0.21 / 1.11),
    ]


@pytest.mark.parametrize("lag", [0, 1])
def test_backtest_matches_daily_simulation_on_irregular_calendar(spark, lag):
    returns = random_returns(40).drop([day(10), day(11), day(12)])
    returns.loc[day(20), "BIL"] = np.nan
    rebalance_days = [-30, -2, 5, 10, 11, 20, 21, 40, 90]
    weight_vectors = np.random.default_rng(0).dirichlet([1] * 5, len(rebalance_days))
    rebalances = [
        (n, dict(zip(weights.ASSET_COLUMNS, w, strict=True)))
        for n, w in zip(rebalance_days, weight_vectors, strict=True)
    ]
    backtest = Backtest.of(
        create_panel_df(spark, returns), portfolios(spark, *rebalances), 0.01, lag
    )

    target_weights = pd.DataFrame(
        weight_vectors, [day(n + lag) for n in rebalance_days], returns.columns
    )
    ledger = by_hand.simulate_portfolio(returns.dropna(), target_weights, 0.01)
    curve_df = backtest.curves().where("tier_key = 1").select("date", "daily_return")
    assert_same_rows(curve_df, list(ledger.net.items()), absolute=1e-14)
    metrics_df = (
        backtest.metrics().where("tier_key = 1").select(*by_hand.ledger_metrics(ledger))
    )
    assert metrics_df.first().asDict() == pytest.approx(by_hand.ledger_metrics(ledger))


def test_rebalances_into_asset_after_total_loss(spark):
    equal_weights = {"spy": 0.5, "agg": 0.5}
    panel_df = two_asset_panel(spark, spy=[-1.0, 0.5, 0.5, 0.5], agg=[0.0] * 4)
    curves_df = Backtest.of(
        panel_df,
        portfolios(spark, (1, equal_weights), (3, equal_weights)),
        cost_rate=0.0,
    ).curves()
    assert column(curves_df, "daily_return", "tier_key", "date") == pytest.approx(
        [-1.0, 0.5, 0.5, 0.5] + [-0.5, 0.0, 0.25, 0.3]
    )


def test_performance_metrics_handle_degenerate_return_series(spark):
    returns_by_ticker = {
        "FIRST_DAY": [-0.1, 0.0],
        "FROZEN": [0.0, 0.0],
        "WIPED": [-1.0],
        "NEGATIVE": [0.0, -2.0],
    }
    rows = [
        (ticker, day(n), r)
        for ticker, returns in returns_by_ticker.items()
        for n, r in enumerate(returns)
    ]
    metrics_df = performance.compute_buy_and_hold_metrics(
        create_df(spark, PANEL_SCHEMA, rows)
    )
    assert column(metrics_df, "max_drawdown", "ticker") == [0.0, 0.0, -2.0, None]
    assert column(metrics_df, "annualized_return", "ticker")[1:] == [0.0, None, -1.0]
    assert column(metrics_df, "sharpe_ratio", "ticker")[1:] == [None] * 3


def questionnaires(spark, answers):
    columns = ("horizon_years", "risk_reaction", "income_stability")
    columns += ("has_emergency_fund", "liquidity_event_1_5yr")
    rows = [
        dict(zip(columns, row, strict=True), persona_id=f"{n:02}")
        for n, row in enumerate(answers)
    ]
    return table(spark, "questionnaires", rows)


def test_horizon_score_increases_at_bucket_boundaries(spark):
    answers = [
        (years, "sell", "unstable", True, False)
        for years in (-5, 2, 3, 7, 8, 15, 16, 2**62)
    ]
    profiles_df = investors.dim_user_profile(questionnaires(spark, answers))
    assert column(profiles_df, "score_pts", "persona_id") == [0, 0, 1, 1, 2, 2, 3, 3]


def test_cap_rules_never_raise_tier_and_are_all_recorded(spark):
    horizon_note, no_fund_note, liquidity_note = (
        note for _, _, note in investors.TIER_CAP_RULES
    )
    expected_by_answers = {
        (30, "buy_more", "very_secure", True, False): (7, 5, 5, "none"),
        (15, "buy_more", "stable", True, None): (5, 4, 4, "none"),
        (20, "buy_more", "very_secure", True, True): (7, 5, 3, liquidity_note),
        (2, "sell", "stable", True, False): (1, 1, 1, horizon_note),
        (25, "buy_more", "stable", None, False): (6, 4, 2, no_fund_note),
        (0, "buy_more", "very_secure", False, True): (
            4,
            3,
            1,
            f"{horizon_note}; {no_fund_note}; {liquidity_note}",
        ),
    }
    profiles_df = investors.dim_user_profile(questionnaires(spark, expected_by_answers))
    result_df = profiles_df.select(
        "score_pts", "scored_tier", "final_tier", "gates_applied"
    )
    assert_same_rows(result_df, list(expected_by_answers.values()))


def test_rejects_missing_or_unrecognized_answers(spark):
    invalid_answers = [
        (None, "hold", "stable"),
        (5, "Hold", "stable"),
        (5, None, "stable"),
        (5, "hold", " stable"),
    ]
    answers_df = questionnaires(spark, [(*row, True, False) for row in invalid_answers])
    assert investors.dim_user_profile(answers_df).isEmpty()
    assert_same_rows(investors.tier_moves(answers_df), [(0, 0, "rejected", 4)])


def test_investor_without_portfolio_has_no_weights_or_allocations(spark):
    answers = [
        (1, "sell", "stable", True, False),
        (30, "buy_more", "very_secure", True, False),
    ]
    profiles_df = investors.dim_user_profile(questionnaires(spark, answers))
    portfolios_df = portfolios(
        spark, (1, {"spy": 1.0, "tier_name": "aggressive"}), (2, {"agg": 1.0})
    )
    weight_counts_df = investors.weight_rows_per_investor(
        profiles_df, weights.to_long(portfolios_df)
    )
    assert column(weight_counts_df, "n_weight_rows", "persona_id") == [0, 10]
    allocations_df = investors.compute_investor_allocations(
        profiles_df, portfolios_df
    ).where("weight > 0")
    assert_same_rows(
        allocations_df.drop("final_tier_name"),
        [("01", "SPY", 0.5, 0), ("01", "AGG", 0.5, 1)],
    )
