"""Tests for reports and analyses using small inputs and hand-calculated expected results."""

import numpy as np
import pytest

from tests.builders import (
    PANEL_SCHEMA,
    bar,
    day,
    create_df,
    create_panel_df,
    random_returns,
    table,
)
from tests.comparing import assert_same_rows
from tierfolio.domain import ASSETS
from tierfolio.operators import portfolio_risk, quality, reports, screen_strategies
from tierfolio.operators.membership import build_membership_history
from tierfolio.operators.peers import find_correlated_peers

CLOSES_SCHEMA = "ticker string, price_date date, close double"
PORTFOLIO_SCHEMA = (
    "rebal_date date, tier_key bigint, tier_name string, "
    "spy double, agg double, vxus double, gld double, bil double"
)


@pytest.fixture(scope="module")
def curves(spark):
    schema = (
        "tier_key bigint, tier_name string, date date, "
        "daily_return double, equity double, drawdown double"
    )
    rows = [
        (1, "moderate", day(1), 0.25, 1.25, 0.0),
        (1, "moderate", day(2), -0.2, 1.0, -0.2),
        (2, "moderate", day(2), 0.0625, 1.0625, 0.0),
        (3, "Moderate", day(2), -0.9, 0.1, -0.9),
        (0, "SPY_benchmark", day(2), -0.1, 0.9, -0.1),
    ]
    return create_df(spark, schema, rows)


def test_dashboard_metrics(curves):
    kpis_df = reports.tier_kpis(curves).filter("tier_key = 1")
    assert_same_rows(kpis_df, [(1, "moderate", 2, 0.025, 1.0, -0.2)])
    growth_rows = reports.growth_vs_benchmark(curves).collect()
    assert [row[1::2] for row in growth_rows] == [
        (1, 1.25),
        (0, 0.9),
        (1, 1.0),
        (2, 1.063),
    ]
    drawdowns_df = reports.drawdown_vs_benchmark(curves).select(
        "place", "tier_name", "max_drawdown_pct"
    )
    assert_same_rows(
        drawdowns_df, [(1, "SPY_benchmark", -10.0), (2, "moderate", -20.0)]
    )


def test_allocation_averages_all_portfolios_with_same_tier_name(spark):
    holdings = [("moderate", "SPY", w) for w in (1.0, 0.0, 0.0)] + [
        ("other", "SPY", 1.0)
    ]
    holdings += [("moderate", "AGG", w) for w in (0.0, 1.0, 1.0)]
    allocation_df = reports.tier_allocation(
        create_df(spark, "tier_name string, ticker string, weight double", holdings)
    )
    expected = [(1, "AGG", 66.67), (2, "SPY", 33.33)]
    assert_same_rows(
        allocation_df.select("place", "ticker", "allocation_pct"), expected
    )


def test_latest_prices_exclude_tickers_without_bars_and_sort_null_sectors_last(spark):
    closes = [("A", day(1), 9.0, 1), ("A", day(2), 1.125, 2), ("B", day(1), None, 1)]
    securities = [("A", "a", None), ("B", "b", "Energy"), ("C", "c", "Banks")]
    latest_df = reports.latest_prices(
        create_df(spark, f"{CLOSES_SCHEMA}, date_key int", closes),
        create_df(
            spark, "ticker string, company_name string, gics_sector string", securities
        ),
    ).select("place", "ticker", "latest_price_date", "latest_close")
    assert_same_rows(latest_df, [(1, "B", 1, None), (2, "A", 2, 1.13)])


def test_overlap_conflicts_require_distinct_non_null_closes(spark):
    history_df = table(
        spark, "raw_history", [bar("A", day(1), 1.0), bar("B", day(1), 1.0)]
    )
    overlapping_bars = [
        *[bar("A", day(1), 3.0)] * 2,
        bar("B", day(1), 1.0),
        bar("B", day(1), None),
    ]
    conflicts_df = quality.find_overlap_conflicts(
        [history_df], table(spark, "raw_nightly", overlapping_bars)
    )
    assert_same_rows(conflicts_df, [("A", day(1), 1, 2, 2, 1.0, 3.0)])


def test_membership_history_tracks_join_change_exit_and_rejoin(spark):
    listings = [
        (1, "A", None),
        (2, "A\t", None),
        (3, "A", "x"),
        (3, "A", None),
        (4, " ", "x"),
    ]
    records = [
        {"ingestion_date": str(day(n)), "ticker": ticker, "gics_sector": sector}
        for n, ticker, sector in [*listings, (5, "A", "x")]
    ]
    history_df = build_membership_history(table(spark, "raw_constituents", records))
    assert_same_rows(
        history_df.select("valid_from", "valid_to", "gics_sector", "change"),
        [
            (day(1), day(3), None, "joined"),
            (day(3), day(4), "x", "changed"),
            (day(5), None, "x", "rejoined"),
        ],
    )


def test_stress_test_computes_tail_risk_of_latest_portfolio(spark):
    shocks = {("SPY", 3): -0.5, ("SPY", 4): -0.2}
    panel = [
        (asset, day(n), shocks.get((asset, n), 0.0))
        for asset in ASSETS
        for n in range(1, 22)
    ]
    portfolios = [
        (day(1), 7, "t", 1.0, 0.0, 0.0, 0.0, 0.0),
        (day(9), 7, "t", 0.5, 0.5, 0.0, 0.0, 0.0),
    ]
    result_df = portfolio_risk.run_stress_test(
        create_df(spark, PANEL_SCHEMA, panel),
        create_df(spark, PORTFOLIO_SCHEMA, portfolios),
        horizons=(1, 2, 22),
    )
    assert_same_rows(
        result_df.drop("tier_name"),
        [
            (0, 1, 21, -0.5, -0.2, -0.35),
            (0, 2, 20, -0.6, -0.6, -0.6),
            (7, 1, 21, -0.25, -0.1, -0.175),
            (7, 2, 20, -0.3, -0.3, -0.3),
        ],
    )


def test_alert_stays_open_when_rebalance_does_not_resolve_breach(spark):
    weight_history = [(1, 0.5), (1, 0.6), (3, 0.7), (3, 0.5001), (3, None), (3, 0.55)]
    rows = [
        (1, day(n), "SPY", day(rebal_day), w)
        for n, (rebal_day, w) in enumerate(weight_history, start=1)
    ]
    schema = "tier_key bigint, date date, ticker string, rebal_date date, weight double"
    holdings_df = create_df(spark, schema, [*rows, (1, day(1), "AGG", day(1), 1.0)])
    bounds_df = table(
        spark, "tier_bounds", [{"tier_key": 1, "ticker": "SPY", "max_weight": 0.5}] * 2
    )
    assert_same_rows(
        portfolio_risk.build_rebalancing_alerts(holdings_df, bounds_df),
        [
            (1, "SPY", day(2), day(4), 2, 0.2, "drift"),
            (1, "SPY", day(6), None, 1, 0.05, "target"),
        ],
    )


def test_delisted_stock_is_sold_at_last_close(spark):
    closes = {
        "A": {1: 1.0, 31: 2.0, 60: 3.0, 91: 6.0},
        "B": {31: 4.0, 40: 2.0, 60: 0.0},
    }
    rows = [
        (ticker, day(n), close)
        for ticker, series in closes.items()
        for n, close in series.items()
    ]
    screens_df = screen_strategies.build_monthly_screens(
        create_df(spark, CLOSES_SCHEMA, rows)
    )
    assert_same_rows(
        screen_strategies.backtest_screens(screens_df, picks=1, cost_rate=0.1),
        [
            ("all", day(31), 2, 0.0, 0.0, 0.0, 1.0),
            ("all", day(60), 1, 1.0, 0.5, 0.95, 1.95),
            ("gainers", day(31), 1, 0.5, 0.0, 0.5, 1.5),
            ("gainers", day(60), 1, 1.0, 0.0, 1.0, 3.0),
            ("losers", day(31), 1, -0.5, 0.0, -0.5, 0.5),
            ("losers", day(60), 1, 1.0, 2.0, 0.8, 0.9),
        ],
    )


@pytest.mark.parametrize("block_tickers", [2, 1000])
def test_peers_match_pairwise_correlation_regardless_of_block_size(
    spark, block_tickers
):
    returns = random_returns(30, list("ABCDEFGHIJ"))
    returns = returns.mask(np.random.default_rng(0).random(returns.shape) < 0.3)
    returns = returns.assign(COPY=returns.A, FLAT=0.1, ZERO=0.0, OFFSET=1e4 + returns.B)
    pairs = (
        returns.corr(min_periods=14)
        .rename_axis(columns="peer")
        .stack()
        .reset_index(name="r")
    )
    pairs = pairs[pairs.ticker != pairs.peer].assign(order=-pairs.r.round(9))
    top_peers = pairs.sort_values(["order", "peer"]).groupby("ticker").head(3)
    expected = top_peers.assign(
        place=top_peers.groupby("ticker").cumcount() + 1, correlation=top_peers.r
    )
    assert_same_rows(
        find_correlated_peers(
            create_panel_df(spark, returns), day(1), 3, 14, block_tickers
        ),
        expected,
    )
