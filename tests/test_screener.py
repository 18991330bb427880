from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import bar, column, create_df, members, table
from tests.comparing import assert_same_rows
from tierfolio.operators import bars, dimensions, reports, screener
from tierfolio.operators.ranking import with_ranks

VALUES = st.one_of(
    st.sampled_from([None, 0.0, -0.0, 0.1, 0.1000001]), st.floats(allow_nan=False)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(1, 2), VALUES), min_size=20, max_size=60))
@example([(1, 0.2), (1, 0.2), (1, 0.1), (1, None), (2, None)])
@example(
    [(1, value) for value in (float("inf"), 1e308, 5e-324, 0.0, -5e-324, float("-inf"))]
)
def test_ranks_match_sql_rank_with_nulls_last(spark, rows):
    def compute_expected_ranks(group, value):
        group_values = [
            other for key, other in rows if key == group and other is not None
        ]
        return (
            1 + sum(value is None or other > value for other in group_values),
            1 + sum(value is None or other < value for other in group_values),
        )

    ranked_df = with_ranks(
        create_df(spark, "year int, x double", rows), "x", "down", "up", ["year"]
    )
    assert_same_rows(ranked_df, [(*row, *compute_expected_ranks(*row)) for row in rows])


def create_prices_df(spark, closes):
    history = [
        bar(ticker, price_date, close, volume=2.0)
        for ticker, price_date, close in closes
    ]
    return bars.fact_prices(
        table(spark, "raw_history", history), table(spark, "raw_nightly")
    )


CLOSES = [
    ("A", "2023-12-28", 100.0),
    ("A", "2023-12-29", 20.0),
    ("A", "2024-01-02", 10.0),
    ("A", "2024-01-04", 15.0),
    ("STALE", "2024-01-02", 0.0),
    ("STALE", "2024-01-03", 4.0),
    ("GONE", "2023-12-29", 1.0),
]


def test_lookback_window_counts_trading_days_across_all_tickers(spark):
    prices_df = create_prices_df(spark, CLOSES)
    securities_df = dimensions.dim_security(
        members(spark, "A", "A"), table(spark, "raw_fundamentals")
    )
    screener_df = screener.fact_stock_screener(
        prices_df, securities_df, screener.Period.of(prices_df, days=4)
    )
    metric_cols = (
        "ytd_return",
        "rank_gainer",
        "rank_loser",
        "high_52w",
        "max_drawdown",
    )
    assert_same_rows(
        screener_df.select("ticker", *metric_cols, "avg_dollar_volume"),
        [
            *[("A", 0.5, 1, 1, 20.0, -0.5, 30.0)] * 2,
            ("STALE", None, 3, 3, 4.0, 0.0, 4.0),
        ],
    )
    assert column(screener_df.filter("ticker = 'STALE'"), "annual_vol") == [None]


def test_ytd_return_is_not_limited_by_lookback_window(spark):
    yearly_df = screener.build_yearly_screener(create_prices_df(spark, CLOSES), days=1)
    assert_same_rows(
        yearly_df.select("year", "ticker", "ytd_return", "high_52w", "rank_loser"),
        [
            (2023, "A", -0.8, 20.0, 1),
            (2023, "GONE", 0.0, 1.0, 2),
            (2024, "A", 0.5, 15.0, 1),
            (2024, "STALE", None, None, 2),
        ],
    )


def test_top_movers_sort_by_unrounded_return_then_ticker(spark):
    returns = [("B", 0.1), ("A", 0.1), ("C", 0.100001), ("D", None), ("E", -0.00125)]
    returns_df = create_df(spark, "ticker string, ytd_return double", returns)
    assert column(reports.top_gainers(returns_df, 3), "ticker", "place") == [
        "C",
        "A",
        "B",
    ]
    assert column(reports.top_losers(returns_df), "ytd_return_pct", "place") == [
        -0.13,
        10,
        10,
        10,
    ]
