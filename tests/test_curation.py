"""Test price facts, dimensions and factors on small handcrafted tables."""

from datetime import date

import pytest

from tests.builders import PANEL_SCHEMA, bar, column, day, create_df, members, table
from tests.comparing import assert_same_rows
from tierfolio.operators import (
    bars,
    calendar,
    dimensions,
    factors,
    panel,
    quality,
    weights,
)
from tierfolio.plans import curate


def create_source_tables(spark, history=(), nightly=(), history_table="raw_history"):
    return table(spark, history_table, history), table(spark, "raw_nightly", nightly)


def test_deduplication_selects_whole_row_by_source_then_load_then_values(spark):
    history = [bar("A", day(1), 1.0, load="2020-01-01"), bar("A", None, 9.0)]
    nightly = [
        bar("A", day(1), 9.0, open=9.0),
        *[bar("A", day(2), 9.0, run="9"), bar("A", day(2), 2.0, load="2025-01-02")],
        *[bar("A", day(3), 9.0, run="1"), bar("A", day(3), None, run="2")],
        *[
            bar("A", day(4), None, open=9.0),
            bar("A", day(4), -4.0),
            bar("A", day(4), -4.0, open=1.0),
        ],
        bar("SPY", day(1), 9.0),
    ]
    facts_df = bars.fact_prices(*create_source_tables(spark, history, nightly * 2))
    assert column(facts_df, "close", "price_date") == [1.0, 2.0, None, -4.0]
    assert column(facts_df, "open", "price_date") == [None, None, None, 1.0]


def test_returns_span_gaps_and_are_null_after_a_zero_or_null_close(spark):
    closes = {1: 10.0, 2: 0.0, 3: 5.0, 400: 10.0, 401: None, 402: 3.0}
    facts_df = bars.fact_prices(
        *create_source_tables(spark, [bar("A", day(n), c) for n, c in closes.items()])
    )
    assert column(facts_df, "daily_return", "price_date") == [
        None,
        -1.0,
        None,
        1.0,
        None,
        None,
    ]


def test_fractional_volume_is_rounded_half_away_from_zero(spark):
    history = [
        bar("A", day(n), 1.0, volume=v) for n, v in enumerate([2.7, 2.5, -2.5, None], 1)
    ]
    volumes = column(
        bars.fact_prices(*create_source_tables(spark, history)), "volume", "price_date"
    )
    assert volumes == [3, 3, -3, None]


def test_funds_can_be_excluded_from_price_facts(spark):
    source_dfs = create_source_tables(
        spark, nightly=[bar(ticker, day(1), 1.0) for ticker in ("A", "GLD", "SPY")]
    )
    assert column(bars.fact_prices(*source_dfs), "ticker", "ticker") == ["A", "GLD"]
    assert column(bars.fact_prices(*source_dfs, exclude=["SPY", "GLD"]), "ticker") == [
        "A"
    ]


def test_recent_prices_compute_first_return_from_previous_deduplicated_bar(spark):
    history = [bar("A", day(1), 1.0), bar("B", day(1), 1.0)]
    nightly = [
        bar("A", day(2), 9.0),
        bar("A", day(2), 2.0, run="2"),
        bar("A", day(9), 3.0),
    ]
    recent_df = bars.recent_prices(
        *create_source_tables(spark, history, nightly), since=day(5)
    )
    assert_same_rows(
        recent_df.select("ticker", "price_date", "daily_return"), [("A", day(9), 0.5)]
    )


@pytest.mark.parametrize(("adjusted", "expected"), [(False, 1.4), (True, 0.2)])
def test_fund_returns_change_price_basis_at_source_boundary_unless_adjusted(
    spark, adjusted, expected
):
    history = [bar("AGG", day(1), 10.0, adj_close=5.0)]
    nightly = [bar("AGG", day(2), 12.0, adj_close=6.0)]
    facts_df = bars.fact_asset_class(
        *create_source_tables(spark, history, nightly, "raw_asset_class"), adjusted
    )
    assert column(facts_df, "daily_return", "price_date") == [
        None,
        pytest.approx(expected),
    ]


@pytest.mark.parametrize(("total_return", "expected"), [(False, 0.0), (True, 0.25)])
def test_benchmark_returns_include_dividends_only_with_total_return(
    spark, total_return, expected
):
    nightly = [
        bar("SPY", day(1), 10.0, adj_close=8.0),
        bar("SPY", day(2), 10.0, adj_close=10.0),
    ]
    facts_df = bars.fact_benchmark(
        *create_source_tables(spark, [], nightly, "raw_benchmark"), total_return
    )
    assert column(facts_df, "daily_return", "price_date") == [None, expected]


def test_quarantine_keeps_valid_duplicate_and_records_rejected_rows(spark, lake):
    history = [
        bar("A", day(1), 9.0, high=1.0, low=2.0),
        bar("A", day(2), 9.0, volume=-0.25),
        bar("A", day(3), 0.0),
    ]
    nightly = [bar("A", day(1), 4.0), bar("A", day(2), None), bar("SPY", day(1), None)]
    facts_df = curate.rebuild_prices(
        lake, *create_source_tables(spark, history, nightly), quarantine=True
    )
    assert_same_rows(
        facts_df.select("close", "daily_return"), [(4.0, None), (0.0, -1.0)]
    )
    assert_same_rows(
        spark.read.parquet(f"{lake.rejects_root}/quarantined_bars").select(
            "source", "reason"
        ),
        [
            ("history", "high_below_low"),
            ("history", "negative_value"),
            ("nightly", "no_close"),
        ],
    )


def test_dim_security_joins_latest_snapshot_of_each_source_and_fans_out_duplicates(
    spark,
):
    members_df = members(spark, "A", "A", "B", " B", None, load="2025-02-01").union(
        members(spark, "C")
    )
    fundamentals = [
        ("A", 1.0, "2025-01-20"),
        ("A", 2.0, "2025-01-20"),
        ("B", 3.0, "2025-01-10"),
    ]
    records = [
        {"ticker": t, "beta": beta, "ingestion_date": load_date}
        for t, beta, load_date in fundamentals
    ]
    securities_df = dimensions.dim_security(
        members_df, table(spark, "raw_fundamentals", records)
    )
    expected = [("A", 1.0), ("A", 2.0)] * 2 + [("B", None), (" B", None), (None, None)]
    assert_same_rows(securities_df.select("ticker", "beta"), expected)


def test_dim_date_has_expected_row_count_and_attributes(spark):
    dates_df = dimensions.dim_date(spark)
    assert dates_df.count() == 25202
    assert_same_rows(
        dates_df.filter("date_key IN (20240107, 20240229)"),
        [
            (
                date(2024, 1, 7),
                20240107,
                2024,
                1,
                1,
                7,
                7,
                "Sunday",
                "January",
                False,
                False,
            ),
            (
                date(2024, 2, 29),
                20240229,
                2024,
                2,
                1,
                29,
                4,
                "Thursday",
                "February",
                True,
                True,
            ),
        ],
    )


def test_closures_count_weekdays_only(spark):
    trading_days_df = create_df(
        spark, "price_date date", [(day(n),) for n in (3, 4, 9, 12, 15)]
    )
    closures_df = calendar.market_closures(trading_days_df)
    assert column(closures_df, "full_date", "full_date") == [
        day(5),
        day(8),
        day(10),
        day(11),
    ]
    assert set(column(closures_df, "closed_weekdays")) == {2}


def test_standard_tiers_are_feasible(spark):
    report_df = weights.get_tier_feasibility(dimensions.dim_risk_tier(spark))
    assert column(report_df, "min_sum", "tier_key") == [0.60, 0.60, 0.55, 0.60, 0.60]
    assert column(report_df, "max_sum", "tier_key") == [1.50, 1.45, 1.50, 1.50, 1.60]
    assert all(column(report_df, "feasible"))


def test_factor_returns_keep_only_valid_months_from_latest_snapshot(spark):
    periods = [
        "202402",
        "202402",
        "2024",
        " 202403",
        "202413",
        "000001",
        "Mkt-RF",
        None,
    ]
    rows = [{"date": period, "ingestion_date": "2025-02-01"} for period in periods]
    raw_factors_df = table(
        spark,
        "raw_factors",
        [*rows, {"date": "202401", "ingestion_date": "2025-01-01"}],
    )
    assert column(factors.fact_factor_returns(raw_factors_df), "date_key") == [
        20240229,
        20240229,
    ]


@pytest.mark.parametrize(
    ("value_factor", "expected"),
    [
        (lambda m: m % 5, (0.5, 2.0, -1.0, 0.0)),
        (lambda m: 0.1 * m, (None,) * 4),
        (lambda m: 0.3, (None,) * 4),
    ],
    ids=["independent", "collinear", "constant"],
)
def test_exposures_are_exact_or_null(spark, value_factor, expected):
    months = range(1, 13)
    factor_rows = [
        {
            "date": f"2024{m:02}",
            "mkt_rf": m,
            "smb": m % 3,
            "hml": value_factor(m),
            "rf": 0.25,
            "ingestion_date": "x",
        }
        for m in months
    ]
    factor_rows.append({**factor_rows[0], "smb": -99.99, "mkt_rf": 50})
    returns = [("A", date(2024, m, 5), (0.75 + 2 * m - m % 3) / 100) for m in months]
    exposures_df = factors.compute_factor_exposures(
        create_df(spark, PANEL_SCHEMA, [*returns, ("SHORT", day(1), 0.1)]),
        factors.fact_factor_returns(table(spark, "raw_factors", factor_rows)),
    )
    assert_same_rows(exposures_df, [("A", 12, *expected)])


@pytest.mark.parametrize(
    ("operator", "second_row", "problem"),
    [
        (panel.checked, ("SPY", day(1), 0.2), "repeated row"),
        (panel.checked, ("SPY", day(2), None), "null return"),
        (panel.pivot_returns, ("SPY", day(1), 0.1), "repeated row"),
    ],
)
def test_invalid_panel_raises_error(spark, operator, second_row, problem):
    with pytest.raises(Exception, match=f"{problem} in the panel: SPY"):
        operator(
            create_df(spark, PANEL_SCHEMA, [("SPY", day(1), 0.1), second_row])
        ).collect()


def test_profile_detects_invalid_values_and_missing_columns(spark):
    rows = [bar("A", day(1), -1.0, high=1.0, low=2.0), bar("a", None, None, high=1.0)]
    history_df = (
        table(spark, "raw_history", rows)
        .drop("open")
        .withColumnRenamed("close", "Close")
    )
    assert quality.find_missing_bar_columns(history_df) == ["open"]
    profile_df = quality.profile_bars({"t": history_df}).filter(
        "column_name IN ('open', 'close')"
    )
    table_stats = (2, 2, day(1), day(1), 1)
    assert_same_rows(
        profile_df,
        [("t", "open", 2, 0, *table_stats), ("t", "close", 1, 1, *table_stats)],
    )


def test_approx_feed_counts_ignore_duplicates_and_order_at_high_cardinality(spark):
    feed_df = spark.range(120_000).selectExpr(
        "string(id % 80000) AS ticker",
        "timestamp_ntz '2025-01-01' AS date",
        "if(id < 60000, '2025-01-31', '2025-02-01') AS ingestion_date",
    )
    baseline_counts = column(
        quality.profile_feed_approx(feed_df), "approx_bars", "period"
    )
    assert baseline_counts == pytest.approx([60_000, 60_000, 80_000], rel=0.05)
    duplicated_profile_df = quality.profile_feed_approx(
        feed_df.union(feed_df).repartition(3)
    )
    assert column(duplicated_profile_df, "approx_bars", "period") == baseline_counts
