"""Tests for physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import day, create_panel_df, random_returns, table
from tierfolio.operators import bars, peers, screener
from tierfolio.queries import (
    checks,
    curation,
    forecasting,
    inputs,
    portfolios,
    screening,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    "query",
    [
        screening.top_gainers,
        screening.screener_by_year,
        screening.sector_correlation,
        screening.stock_factor_exposures,
        forecasting.stock_vol_features,
        portfolios.lagged_backtest_metrics,
        portfolios.investor_allocations,
        portfolios.tier_stress_test,
        portfolios.rebalancing_alerts,
        checks.check_forecast_coverage,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_data, query):
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian",
        get_physical_plan(query(spark, small_data)),
    )


@pytest.mark.parametrize(
    "query",
    [
        inputs.prices,
        forecasting.stock_vol_features,
        screening.stock_performance_metrics,
    ],
)
def test_per_ticker_operations_share_one_shuffle_after_deduplication(
    spark, small_data, query
):
    assert count_shuffles(query(spark, small_data)) == 2


@pytest.mark.parametrize(
    "query", [portfolios.lagged_backtest_metrics, portfolios.rebalancing_alerts]
)
def test_daily_backtest_rows_are_not_shuffled(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert not re.search(
        r"\bExchange ", plan[: plan.index("Generate explode(sequence(first_day")]
    )


def test_stock_returns_prune_unused_ohlcv_columns(spark, small_data):
    assert not re.search(
        r"\b(open|high|low|volume)#",
        get_physical_plan(inputs.load_stock_returns(spark, small_data)),
    )


def test_screener_prunes_old_year_partitions(spark, small_data):
    prices_df = curation.fact_prices(spark, small_data)
    period = screener.Period.of(prices_df)
    plan = get_physical_plan(screener.compute_price_drawdowns(prices_df, period))
    assert re.search(
        rf"PartitionFilters: \[[^\]]*year#\d+ >= {period.window_start.year}", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        screening.top_gainers,
        screening.top_losers,
        screening.stock_drawdowns,
        checks.check_screener_coverage,
    ],
    ids=lambda query: query.__name__,
)
def test_start_date_filter_is_pushed_down_to_both_raw_scans(spark, small_data, query):
    execution = query(spark, small_data)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    assert len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(date,", plan)) == 2


def test_peer_search_shuffle_scales_linearly_with_ticker_count(spark):
    def count_shuffled_series(n_tickers):
        returns = random_returns(8, [f"T{i}" for i in range(n_tickers)])
        peers_df = peers.find_correlated_peers(
            create_panel_df(spark, returns), day(1), 1, 5, block_tickers=1
        )
        expected = returns.corr().where(lambda r: r < 1 - 1e-9).idxmax()
        assert {
            row.ticker: row.peer for row in peers_df.collect()
        } == expected.to_dict()
        plan = spark._jvm.PythonSQLUtils.explainString(
            peers_df._jdf.queryExecution(), "formatted"
        )
        tile_subplan = plan[plan.index("FlatMapGroupsInArrow") :]
        return float(
            re.search(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", tile_subplan)[1]
        )

    assert count_shuffled_series(48) == 2 * count_shuffled_series(24)


def test_duplicates_are_combined_before_shuffle(spark):
    duplicates_df = spark.range(100_000, numPartitions=4).select(
        # Avoid a literal, which the optimizer would remove from the grouping keys.
        when(col("id") >= 0, "A").alias("ticker"),
        lit("2025-01-01").cast("timestamp_ntz").alias("date"),
        col("id").cast("double").alias("close"),
        lit("2025-01-02").alias("ingestion_date"),
    )
    deduped_df = bars.dedupe_bars(
        bars.union_sources([table(spark, "raw_history")], duplicates_df)
    )
    assert [row.close for row in deduped_df.collect()] == [99_999]
    plan = spark._jvm.PythonSQLUtils.explainString(
        deduped_df._jdf.queryExecution(), "formatted"
    )
    assert re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", plan) == ["4"]
