"""Datasets for the stock-screening and portfolio dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, avg, col, desc, max_by

from tierfolio.domain import ASSETS, BENCHMARK_CURVE_NAME
from tierfolio.functions.numeric import to_percent
from tierfolio.operators.ranking import get_top_n

DEFAULT_TIER = "moderate"


def _get_top_movers(screener: DataFrame, order_by: Column, count: int) -> DataFrame:
    returns = screener.select("ticker", "ytd_return").dropna(subset="ytd_return")
    return get_top_n(returns, [order_by, asc("ticker")], count).select(
        "place", "ticker", to_percent(col("ytd_return")).alias("ytd_return_pct")
    )


def top_gainers(screener: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest year-to-date returns, in percent, breaking ties by ticker."""
    return _get_top_movers(screener, desc("ytd_return"), count)


def top_losers(screener: DataFrame, count: int = 10) -> DataFrame:
    """Return the lowest year-to-date returns, in percent, breaking ties by ticker."""
    return _get_top_movers(screener, asc("ytd_return"), count)


def sector_risk_return(screener: DataFrame) -> DataFrame:
    """Compute the unweighted mean year-to-date return and annual volatility of each sector."""
    return screener.groupBy("sector").agg(
        F.count("*").alias("n_rows"),
        avg("ytd_return").alias("avg_ytd_return"),
        avg("annual_vol").alias("avg_annual_vol"),
    )


def latest_prices(
    prices: DataFrame, securities: DataFrame, count: int = 25
) -> DataFrame:
    """Return the latest close, even if stale, of the first securities by sector and company."""
    latest_closes = prices.groupBy("ticker").agg(
        F.max("date_key").alias("latest_price_date"),
        max_by("close", "price_date").alias("close"),
    )
    order_by = [
        asc_nulls_last(name) for name in ("gics_sector", "company_name", "ticker")
    ]
    # Only a ticker's first `count` rows can reach the result. Spark applies this limit per task.
    row_number = F.row_number().over(Window.partitionBy("ticker").orderBy(*order_by))
    candidates = securities.select(
        "ticker", "company_name", "gics_sector", row_number.alias("turn")
    )
    with_prices = (
        candidates.filter(col("turn") <= count)
        .drop("turn")
        .join(latest_closes, "ticker")
    )
    top_rows = get_top_n(with_prices, order_by, count)
    return top_rows.withColumn("latest_close", F.round("close", 2)).drop("close")


def tier_allocation(weights: DataFrame, tier_name: str = DEFAULT_TIER) -> DataFrame:
    """Compute the mean weight per asset, in percent, across all portfolios with `tier_name`."""
    allocation = (
        weights.filter(col("tier_name") == tier_name)
        .groupBy("tier_name", "ticker")
        .agg(to_percent(avg("weight")).alias("allocation_pct"))
    )
    return get_top_n(allocation, [desc("allocation_pct"), asc("ticker")], len(ASSETS))


def _filter_tier_and_benchmark(curves: DataFrame, tier_name: str) -> DataFrame:
    return curves.filter(col("tier_name").isin(tier_name, BENCHMARK_CURVE_NAME))


def growth_vs_benchmark(curves: DataFrame, tier_name: str = DEFAULT_TIER) -> DataFrame:
    """Return the growth of one unit invested in the `tier_name` tiers and the benchmark, by date."""
    growth = _filter_tier_and_benchmark(curves, tier_name).select(
        "date", "tier_key", "tier_name", F.round("equity", 3).alias("growth_of_1")
    )
    return growth.orderBy("date", "tier_name", "tier_key")


def drawdown_vs_benchmark(
    curves: DataFrame, tier_name: str = DEFAULT_TIER
) -> DataFrame:
    """Compute the maximum drawdown, in percent, of the `tier_name` tiers and the benchmark."""
    max_drawdowns = (
        _filter_tier_and_benchmark(curves, tier_name)
        .groupBy("tier_name")
        .agg(to_percent(F.min("drawdown")).alias("max_drawdown_pct"))
    )
    return get_top_n(max_drawdowns, [desc("max_drawdown_pct"), asc("tier_name")], 2)


def tier_kpis(curves: DataFrame) -> DataFrame:
    """Compute each curve's mean daily return, ending equity and maximum drawdown."""
    return curves.groupBy("tier_key", "tier_name").agg(
        F.count("*").alias("n_days"),
        avg("daily_return").alias("avg_daily_return"),
        max_by("equity", "date").alias("ending_equity"),
        F.min("drawdown").alias("max_drawdown"),
    )
