"""Stock queries: the screener, its reports, and analyses across all tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tierfolio.operators import (
    bars,
    calendar,
    correlation,
    factors,
    peers,
    performance,
    reports,
    screen_strategies,
    screener,
)
from tierfolio.operators.dimensions import latest_snapshot
from tierfolio.plans import curate
from tierfolio.plans.lake import Lake
from tierfolio.queries import inputs
from tierfolio.sources.tables import read_table


def fact_stock_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish return, ranks, risk metrics and fundamentals for each ticker in the latest year."""
    return curate.publish_screener(
        Lake.scratch(spark), *inputs.load_screener_inputs(spark, data_dir)
    )


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stocks with the highest year-to-date returns."""
    return reports.top_gainers(inputs.load_screened_returns(spark, data_dir))


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stocks with the lowest year-to-date returns."""
    return reports.top_losers(inputs.load_screened_returns(spark, data_dir))


def get_sector_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean year-to-date return and mean annualized volatility."""
    return reports.sector_risk_return(inputs.load_screened_stocks(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close for the first 25 securities, ordered by sector and company."""
    return reports.latest_prices(
        inputs.load_closes(spark, data_dir), inputs.load_securities(spark, data_dir)
    )


def build_trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day with its ticker count and a trailing 52-week window flag."""
    return calendar.trading_calendar(inputs.load_closes(spark, data_dir))


def stock_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily drawdown from its running peak over the trailing 52 weeks."""
    period = inputs.screening_period(spark, data_dir)
    closes = bars.closes_since(
        *inputs.load_stock_sources(spark, data_dir), period.window_start
    )
    return screener.compute_price_drawdowns(closes, period)


def screener_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return, ranks, risk and liquidity as of each year end."""
    return screener.build_yearly_screener(inputs.prices(spark, data_dir))


def backtest_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month end's top ten gainers and losers against all stocks, net of costs."""
    screens = screen_strategies.build_monthly_screens(
        inputs.load_closes(spark, data_dir)
    )
    sorted_screens = screens.orderBy("rebal_date", desc("ytd_return"), "ticker")
    published_screens = Lake.scratch(spark).curated.publish(
        sorted_screens, "fact_monthly_screens"
    )
    return screen_strategies.backtest_screens(published_screens)


def find_stock_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top ten peers by return correlation over the last 126 trading days."""
    sources = inputs.load_stock_sources(spark, data_dir)
    start_date, _ = calendar.trailing_bounds(
        bars.stock_days(*sources), peers.PEER_LOOKBACK_DAYS
    )
    return peers.find_correlated_peers(
        bars.recent_prices(*sources, start_date, ["close"]), start_date
    )


def stock_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold performance metrics over each stock's full history."""
    return performance.compute_buy_and_hold_metrics(
        inputs.load_stock_returns(spark, data_dir)
    )


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shrunk correlations between equal-weighted sectors at each month end."""
    constituents = latest_snapshot(read_table(spark, data_dir, "raw_constituents"))
    return correlation.sector_correlation(
        inputs.load_stock_returns(spark, data_dir), constituents
    )


def stock_factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's alpha and its exposure to the market, size and value factors."""
    monthly_factors = factors.fact_factor_returns(
        read_table(spark, data_dir, "raw_factors")
    )
    return factors.compute_factor_exposures(
        inputs.load_stock_returns(spark, data_dir), monthly_factors
    )
