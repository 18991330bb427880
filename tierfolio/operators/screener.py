"""Screen stocks by year-to-date return, trailing risk and liquidity.

The as-of date is the latest price date, never the system clock. The trailing window is measured in
trading days across the whole table, so it is the same for every ticker.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    stddev_samp,
    when,
    year,
)

from tierfolio.domain import TRADING_DAYS_PER_YEAR
from tierfolio.functions.numeric import annualize, drawdown, relative_change
from tierfolio.operators import calendar
from tierfolio.operators.joins import find_hot_keys, salted_left_join
from tierfolio.operators.ranking import with_ranks

RANK_COLUMNS = ("rank_gainer", "rank_loser")
RISK_COLUMNS = ("annual_vol", "max_drawdown", "high_52w", "low_52w")
FUNDAMENTAL_COLUMNS = ("marketcap", "trailingpe", "dividendyield", "beta")
_MAX_DAYS_PER_YEAR = 366


class Period(NamedTuple):
    """Start dates of the latest year and the trailing window; None if there are no prices."""

    new_year: date | None
    window_start: date | None

    @classmethod
    def of(cls, prices: DataFrame, days: int = TRADING_DAYS_PER_YEAR) -> "Period":
        """Build the period ending on the latest price date, with a window of `days` trading days."""
        start, end = calendar.trailing_bounds(prices, days)
        return cls(end and end.replace(month=1, day=1), start)

    @property
    def start(self) -> date | None:
        """The earliest date the screener reads."""
        return self.new_year and min(self)


def _filter_since(prices: DataFrame, start: date | None) -> DataFrame:
    """Filter to rows on or after `start`. The `year` predicate enables partition pruning."""
    start_date = lit(start).cast("date")
    return prices.filter(
        (col("year") >= year(start_date)) & (col("price_date") >= start_date)
    )


def _running_peak(close: Column, keys: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy("price_date")
    return F.max(close).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _compute_year_metrics(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute return metrics over `in_year` rows and risk metrics over `in_window` rows."""
    close = when(col("in_window"), col("close"))
    in_year_date = when(col("in_year"), col("price_date"))
    window_return = when(col("in_window"), col("daily_return"))
    volume = col("volume") if "volume" in prices.columns else lit(None)
    return (
        prices.withColumn("peak", _running_peak(close, keys))
        .groupBy(*keys)
        .agg(
            bool_or("in_year").alias("traded"),
            min_by("close", in_year_date).alias("year_open_close"),
            max_by("close", in_year_date).alias("current_close"),
            annualize(stddev_samp(window_return)).alias("annual_vol"),
            F.min(drawdown(close, col("peak"))).alias("max_drawdown"),
            F.max(close).alias("high_52w"),
            F.min(close).alias("low_52w"),
            avg(close * volume).alias("avg_dollar_volume"),
        )
        .filter("traded")
        .drop("traded")
        .withColumn(
            "ytd_return", relative_change(col("current_close"), col("year_open_close"))
        )
    )


def _join_security_details(metrics: DataFrame, securities: DataFrame) -> DataFrame:
    details = securities.select(
        "ticker", col("gics_sector").alias("sector"), *FUNDAMENTAL_COLUMNS
    )
    return salted_left_join(
        metrics, details, "ticker", hot_right=find_hot_keys(details, "ticker")
    )


def screen_returns(year_closes: DataFrame, securities: DataFrame) -> DataFrame:
    """Build the `screen_stocks` rows without risk metrics, using only the latest year's closes."""
    first_close, last_close = (
        agg_fn("close", "price_date") for agg_fn in (min_by, max_by)
    )
    returns = year_closes.groupBy("ticker").agg(
        relative_change(last_close, first_close).alias("ytd_return")
    )
    return _join_security_details(returns, securities)


def screen_stocks(
    prices: DataFrame, securities: DataFrame, period: Period
) -> DataFrame:
    """Build the screener without ranks, which the reports do not need.

    The year-to-date return runs from a ticker's first to its last close of the latest year, even
    if it stopped trading. Each ticker gets one row per match in `securities`, or one if unmatched.
    """
    recent_prices = _filter_since(prices, period.start).withColumns(
        {
            "in_year": col("price_date") >= lit(period.new_year),
            "in_window": col("price_date") >= lit(period.window_start),
        }
    )
    metrics = _compute_year_metrics(recent_prices, ["ticker"]).withColumns(
        {
            "pct_from_52w_high": relative_change(col("current_close"), col("high_52w")),
            "pct_from_52w_low": relative_change(col("current_close"), col("low_52w")),
        }
    )
    return _join_security_details(metrics, securities)


def fact_stock_screener(
    prices: DataFrame, securities: DataFrame, period: Period
) -> DataFrame:
    """Rank every ticker traded in the latest year by return, with risk metrics and fundamentals."""
    screened = screen_stocks(prices, securities, period)
    return with_ranks(screened, "ytd_return", *RANK_COLUMNS).select(
        "ticker",
        "sector",
        "year_open_close",
        "current_close",
        "ytd_return",
        *RANK_COLUMNS,
        *RISK_COLUMNS,
        "pct_from_52w_high",
        "pct_from_52w_low",
        "avg_dollar_volume",
        *FUNDAMENTAL_COLUMNS,
    )


def build_yearly_screener(
    prices: DataFrame, days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute return, risk, liquidity and ranks as of each year end, in one pass.

    A short year's trailing window extends into earlier years, so a bar can count in several years.
    """
    lookback = calendar.trailing_windows(
        calendar.trading_days(prices),
        calendar.is_period_end("year"),
        max(days, _MAX_DAYS_PER_YEAR),
    )
    year_lookup = lookback.select(
        "price_date",
        year("as_of_date").alias("year"),
        (year("price_date") == year("as_of_date")).alias("in_year"),
        (col("age") < days).alias("in_window"),
    ).filter("in_year OR in_window")
    prices_by_year = prices.drop("year").join(broadcast(year_lookup), "price_date")
    metrics = _compute_year_metrics(prices_by_year, ["ticker", "year"]).drop(
        "year_open_close", "current_close"
    )
    return with_ranks(metrics, "ytd_return", *RANK_COLUMNS, within=["year"]).select(
        "year",
        "ticker",
        "ytd_return",
        *RANK_COLUMNS,
        *RISK_COLUMNS,
        "avg_dollar_volume",
    )


def compute_price_drawdowns(prices: DataFrame, period: Period) -> DataFrame:
    """Compute each close's drawdown from the ticker's running peak within the trailing window."""
    return (
        _filter_since(prices, period.window_start)
        .select("ticker", "price_date", "close")
        .withColumn("peak", _running_peak(col("close"), ["ticker"]))
        .withColumn("drawdown", drawdown(col("close"), col("peak")))
    )
