"""Equity curves and summary performance metrics computed from daily returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    product,
    stddev_samp,
    try_divide,
    when,
)

from tierfolio.domain import TRADING_DAYS_PER_YEAR
from tierfolio.functions.numeric import annualize, drawdown


def compute_equity_curves(
    returns: DataFrame, partition_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Add `equity` (cumulative growth of one unit) and `drawdown` per `partition_cols` group.

    The running peak starts at the first day's equity, so a first-day loss is not a drawdown.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    curves = returns.withColumn(
        "equity", product(col("daily_return") + 1).over(running_window)
    )
    return curves.withColumn(
        "drawdown", drawdown(col("equity"), F.max("equity").over(running_window))
    )


def compound_returns(return_col: str) -> Column:
    """Compound daily returns into the cumulative return for the period."""
    return product(col(return_col) + 1) - 1


def performance_aggregates(date_col: str) -> list[Column]:
    """Return aggregate metrics for one equity curve. The Sharpe ratio uses a zero risk-free rate."""
    final_equity = max_by("equity", date_col)
    annual_return = when(
        final_equity >= 0, F.pow(final_equity, TRADING_DAYS_PER_YEAR / count("*")) - 1
    )
    annual_vol = annualize(stddev_samp("daily_return"))
    return [
        count("*").alias("n_days"),
        (final_equity - 1).alias("cumulative_return"),
        annual_return.alias("annualized_return"),
        annual_vol.alias("annualized_vol"),
        try_divide(annual_return, annual_vol).alias("sharpe_ratio"),
        F.min("drawdown").alias("max_drawdown"),
    ]


def compute_buy_and_hold_metrics(returns: DataFrame) -> DataFrame:
    """Compute return, volatility, Sharpe ratio and max drawdown over each ticker's full history."""
    curves = compute_equity_curves(returns, ["ticker"], "price_date")
    return curves.groupBy("ticker").agg(*performance_aggregates("price_date"))
