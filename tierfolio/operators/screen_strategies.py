"""Backtest the screener as a strategy that is rebalanced at every month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    first,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    stack,
    trunc,
    when,
    year,
)

from tierfolio.functions.numeric import relative_change
from tierfolio.operators.backtest import COST_RATE
from tierfolio.runtime import materialize

_PERIOD_KEY = ["strategy", "period"]


def build_monthly_screens(prices: DataFrame) -> DataFrame:
    """Compute `ytd_return` for each ticker with a positive close on a month's last trading day.

    `period` numbers these rebalance dates. `held_return` runs to the ticker's last close on or
    before the next rebalance date, so delisted stocks are included; it is null in the last period.
    """
    monthly_prices = materialize(
        prices.filter(col("close") > 0)
        .groupBy("ticker", trunc("price_date", "month").alias("month"))
        .agg(
            F.max("price_date").alias("last_date"),
            min_by("close", "price_date").alias("first_close"),
            max_by("close", "price_date").alias("close"),
        )
    )
    month_window = Window.orderBy("month")
    calendar = (
        monthly_prices.groupBy("month")
        .agg(F.max("last_date").alias("rebal_date"))
        .withColumn("period", row_number().over(month_window))
        .withColumn("next_month", lead("month").over(month_window))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    ytd_window = Window.partitionBy("ticker", year("month")).orderBy("month")
    has_next_month = lead("month").over(ticker_window) == col("next_month")
    exit_close = when(has_next_month, lead("close").over(ticker_window)).when(
        col("next_month").isNotNull(), col("close")
    )
    return (
        monthly_prices.join(broadcast(calendar), "month")
        .withColumn("held_return", relative_change(exit_close, col("close")))
        .withColumn(
            "ytd_return",
            relative_change(col("close"), first("first_close").over(ytd_window)),
        )
        .filter(col("last_date") == col("rebal_date"))
        .select("rebal_date", "period", "ticker", "close", "ytd_return", "held_return")
    )


def backtest_screens(
    screens: DataFrame, picks: int = 10, cost_rate: float = COST_RATE
) -> DataFrame:
    """Backtest monthly equal-weight portfolios of the top `picks`, bottom `picks` and all stocks."""
    eligible = screens.dropna(subset="held_return")

    def select_holdings(order_by: Column, strategy: str) -> DataFrame:
        # Spark also applies the rank limit within each task, before the shuffle.
        rank = row_number().over(
            Window.partitionBy("period").orderBy(order_by, "ticker")
        )
        selected = eligible.withColumn("place", rank).filter(col("place") <= picks)
        return selected.drop("place").withColumn("strategy", lit(strategy))

    holdings = (
        eligible.withColumn("strategy", lit("all"))
        .union(select_holdings(desc("ytd_return"), "gainers"))
        .union(select_holdings(asc("ytd_return"), "losers"))
    )
    period_returns = materialize(
        holdings.groupBy(*_PERIOD_KEY, "rebal_date").agg(
            count("*").alias("n_holdings"), avg("held_return").alias("gross_return")
        )
    )
    strategy_window = Window.partitionBy("strategy").orderBy("period")
    return (
        period_returns.join(
            _compute_turnover(holdings.join(broadcast(period_returns), _PERIOD_KEY)),
            _PERIOD_KEY,
        )
        .withColumn("turnover", when(col("period") > 1, col("turnover")).otherwise(0.0))
        .withColumn("net_return", col("gross_return") - cost_rate * col("turnover"))
        .withColumn("equity", product(col("net_return") + 1).over(strategy_window))
        .drop("period")
    )


def _compute_turnover(holdings: DataFrame) -> DataFrame:
    """Sum the absolute differences between target weights and the prior period's drifted weights."""
    target_weight = 1 / col("n_holdings")
    drifted_weight = (
        target_weight * (1 + col("held_return")) / (1 + col("gross_return"))
    )
    trades = stack(
        lit(2), col("period"), target_weight, col("period") + 1, -drifted_weight
    )
    return (
        holdings.select("strategy", "ticker", trades.alias("period", "amount"))
        .groupBy(*_PERIOD_KEY, "ticker")
        .agg(F.abs(F.sum("amount")).alias("traded"))
        .groupBy(*_PERIOD_KEY)
        .agg(F.sum("traded").alias("turnover"))
    )
