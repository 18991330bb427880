"""Backtest portfolios with transaction costs and weight drift between rebalances.

There is no loop over days. An asset's growth between two days is the ratio of its cumulative
levels, so daily holdings are derived directly from the latest target weights. Portfolios are
shuffled once, by tier, while they still have one row per rebalance. Exploding to daily rows,
joining the broadcast market table and computing curves and metrics need no further shuffle. The
partition count scales with the number of daily rows, so that sorting them does not spill.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    nullif,
    product,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tierfolio.domain import (
    BENCHMARK,
    BENCHMARK_CURVE_NAME,
    BENCHMARK_METRICS_NAME,
    BENCHMARK_TIER_KEY,
    TIER_NAMES,
)
from tierfolio.operators.calendar import date_ordered_window
from tierfolio.operators.panel import pivot_complete_days
from tierfolio.operators.performance import (
    compound_returns,
    compute_equity_curves,
    performance_aggregates,
)
from tierfolio.operators.weights import ASSET_COLUMNS, to_long
from tierfolio.runtime import materialize, spread

# Ten basis points per unit of turnover.
COST_RATE = 0.001
CURVE_COLUMNS = ("date", "daily_return", "equity", "drawdown", "tier_key", "tier_name")

# `tier_name` is part of the key so that filters on it are pushed down to the portfolios.
_TIER_COLUMNS = ("tier_key", "tier_name")
_UNKNOWN_SORT_KEY = 9


def _sum_over_assets(sql_template: str) -> Column:
    return expr(" + ".join(sql_template.format(asset=asset) for asset in ASSET_COLUMNS))


def _per_asset_struct(expression: Callable[[str], Column]) -> Column:
    return struct(*(expression(asset).alias(asset) for asset in ASSET_COLUMNS))


def market_days(panel: DataFrame) -> DataFrame:
    """Build the market table: one row per date with returns for all assets, indexed by `day`.

    `level` is each asset's cumulative growth through the previous day. A return of -1 would zero
    it permanently, so such returns are excluded from the product and counted in `wipeouts`.
    """
    prior_days = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)

    def cumulative_growth(asset: str) -> Column:
        return coalesce(
            product(nullif(col(asset) + 1, lit(0))).over(prior_days), lit(1.0)
        )

    return pivot_complete_days(panel).select(
        col("price_date").alias("date"),
        lag("price_date").over(date_ordered_window()).alias("previous_date"),
        row_number().over(date_ordered_window()).alias("day"),
        count("*").over(Window.partitionBy()).cast("int").alias("final_day"),
        _per_asset_struct(col).alias("returns"),
        _per_asset_struct(cumulative_growth).alias("level"),
        _per_asset_struct(
            lambda asset: count_if(col(asset) == -1).over(prior_days)
        ).alias("wipeouts"),
    )


def _with_drifted_weights(df: DataFrame, purchase_col: str) -> DataFrame:
    """Add one column per asset with the target weight in `purchase_col` drifted to the row's day."""

    def position_value(asset: str) -> Column:
        growth = f"try_divide(level.{asset}, {purchase_col}.level.{asset})"
        no_wipeout = f"wipeouts.{asset} = {purchase_col}.wipeouts.{asset}"
        return expr(f"{purchase_col}.target.{asset} * if({no_wipeout}, {growth}, 0)")

    total_value = _sum_over_assets("{asset}")
    positions = df.withColumns(
        {asset: position_value(asset) for asset in ASSET_COLUMNS}
    )
    return positions.withColumns(
        {asset: try_divide(asset, total_value) for asset in ASSET_COLUMNS}
    )


def _with_benchmark(portfolios: DataFrame) -> DataFrame:
    """Add a buy-and-hold benchmark tier starting on the earliest rebalance date of any tier."""
    first_rebalance = portfolios.agg(F.min("rebal_date").alias("rebal_date")).dropna()
    benchmark = first_rebalance.withColumns(
        {
            "tier_key": lit(BENCHMARK_TIER_KEY).cast("bigint"),
            "tier_name": lit(BENCHMARK_CURVE_NAME),
            **{
                asset: lit(float(asset == BENCHMARK.lower())) for asset in ASSET_COLUMNS
            },
        }
    )
    return portfolios.select(*benchmark.columns).unionByName(benchmark)


@dataclass(frozen=True)
class Backtest:
    """A backtest of fully invested, wide-format `portfolios`. Create one with `Backtest.of`."""

    market: DataFrame
    portfolios: DataFrame
    cost_rate: float
    execution_lag: int

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        portfolios: DataFrame,
        cost_rate: float = COST_RATE,
        execution_lag: int = 0,
    ) -> "Backtest":
        """Create a backtest from a returns panel and target portfolios.

        Trades execute on the first trading day at least `execution_lag` calendar days after the
        rebalance date. With no lag, a portfolio earns the return of the day it was selected.
        """
        return cls(
            materialize(market_days(panel)), portfolios, cost_rate, execution_lag
        )

    @cached_property
    def _tier_days(self) -> int:
        """Upper bound on the number of (tier, day) rows that the portfolios expand to."""
        return (
            self.portfolios.select("tier_key").distinct().count() * self.market.count()
        )

    def _purchases(self, portfolios: DataFrame) -> DataFrame:
        """As-of join each portfolio to its trade date's market data, implemented as an equi-join."""
        range_start = coalesce(date_add("previous_date", 1), "date")
        session_lookup = self.market.withColumn(
            "due", explode(sequence(range_start, "date"))
        )
        first_date = self.market.select(F.min("date")).scalar()
        due_date = greatest(date_add("rebal_date", self.execution_lag), first_date)
        purchase = struct(_per_asset_struct(col).alias("target"), "level", "wipeouts")
        joined = portfolios.withColumn("due", due_date).join(
            broadcast(session_lookup), "due"
        )
        return joined.withColumn("purchase", purchase)

    def _periods(self, portfolios: DataFrame, expected_rows: int = 0) -> DataFrame:
        """Return one row per holding period of at least one day, with its turnover and cost."""
        tier_window = Window.partitionBy(*_TIER_COLUMNS).orderBy("rebal_date")
        periods = (
            self._purchases(spread(portfolios, "tier_key", expected_rows=expected_rows))
            .withColumn(
                "last_day", coalesce(lead("day").over(tier_window) - 1, "final_day")
            )
            .filter(col("last_day") >= col("day"))
            .withColumn("previous", lag("purchase").over(tier_window))
        )
        traded_weight = _sum_over_assets("abs(purchase.target.{asset} - {asset})")
        turnover = when(col("previous").isNull(), 0.0).otherwise(traded_weight)
        return _with_drifted_weights(periods, "previous").select(
            *_TIER_COLUMNS,
            "rebal_date",
            col("date").alias("trade_date"),
            col("day").alias("first_day"),
            "last_day",
            "purchase",
            turnover.alias("turnover"),
            (turnover * self.cost_rate).alias("cost"),
        )

    def _days(self, portfolios: DataFrame, rows_per_day: int = 1) -> DataFrame:
        """Return one row per tier and day, with start-of-day weights.

        Partitions are sized for the caller to expand each row into `rows_per_day` rows.
        """
        days = self._periods(portfolios, self._tier_days * rows_per_day).withColumn(
            "day", explode(sequence("first_day", "last_day"))
        )
        return _with_drifted_weights(
            days.join(broadcast(self.market), "day"), "purchase"
        )

    def _curves(self) -> DataFrame:
        # Report the benchmark's returns unchanged, even after a total loss.
        gross_return = when(
            col("tier_key") == BENCHMARK_TIER_KEY, col(f"returns.{BENCHMARK.lower()}")
        ).otherwise(_sum_over_assets("{asset} * returns.{asset}"))
        cost = when(col("day") == col("first_day"), col("cost")).otherwise(0.0)
        returns = self._days(_with_benchmark(self.portfolios)).select(
            *_TIER_COLUMNS,
            "date",
            gross_return.alias("gross_return"),
            (gross_return - cost).alias("daily_return"),
        )
        return compute_equity_curves(returns, _TIER_COLUMNS, "date")

    def trades(self) -> DataFrame:
        """Return each rebalance's turnover against drifted holdings, and its transaction cost.

        The initial purchase incurs no cost.
        """
        periods = self._periods(self.portfolios)
        return periods.select(
            "tier_key", "rebal_date", "trade_date", "turnover", "cost"
        )

    def holdings(self) -> DataFrame:
        """Return start-of-day weights per tier, date and asset."""
        days = self._days(self.portfolios, rows_per_day=len(ASSET_COLUMNS))
        wide = days.select("tier_key", "date", "rebal_date", *ASSET_COLUMNS)
        return to_long(wide).select(
            "tier_key", "date", "ticker", "rebal_date", "weight"
        )

    def curves(self) -> DataFrame:
        """Return daily net return, equity and drawdown for each tier and the cost-free benchmark."""
        return self._curves().select(*CURVE_COLUMNS)

    def metrics(self) -> DataFrame:
        """Compute return, risk and cost drag for each equity curve, with a display sort key."""
        aggregates = (
            self._curves()
            .groupBy(*_TIER_COLUMNS)
            .agg(
                *performance_aggregates("date"),
                compound_returns("gross_return").alias("cum_gross"),
            )
        )
        display_name = when(
            col("tier_key") == BENCHMARK_TIER_KEY, BENCHMARK_METRICS_NAME
        ).otherwise(col("tier_name"))
        position = array_position(
            lit([*TIER_NAMES, BENCHMARK_METRICS_NAME]), display_name
        ).cast("int")
        return aggregates.select(
            "tier_key",
            display_name.alias("tier_name"),
            "cumulative_return",
            "cum_gross",
            "annualized_return",
            "annualized_vol",
            "sharpe_ratio",
            "max_drawdown",
            (col("cum_gross") - col("cumulative_return")).alias("cost_drag"),
            when(position > 0, position).otherwise(_UNKNOWN_SORT_KEY).alias("sort_key"),
        )
