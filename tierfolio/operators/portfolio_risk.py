"""Portfolio risk: historical stress tests and alerts for holdings that breach their weight bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    product,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tierfolio.domain import BENCHMARK, BENCHMARK_CURVE_NAME, BENCHMARK_TIER_KEY
from tierfolio.operators.panel import pivot_complete_days
from tierfolio.operators.weights import (
    ASSET_COLUMNS,
    BOUND_TOLERANCE,
    get_effective_bounds,
    excess,
)
from tierfolio.runtime import spread

HORIZONS = (1, 21, 126)
# The tail is the worst 1 / TAIL_DIVISOR of the scenarios.
TAIL_DIVISOR = 20


def run_stress_test(
    panel: DataFrame, portfolios: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Simulate holding each tier's latest portfolio and the benchmark over every historical window.

    `portfolios` is in wide format. Per tier and horizon, `value_at_risk` is the highest return in
    the worst 5% of scenarios, and `expected_shortfall` is the mean of that tail. The scenario count
    is bounded by the calendar, so scenarios are broadcast as arrays, which avoids materializing a
    row per tier and scenario.
    """
    latest_weights = max_by(struct("tier_name", *ASSET_COLUMNS), "rebal_date").alias(
        "newest"
    )
    benchmark = panel.sparkSession.range(1).select(
        lit(BENCHMARK_TIER_KEY),
        lit(BENCHMARK_CURVE_NAME),
        *(lit(float(asset == BENCHMARK.lower())) for asset in ASSET_COLUMNS),
    )
    latest_portfolios = (
        portfolios.groupBy("tier_key")
        .agg(latest_weights)
        .select("tier_key", "newest.*")
        .union(benchmark)
    )

    def compute_portfolio_return(growth: Column) -> Column:
        return sum(col(asset) * growth[asset] for asset in ASSET_COLUMNS) - 1

    n_scenarios = array_size("scenarios").cast("bigint")
    tail_size = ceil(n_scenarios / TAIL_DIVISOR).cast("int")
    worst_return = array_min("tail")
    value_at_risk = array_max("tail")
    tail_mean = (
        aggregate("tail", lit(0.0), lambda total, value: total + value) / tail_size
    )
    return (
        spread(latest_portfolios, "tier_key")
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .join(broadcast(_build_scenarios(panel, horizons)), "horizon_days")
        .withColumn(
            "tail",
            F.slice(
                sort_array(transform("scenarios", compute_portfolio_return)),
                1,
                tail_size,
            ),
        )
        .select(
            "tier_key",
            "tier_name",
            "horizon_days",
            n_scenarios.alias("n_scenarios"),
            worst_return.alias("worst_return"),
            value_at_risk.alias("value_at_risk"),
            # Clamp the mean: with equal returns, rounding error could push it outside the tail's range.
            least(greatest(tail_mean, worst_return), value_at_risk).alias(
                "expected_shortfall"
            ),
        )
    )


def _build_scenarios(panel: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """For each horizon, collect asset growth over every rolling window of that many complete days."""

    def build_scenario(horizon_days: int) -> Column:
        window = Window.orderBy("price_date").rowsBetween(1 - horizon_days, 0)
        growth = (
            product(col(asset) + 1).over(window).alias(asset) for asset in ASSET_COLUMNS
        )
        full_window_growth = when(
            count("*").over(window) == horizon_days, struct(*growth)
        )
        return struct(
            lit(horizon_days).alias("horizon_days"), full_window_growth.alias("growth")
        )

    scenarios = pivot_complete_days(panel).select(
        array(*map(build_scenario, horizons)).alias("runs")
    )
    by_horizon = scenarios.select(inline("runs")).dropna().groupBy("horizon_days")
    return by_horizon.agg(collect_list("growth").alias("scenarios"))


def build_rebalancing_alerts(
    holdings: DataFrame, tiers: DataFrame, tolerance: float = BOUND_TOLERANCE
) -> DataFrame:
    """Return one alert per contiguous period that a position in `Backtest.holdings` is out of bounds.

    `cause` is `target` if the active portfolio was already out of bounds at rebalance, and `drift`
    otherwise. `cleared_date` is null while the breach is ongoing.
    """
    # Joining on tier alone preserves the backtest's partitioning of the daily rows.
    # A shuffle hash join avoids the extra sort of a sort-merge join.
    bounds_entry = struct("ticker", struct("min_weight", "max_weight"))
    bounds = (
        get_effective_bounds(tiers)
        .groupBy("tier_key")
        .agg(map_from_entries(collect_list(bounds_entry)).alias("bounds"))
    )
    holding_window = Window.partitionBy("tier_key", "ticker").orderBy("date")
    is_breach = col("breach")
    is_new_rebalance = (
        ~lag("rebal_date").over(holding_window).eqNullSafe(col("rebal_date"))
    )
    flagged_holdings = (
        holdings.join(spread(bounds, "tier_key").hint("shuffle_hash"), "tier_key")
        .withColumn("bounds", try_element_at("bounds", col("ticker")))
        .select(*holdings.columns, "bounds.*")
        .withColumns(
            {"excess": excess(), "breach": (excess() > tolerance).eqNullSafe(True)}
        )
        .withColumn("bought_so", when(is_new_rebalance, is_breach))
        .withColumns(
            {
                "spell": count_if(~is_breach).over(
                    holding_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "in_spell": is_breach | lag("breach").over(holding_window),
                "bought_so": last("bought_so", ignorenulls=True).over(holding_window),
            }
        )
    )
    return (
        flagged_holdings.filter("in_spell")
        .groupBy("tier_key", "ticker", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max(when(~is_breach, col("date"))).alias("cleared_date"),
            count_if(is_breach).alias("n_days"),
            F.max("excess").alias("worst_excess"),
            when(min_by("bought_so", "date"), "target")
            .otherwise("drift")
            .alias("cause"),
        )
        .drop("spell")
    )
