"""Normalize and reshape portfolio weights, and validate them against tier bounds.

Portfolios have two formats. Wide format has `tier_key`, `tier_name`, `rebal_date` and one
column per asset; long format has `ticker` and `weight` in place of the asset columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from tierfolio.domain import ASSETS

ASSET_COLUMNS = tuple(asset.lower() for asset in ASSETS)
PORTFOLIO_KEY = ("rebal_date", "tier_key", "tier_name")
BOUND_TOLERANCE = 1e-4
# Round sums and differences of weights to this precision to ignore floating-point error.
_DECIMALS = 9


def normalize_portfolios(portfolios: DataFrame) -> DataFrame:
    """Normalize manual wide-format portfolios to be long-only and fully invested.

    Null and negative weights become 0, and all-zero portfolios are dropped. Weights are rescaled
    to sum to 1, so both percentages and fractions are accepted. Portfolios are deduplicated by tier
    and date, and each tier keeps its lexicographically smallest name.
    """
    deduplicated = portfolios.groupBy("tier_key", "rebal_date").agg(
        F.min("tier_name").alias("tier_name"),
        F.max(struct(*ASSET_COLUMNS)).alias("weights"),
    )
    tier_name = F.min("tier_name").over(Window.partitionBy("tier_key"))
    with_tier_name = deduplicated.select(
        "rebal_date", "tier_key", tier_name.alias("tier_name"), "weights.*"
    )
    long_only = with_tier_name.withColumns(
        {asset: greatest(asset, lit(0.0)) for asset in ASSET_COLUMNS}
    )
    total = sum(map(col, ASSET_COLUMNS))
    return long_only.filter(total > 0).select(
        *PORTFOLIO_KEY,
        *(try_divide(asset, total).alias(asset) for asset in ASSET_COLUMNS)
    )


def to_long(portfolios: DataFrame) -> DataFrame:
    """Unpivot each wide-format row to five (`ticker`, `weight`) rows, including zero weights."""
    id_cols = [name for name in portfolios.columns if name not in ASSET_COLUMNS]
    # Unlike `unpivot`, a generator preserves partitioning, which avoids a downstream shuffle.
    stack_args = (arg for asset in ASSETS for arg in (lit(asset), col(asset.lower())))
    return portfolios.select(
        *id_cols, stack(lit(len(ASSETS)), *stack_args).alias("ticker", "weight")
    )


def to_wide(weights: DataFrame) -> DataFrame:
    """Pivot long-format weights to one row per portfolio. Missing assets get weight 0."""
    return weights.groupBy(*PORTFOLIO_KEY).agg(
        *(
            F.sum(when(col("ticker") == asset, col("weight")).otherwise(0.0)).alias(
                column
            )
            for asset, column in zip(ASSETS, ASSET_COLUMNS, strict=True)
        )
    )


def get_effective_bounds(tiers: DataFrame) -> DataFrame:
    """Return the strictest `min_weight` and `max_weight` for each tier and ticker."""
    return tiers.groupBy("tier_key", "ticker").agg(
        F.min("tier_name").alias("tier_name"),
        F.max("min_weight").alias("min_weight"),
        F.min("max_weight").alias("max_weight"),
    )


def build_tier_limits(tiers: DataFrame) -> DataFrame:
    """Return one row per tier with a `feasible` flag and `lower` and `upper` bound vectors.

    A tier is feasible if all five assets have valid bounds that a fully invested portfolio can
    satisfy. The vectors follow the order of `ASSETS`, regardless of input row order.
    """
    min_weight = col("min_weight")
    max_weight = col("max_weight")
    has_bounds = min_weight.isNotNull() & max_weight.isNotNull()

    def sum_bounds(bound: Column) -> Column:
        return F.round(F.sum(when(has_bounds, bound).otherwise(0.0)), _DECIMALS)

    def build_bound_vector(bound: Column) -> Column:
        return array(*(F.max(when(col("ticker") == asset, bound)) for asset in ASSETS))

    all_bounds_valid = count_if(
        col("ticker").isin(*ASSETS) & (min_weight <= max_weight)
    ) == len(ASSETS)
    return (
        get_effective_bounds(tiers)
        .groupBy("tier_key")
        .agg(
            F.min("tier_name").alias("tier_name"),
            count_if(has_bounds).alias("n_assets"),
            sum_bounds(min_weight).alias("min_sum"),
            sum_bounds(max_weight).alias("max_sum"),
            (
                all_bounds_valid
                & (sum_bounds(min_weight) <= 1)
                & (sum_bounds(max_weight) >= 1)
            ).alias("feasible"),
            build_bound_vector(min_weight).alias("lower"),
            build_bound_vector(max_weight).alias("upper"),
        )
    )


def get_tier_feasibility(tiers: DataFrame) -> DataFrame:
    """Return the feasibility report from `build_tier_limits`, without the bound vectors."""
    return build_tier_limits(tiers).drop("lower", "upper")


def excess() -> Column:
    """Return how far `weight` is outside [`min_weight`, `max_weight`], or null if both are null."""
    weight = col("weight")
    breach_amount = greatest(col("min_weight") - weight, weight - col("max_weight"))
    return F.round(breach_amount, _DECIMALS)


def find_bound_breaches(
    weights: DataFrame, tiers: DataFrame, tolerance: float = BOUND_TOLERANCE
) -> DataFrame:
    """Summarize bound breaches above `tolerance` in long-format `weights`, by tier and ticker."""
    return (
        weights.join(
            get_effective_bounds(tiers).drop("tier_name"), ["tier_key", "ticker"]
        )
        .withColumn("excess", excess())
        .filter(col("excess") > tolerance)
        .groupBy("tier_key", "ticker")
        .agg(
            count("*").alias("n_breaches"),
            F.min("rebal_date").alias("first_breach"),
            F.max("excess").alias("worst_excess"),
        )
    )
