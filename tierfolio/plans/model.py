"""The model stage: optimize the tiers, backtest them, score investors and publish the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierfolio.operators import investors, weights
from tierfolio.operators.backtest import Backtest
from tierfolio.operators.optimize import solve_min_variance_portfolios
from tierfolio.plans import forecasting
from tierfolio.plans.lake import Lake
from tierfolio.plans.reporting import warn_if_rows
from tierfolio.runtime import materialize, run_concurrently


class ModelRun(NamedTuple):
    """The four published result tables, with their inputs and intermediate results."""

    tables: dict[str, DataFrame]
    features: DataFrame
    tiers: DataFrame
    holdout: forecasting.Holdout
    covariances: DataFrame
    solutions: DataFrame


def _solve_tiers(covariances: DataFrame, tiers: DataFrame) -> DataFrame:
    limits = materialize(weights.build_tier_limits(tiers))
    warn_if_rows("tiers whose bounds cannot be met", limits.filter("NOT feasible"))
    solutions = materialize(solve_min_variance_portfolios(covariances, limits))
    warn_if_rows("failed solves", solutions.filter(col("variance").isNull()))
    return solutions


def optimize_tiers(covariances: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return minimum-variance portfolios in wide format.

    Warns about infeasible tiers and solver failures.
    """
    return _solve_tiers(covariances, tiers).dropna(subset="variance")


def _publish_weights(lake: Lake, solutions: DataFrame, tiers: DataFrame) -> DataFrame:
    portfolios = solutions.dropna(subset="variance").drop("variance")
    tier_weights = lake.results.publish(
        weights.to_long(portfolios), "fact_tier_weights"
    )
    warn_if_rows(
        "tier and asset pairs out of bounds",
        weights.find_bound_breaches(tier_weights, tiers),
    )
    return tier_weights


def publish_optimal_weights(
    lake: Lake, features: DataFrame, tiers: DataFrame, purge_labels: bool = False
) -> DataFrame:
    """Optimize weights on forecast volatility, overwrite `fact_tier_weights` and check bounds."""
    covariances = forecasting.forecast_covariance(features, purge_labels)
    return _publish_weights(lake, _solve_tiers(covariances, tiers), tiers)


def publish_profiles(lake: Lake, questionnaires: DataFrame) -> DataFrame:
    """Overwrite `dim_user_profile` and quarantine questionnaires that cannot be scored."""
    profiles, rejected = run_concurrently(
        lake.spark,
        lambda: lake.results.publish(
            investors.dim_user_profile(questionnaires), "dim_user_profile"
        ),
        lambda: lake.set_aside(
            investors.get_rejected_questionnaires(questionnaires), "questionnaires"
        ),
    )
    warn_if_rows("questionnaires that cannot be scored", rejected)
    return profiles


def _publish_backtest(lake: Lake, backtest: Backtest) -> dict[str, DataFrame]:
    curves, metrics = run_concurrently(
        lake.spark,
        lambda: lake.results.publish(backtest.curves(), "fact_backtest"),
        lambda: lake.results.publish(backtest.metrics(), "fact_metrics"),
    )
    return {"fact_backtest": curves, "fact_metrics": metrics}


def _warn_orphan_profiles(profiles: DataFrame, tier_weights: DataFrame) -> None:
    weight_counts = investors.weight_rows_per_investor(profiles, tier_weights)
    warn_if_rows(
        "investors whose tier has no portfolio",
        weight_counts.filter(col("n_weight_rows") == 0),
    )


def publish_manual_portfolios(
    lake: Lake,
    panel: DataFrame,
    manual_portfolios: DataFrame,
    questionnaires: DataFrame,
) -> dict[str, DataFrame]:
    """Publish the four result tables for manual portfolios, and return the stored tables."""
    portfolios = materialize(weights.normalize_portfolios(manual_portfolios))
    profiles, tier_weights, backtest_tables = run_concurrently(
        lake.spark,
        lambda: publish_profiles(lake, questionnaires),
        lambda: lake.results.publish(weights.to_long(portfolios), "fact_tier_weights"),
        lambda: _publish_backtest(lake, Backtest.of(panel, portfolios)),
    )
    _warn_orphan_profiles(profiles, tier_weights)
    return {
        "dim_user_profile": profiles,
        "fact_tier_weights": tier_weights,
        **backtest_tables,
    }


def run_portfolio_model(
    lake: Lake,
    panel: DataFrame,
    tiers: DataFrame,
    questionnaires: DataFrame,
    purge_labels: bool = False,
    execution_lag: int = 0,
) -> ModelRun:
    """Run the portfolio model on the return panel and publish the four result tables.

    Setting `purge_labels` and an `execution_lag` of 1 removes the two sources of lookahead bias in
    the default settings. No other table is modified.
    """
    features = forecasting.prepare_features(panel)

    def optimize_and_backtest() -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
        covariances = forecasting.forecast_covariance(features, purge_labels)
        solutions = _solve_tiers(covariances, tiers)
        tier_weights = _publish_weights(lake, solutions, tiers)
        backtest = Backtest.of(
            features, weights.to_wide(tier_weights), execution_lag=execution_lag
        )
        published = {
            "fact_tier_weights": tier_weights,
            **_publish_backtest(lake, backtest),
        }
        return published, covariances, solutions

    profiles, (published, *intermediates), holdout = run_concurrently(
        lake.spark,
        lambda: publish_profiles(lake, questionnaires),
        optimize_and_backtest,
        lambda: forecasting.evaluate_holdout(features, lake.model_reports),
    )
    _warn_orphan_profiles(profiles, published["fact_tier_weights"])
    tables = {"dim_user_profile": profiles, **published}
    return ModelRun(tables, features, tiers, holdout, *intermediates)
