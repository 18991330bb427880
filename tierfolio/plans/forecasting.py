"""Build and validate volatility, correlation and covariance forecasts from features.

Each step is materialized once in shared storage, because its checks and downstream steps reuse it.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, when

from tierfolio.domain import ASSETS
from tierfolio.operators import correlation, evaluation, schedule
from tierfolio.operators.features import assign_train_test_split, add_vol_features
from tierfolio.operators.model_checks import check_matrices
from tierfolio.operators.vol_model import VolatilityModel
from tierfolio.operators.walk_forward import (
    forecast_trailing_volatility,
    run_walk_forward,
)
from tierfolio.plans.reporting import DataError, report, warn_if_dates
from tierfolio.runtime import materialize, run_concurrently


class Holdout(NamedTuple):
    """A model fitted on the training period, and its predictions for the later test period."""

    model: VolatilityModel
    scored: DataFrame


def _collect_dates_where(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("rebal_date"))))


def prepare_features(returns: DataFrame) -> DataFrame:
    """Compute and materialize features. They include returns, so also serve as the return panel."""
    return materialize(add_vol_features(returns))


def evaluate_holdout(features: DataFrame, reports_dir: str) -> Holdout:
    """Fit and score on a chronological split, writing errors and importances to `reports_dir`."""
    split = assign_train_test_split(features)
    model = VolatilityModel.fit(split.filter(col("split") == "train"))
    scored = materialize(model.score(split.filter(col("split") == "test")))
    importance_cols = {
        f"{name}_importance": lit(importance)
        for name, importance in model.importances()
    }
    report(
        "holdout",
        evaluation.overall_errors(scored).withColumns(importance_cols),
        reports_dir,
    )
    return Holdout(model, scored)


def get_forecast_dates(features: DataFrame, purge_labels: bool = False) -> list[date]:
    """Return the monthly rebalance dates with enough data to forecast, and warn about the rest."""
    coverage = schedule.compute_forecast_coverage(features, purge_labels)
    is_forecastable = col("status").isin(*schedule.FORECASTABLE_STATUSES)
    dates, skipped = coverage.agg(
        _collect_dates_where(is_forecastable), _collect_dates_where(~is_forecastable)
    ).first()
    warn_if_dates("dates skipped for too few training rows or a missing asset", skipped)
    return dates


def forecast_volatility(
    features: DataFrame, dates: Sequence[date], purge_labels: bool = False
) -> DataFrame:
    """Run the walk-forward fits and verify that every asset has a forecast on every date."""
    forecasts = materialize(run_walk_forward(features, dates, purge_labels))
    if forecasts.count() != len(dates) * len(ASSETS):
        raise DataError("a rebalance date lacks the forecast of an asset")
    return forecasts


def estimate_correlation(features: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Estimate asset correlations with shrinkage, and warn about `dates` with no usable window."""
    matrices = materialize(correlation.asset_correlation(features, dates))
    (estimated_dates,) = matrices.agg(collect_set("rebal_date")).first()
    warn_if_dates(
        "dates skipped for a gap or constant in the window",
        set(dates) - set(estimated_dates),
    )
    return matrices


def estimate_trailing_covariance(features: DataFrame) -> DataFrame:
    """Estimate covariance matrices from trailing volatility, without fitting a model."""
    correlations = estimate_correlation(features, get_forecast_dates(features))
    return correlation.covariance(correlations, forecast_trailing_volatility(features))


def forecast_covariance(features: DataFrame, purge_labels: bool = False) -> DataFrame:
    """Build covariance matrices from forecast volatility, and warn about invalid matrices."""
    dates = get_forecast_dates(features, purge_labels)
    correlations, volatilities = run_concurrently(
        features.sparkSession,
        lambda: estimate_correlation(features, dates),
        lambda: forecast_volatility(features, dates, purge_labels),
    )
    covariances = materialize(correlation.covariance(correlations, volatilities))
    check_results = check_matrices(covariances).agg(
        _collect_dates_where(~(col("diagonal_ok") & col("psd"))),
        _collect_dates_where(col("n_nonpositive_vols") > 0),
    )
    invalid_matrix_dates, nonpositive_vol_dates = check_results.first()
    warn_if_dates("dates with an unsound matrix", invalid_matrix_dates)
    warn_if_dates("dates with a forecast of 0 or less", nonpositive_vol_dates)
    return covariances
