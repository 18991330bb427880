"""Evaluate volatility forecasts and select the model or the baseline for each ticker.

Scored DataFrames have the columns `ticker`, `target`, `baseline` and `prediction`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
)

from tierfolio.operators.features import (
    BASELINE,
    FEATURES,
    LABEL,
    has_features,
    is_complete,
)
from tierfolio.operators.vol_model import VolatilityModel

POOLED = "POOLED"
_FORECASTS = {"base": "baseline", "model": "prediction"}
_FORECAST_NAMES = tuple(_FORECASTS)


def _error_sums(scored: DataFrame, forecasts: Sequence[str], *keys: str) -> DataFrame:
    errors = {name: col(_FORECASTS[name]) - col("target") for name in forecasts}
    return scored.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.sum("target").alias("target"),
        *(
            F.sum(error * error).alias(f"{name}_squared")
            for name, error in errors.items()
        ),
        *(
            F.sum(F.abs(error)).alias(f"{name}_absolute")
            for name, error in errors.items()
        ),
    )


def _error_means(forecasts: Sequence[str]) -> list[Column]:
    metrics = [col("n_rows"), try_divide("target", "n_rows").alias("mean_vol")]
    for name in forecasts:
        metrics.append(
            sqrt(try_divide(f"{name}_squared", "n_rows")).alias(f"{name}_rmse")
        )
        metrics.append(try_divide(f"{name}_absolute", "n_rows").alias(f"{name}_mae"))
    return metrics


def _errors_with_rollup(scored: DataFrame, forecasts: Sequence[str]) -> DataFrame:
    """Compute per-ticker and pooled error metrics. The rollup runs only on the per-ticker sums."""
    sums = _error_sums(scored, forecasts, "ticker")
    rolled_up = sums.rollup("ticker").agg(
        (grouping("ticker") == 1).alias("pooled"),
        *(F.sum(name).alias(name) for name in sums.columns[1:]),
    )
    ticker = when(col("pooled"), POOLED).otherwise(col("ticker"))
    return rolled_up.select(ticker.alias("ticker"), "pooled", *_error_means(forecasts))


def improvement(metric: str) -> Column:
    """Return the model's percent reduction in `rmse` or `mae`, or 0 if the baseline error is 0."""
    base_error = col(f"base_{metric}")
    model_error = col(f"model_{metric}")
    return coalesce(try_divide((base_error - model_error) * 100, base_error), lit(0.0))


def baseline_errors(features: DataFrame) -> DataFrame:
    """Compute per-ticker and pooled errors for the trailing volatility baseline."""
    scored = features.filter(is_complete()).select(
        "ticker", col(LABEL).alias("target"), col(BASELINE).alias("baseline")
    )
    return _errors_with_rollup(scored, ["base"])


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Compare model and baseline errors, per ticker and pooled, with the model's normalized RMSE."""
    mean_vol = when(col("mean_vol") > 0, col("mean_vol"))
    return _errors_with_rollup(scored, _FORECAST_NAMES).withColumns(
        {
            "improvement_pct": improvement("rmse"),
            "normalized_error": col("model_rmse") / mean_vol,
        }
    )


def overall_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the overall model and baseline errors and the percent improvements."""
    improvements = {
        f"{metric}_improvement_pct": improvement(metric) for metric in ("rmse", "mae")
    }
    return (
        _error_sums(scored, _FORECAST_NAMES)
        .select(*_error_means(_FORECAST_NAMES))
        .withColumns(improvements)
    )


def hybrid_forecast(
    features: DataFrame, scored: DataFrame, model: VolatilityModel
) -> DataFrame:
    """Forecast from each ticker's latest features, using the model only if it beat baseline RMSE."""
    latest_features = (
        features.filter(has_features())
        .groupBy("ticker")
        .agg(
            F.max("price_date").alias("as_of_date"),
            *(max_by(name, "price_date").alias(name) for name in FEATURES),
        )
    )
    metrics = _error_sums(scored, _FORECAST_NAMES, "ticker").select(
        "ticker", *_error_means(_FORECAST_NAMES)
    )
    use_model = col("model_rmse") < col("base_rmse")
    return latest_features.join(metrics, "ticker", "left").select(
        "ticker",
        "as_of_date",
        BASELINE,
        coalesce("n_rows", lit(0)).alias("n_test"),
        "base_rmse",
        "model_rmse",
        when(use_model, "ml").otherwise("baseline").alias("source"),
        when(use_model, model.forecast()).otherwise(col(BASELINE)).alias("vol_hat"),
    )
