"""Report model run diagnostics and measure the impact of lookahead bias."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from tierfolio.operators import evaluation, investors, schedule, weights
from tierfolio.operators.backtest import Backtest
from tierfolio.operators.model_checks import EIGENVALUE_TOLERANCE, check_matrices
from tierfolio.plans import forecasting
from tierfolio.plans.lake import Lake
from tierfolio.plans.model import ModelRun, optimize_tiers
from tierfolio.runtime import run_concurrently

COMPARISON_METRICS = (
    "cumulative_return",
    "annualized_return",
    "annualized_vol",
    "sharpe_ratio",
    "max_drawdown",
)
_METRIC_TYPES = {
    "n": "bigint",
    "baseline": "double",
    "model": "double",
    "improvement_pct": "double",
}


def publish_model_report(lake: Lake, run: ModelRun) -> DataFrame:
    """Overwrite `model_run_report` with diagnostics for `run`.

    Covers forecast errors, feature importances, date coverage, check failures and table row counts.
    """
    errors = evaluation.forecast_errors(run.holdout.scored)
    sections = [
        _build_section(
            errors,
            metric,
            col("ticker"),
            n=col("n_rows"),
            baseline=col(f"base_{metric}"),
            model=col(f"model_{metric}"),
            improvement_pct=evaluation.improvement(metric),
        )
        for metric in ("rmse", "mae")
    ]
    importances = run.holdout.model.importance_table(lake.spark)
    date_counts = (
        schedule.compute_forecast_coverage(run.features).groupBy("status").count()
    )
    sections += [
        _build_section(
            importances, "importance", col("feature"), model=col("importance")
        ),
        _build_section(date_counts, "dates", col("status"), n=col("count")),
    ]
    for section, datasets in (
        ("tables", run.tables),
        ("checks", _get_check_failures(run)),
    ):
        sections += [
            _build_section(df.groupBy().count(), section, lit(name), n=col("count"))
            for name, df in datasets.items()
        ]
    return lake.results.publish(
        reduce(DataFrame.union, sections).repartition(1), "model_run_report"
    )


def measure_lookahead_bias(features: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each tier's backtest metrics with and without lookahead bias, and their difference.

    The leak-free model trains only on labels known at the time and uses a one-day execution lag.
    It starts later, so the default model is restricted to the same rebalances and trading days.
    """

    def build_portfolios(purge_labels: bool) -> DataFrame:
        return optimize_tiers(
            forecasting.forecast_covariance(features, purge_labels), tiers
        )

    spark = features.sparkSession
    unpurged, purged = run_concurrently(
        spark, lambda: build_portfolios(False), lambda: build_portfolios(True)
    )
    start_date = lit(purged.agg(F.min("rebal_date")).first()[0]).cast("date")
    unpurged = unpurged.filter(col("rebal_date") >= start_date).withColumn(
        "rebal_date", greatest("rebal_date", date_add(start_date, 1))
    )
    keys = ["tier_key", "tier_name"]
    biased_metrics, leak_free_metrics = (
        Backtest.of(features, portfolios, execution_lag=lag)
        .metrics()
        .unpivot(keys, COMPARISON_METRICS, "measure", name)
        for name, portfolios, lag in (
            ("with_lookahead", unpurged, 0),
            ("leak_free", purged, 1),
        )
    )
    return biased_metrics.join(leak_free_metrics, [*keys, "measure"]).withColumn(
        "difference", col("with_lookahead") - col("leak_free")
    )


def _build_section(
    df: DataFrame, section: str, subject: Column, **metrics: Column
) -> DataFrame:
    columns = (
        metrics.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in _METRIC_TYPES.items()
    )
    return df.select(lit(section).alias("section"), subject.alias("subject"), *columns)


def _get_check_failures(run: ModelRun) -> dict[str, DataFrame]:
    tier_weights = run.tables["fact_tier_weights"]
    profiles = run.tables["dim_user_profile"]
    matrix_checks = check_matrices(run.covariances)
    weight_counts = investors.weight_rows_per_investor(profiles, tier_weights)
    return {
        "matrices": matrix_checks.filter(col("min_eigen_cov") < -EIGENVALUE_TOLERANCE),
        "solves": run.solutions.filter(col("variance").isNull()),
        "bounds": weights.find_bound_breaches(tier_weights, run.tiers),
        "orphans": weight_counts.filter(col("n_weight_rows") == 0),
    }
