"""Risk tier queries: weights, backtests, dashboard metrics and investor profiles."""

from pyspark.sql import DataFrame, SparkSession

from tierfolio.operators import investors, portfolio_risk, reports, weights
from tierfolio.operators.backtest import Backtest
from tierfolio.operators.dimensions import dim_risk_tier
from tierfolio.operators.quality import compute_table_sizes
from tierfolio.operators.reports import DEFAULT_TIER
from tierfolio.plans import forecasting, model, model_report
from tierfolio.plans.lake import Lake
from tierfolio.queries import inputs
from tierfolio.sources.tables import read_table, read_tables


def _backtest_manual_portfolios(
    spark: SparkSession, data_dir: str, execution_lag: int = 0
) -> Backtest:
    panel = inputs.load_asset_returns(spark, data_dir)
    portfolios = inputs.load_manual_portfolios(spark, data_dir)
    return Backtest.of(panel, portfolios, execution_lag=execution_lag)


def unpivot_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the manual portfolios' long-only, fully invested weights to one row per asset."""
    return weights.to_long(inputs.load_manual_portfolios(spark, data_dir))


def drifted_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start-of-day holdings for each manually weighted tier and date."""
    return _backtest_manual_portfolios(spark, data_dir).holdings()


def turnover_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover and transaction cost of each manual rebalance."""
    return _backtest_manual_portfolios(spark, data_dir).trades()


def fact_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily equity curves for the manually weighted tiers and the benchmark."""
    curves = _backtest_manual_portfolios(spark, data_dir).curves()
    return Lake.scratch(spark).results.publish(curves, "fact_backtest")


def fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish return, risk and cost drag for the manually weighted tiers and the benchmark."""
    metrics = _backtest_manual_portfolios(spark, data_dir).metrics()
    return Lake.scratch(spark).results.publish(metrics, "fact_metrics")


def lagged_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest metrics for the manual portfolios with a one-day execution lag."""
    return _backtest_manual_portfolios(spark, data_dir, execution_lag=1).metrics()


def tier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's mean daily return, ending equity and maximum drawdown."""
    return reports.tier_kpis(_backtest_manual_portfolios(spark, data_dir).curves())


def tier_allocation(
    spark: SparkSession, data_dir: str, tier_name: str = DEFAULT_TIER
) -> DataFrame:
    """Return the mean allocation of the tiers matching `tier_name`."""
    return reports.tier_allocation(unpivot_weights(spark, data_dir), tier_name)


def growth_vs_benchmark(
    spark: SparkSession, data_dir: str, tier_name: str = DEFAULT_TIER
) -> DataFrame:
    """Return the daily growth of $1 for the tiers matching `tier_name` and the benchmark."""
    return reports.growth_vs_benchmark(
        _backtest_manual_portfolios(spark, data_dir).curves(), tier_name
    )


def drawdown_vs_benchmark(
    spark: SparkSession, data_dir: str, tier_name: str = DEFAULT_TIER
) -> DataFrame:
    """Return the maximum drawdown for the tiers matching `tier_name` and the benchmark."""
    return reports.drawdown_vs_benchmark(
        _backtest_manual_portfolios(spark, data_dir).curves(), tier_name
    )


def tier_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worst historical loss, VaR and expected shortfall for each tier's latest portfolio."""
    panel = inputs.load_asset_returns(spark, data_dir)
    portfolios = inputs.load_manual_portfolios(spark, data_dir)
    return portfolio_risk.run_stress_test(panel, portfolios)


def rebalancing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period when a manual portfolio holding breached its bounds, with the cause."""
    tier_bounds = read_table(spark, data_dir, "tier_bounds")
    return portfolio_risk.build_rebalancing_alerts(
        drifted_holdings(spark, data_dir), tier_bounds
    )


def _optimize_custom_tiers(features: DataFrame, data_dir: str) -> DataFrame:
    tier_bounds = read_table(features.sparkSession, data_dir, "tier_bounds")
    return model.optimize_tiers(
        forecasting.estimate_trailing_covariance(features), tier_bounds
    )


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly minimum-variance weights per feasible custom tier from trailing volatility."""
    features = inputs.load_asset_features(spark, data_dir)
    long_weights = weights.to_long(_optimize_custom_tiers(features, data_dir))
    return long_weights.select(*weights.PORTFOLIO_KEY, "ticker", "weight", "variance")


def optimized_tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest metrics for each feasible custom tier's minimum-variance portfolios."""
    features = inputs.load_asset_features(spark, data_dir)
    return Backtest.of(features, _optimize_custom_tiers(features, data_dir)).metrics()


def fact_tier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard tiers' monthly minimum-variance weights using forecast volatility."""
    features = inputs.load_asset_features(spark, data_dir)
    return model.publish_optimal_weights(
        Lake.scratch(spark), features, dim_risk_tier(spark)
    )


def _run_standard_model(lake: Lake, data_dir: str) -> model.ModelRun:
    panel = inputs.load_asset_returns(lake.spark, data_dir)
    questionnaires = read_table(lake.spark, data_dir, "questionnaires")
    return model.run_portfolio_model(
        lake, panel, dim_risk_tier(lake.spark), questionnaires
    )


def portfolio_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model stage for the standard tiers and return the published metrics."""
    return _run_standard_model(Lake.scratch(spark), data_dir).tables["fact_metrics"]


def model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model stage and publish its report.

    The report covers forecast errors, feature importances, skipped dates, checks and table sizes.
    """
    lake = Lake.scratch(spark)
    return model_report.publish_model_report(lake, _run_standard_model(lake, data_dir))


def leak_free_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's two sources of lookahead bias per standard tier, over the same dates."""
    features = inputs.load_asset_features(spark, data_dir)
    return model_report.measure_lookahead_bias(features, dim_risk_tier(spark))


def publish_portfolio_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the manual portfolios' four result tables and return their row and column counts."""
    target_weights, questionnaires = read_tables(
        spark, data_dir, "target_weights", "questionnaires"
    )
    panel = inputs.load_asset_returns(spark, data_dir)
    tables = model.publish_manual_portfolios(
        Lake.scratch(spark), panel, target_weights, questionnaires
    )
    return compute_table_sizes(tables).select("table_name", "n_rows", "n_columns")


def dim_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each scorable investor with their score, risk tier and applied tier caps."""
    questionnaires = read_table(spark, data_dir, "questionnaires")
    return model.publish_profiles(Lake.scratch(spark), questionnaires)


def investor_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and latest allocation for each investor's final tier."""
    profiles = inputs.profiles(spark, data_dir)
    portfolios = inputs.load_manual_portfolios(spark, data_dir)
    return investors.compute_investor_allocations(profiles, portfolios)
