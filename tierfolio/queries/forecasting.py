"""Queries for returns, features, volatility models and covariance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierfolio.operators import evaluation, features, panel, schedule
from tierfolio.operators.vol_model import VolatilityModel
from tierfolio.plans import forecasting
from tierfolio.plans.lake import Lake
from tierfolio.queries import inputs


def return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five assets' daily returns, checked for duplicates and nulls."""
    return inputs.load_asset_returns(spark, data_dir)


def pivot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the return panel to one column per asset and flag the dates that have all five."""
    return panel.pivot_returns(inputs.load_asset_returns(spark, data_dir))


def vol_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing volatility, momentum and forward volatility for the five assets."""
    return features.add_vol_features(inputs.load_asset_returns(spark, data_dir))


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the five assets' complete rows to a chronological 80/20 train/test split."""
    return features.assign_train_test_split(inputs.load_asset_features(spark, data_dir))


def rebalance_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month ends within the date range where all assets have complete rows."""
    return schedule.get_rebalance_dates(inputs.load_asset_features(spark, data_dir))


def vol_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled model's forecasts on the five assets' out-of-time holdout set."""
    features_df = inputs.load_asset_features(spark, data_dir)
    return forecasting.evaluate_holdout(
        features_df, Lake.scratch(spark).model_reports
    ).scored


def forecast_error_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and baseline errors on the holdout set, per asset and pooled."""
    return evaluation.forecast_errors(vol_model_holdout(spark, data_dir)).drop("pooled")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's five features by their share of total split gain."""
    train_df = training_split(spark, data_dir).filter(col("split") == "train")
    return VolatilityModel.fit(train_df).importance_table(spark)


def _walk_forward(spark: SparkSession, data_dir: str, purge_labels: bool) -> DataFrame:
    features_df = inputs.load_asset_features(spark, data_dir)
    dates = forecasting.get_forecast_dates(features_df, purge_labels)
    return forecasting.forecast_volatility(features_df, dates, purge_labels)


def walk_forward_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's volatility at every month end, refitting the model on earlier rows."""
    return _walk_forward(spark, data_dir, purge_labels=False)


def purged_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility monthly, training only on labels known by the forecast date."""
    return _walk_forward(spark, data_dir, purge_labels=True)


def shrunk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five assets' 126-day correlations with shrinkage at each rebalance date."""
    features_df = inputs.load_asset_features(spark, data_dir)
    return forecasting.estimate_correlation(
        features_df, forecasting.get_forecast_dates(features_df)
    )


def forecast_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annualized covariance matrix at each rebalance date from forecast volatility."""
    return forecasting.forecast_covariance(inputs.load_asset_features(spark, data_dir))


def stock_vol_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing volatility, momentum and forward volatility for each stock."""
    return features.add_vol_features(inputs.load_stock_returns(spark, data_dir))


def stock_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast error of the trailing-volatility baseline, per stock and pooled."""
    return evaluation.baseline_errors(stock_vol_features(spark, data_dir))


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80/20 train/test cutoff date and split sizes for all stocks' complete rows."""
    return features.compute_split_cutoff(inputs.load_stock_returns(spark, data_dir))


def stock_vol_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-time holdout forecasts from a single model pooled over all stocks."""
    features_df = forecasting.prepare_features(
        inputs.load_stock_returns(spark, data_dir)
    )
    return forecasting.evaluate_holdout(
        features_df, Lake.scratch(spark).model_reports
    ).scored


def stock_hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's volatility, using the model where it beat the holdout baseline."""
    features_df = forecasting.prepare_features(
        inputs.load_stock_returns(spark, data_dir)
    )
    model, predictions = forecasting.evaluate_holdout(
        features_df, Lake.scratch(spark).model_reports
    )
    return evaluation.hybrid_forecast(features_df, predictions, model)
