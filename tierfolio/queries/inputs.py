"""Derived inputs shared across queries, computed from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from tierfolio.domain import OHLCV
from tierfolio.operators import bars, dimensions, investors, panel, screener, weights
from tierfolio.plans.forecasting import prepare_features
from tierfolio.plans.lake import Lake
from tierfolio.plans.refresh import import_raw_tables
from tierfolio.runtime import run_concurrently
from tierfolio.sources.tables import read_table, read_tables

HISTORY_TABLES = ("raw_history", "raw_benchmark", "raw_asset_class")


def create_scratch_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake and import the given input tables into its raw zone."""
    lake = Lake.scratch(spark)
    import_raw_tables(
        lake.raw, {name: read_table(spark, data_dir, name) for name in table_names}
    )
    return lake


def load_stock_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the raw stock history and nightly bars."""
    return read_tables(spark, data_dir, "raw_history", "raw_nightly")


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price fact table."""
    return bars.fact_prices(*load_stock_sources(spark, data_dir))


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price facts with `close` as the only OHLCV column."""
    return bars.stock_closes(*load_stock_sources(spark, data_dir))


def load_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-null daily returns for each stock."""
    return panel.select_non_null_returns(load_closes(spark, data_dir))


def load_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the security dimension."""
    snapshots = read_tables(spark, data_dir, "raw_constituents", "raw_fundamentals")
    return dimensions.dim_security(*snapshots)


def screening_period(spark: SparkSession, data_dir: str) -> screener.Period:
    """Return the period covering the latest year and the trailing window."""
    return screener.Period.of(bars.stock_days(*load_stock_sources(spark, data_dir)))


def load_recent_prices(
    spark: SparkSession, data_dir: str, value_cols: Sequence[str] = OHLCV
) -> tuple[DataFrame, screener.Period]:
    """Return the price facts within the screening period, along with the period."""
    period = screening_period(spark, data_dir)
    return (
        bars.recent_prices(
            *load_stock_sources(spark, data_dir), period.start, value_cols
        ),
        period,
    )


def load_screener_inputs(
    spark: SparkSession, data_dir: str, value_cols: Sequence[str] = OHLCV
) -> tuple[DataFrame, DataFrame, screener.Period]:
    """Return the recent prices, securities and period, in the screener's argument order."""
    (recent_prices, period), securities = run_concurrently(
        spark,
        lambda: load_recent_prices(spark, data_dir, value_cols),
        lambda: load_securities(spark, data_dir),
    )
    return recent_prices, securities, period


def load_screened_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screener without the rank and liquidity columns."""
    return screener.screen_stocks(*load_screener_inputs(spark, data_dir, ["close"]))


def load_screened_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screener with YTD return as its only metric. Prior years' bars are not read."""
    sources = load_stock_sources(spark, data_dir)
    year_start_df = bars.stock_days(*sources).agg(trunc(F.max("price_date"), "year"))
    (year_start,), securities = run_concurrently(
        spark, year_start_df.first, lambda: load_securities(spark, data_dir)
    )
    return screener.screen_returns(bars.closes_since(*sources, year_start), securities)


def load_asset_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset return panel from the raw tables."""
    sources = read_tables(
        spark, data_dir, "raw_asset_class", "raw_benchmark", "raw_nightly"
    )
    return panel.build_return_panel_from_raw(*sources)


def load_asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the five assets and materialize them for reuse."""
    return prepare_features(load_asset_returns(spark, data_dir))


def load_manual_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual portfolios as normalized weights in wide format."""
    return weights.normalize_portfolios(read_table(spark, data_dir, "target_weights"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scored investor profiles from the questionnaires."""
    return investors.dim_user_profile(read_table(spark, data_dir, "questionnaires"))
