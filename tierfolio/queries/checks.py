"""Data quality and model validation queries."""

from pyspark.sql import DataFrame, SparkSession

from tierfolio.operators import (
    bars,
    calendar,
    feed,
    investors,
    model_checks,
    quality,
    schedule,
    weights,
)
from tierfolio.operators.features import add_vol_features
from tierfolio.plans import forecasting
from tierfolio.plans.nightly import get_tickers_to_land
from tierfolio.plans.reporting import log, warn_if_rows
from tierfolio.queries import inputs
from tierfolio.runtime import materialize
from tierfolio.sources.tables import read_with_inferred_schema, read_table, read_tables


def profile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, date range and invalid values of each raw bar table."""
    table_names = (*inputs.HISTORY_TABLES, "raw_nightly")
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name) for name in table_names
    }
    for name, df in tables.items():
        if missing_columns := quality.find_missing_bar_columns(df):
            log.warning("expected columns missing from %s: %s", name, missing_columns)
    return quality.profile_bars(tables)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nightly feed's distinct ticker and bar counts, by month and overall."""
    return quality.profile_feed_approx(read_table(spark, data_dir, "raw_nightly"))


def bar_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with conflicting close prices across loads and sources."""
    history_tables = read_tables(spark, data_dir, *inputs.HISTORY_TABLES)
    return quality.find_overlap_conflicts(
        history_tables, read_table(spark, data_dir, "raw_nightly")
    )


def quarantined_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid stock bars that would be quarantined, with their source and reason."""
    history, nightly = inputs.load_stock_sources(spark, data_dir)
    return bars.invalid_bars(history, bars.filter_nightly_bars(nightly))


def nightly_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the nightly job and return the bar counts and status of each provider run."""
    feed_bars, constituents = read_tables(
        spark, data_dir, "feed_bars", "raw_constituents"
    )
    universe_bars = feed.filter_bars_by_universe(
        feed_bars, get_tickers_to_land(constituents)
    )
    return feed.run_log(feed.count_bars_per_run(feed_bars), universe_bars)


def market_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekdays with no stock bars, which indicate holidays or missing data."""
    return calendar.market_closures(inputs.load_closes(spark, data_dir))


def check_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with misaligned columns in the latest fundamentals snapshot."""
    return quality.shifted_rows(read_table(spark, data_dir, "raw_fundamentals"))


def check_screener_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the screener for duplicate tickers and null sectors."""
    return quality.screener_coverage(inputs.load_screened_returns(spark, data_dir))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the price facts for each year."""
    return quality.rows_per_year(inputs.load_closes(spark, data_dir))


def audit_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check training rows for lookahead bias.

    The feature window must end on the row's date, and the label window must start after it.
    """
    panel = materialize(inputs.load_asset_returns(spark, data_dir))
    return model_checks.audit_lookahead(panel, add_vol_features(panel))


def check_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rebalance date can be forecast and optimized, with a reason if not."""
    return schedule.compute_forecast_coverage(
        inputs.load_asset_features(spark, data_dir)
    )


def check_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check diagonals and minimum eigenvalues of correlation and trailing covariance by date."""
    covariances = forecasting.estimate_trailing_covariance(
        inputs.load_asset_features(spark, data_dir)
    )
    return model_checks.check_matrices(covariances)


def check_tier_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each custom tier's bounds allow a fully invested portfolio."""
    return weights.get_tier_feasibility(read_table(spark, data_dir, "tier_bounds"))


def check_weight_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tier and asset pairs whose manual weights breach the tier's bounds on any date."""
    manual_weights = weights.to_long(inputs.load_manual_portfolios(spark, data_dir))
    tiers = read_table(spark, data_dir, "tier_bounds")
    breaches = materialize(weights.find_bound_breaches(manual_weights, tiers))
    warn_if_rows("tier and asset pairs out of bounds", breaches)
    return breaches


def check_orphan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manual weight rows matching each investor; 0 means they have no portfolio."""
    manual_weights = weights.to_long(inputs.load_manual_portfolios(spark, data_dir))
    return investors.weight_rows_per_investor(
        inputs.profiles(spark, data_dir), manual_weights
    )


def rejected_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questionnaires that cannot be scored, identifying the missing or invalid answer."""
    return investors.get_rejected_questionnaires(
        read_table(spark, data_dir, "questionnaires")
    )
