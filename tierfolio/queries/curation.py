"""Queries that build or incrementally update the curated tables, or run the full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tierfolio.operators import bars, factors, feed, membership, quality
from tierfolio.plans import curate, nightly, refresh
from tierfolio.plans.lake import Lake
from tierfolio.plans.price_store import PriceStore
from tierfolio.queries import inputs
from tierfolio.runtime import run_concurrently
from tierfolio.sources.schemas import RAW_TABLES
from tierfolio.sources.tables import read_table, read_tables


def dim_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest index constituents joined with the latest fundamentals."""
    return Lake.scratch(spark).curated.publish(
        inputs.load_securities(spark, data_dir), "dim_security"
    )


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of index constituents, with each version's validity dates."""
    versions = membership.build_membership_history(
        read_table(spark, data_dir, "raw_constituents")
    )
    return Lake.scratch(spark).curated.publish(versions, "dim_membership")


def fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one bar per stock and day, with its price return, partitioned by year."""
    return curate.rebuild_prices(
        Lake.scratch(spark), *inputs.load_stock_sources(spark, data_dir)
    )


def fact_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one benchmark bar per day, with its price return."""
    facts = bars.fact_benchmark(
        *read_tables(spark, data_dir, "raw_benchmark", "raw_nightly")
    )
    return Lake.scratch(spark).curated.publish(facts, "fact_benchmark")


def fact_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one bar per fund and day, with its total return."""
    facts = bars.fact_asset_class(
        *read_tables(spark, data_dir, "raw_asset_class", "raw_nightly")
    )
    return Lake.scratch(spark).curated.publish(facts, "fact_asset_class")


def fact_factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot's monthly factor returns, dated at month end."""
    facts = factors.fact_factor_returns(read_table(spark, data_dir, "raw_factors"))
    return Lake.scratch(spark).curated.publish(facts, "fact_factor_returns")


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price facts after quarantining invalid bars."""
    sources = inputs.load_stock_sources(spark, data_dir)
    return curate.rebuild_prices(Lake.scratch(spark), *sources, quarantine=True)


def total_return_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price return and total return for each security."""
    history_tables = read_tables(spark, data_dir, *inputs.HISTORY_TABLES)
    return bars.total_return_prices(
        history_tables, read_table(spark, data_dir, "raw_nightly")
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight curated tables from the raw zone, and count their rows and tickers."""
    tables = curate.build_star_schema(
        inputs.create_scratch_lake(spark, data_dir, *RAW_TABLES)
    )
    return quality.compute_table_sizes(tables).select(
        "table_name", "n_rows", "n_tickers"
    )


def merge_nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's new bars into the stored price facts and return the changed rows."""
    lake = Lake.scratch(spark)
    curate.rebuild_prices(lake, *inputs.load_stock_sources(spark, data_dir))
    feed_bars, constituents = read_tables(
        spark, data_dir, "feed_bars", "raw_constituents"
    )
    universe_bars = feed.filter_bars_by_universe(
        feed_bars, nightly.get_tickers_to_land(constituents)
    )
    return PriceStore(lake.curated).merge(bars.nightly_candidates(universe_bars))


def nightly_screener_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one nightly cycle on top of the stored tables, and return the republished screener."""
    lake = Lake.scratch(spark)
    table_names = ("raw_nightly", "raw_constituents", "raw_fundamentals")
    raw_tables = {name: read_table(spark, data_dir, name) for name in table_names}
    run_concurrently(
        spark,
        lambda: refresh.import_raw_tables(lake.raw, raw_tables),
        lambda: curate.rebuild_prices(
            lake, *inputs.load_stock_sources(spark, data_dir)
        ),
    )
    return nightly.run_nightly_cycle(lake, read_table(spark, data_dir, "feed_bars"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, curation and modeling, and count the rows of all twelve published tables."""
    lake = inputs.create_scratch_lake(spark, data_dir, *RAW_TABLES)
    sources = ("landed_files", "feed_bars", "raw_constituents", "questionnaires")
    return refresh.full_refresh(lake, *read_tables(spark, data_dir, *sources))
