"""Queries that run a streaming job over all files of an input table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from tierfolio.plans.lake import Lake
from tierfolio.plans.price_store import PriceStore
from tierfolio.plans.reference_data import land_constituents
from tierfolio.plans.refresh import import_raw_tables
from tierfolio.queries import inputs
from tierfolio.runtime import materialize, new_scratch_path
from tierfolio.sources.tables import read_table, stream_table
from tierfolio.streaming.feed_quality import FeedMonitor
from tierfolio.streaming.investor_tiers import InvestorIntake
from tierfolio.streaming.latest_bars import LatestBars
from tierfolio.streaming.nightly_ingest import NightlyIngest
from tierfolio.streaming.price_upsert import start_price_upsert


def stream_nightly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the provider feed into the raw zone and return the run log."""
    lake = inputs.create_scratch_lake(spark, data_dir, "raw_constituents")
    ingest = NightlyIngest(lake.raw, new_scratch_path(spark))
    ingest.start(stream_table(spark, data_dir, "feed_bars")).awaitTermination()
    return ingest.run_log().drop("first_date", "last_date")


def stream_universe_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load constituents, filter streamed runs by point-in-time membership, and count by ticker."""
    raw_zone = Lake.scratch(spark).raw
    parsed_df = land_constituents(
        raw_zone, read_table(spark, data_dir, "landed_files")
    ).rows
    # A parsed page and an input snapshot with the same date are merged into one snapshot.
    snapshots_df = read_table(spark, data_dir, "raw_constituents").unionByName(
        materialize(parsed_df)
    )
    import_raw_tables(raw_zone, {"raw_constituents": snapshots_df})
    ingest = NightlyIngest(raw_zone, new_scratch_path(spark), members_by_day=True)
    ingest.start(stream_table(spark, data_dir, "feed_bars")).awaitTermination()
    return ingest.ticker_accounts()


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the price facts from history, upsert streamed nightly bars, and return the result."""
    store = PriceStore(Lake.scratch(spark).curated)
    history_df = read_table(spark, data_dir, "raw_history")
    nightly_stream = stream_table(spark, data_dir, "raw_nightly")
    start_price_upsert(
        store, history_df, nightly_stream, new_scratch_path(spark)
    ).awaitTermination()
    return store.read()


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the nightly bars and return each ticker's latest close, return and volatility."""
    latest_bars = LatestBars(spark, new_scratch_path(spark))
    latest_bars.start(stream_table(spark, data_dir, "raw_nightly")).awaitTermination()
    return latest_bars.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the nightly bars and return data quality metrics for each ingestion date."""
    monitor = FeedMonitor(spark, new_scratch_path(spark))
    monitor.start(stream_table(spark, data_dir, "raw_nightly")).awaitTermination()
    return monitor.read()


def stream_investor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the questionnaires and count investors by tier before and after the safety gates."""
    intake = InvestorIntake(spark, new_scratch_path(spark))
    intake.start(stream_table(spark, data_dir, "questionnaires")).awaitTermination()
    return intake.tier_moves()
