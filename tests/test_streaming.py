"""Streaming tests with out-of-order rows, backdated files, restarts and a replayed batch."""

import os
import random
import time
from pathlib import Path

import pytest

from tests.builders import (
    make_feed_row,
    bar,
    column,
    day,
    write_input_file,
    members,
    table,
)
from tests.comparing import assert_same_rows, run_sql
from tierfolio.domain import ASSETS
from tierfolio.plans.lake import Lake
from tierfolio.plans.nightly import MISSING_TICKERS, RUN_LOG, land_nightly_bars
from tierfolio.plans.price_store import PriceStore
from tierfolio.queries import (
    checks_sql,
    ingestion_sql,
    portfolios_sql,
    streams,
    streams_sql,
)
from tierfolio.sources.schemas import RAW_TABLES
from tierfolio.sources.tables import read_table, stream_table
from tierfolio.streaming.feed_quality import FeedMonitor
from tierfolio.streaming.investor_tiers import InvestorIntake
from tierfolio.streaming.latest_bars import LatestBars
from tierfolio.streaming.nightly_ingest import NightlyIngest
from tierfolio.streaming.price_upsert import start_price_upsert

SECONDS_PER_MONTH = 30 * 86400


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def rough_ride(spark, small_data, tmp_path, state):
    def run_with_restarts(table_name, start_query):
        rows = run_sql(small_data, f"FROM {table_name}").to_pylist()
        random.Random(0).shuffle(rows)
        for batch_id in range(3):
            mtime = time.time() - batch_id * SECONDS_PER_MONTH
            os.utime(
                write_input_file(tmp_path, table_name, rows[batch_id::3]),
                (mtime, mtime),
            )
            start_query(
                stream_table(spark, str(tmp_path), table_name)
            ).awaitTermination()
            if batch_id == 1:
                # Simulate a crash after the batch is written but before the checkpoint commit.
                for commit_file in ("1", ".1.crc"):
                    Path(state, "checkpoint", "commits", commit_file).unlink()

    return run_with_restarts


def read_missing_tickers(lake):
    return lake.spark.read.parquet(f"{lake.rejects_root}/{MISSING_TICKERS}")


def test_nightly_ingest(spark, lake, small_data, state, rough_ride):
    ingest = NightlyIngest(lake.raw, state)
    batch_lake = Lake.scratch(spark)
    constituents_df = read_table(spark, small_data, "raw_constituents")
    lake.raw.land(constituents_df, "raw_constituents")
    rough_ride("feed_bars", ingest.start)
    registered_df = spark.table(f"{lake.database}.raw_nightly").select(
        *RAW_TABLES["raw_nightly"]
    )
    assert_same_rows(
        registered_df, run_sql(small_data, ingestion_sql.INGEST_NIGHTLY_BARS)
    )
    assert_same_rows(ingest.run_log(), run_sql(small_data, ingestion_sql.PROVIDER_RUNS))
    land_nightly_bars(
        batch_lake.raw, read_table(spark, small_data, "feed_bars"), constituents_df
    )
    assert_same_rows(read_missing_tickers(lake), read_missing_tickers(batch_lake))
    assert_same_rows(
        *(spark.read.parquet(f"{x.raw.reports}/{RUN_LOG}") for x in (lake, batch_lake))
    )


@pytest.fixture
def arrive(spark, lake, tmp_path, state):
    lake.raw.land(members(spark, "A", "B"), "raw_constituents")

    def ingest_rows(*feed_rows):
        write_input_file(tmp_path, "feed_bars", feed_rows)
        stream_df = stream_table(spark, str(tmp_path), "feed_bars")
        NightlyIngest(lake.raw, state).start(stream_df).awaitTermination()
        return column(lake.raw.read("raw_nightly"), "ticker", "ticker")

    return ingest_rows


def test_later_batch_keeps_source_duplicates_and_clears_missing_tickers(
    lake, state, arrive
):
    for tickers, expected_missing in (((*ASSETS, "B"), ["A"]), (("SPY", "A"), [])):
        arrive(
            *(make_feed_row(ticker, "2025-01-09", "2025-01-10") for ticker in tickers)
        )
        assert column(read_missing_tickers(lake), "ticker") == expected_missing
    assert column(NightlyIngest(lake.raw, state).run_log(), "n_landed") == [8]


def test_late_rows_after_batch_load_are_ingested_exactly_once(spark, lake, arrive):
    row_a, row_b = (
        make_feed_row(ticker, "2025-01-09", "2025-01-10") for ticker in "AB"
    )
    constituents_df = members(spark, "A", "B")
    land_nightly_bars(lake.raw, table(spark, "feed_bars", [row_a]), constituents_df)
    assert arrive(row_a, row_b) == ["A", "B"]
    assert arrive(row_a) == ["A", "A", "B"]
    assert (
        land_nightly_bars(
            lake.raw, table(spark, "feed_bars", [row_a, row_a, row_b]), constituents_df
        ).count()
        == 3
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_new_snapshot_applies_without_restart(spark, lake, tmp_path, state, by_day):
    def write_nightly_feed(day_of_month):
        run_date = f"2025-01-{day_of_month}"
        write_input_file(
            tmp_path, "feed_bars", [make_feed_row("NEW", run_date, run_date)]
        )

    ingest = NightlyIngest(lake.raw, state, by_day)
    lake.raw.land(members(spark, "OLD"), "raw_constituents")
    write_nightly_feed(10)
    query = ingest.start(
        stream_table(spark, str(tmp_path), "feed_bars"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        lake.raw.land(members(spark, " NEW", load="2025-01-11"), "raw_constituents")
        write_nightly_feed(11)
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(spark.table(f"{lake.database}.raw_nightly"), "ingestion_date") == [
        "2025-01-11"
    ]
    if by_day:
        ticker_status_df = ingest.ticker_accounts()
        assert_same_rows(
            ticker_status_df.where(~ticker_status_df.ticker.isin(*ASSETS)),
            [
                ("2025-01-10", "OLD", "2025-01-01", 0, 0, "missing"),
                ("2025-01-10", "NEW", "2025-01-01", 1, 0, "unlisted"),
                ("2025-01-11", "NEW", "2025-01-11", 1, 1, "landed"),
            ],
        )


def test_universe_contains_only_assets_before_first_snapshot(
    spark, lake, tmp_path, state
):
    write_input_file(
        tmp_path,
        "feed_bars",
        [make_feed_row(t, "2025-01-09", "2025-01-10") for t in ("A", "SPY")],
    )
    ingest = NightlyIngest(lake.raw, state, members_by_day=True)
    ingest.start(stream_table(spark, str(tmp_path), "feed_bars")).awaitTermination()
    status_counts_df = (
        ingest.ticker_accounts().groupBy("snapshot_date", "status").count()
    )
    assert_same_rows(
        status_counts_df,
        [(None, "landed", 1), (None, "missing", 4), (None, "unlisted", 1)],
    )


def test_universe_sync_reconciles_all_feed_rows(spark, small_data):
    result_pdf = streams.stream_universe_sync(spark, small_data).toPandas()
    assert (
        result_pdf.n_received.sum()
        == read_table(spark, small_data, "feed_bars").count()
    )
    assert (result_pdf.snapshot_date <= result_pdf.ingestion_date).all()
    assert ((result_pdf.n_landed > 0) == (result_pdf.status == "landed")).all()


def test_price_upsert(spark, lake, small_data, state, rough_ride):
    store = PriceStore(lake.curated)
    history_df = read_table(spark, small_data, "raw_history")
    rough_ride(
        "raw_nightly",
        lambda df: start_price_upsert(store, history_df, df, f"{state}/checkpoint"),
    )
    assert_same_rows(store.read(), run_sql(small_data, streams_sql.STREAM_PRICE_UPSERT))


def test_latest_bars(spark, small_data, state, rough_ride):
    latest_bars = LatestBars(spark, state)
    rough_ride("raw_nightly", latest_bars.start)
    assert_same_rows(
        latest_bars.read(), run_sql(small_data, streams_sql.STREAM_LATEST_BARS)
    )


def test_latest_bars_are_current_after_each_batch(spark, tmp_path, state):
    latest_bars = LatestBars(spark, state, full_copy_every=2)
    steps = [
        ([bar("A", day(3), 6.0), bar("B", day(1), None)], None),
        ([bar("A", day(1), 2.0), bar("A", day(3), 9.0, run="0")], 2.0),
        ([bar("A", day(2), None), bar("A", day(2), -3.0)], -3.0),
        ([bar("A", day(2), None, run="2")], None),
    ]
    assert latest_bars.read().isEmpty()
    for batch, expected in steps:
        write_input_file(tmp_path, "raw_nightly", batch)
        latest_bars.start(
            stream_table(spark, str(tmp_path), "raw_nightly")
        ).awaitTermination()
        assert_same_rows(
            latest_bars.read(),
            [("A", day(3), 6.0, expected, None), ("B", day(1), *[None] * 3)],
        )


def test_feed_quality(spark, small_data, state, rough_ride):
    monitor = FeedMonitor(spark, state)
    rough_ride("raw_nightly", monitor.start)
    assert_same_rows(
        monitor.read(), run_sql(small_data, streams_sql.STREAM_FEED_QUALITY)
    )


def test_investor_tiers(spark, small_data, state, rough_ride):
    intake = InvestorIntake(spark, state)
    rough_ride("questionnaires", intake.start)
    assert_same_rows(
        intake.tier_moves(), run_sql(small_data, streams_sql.STREAM_INVESTOR_TIERS)
    )
    assert_same_rows(
        intake.profiles(), run_sql(small_data, portfolios_sql.DIM_USER_PROFILE)
    )
    assert_same_rows(
        intake.rejected(), run_sql(small_data, checks_sql.REJECTED_QUESTIONNAIRES)
    )
