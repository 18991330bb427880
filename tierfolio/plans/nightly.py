"""Nightly pipeline: land the provider's recent bars, update prices and republish the screener."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tierfolio.operators import bars, feed, universe
from tierfolio.operators.joins import filter_by_keys
from tierfolio.plans.curate import (
    get_current_securities,
    rebuild_prices,
    screen_stored_prices,
)
from tierfolio.plans.lake import Lake
from tierfolio.plans.price_store import PriceStore
from tierfolio.plans.reporting import DataError, log, report
from tierfolio.runtime import materialize, run_concurrently
from tierfolio.sources.raw_zone import RawZone, get_ingestion_dates

TABLE = "raw_nightly"
MISSING_TICKERS = "nightly_tickers"
RUN_LOG = "nightly_runs"
_NO_SNAPSHOT_MESSAGE = "there is no snapshot of the index members; land one first"


def get_tickers_to_land(constituents: DataFrame) -> DataFrame:
    """Return the nightly universe. Raise without a snapshot, as only the five assets would land."""
    if constituents.isEmpty():
        raise DataError(_NO_SNAPSHOT_MESSAGE)
    return materialize(universe.build_nightly_universe(constituents))


def load_universe_by_date(
    raw: RawZone, dates: Sequence[str], point_in_time: bool
) -> DataFrame:
    """Return the `ticker` and `snapshot_date` of each date's universe from the current raw zone.

    Uses the latest constituents snapshot or, with `point_in_time`, the latest snapshot on or
    before each date, if one exists.
    """
    snapshot_dates = raw.loads("raw_constituents")
    if not (snapshot_dates or point_in_time):
        raise DataError(_NO_SNAPSHOT_MESSAGE)
    snapshot_by_date = {
        load_date: max(
            (d for d in snapshot_dates if d <= load_date or not point_in_time),
            default=None,
        )
        for load_date in dates
    }
    constituents = raw.read(
        "raw_constituents", sorted(set(snapshot_by_date.values()) - {None})
    )
    return materialize(universe.build_universe_by_date(constituents, snapshot_by_date))


def record_missing_tickers(
    raw: RawZone, expected: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """For each of `dates`, record the `expected` tickers that have no landed bar from any run."""
    missing = universe.find_missing_bars(expected, raw.read(TABLE, dates))
    return raw.reject(missing, MISSING_TICKERS, dates)


def backfill_missing_tickers(
    raw: RawZone, nightly: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Record and return the missing tickers for each ingestion date, using that date's universe."""
    dates = get_ingestion_dates(nightly)
    missing = universe.find_missing_tickers_by_date(nightly, constituents, dates)
    return raw.reject(missing, MISSING_TICKERS, dates)


def log_runs(raw: RawZone, run_counts: DataFrame, dates: Sequence[str]) -> None:
    """Upsert the runs in `run_counts` into the run log and report the totals for `dates`."""
    runs = feed.run_log(run_counts, raw.read(TABLE, dates))
    log_path = f"{raw.reports}/{RUN_LOG}"
    other_runs = raw.recorded(log_path, runs.schema, dates).join(
        run_counts, "run_id", "left_anti"
    )
    logged_runs = raw.record(materialize(runs.unionByName(other_runs)), log_path, dates)
    summary = logged_runs.agg(
        count("*").alias("n_runs"),
        count_if(col("status") == "failed").alias("n_failed"),
        *(F.sum(name).alias(name) for name in ("n_landed", "n_high_below_low")),
    )
    totals = report("nightly_bars", summary, raw.reports)
    if totals.n_failed:
        log.warning(
            "runs that landed no bar: %d, listed in %s", totals.n_failed, RUN_LOG
        )


def land_nightly_bars(
    raw: RawZone, feed_bars: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Append each run's in-universe bars from `feed_bars` and return those runs' stored rows.

    Runs on the same day accumulate, and the append is idempotent per run. A run with no
    in-universe bars is logged as failed and does not block the others.
    """
    tickers, run_counts = run_concurrently(
        raw.spark,
        lambda: get_tickers_to_land(constituents),
        lambda: materialize(feed.count_bars_per_run(feed_bars)),
    )
    dates = get_ingestion_dates(run_counts)
    raw.append_once(
        feed.filter_bars_by_universe(feed_bars, tickers),
        TABLE,
        dates,
        run_counts.select("run_id"),
    )
    run_concurrently(
        raw.spark,
        lambda: record_missing_tickers(
            raw, universe.expand_by_load_date(tickers, dates), dates
        ),
        lambda: log_runs(raw, run_counts, dates),
    )
    return filter_by_keys(raw.read(TABLE, dates), run_counts, "run_id")


def run_nightly_cycle(lake: Lake, feed_bars: DataFrame) -> DataFrame:
    """Land `feed_bars`, merge them into the price facts, and return the republished screener."""
    raw, store = lake.raw, PriceStore(lake.curated)
    landed = land_nightly_bars(raw, feed_bars, raw.newest("raw_constituents"))
    raw.register(TABLE)
    if store.exists():
        store.merge(bars.nightly_candidates(landed))
    else:
        rebuild_prices(lake, raw.read("raw_history"), raw.read(TABLE))
    return screen_stored_prices(lake, get_current_securities(lake))
