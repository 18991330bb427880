"""Build the ticker universe and reconcile it with vendor data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)

from tierfolio.domain import ASSETS
from tierfolio.functions.dates import date_array
from tierfolio.functions.text import strip
from tierfolio.functions.tickers import file_symbol, is_price_file, match_key, role
from tierfolio.operators.dimensions import latest_snapshot
from tierfolio.runtime import spread


def _select_trimmed_tickers(constituents: DataFrame) -> DataFrame:
    """Select each snapshot's trimmed tickers, using the first column if `ticker` is absent."""
    ticker_col = (
        "ticker" if "ticker" in constituents.columns else constituents.columns[0]
    )
    return constituents.select(
        "ingestion_date", strip(col(ticker_col)).alias("ticker")
    ).dropna()


def build_nightly_universe(
    constituents: DataFrame, extra_tickers: Sequence[str] = ASSETS
) -> DataFrame:
    """Return the distinct tickers to fetch: the latest index constituents plus `extra_tickers`."""
    members = (
        latest_snapshot(constituents)
        .transform(_select_trimmed_tickers)
        .select("ticker")
    )
    assets = constituents.sparkSession.tvf.explode(lit(list(extra_tickers)))
    return members.union(assets).distinct()


def build_universe_by_date(
    constituents: DataFrame, snapshot_by_date: Mapping[str, str | None]
) -> DataFrame:
    """Return the distinct portfolio assets and index constituents for each ingestion date.

    `snapshot_by_date` maps each ingestion date to the date of its effective constituent snapshot.
    """
    date_cols = ("ingestion_date", "snapshot_date")
    date_arrays = (
        lit(list(dates)).cast("array<string>")
        for dates in (snapshot_by_date, snapshot_by_date.values())
    )
    load_dates = constituents.sparkSession.tvf.inline(arrays_zip(*date_arrays)).toDF(
        *date_cols
    )
    listed = _select_trimmed_tickers(constituents).withColumnRenamed(*date_cols)
    assets = load_dates.withColumn("ticker", explode(lit(list(ASSETS))))
    return assets.unionByName(
        listed.join(broadcast(load_dates), "snapshot_date")
    ).distinct()


def ticker_accounts(
    listed: DataFrame, received: DataFrame, landed: DataFrame
) -> DataFrame:
    """Reconcile received and landed bar counts.

    Returns the counts and a status for each ingestion date and each listed or received ticker.
    """
    keys = ["ingestion_date", "ticker"]
    events = (
        listed.select(*keys, lit(True).alias("is_listed"))
        .unionByName(received.select(*keys, "n_received"), allowMissingColumns=True)
        .unionByName(
            landed.select(*keys, lit(True).alias("is_bar")), allowMissingColumns=True
        )
    )
    status = (
        when(count("is_listed") == 0, "unlisted")
        .when(count("is_bar") == 0, "missing")
        .otherwise("landed")
    )
    ticker_counts = events.groupBy(*keys).agg(
        coalesce(F.sum("n_received"), lit(0)).alias("n_received"),
        count("is_bar").alias("n_landed"),
        status.alias("status"),
    )
    load_dates = listed.select("ingestion_date", "snapshot_date").distinct()
    return ticker_counts.join(broadcast(load_dates), "ingestion_date").select(
        *keys, "snapshot_date", "n_received", "n_landed", "status"
    )


def find_missing_bars(expected: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the `expected` (`ingestion_date`, `ticker`) pairs with no bar, and their `role`."""
    keys = ["ingestion_date", "ticker"]
    received = bars.select(*keys, lit(True).alias("arrived"))
    combined = received.union(expected.select(*keys, lit(False)))
    missing = (
        combined.groupBy(*keys)
        .agg(bool_or("arrived").alias("arrived"))
        .filter("NOT arrived")
    )
    return missing.select(*keys, role(col("ticker")).alias("role"))


def expand_by_load_date(df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Replicate each row once per date in `dates`, adding the date as `ingestion_date`."""
    return df.withColumn(
        "ingestion_date", explode(date_array(dates).cast("array<string>"))
    )


def find_missing_tickers_by_date(
    nightly: DataFrame, constituents: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Return the tickers with no bar on each of `dates`, using the snapshot as of that date."""
    load_dates = expand_by_load_date(nightly.sparkSession.range(1).select(), dates)
    snapshots = constituents.select("ingestion_date").distinct()
    # An as-of join on a timeline with one row per load date.
    timeline = load_dates.withColumn("is_night", lit(True)).join(
        snapshots.withColumn("snapshot", col("ingestion_date")),
        "ingestion_date",
        "full",
    )
    effective_snapshots = timeline.withColumn(
        "snapshot", F.max("snapshot").over(Window.orderBy("ingestion_date"))
    ).filter("is_night")
    listed = _select_trimmed_tickers(constituents).withColumnRenamed(
        "ingestion_date", "snapshot"
    )
    members = spread(listed.distinct(), "ticker").join(
        broadcast(effective_snapshots), "snapshot"
    )
    assets = load_dates.withColumn("ticker", explode(lit(list(ASSETS))))
    return find_missing_bars(
        assets.unionByName(members.select(*assets.columns)), nightly
    )


def select_price_files_with_key(files: DataFrame) -> DataFrame:
    """Filter to price files and derive a `match_key` from the symbol in each `path`."""
    path = col("path")
    return files.filter(is_price_file(path)).withColumn(
        "match_key", match_key(file_symbol(path))
    )


def build_match_report(
    constituents: DataFrame, files: DataFrame, dates: Sequence[str] | None = None
) -> DataFrame:
    """Reconcile the latest index constituents with price files, one row per `match_key`.

    A key is `unlisted` if it has no constituent, `missing` if it has no file, and a `collision` if
    either side has several, since picking one would silently mislabel prices. All other keys are
    `matched`. If `dates` is given, files are matched separately for each ingestion date.
    """
    members = latest_snapshot(constituents).select("ticker").dropna().distinct()
    members = members.withColumn("match_key", match_key(col("ticker")))
    keys = ["match_key"]
    if dates is not None:
        members = expand_by_load_date(members, dates)
        keys = ["ingestion_date", *keys]
    combined = members.unionByName(
        select_price_files_with_key(files).select(*keys, "path"),
        allowMissingColumns=True,
    )
    status = (
        when(col("n_tickers") == 0, "unlisted")
        .when(col("n_files") == 0, "missing")
        .when(greatest("n_tickers", "n_files") > 1, "collision")
        .otherwise("matched")
    )
    key_counts = combined.groupBy(*keys).agg(
        count("ticker").alias("n_tickers"),
        count("path").alias("n_files"),
        F.min("ticker").alias("ticker"),
        F.min("path").alias("path"),
    )
    return key_counts.withColumn("status", status)


def join_matched_tickers(df: DataFrame, match_report: DataFrame) -> DataFrame:
    """Keep rows with a matched `match_key`, adding the constituent's symbol as `ticker`."""
    join_keys = [
        key for key in ("ingestion_date", "match_key") if key in match_report.columns
    ]
    matches = match_report.filter(col("status") == "matched").select(
        *join_keys, "ticker"
    )
    return df.join(matches, join_keys)


def get_unmatched_members(match_report: DataFrame) -> DataFrame:
    """Return the report rows for constituents with a missing price file or a key collision."""
    return match_report.filter(col("status").isin("missing", "collision"))
