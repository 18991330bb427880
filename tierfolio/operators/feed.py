"""Convert market data provider responses into raw bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, count, datediff, when

from tierfolio.domain import BENCHMARK, OHLC
from tierfolio.functions.dates import local_day, utc_day, utc_stamp
from tierfolio.functions.numeric import nan_to_null
from tierfolio.functions.reuse import pushdown_barrier
from tierfolio.operators.joins import filter_by_keys
from tierfolio.operators.quality import bar_summary_aggregates

# Each run re-ingests this many prior calendar days to cover weekends and missed nightly runs.
LOOKBACK_DAYS = 5


def _run_metadata_columns() -> list[Column]:
    run_ts = col("run_ts")
    return [
        utc_day(run_ts).cast("string").alias("ingestion_date"),
        utc_stamp(run_ts).alias("run_id"),
    ]


def conform_feed(feed: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Date each bar in its exchange's time zone and add UTC run metadata.

    If `lookback_days` is set, keep only bars from that many days before the run through the run date.
    """
    bars = feed.withColumn(
        "day", pushdown_barrier(local_day(col("bar_ts"), col("exchange_tz")))
    )
    if lookback_days is not None:
        bars = bars.filter(
            datediff(utc_day(col("run_ts")), "day").between(0, lookback_days)
        )
    return bars.select(
        "ticker",
        col("day").cast("timestamp_ntz").alias("date"),
        *(
            nan_to_null(col(price_col)).alias(price_col)
            for price_col in (*OHLC, "adj_close")
        ),
        "volume",
        *_run_metadata_columns(),
    )


def filter_bars_by_universe(
    feed: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return recent conformed bars for the tickers in `universe`."""
    return conform_feed(filter_by_keys(feed, universe, "ticker"), lookback_days)


def filter_bars_by_daily_universe(
    feed: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return recent conformed bars whose `ticker` is in `universe` on their `ingestion_date`."""
    join_key = {"listing": concat("ingestion_date", "ticker")}
    bars = conform_feed(feed, lookback_days).withColumns(join_key)
    return filter_by_keys(bars, universe.withColumns(join_key), "listing").drop(
        "listing"
    )


def count_bars_per_run(feed: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count the bars received in each run, before any filtering."""
    counts = feed.groupBy("run_ts", *extra_group_cols).agg(
        count("*").alias("n_received")
    )
    return counts.select(*_run_metadata_columns(), *extra_group_cols, "n_received")


def run_log(received: DataFrame, landed: DataFrame) -> DataFrame:
    """Summarize the landed bars for each run in `received`. Runs with none are marked `failed`."""
    received_totals = received.groupBy("run_id", "ingestion_date").agg(
        F.sum("n_received").alias("n_received")
    )
    landed_stats = (
        landed.groupBy("run_id")
        .agg(*bar_summary_aggregates())
        .withColumnRenamed("n_rows", "n_landed")
    )
    return (
        received_totals.join(landed_stats, "run_id", "left")
        .fillna(0, ["n_landed", "n_tickers", "n_high_below_low"])
        .withColumn("status", when(col("n_landed") > 0, "ok").otherwise("failed"))
    )


def extract_benchmark_loads(feed: DataFrame) -> DataFrame:
    """Return benchmark bars from each day's last run that fetched any, with no lookback limit."""
    bars = feed.filter(col("ticker") == BENCHMARK)
    last_runs = bars.groupBy(utc_day(col("run_ts"))).agg(
        F.max("run_ts").alias("run_ts")
    )
    latest_bars = bars.join(
        broadcast(last_runs.select("run_ts")), "run_ts", "left_semi"
    )
    return conform_feed(latest_bars).drop("adj_close", "run_id")
