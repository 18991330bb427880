"""Trailing correlation matrices shrunk toward the identity, and the covariances derived from them.

The shrinkage intensity follows Ledoit and Wolf (2004), "A well-conditioned estimator for
large-dimensional covariance matrices", applied to standardized returns. Matrices are stored in
long format, one row per ordered pair. They cover a few asset classes or sectors, never individual
stocks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tierfolio.domain import ASSETS
from tierfolio.functions.dates import date_array
from tierfolio.operators import calendar
from tierfolio.runtime import materialize, spread

CORRELATION_DAYS = 126


def _standardized_windows(returns: DataFrame, is_end: Column, days: int) -> DataFrame:
    """Compute z-scores per `as_of_date` for each non-constant series that has all `days` returns."""
    windows = calendar.trailing_windows(calendar.trading_days(returns), is_end, days)
    window_stats = (
        spread(returns.join(broadcast(windows), "price_date"), "as_of_date")
        .groupBy("as_of_date", "series")
        .agg(
            sort_array(collect_list(struct("price_date", "daily_return"))).alias(
                "days"
            ),
            avg("daily_return").alias("mean"),
            stddev_pop("daily_return").alias("deviation"),
            (F.min("daily_return") < F.max("daily_return")).alias("varies"),
        )
    )
    mean, stddev = col("mean"), col("deviation")
    z_scores = transform(
        "days.daily_return", lambda value: try_divide(value - mean, stddev)
    )
    valid_windows = window_stats.filter(col("varies") & (size("days") == days))
    return valid_windows.select("as_of_date", "series", z_scores.alias("z"))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def shrunk_correlation(
    returns: DataFrame, is_end: Column, min_series: int, days: int = CORRELATION_DAYS
) -> DataFrame:
    """Compute shrunk correlations over the `days` trading days ending on each `is_end` date.

    A series with missing or constant returns in a window is excluded from it; the window is never
    extended to fill gaps. Dates with fewer than `min_series` series are skipped.
    """
    z_scores = _standardized_windows(returns, is_end, days)
    pairs = (
        z_scores.toDF("as_of_date", "series_i", "z_i")
        .join(
            z_scores.toDF("as_of_date", "series_j", "z_j").hint("merge"), "as_of_date"
        )
        .withColumn("products", zip_with("z_i", "z_j", lambda a, b: a * b))
        .withColumns(
            {
                "sample": _total(col("products")) / days,
                "mean_square": _total(transform("products", lambda p: p * p)) / days,
            }
        )
    )
    date_window = Window.partitionBy("as_of_date")
    sample_corr = col("sample")
    is_diagonal = col("series_i") == col("series_j")
    sampling_error = (
        F.sum(col("mean_square") - sample_corr * sample_corr).over(date_window) / days
    )
    distance = F.sum(when(~is_diagonal, sample_corr * sample_corr)).over(date_window)
    shrinkage = coalesce(
        try_divide(least(sampling_error, distance), distance), lit(0.0)
    )
    matrices = pairs.withColumns(
        {"shrinkage": shrinkage, "side": count_if(is_diagonal).over(date_window)}
    )
    return matrices.filter(col("side") >= min_series).select(
        "as_of_date",
        "series_i",
        "series_j",
        when(is_diagonal, 1.0)
        .otherwise((1 - col("shrinkage")) * sample_corr)
        .alias("correlation"),
        "shrinkage",
    )


def asset_correlation(
    panel: DataFrame, dates: Sequence[date], days: int = CORRELATION_DAYS
) -> DataFrame:
    """Compute the correlation matrix on each of `dates` where all five assets have a full window."""
    returns = panel.select(col("ticker").alias("series"), "price_date", "daily_return")
    is_end = array_contains(date_array(dates), col("price_date"))
    return shrunk_correlation(returns, is_end, len(ASSETS), days).withColumnsRenamed(
        {"as_of_date": "rebal_date", "series_i": "ticker_i", "series_j": "ticker_j"}
    )


def sector_correlation(
    returns: DataFrame, securities: DataFrame, days: int = CORRELATION_DAYS
) -> DataFrame:
    """Compute the correlation matrix of equal-weighted sector returns at each month end.

    Stocks are partially aggregated by sector before the shuffle, so large sectors cause no skew.
    """
    sectors = (
        securities.filter(col("gics_sector").isNotNull())
        .groupBy("ticker")
        .agg(F.min("gics_sector").alias("series"))
    )
    sector_returns = materialize(
        returns.join(sectors, "ticker")
        .groupBy("series", "price_date")
        .agg(avg("daily_return").alias("daily_return"))
    )
    matrices = shrunk_correlation(
        sector_returns, calendar.is_period_end("month"), 2, days
    )
    return matrices.withColumnsRenamed({"series_i": "sector_i", "series_j": "sector_j"})


def covariance(correlations: DataFrame, volatilities: DataFrame) -> DataFrame:
    """Compute covariances from asset correlations and annualized `vol_hat` at each `rebal_date`."""
    vols_by_date = volatilities.groupBy("rebal_date").agg(
        map_from_entries(collect_list(struct("ticker", "vol_hat"))).alias("vols")
    )
    vol_i = col("vols")[col("ticker_i")]
    vol_j = col("vols")[col("ticker_j")]
    return correlations.join(broadcast(vols_by_date), "rebal_date").select(
        "rebal_date",
        "ticker_i",
        "ticker_j",
        "correlation",
        vol_i.alias("vol_i"),
        vol_j.alias("vol_j"),
        (vol_i * vol_j * col("correlation")).alias("covariance"),
    )


def as_matrix(value_col: str) -> Column:
    """Aggregate one date's 5x5 matrix into a flat, row-major array ordered by `ASSETS`."""
    asset_order = lit(list(ASSETS))
    row_index, col_index = (
        array_position(asset_order, col(name)) for name in ("ticker_i", "ticker_j")
    )
    return sort_array(collect_list(struct(row_index, col_index, value_col)))[value_col]
