"""Monthly rebalance dates and data coverage checks for each date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    lit,
    struct,
    trunc,
    when,
)

from tierfolio.domain import ASSETS
from tierfolio.operators.calendar import date_ordered_window, running_total
from tierfolio.operators.correlation import CORRELATION_DAYS
from tierfolio.operators.features import has_features, is_complete, label_end

MIN_TRAINING_ROWS = 2000
FORECASTABLE_STATUSES = ("window_gap", "usable")


def get_common_date_range(features: DataFrame) -> DataFrame:
    """Return a single row with the date range in which every ticker has complete rows."""
    ticker_ranges = (
        features.filter(is_complete())
        .groupBy("ticker")
        .agg(F.min("price_date").alias("first"), F.max("price_date").alias("last"))
    )
    return ticker_ranges.agg(
        F.max("first").alias("span_start"), F.min("last").alias("span_end")
    )


def get_rebalance_dates(features: DataFrame) -> DataFrame:
    """Return each month's last trading day in the common date range, always including its end."""
    date_range = (
        get_common_date_range(features)
        .select(struct("span_start", "span_end"))
        .scalar()
    )
    dates = features.select("price_date", date_range.alias("span")).select(
        "price_date", "span.*"
    )
    return (
        dates.filter(col("price_date").between(col("span_start"), col("span_end")))
        .groupBy(trunc("price_date", "month"), "span_start", "span_end")
        .agg(F.max("price_date").alias("rebal_date"))
        .select("rebal_date", "span_start", "span_end")
    )


def get_training_rows(features: DataFrame, purge_labels: bool = False) -> DataFrame:
    """Return complete rows with `usable_from`, the first date each may be used for training.

    By default this is the day after the row's date, even though its label looks further ahead.
    With `purge_labels` it is the date the label becomes known, which avoids look-ahead bias.
    """
    usable_from = label_end() if purge_labels else date_add("price_date", 1)
    return features.withColumn("usable_from", usable_from).filter(is_complete())


def compute_forecast_coverage(
    features: DataFrame, purge_labels: bool = False, min_train: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Assign each rebalance date a status: `usable`, or the reason it is not.

    `too_few_rows` and `asset_missing` rule out a forecast. `window_gap` allows one, but an asset
    is missing a return in the correlation window, so no portfolio can be built.
    """
    observations = features.select("price_date", has_features().alias("ready"))
    training_rows = get_training_rows(features, purge_labels).select(
        col("usable_from").alias("price_date"), lit(True).alias("learnable")
    )
    daily_counts = (
        observations.unionByName(training_rows, allowMissingColumns=True)
        .groupBy("price_date")
        .agg(
            count("ready").alias("n_returns"),
            count_if("ready").alias("n_assets"),
            count("learnable").alias("n_learnable"),
        )
    )
    n_full_days = count_if(col("n_returns") == len(ASSETS))
    daily_coverage = (
        daily_counts.withColumn("n_train", running_total(col("n_learnable")))
        .filter(col("n_returns") > 0)
        .select(
            col("price_date").alias("rebal_date"),
            "n_train",
            "n_assets",
            n_full_days.over(
                date_ordered_window().rowsBetween(1 - CORRELATION_DAYS, 0)
            ).alias("n_full_days"),
        )
    )
    status = (
        when(col("n_train") < min_train, "too_few_rows")
        .when(col("n_assets") < len(ASSETS), "asset_missing")
        .when(col("n_full_days") < CORRELATION_DAYS, "window_gap")
        .otherwise("usable")
    )
    month_ends = daily_coverage.join(
        broadcast(get_rebalance_dates(features)), "rebal_date", "left_semi"
    )
    return month_ends.withColumn("status", status)
