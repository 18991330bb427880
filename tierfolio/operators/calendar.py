"""Derive the trading calendar from price data.

Every globally sorted DataFrame here has one row per day, so its size does not depend on the
number of tickers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    date_format,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    posexplode,
    reverse,
    row_number,
    sequence,
    trunc,
    weekday,
)

from tierfolio.domain import TRADING_DAYS_PER_YEAR


def date_ordered_window() -> WindowSpec:
    """Return an unpartitioned window ordered by `price_date`, for data with one row per date."""
    return Window.orderBy("price_date")


def running_total(daily_count: Column) -> Column:
    """Compute the cumulative sum through each day. Expects one row per `price_date`."""
    return F.sum(daily_count).over(
        date_ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def trading_days(df: DataFrame) -> DataFrame:
    """Return the distinct dates in `df`. Any date with at least one row is a trading day."""
    return df.select("price_date").distinct()


def trading_calendar(prices: DataFrame, days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Return each trading day's ticker count and `recency` (1 = latest), flagging the last `days`."""
    daily_counts = prices.groupBy("price_date").agg(count("*").alias("n_tickers"))
    recency = row_number().over(Window.orderBy(desc("price_date"))).cast("bigint")
    return daily_counts.withColumn("recency", recency).withColumn(
        "in_trailing_window", col("recency") <= days
    )


def market_closures(prices: DataFrame) -> DataFrame:
    """Find weekdays with no trading within the date range of `prices`.

    Each is a holiday or a data gap. `closed_weekdays` counts the weekdays in the whole closure.
    """
    gaps = trading_days(prices).select(
        lag("price_date").over(date_ordered_window()).alias("last_open"),
        col("price_date").alias("next_open"),
    )
    gap_dates = sequence(date_add("last_open", 1), date_sub("next_open", 1))
    closed_days = gaps.filter(datediff("next_open", "last_open") > 1).withColumn(
        "full_date", explode(gap_dates)
    )
    return closed_days.filter(weekday("full_date") < 5).select(
        "full_date",
        date_format("full_date", "EEEE").alias("day_name"),
        "last_open",
        "next_open",
        count("*").over(Window.partitionBy("next_open")).alias("closed_weekdays"),
    )


def trailing_bounds(
    prices: DataFrame, days: int = TRADING_DAYS_PER_YEAR
) -> tuple[date | None, date | None]:
    """Return the start and end of the last `days` trading days, or (None, None) for an empty table.

    The dates are collected to the driver so that filters on them prune partitions and row groups.
    """
    latest_days = trading_days(prices).orderBy(desc("price_date")).limit(days)
    return tuple(latest_days.agg(F.min("price_date"), F.max("price_date")).first())


def is_period_end(period: str) -> Column:
    """Return whether a date is the trading calendar's last in its `month` or `year`."""
    next_date = lead("price_date").over(date_ordered_window())
    return ~trunc(next_date, period).eqNullSafe(trunc("price_date", period))


def trailing_windows(calendar: DataFrame, is_end: Column, days: int) -> DataFrame:
    """Pair each `as_of_date` matching `is_end` with its trailing `days` dates, including itself.

    `age` is 0 on `as_of_date` and increases going back. Facts can be matched to their windows with
    an equi-join on `price_date`, which avoids a range join.
    """
    dates = collect_list("price_date").over(
        date_ordered_window().rowsBetween(1 - days, 0)
    )
    windows = calendar.withColumns({"dates": dates, "is_end": is_end}).filter("is_end")
    return windows.select(
        col("price_date").alias("as_of_date"),
        posexplode(reverse("dates")).alias("age", "price_date"),
    )
