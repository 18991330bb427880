"""Build the star schema's dimension tables and select their source snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    desc,
    last_day,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from tierfolio.domain import TIER_NAMES
from tierfolio.functions.dates import date_key
from tierfolio.operators.joins import find_hot_keys, salted_left_join

# The asset classes and the fund that represents each.
ASSET_CLASSES = (
    ("us_equity", "SPY"),
    ("intl_equity", "VXUS"),
    ("fixed_income", "AGG"),
    ("alternatives", "GLD"),
    ("cash", "BIL"),
)

# Each standard tier's (min, max) weight per asset class, in `ASSET_CLASSES` order.
STANDARD_BOUNDS = {
    "conservative": (
        (0.10, 0.30),
        (0.00, 0.10),
        (0.40, 0.70),
        (0.00, 0.10),
        (0.10, 0.30),
    ),
    "moderate_conservative": (
        (0.20, 0.45),
        (0.05, 0.15),
        (0.30, 0.55),
        (0.00, 0.10),
        (0.05, 0.20),
    ),
    "moderate": ((0.30, 0.55), (0.05, 0.20), (0.20, 0.45), (0.00, 0.15), (0.00, 0.15)),
    "moderate_aggressive": (
        (0.40, 0.70),
        (0.10, 0.25),
        (0.10, 0.30),
        (0.00, 0.15),
        (0.00, 0.10),
    ),
    "aggressive": (
        (0.50, 0.85),
        (0.10, 0.30),
        (0.00, 0.20),
        (0.00, 0.20),
        (0.00, 0.05),
    ),
}


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return rows from the latest `ingestion_date`. Keys found only in older loads are dropped."""
    ingestion_dates = snapshots.select("ingestion_date")
    latest = ingestion_dates.orderBy(desc("ingestion_date")).first()
    return snapshots.filter(
        col("ingestion_date") == lit(latest and latest.ingestion_date)
    )


def dim_security(constituents: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Left join the latest index constituents to the latest fundamentals on the exact ticker.

    Constituents without fundamentals are kept. Duplicate tickers on either side are preserved.
    """
    latest_constituents = latest_snapshot(constituents).drop("ingestion_date")
    latest_fundamentals = latest_snapshot(fundamentals).drop("ingestion_date")
    latest_fundamentals = latest_fundamentals.withColumnsRenamed(
        {"sector": "yf_sector", "industry": "yf_industry"}
    )
    hot_keys = (
        find_hot_keys(df, "ticker") for df in (latest_constituents, latest_fundamentals)
    )
    return salted_left_join(
        latest_constituents, latest_fundamentals, "ticker", *hot_keys
    )


def dim_date(
    spark: SparkSession, start: date = date(1962, 1, 1), end: date = date(2030, 12, 31)
) -> DataFrame:
    """Build one row per calendar day from `start` through `end`. Monday is day 1 of the week."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    day = col("full_date")
    return days.select(
        date_add(lit(start), col("id").cast("int")).alias("full_date")
    ).select(
        day,
        date_key(day).alias("date_key"),
        year(day).alias("year"),
        month(day).alias("month"),
        quarter(day).alias("quarter"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        (weekday(day) < 5).alias("is_weekday"),
        (day == last_day(day)).alias("is_month_end"),
    )


def dim_risk_tier(spark: SparkSession) -> DataFrame:
    """Build the weight bounds of the five standard tiers, one row per tier and asset class."""
    rows = [
        f"({level}L, '{name}', {level}, '{asset_class}', '{ticker}', {min_weight}D, {max_weight}D)"
        for level, name in enumerate(TIER_NAMES, start=1)
        for (asset_class, ticker), (min_weight, max_weight) in zip(
            ASSET_CLASSES, STANDARD_BOUNDS[name], strict=True
        )
    ]
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(
        "tier_key",
        "tier_name",
        "risk_level",
        "asset_class",
        "ticker",
        "min_weight",
        "max_weight",
    )
