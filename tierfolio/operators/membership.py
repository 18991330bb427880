"""Index membership history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tierfolio.functions.text import strip

TRACKED_COLUMNS = ("company_name", "gics_sector", "gics_sub_industry")


def build_membership_history(constituents: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots of a ticker with unchanged attributes into one version.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null if current).
    `change` records whether the ticker `joined`, `changed` or `rejoined`. Tickers are trimmed and
    deduplicated within each snapshot, keeping the row whose attributes sort first.
    """
    snapshot_window = Window.orderBy("ingestion_date")
    snapshot_date = col("ingestion_date").cast("date")
    # The calendar has one row per snapshot.
    calendar = (
        constituents.select("ingestion_date")
        .distinct()
        .withColumns(
            {
                "day": snapshot_date,
                "next_day": lead(snapshot_date).over(snapshot_window),
            }
        )
    )
    dedupe_window = Window.partitionBy("ticker", "ingestion_date").orderBy(
        *map(asc_nulls_last, reversed(TRACKED_COLUMNS))
    )
    listings = (
        constituents.withColumn("ticker", strip(col("ticker")))
        .filter(col("ticker") != "")
        .withColumn("place", row_number().over(dedupe_window))
        .filter(col("place") == 1)
        .join(broadcast(calendar), "ingestion_date")
    )

    ticker_window = Window.partitionBy("ticker").orderBy("day")
    attributes = struct(*TRACKED_COLUMNS)
    change_type = (
        when(lag("day").over(ticker_window).isNull(), "joined")
        .when(lag("next_day").over(ticker_window) != col("day"), "rejoined")
        .when(~lag(attributes).over(ticker_window).eqNullSafe(attributes), "changed")
    )
    valid_from = F.max(when(col("change").isNotNull(), col("day"))).over(ticker_window)
    return (
        listings.withColumn("change", change_type)
        .withColumn("valid_from", valid_from)
        .groupBy("ticker", "valid_from", *TRACKED_COLUMNS)
        .agg(
            max_by("next_day", "day").alias("valid_to"), F.max("change").alias("change")
        )
        .select("ticker", "valid_from", "valid_to", *TRACKED_COLUMNS, "change")
    )
