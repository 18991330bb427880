"""Compute the changes needed to upsert new, late or corrected bars into the price fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tierfolio.domain import OHLCV
from tierfolio.operators.bars import (
    BAR_KEY,
    PRICE_COLUMNS,
    PROVENANCE_COLUMNS,
    bar_precedence_struct,
    with_returns,
)

STORED_COLUMNS = (*PRICE_COLUMNS, *PROVENANCE_COLUMNS)


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return the latest `price_date` and its `close` for each ticker."""
    return prices.groupBy("ticker").agg(
        F.max("price_date").alias("price_date"),
        max_by("close", "price_date").alias("close"),
    )


def get_ticker_date_ranges(batch: DataFrame) -> DataFrame:
    """Return the `first` and `last` price date for each ticker in `batch`."""
    return batch.groupBy("ticker").agg(
        F.min("price_date").alias("first"), F.max("price_date").alias("last")
    )


def get_affected_rows(existing: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Return the existing rows in each ticker's date range, plus the nearest row on either side.

    The preceding row is needed to compute the first return, and the following row's return may
    change. All other rows are dropped inside the scan tasks.
    """
    price_date = col("price_date")
    distance = greatest(datediff("first", price_date), datediff(price_date, "last"))
    clamped_date = least(
        greatest(price_date, date_sub("first", 1)), date_add("last", 1)
    )
    nearest = min_by(struct(*existing.columns), distance).alias("row")
    return (
        existing.join(date_ranges, "ticker")
        .groupBy("ticker", clamped_date)
        .agg(nearest)
        .select("row.*")
    )


def compute_price_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge `batch` with the existing rows and their confirmations, and return the rows to write.

    `change` is `insert` for a new date, `update` if a value or the return differs, and `confirm` if
    a higher-precedence load has the same values. Confirmations must also be persisted, or a
    late-arriving run ranked between the two loads could overwrite the row. `file` identifies the
    file containing the superseded row.
    """
    precedence = bar_precedence_struct(batch)
    is_stored = col("stored").isNotNull()
    merged = (
        existing.withColumn("stored", lit(True))
        .unionByName(batch, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(precedence).alias("new"),
            F.max(when(is_stored, precedence)).alias("old"),
            F.max("daily_return").alias("old_return"),
            F.max("file").alias("file"),
            bool_or(~is_stored).alias("contested"),
        )
        .select("*", "new.*")
    )
    old_values = struct(
        *(f"old.{name}" for name in OHLCV), col("old_return").alias("daily_return")
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(~struct(*OHLCV, "daily_return").eqNullSafe(old_values), "update")
        .when(~col("new").eqNullSafe(col("old")), "confirm")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("price_date")
    is_affected = col("contested") | lag("contested").over(ticker_window)
    return (
        with_returns(merged)
        .select(*STORED_COLUMNS, "file", when(is_affected, change_type).alias("change"))
        .dropna(subset="change")
    )
