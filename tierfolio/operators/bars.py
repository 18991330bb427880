"""Deduplicate overlapping loads of daily bars by ticker and date, and compute returns.

Duplicate bars are ranked, and Spark keeps only the top-ranked one within each scan task. This
limits skew: even a ticker or a single bar that makes up a third of the feed reaches the shuffle as
a few rows per task. Only the deduplicated bars are then partitioned by ticker to compute returns.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
    year,
)

from tierfolio.domain import BENCHMARK, FUNDS, OHLC, OHLCV
from tierfolio.functions.dates import date_key
from tierfolio.functions.numeric import relative_change

BAR_KEY = ("ticker", "price_date")

# Duplicate bars are ranked by these columns in descending order, nulls last. History therefore
# takes precedence over a newer nightly row, and the value columns break ties within a load.
PROVENANCE_COLUMNS = ("is_history", "ingestion_date", "run_id")
TIE_BREAK_COLUMNS = ("close", "open", "high", "low", "volume", "adj_close")

PRICE_COLUMNS = (*BAR_KEY, "date_key", *OHLCV, "daily_return", "year")


def select_candidates(
    raw: DataFrame, is_history: bool, value_cols: Sequence[str] = OHLCV
) -> DataFrame:
    """Select the key, provenance and value columns of a raw table, dropping null dates."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name) if name in raw.columns else lit(None).cast(data_type).alias(name)
        )

    def value_column(name: str) -> Column:
        if name == "volume":
            return (
                F.round(column_or_null(name, "bigint")).try_cast("bigint").alias(name)
            )
        return column_or_null(name, "double")

    return raw.filter(col("date").isNotNull()).select(
        "ticker",
        col("date").cast("date").alias("price_date"),
        lit(is_history).alias("is_history"),
        "ingestion_date",
        column_or_null("run_id", "string"),
        *map(value_column, value_cols),
    )


def union_sources(
    histories: Sequence[DataFrame],
    nightly: DataFrame,
    value_cols: Sequence[str] = OHLCV,
) -> DataFrame:
    """Union history tables and nightly bars as candidates for deduplication."""
    history_bars = [
        select_candidates(history, True, value_cols) for history in histories
    ]
    return reduce(
        DataFrame.unionByName,
        [*history_bars, select_candidates(nightly, False, value_cols)],
    )


def bar_precedence_struct(bars: DataFrame) -> Column:
    """Build a sortable struct for ranking duplicate bars; the greatest takes precedence."""
    return struct(
        *PROVENANCE_COLUMNS,
        *(name for name in TIE_BREAK_COLUMNS if name in bars.columns),
    )


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Keep the top-ranked bar per ticker and date, regardless of row order or duplicate count."""
    order_cols = [
        *PROVENANCE_COLUMNS,
        *(name for name in TIE_BREAK_COLUMNS if name in bars.columns),
    ]
    row_num = row_number().over(
        Window.partitionBy(*BAR_KEY).orderBy(*map(desc, order_cols))
    )
    return (
        bars.withColumn("place", row_num)
        .filter(col("place") == 1)
        .select(*BAR_KEY, *order_cols)
    )


def daily_return(price: Column) -> Column:
    """Compute the return since the ticker's previous row, regardless of any gap in dates."""
    return relative_change(
        price, lag(price).over(Window.partitionBy("ticker").orderBy("price_date"))
    )


def adjusted_price() -> Column:
    """Return the dividend-adjusted close, falling back to the unadjusted close."""
    return coalesce("adj_close", "close")


def with_returns(deduped: DataFrame, price: Column | None = None) -> DataFrame:
    """Add `date_key`, `year` and the `daily_return` of `price`, which defaults to the close."""
    return deduped.withColumns(
        {
            "date_key": date_key(col("price_date")),
            "daily_return": daily_return(col("close") if price is None else price),
            "year": year("price_date"),
        }
    )


def filter_nightly_bars(
    nightly: DataFrame, exclude: Sequence[str] = (BENCHMARK,)
) -> DataFrame:
    """Drop nightly bars for tickers excluded from the price facts. Funds are kept by default."""
    return nightly.filter(~col("ticker").isin(*exclude))


def nightly_candidates(nightly: DataFrame) -> DataFrame:
    """Convert raw nightly bars, batch or streaming, to candidate rows for the price facts."""
    return select_candidates(filter_nightly_bars(nightly), is_history=False)


def fact_prices(
    history: DataFrame, nightly: DataFrame, exclude: Sequence[str] = (BENCHMARK,)
) -> DataFrame:
    """Build one bar per stock and date, with its price return. Invalid bars are not filtered out."""
    deduped = dedupe_bars(
        union_sources([history], filter_nightly_bars(nightly, exclude))
    )
    return with_returns(deduped).select(*PRICE_COLUMNS)


def stock_closes(history: DataFrame, nightly: DataFrame) -> DataFrame:
    """Build `fact_prices` with only the close, to avoid reading the other four OHLCV columns."""
    deduped = dedupe_bars(
        union_sources([history], filter_nightly_bars(nightly), ["close"])
    )
    return with_returns(deduped).select(
        *BAR_KEY, "date_key", "close", "daily_return", "year"
    )


def stock_days(history: DataFrame, nightly: DataFrame) -> DataFrame:
    """Return every candidate's `price_date`. The distinct dates match those of the price facts."""
    return union_sources([history], filter_nightly_bars(nightly), []).select(
        "price_date"
    )


def closes_since(
    history: DataFrame, nightly: DataFrame, since: date | None
) -> DataFrame:
    """Return deduplicated closes on or after `since`, without returns.

    The date filter is pushed down to the raw scans.
    """
    is_recent = col("date") >= lit(since).cast("timestamp_ntz")
    bars = union_sources(
        [history.filter(is_recent)],
        filter_nightly_bars(nightly.filter(is_recent)),
        ["close"],
    )
    return dedupe_bars(bars).select(*BAR_KEY, "close", year("price_date").alias("year"))


def recent_prices(
    history: DataFrame,
    nightly: DataFrame,
    since: date | None,
    value_cols: Sequence[str] = OHLCV,
) -> DataFrame:
    """Return the rows of `fact_prices` on or after `since`, with the given value columns.

    A ticker's first return needs only its latest bar before `since`. Earlier bars form one group
    per ticker, so partial aggregation reduces decades of history to one row before the shuffle.
    """
    bars = union_sources([history], filter_nightly_bars(nightly), value_cols)
    is_recent = col("price_date") >= lit(since)
    latest = F.max(
        struct("price_date", bar_precedence_struct(bars).alias("bar"))
    ).alias("latest")
    grouped = bars.groupBy("ticker", when(is_recent, col("price_date"))).agg(latest)
    deduped = grouped.select("ticker", "latest.price_date", "latest.bar.*")
    return with_returns(deduped).filter(is_recent).drop(*PROVENANCE_COLUMNS)


def fact_benchmark(
    history: DataFrame, nightly: DataFrame, total_return: bool = False
) -> DataFrame:
    """Build one benchmark bar per date. Returns exclude dividends unless `total_return` is set."""
    value_cols = (*OHLCV, "adj_close") if total_return else OHLCV
    nightly_benchmark = nightly.filter(col("ticker") == BENCHMARK)
    deduped = dedupe_bars(union_sources([history], nightly_benchmark, value_cols))
    facts = with_returns(deduped, adjusted_price() if total_return else None)
    return facts.select(*BAR_KEY, "date_key", *OHLCV, "daily_return")


def fact_asset_class(
    history: DataFrame, nightly: DataFrame, use_nightly_adj_close: bool = False
) -> DataFrame:
    """Build one bar per fund and date, with its total return.

    The nightly adjusted close is ignored unless `use_nightly_adj_close` is set, so returns fall
    back to the unadjusted close after the history ends.
    """
    nightly_funds = nightly.filter(col("ticker").isin(*FUNDS))
    if not use_nightly_adj_close:
        nightly_funds = nightly_funds.drop("adj_close")
    deduped = dedupe_bars(
        union_sources([history], nightly_funds, (*OHLCV, "adj_close"))
    )
    facts = with_returns(deduped, adjusted_price())
    return facts.select(
        *BAR_KEY, "date_key", *OHLC, "adj_close", "volume", "daily_return"
    )


def total_return_prices(
    histories: Sequence[DataFrame], nightly: DataFrame
) -> DataFrame:
    """Compute each security's price and total returns, using adjusted closes from all sources."""
    deduped = dedupe_bars(union_sources(histories, nightly, ["close", "adj_close"]))
    return deduped.select(
        *BAR_KEY,
        "close",
        "adj_close",
        daily_return(col("close")).alias("price_return"),
        daily_return(adjusted_price()).alias("total_return"),
    )


def _invalid_reason() -> Column:
    return (
        when(col("high") < col("low"), "high_below_low")
        .when(least(*OHLCV) < 0, "negative_value")
        .when(col("close").isNull(), "no_close")
    )


def valid_bars(raw: DataFrame) -> DataFrame:
    """Filter out raw bars with a null close, a negative value or a high below the low."""
    return raw.filter(_invalid_reason().isNull())


def invalid_bars(history: DataFrame, nightly: DataFrame) -> DataFrame:
    """Return invalid raw bars that have a date, with their `source` and first failure `reason`."""
    combined = history.withColumn("source", lit("history")).unionByName(
        nightly.withColumn("source", lit("nightly")), allowMissingColumns=True
    )
    return combined.select(
        "ticker",
        "date",
        *OHLCV,
        "ingestion_date",
        "run_id",
        "source",
        _invalid_reason().alias("reason"),
    ).dropna(subset=["date", "reason"])
