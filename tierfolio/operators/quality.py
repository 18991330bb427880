"""Read-only data quality reports for raw and curated tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tierfolio.domain import OHLCV
from tierfolio.operators.bars import BAR_KEY, union_sources
from tierfolio.operators.dimensions import latest_snapshot
from tierfolio.runtime import spread
from tierfolio.sources.schemas import HISTORY_BAR

# Sketches keep 2^14 hashes: exact up to that many values, and within about 0.8% beyond.
_SKETCH_SIZE_LOG2 = 14


def high_below_low() -> Column:
    """Return an aggregate that counts the bars whose high is below their low."""
    return count_if(col("high") < col("low")).alias("n_high_below_low")


def date_range_aggregates() -> list[Column]:
    """Return aggregates for the first and last date of raw bars."""
    return [
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
    ]


def bar_summary_aggregates() -> list[Column]:
    """Return the summary aggregates shared by the raw bar profiles."""
    return [
        count("*").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        *date_range_aggregates(),
        high_below_low(),
    ]


def _count_nulls(column: str) -> Column:
    return count_if(col(column).isNull())


def _count_negatives(column: str) -> Column:
    return count_if(col(column) < 0)


def find_missing_bar_columns(bars: DataFrame) -> list[str]:
    """Return the bar schema columns that are missing from `bars`, ignoring case."""
    present = {name.lower() for name in bars.columns}
    return [name for name in HISTORY_BAR if name not in present]


def profile_bars(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table in one pass, with a row per OHLCV column. Missing columns count as null."""

    def profile_table(table_name: str, bars: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None).cast(HISTORY_BAR[name])
            for name in find_missing_bar_columns(bars)
        }
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                _count_nulls(column).alias("n_null"),
                _count_negatives(column).alias("n_negative"),
            )
            for column in OHLCV
        )
        summary = bars.withColumns(missing_columns).agg(
            array(*column_stats).alias("each"), *bar_summary_aggregates()
        )
        return summary.select(
            lit(table_name).alias("table_name"), inline("each"), *summary.columns[1:]
        )

    return reduce(DataFrame.unionByName, map(profile_table, tables, tables.values()))


def profile_loads(bars: DataFrame) -> DataFrame:
    """Count invalid values per ingestion date, and list all-null columns in `empty_columns`."""
    empty_columns = (when(count(name) == 0, name) for name in HISTORY_BAR)
    n_rows, n_tickers, first_date, last_date, n_high_below_low = (
        bar_summary_aggregates()
    )
    return bars.groupBy("ingestion_date").agg(
        n_rows,
        n_tickers,
        first_date,
        last_date,
        sum(map(_count_nulls, OHLCV)).alias("n_null"),
        sum(map(_count_negatives, OHLCV)).alias("n_negative"),
        n_high_below_low,
        array_compact(array(*empty_columns)).alias("empty_columns"),
    )


def profile_feed_approx(nightly: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars, per ingestion month and overall (`ALL`).

    Only fixed-size theta sketches are shuffled, and the monthly sketches are merged for the total.
    Estimates are unaffected by row order or duplicates.
    """
    distinct_keys = {"tickers": ["ticker"], "bars": ["ticker", "date"]}
    monthly = nightly.groupBy(substring("ingestion_date", 1, 7).alias("period")).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(xxhash64(*columns), _SKETCH_SIZE_LOG2).alias(name)
            for name, columns in distinct_keys.items()
        ),
    )
    overall = monthly.agg(
        lit("ALL").alias("period"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(
            theta_union_agg(name, _SKETCH_SIZE_LOG2).alias(name)
            for name in distinct_keys
        ),
    )
    estimates = (
        theta_sketch_estimate(name).alias(f"approx_{name}") for name in distinct_keys
    )
    return monthly.unionByName(overall).select("period", "n_rows", *estimates)


def find_overlap_conflicts(
    histories: Sequence[DataFrame], nightly: DataFrame
) -> DataFrame:
    """Find bars with conflicting closes across sources and loads, which deduplication would hide.

    There are nearly as many groups as rows, so rows are repartitioned into bounded-size tasks
    instead of being aggregated in the scan tasks. Duplicates are pre-aggregated per scan partition
    so that a heavily duplicated bar cannot skew a single task.
    """
    closes = union_sources(histories, nightly, ["close"]).dropna(subset="close")
    n_rows = closes.count()
    with_partition_id = closes.withColumn("scan", spark_partition_id())
    partial_counts = (
        spread(with_partition_id, *BAR_KEY, "scan", expected_rows=n_rows)
        .groupBy(*BAR_KEY, "scan", "close")
        .agg(
            count_if("is_history").alias("n_history"),
            count_if(~col("is_history")).alias("n_nightly"),
        )
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    flagged = spread(partial_counts, *BAR_KEY, expected_rows=n_rows).withColumn(
        "disputed", F.min("close").over(bar_window) < F.max("close").over(bar_window)
    )
    return (
        flagged.filter("disputed")
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("n_history").alias("n_history"),
            F.sum("n_nightly").alias("n_nightly"),
            count_distinct("close").alias("n_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )


def has_shifted_columns() -> Column:
    """Flag fundamentals rows with a stray quote, left by parsing a quoted comma as a delimiter."""
    return concat_ws("", "sector", "industry", "quotetype").contains('"')


def shifted_rows(fundamentals: DataFrame) -> DataFrame:
    """Count the rows with shifted columns in the latest fundamentals snapshot."""
    return latest_snapshot(fundamentals).agg(
        F.max("ingestion_date").alias("ingestion_date"),
        count("*").alias("n_rows"),
        count_if(has_shifted_columns()).alias("shifted_rows"),
    )


def screener_coverage(screener: DataFrame) -> DataFrame:
    """Count rows, distinct tickers (to detect duplicates) and rows with a null sector."""
    return screener.agg(
        count("*").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        _count_nulls("sector").alias("n_null_sector"),
    )


def rows_per_year(prices: DataFrame) -> DataFrame:
    """Return the row count and date range for each year of the price fact table."""
    return prices.groupBy("year").agg(
        count("*").alias("row_count"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, columns and distinct tickers (null if it has no ticker column)."""

    def compute_size(table_name: str, df: DataFrame) -> DataFrame:
        n_tickers = count_distinct("ticker") if "ticker" in df.columns else lit(None)
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            n_tickers.cast("bigint").alias("n_tickers"),
        )

    return reduce(DataFrame.unionByName, map(compute_size, tables, tables.values()))
