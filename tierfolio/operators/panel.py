"""Build the return panel: the five assets' daily returns, used by all portfolio calculations.

A panel has the columns `ticker`, `price_date` and `daily_return`, and at most five rows per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lag, lit, raise_error, when

from tierfolio.domain import ASSETS, BENCHMARK, FUNDS, OHLCV
from tierfolio.operators import bars

PANEL_COLUMNS = ("ticker", "price_date", "daily_return")


def select_non_null_returns(facts: DataFrame) -> DataFrame:
    """Select the panel columns from a price fact table, dropping rows with a null return."""
    return facts.filter(col("daily_return").isNotNull()).select(*PANEL_COLUMNS)


def _raise_panel_error(reason: str, ticker: Column) -> Column:
    return raise_error(
        concat_ws(" ", lit(f"{reason} in the panel:"), ticker, "price_date")
    )


def checked(panel: DataFrame) -> DataFrame:
    """Add lazy validation that raises on a duplicate ticker and date or a null return."""
    previous_date = lag("price_date").over(
        Window.partitionBy("ticker").orderBy("price_date")
    )
    is_valid = (
        when(
            col("previous") == col("price_date"),
            _raise_panel_error("repeated row", col("ticker")),
        )
        .when(
            col("daily_return").isNull(),
            _raise_panel_error("null return", col("ticker")),
        )
        .otherwise(True)
    )
    return panel.withColumn("previous", previous_date).filter(is_valid).drop("previous")


def build_return_panel(asset_class: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Union the funds' total returns and the benchmark's price returns from their fact tables."""
    funds = select_non_null_returns(asset_class.filter(col("ticker").isin(*FUNDS)))
    return checked(
        funds.unionByName(
            select_non_null_returns(benchmark.filter(col("ticker") == BENCHMARK))
        )
    )


def build_return_panel_from_raw(
    fund_history: DataFrame, benchmark_history: DataFrame, nightly: DataFrame
) -> DataFrame:
    """Build the return panel directly from the raw tables, scanning the nightly feed once."""
    histories = [
        fund_history.filter(col("ticker").isin(*FUNDS)),
        benchmark_history.filter(col("ticker") == BENCHMARK),
    ]
    # Nightly returns depend only on the close, so the other bar values can be pruned.
    feed = nightly.select("ticker", "date", "close", "ingestion_date", "run_id")
    feed = feed.filter(col("ticker").isin(*ASSETS))
    deduped_bars = bars.dedupe_bars(
        bars.union_sources(histories, feed, (*OHLCV, "adj_close"))
    )
    return checked(
        select_non_null_returns(bars.with_returns(deduped_bars, bars.adjusted_price()))
    )


def pivot_returns(panel: DataFrame, assets: Sequence[str] = ASSETS) -> DataFrame:
    """Pivot to one row per date and one column per asset, with a `complete` flag.

    Missing returns stay null. Evaluating the result raises on a duplicate ticker and date.
    """

    def get_asset_return(asset: str) -> Column:
        is_asset = col("ticker") == asset
        return when(
            count_if(is_asset) > 1, _raise_panel_error("repeated row", lit(asset))
        ).otherwise(F.max(when(is_asset, col("daily_return"))))

    n_returns = count_if(col("ticker").isin(*assets) & col("daily_return").isNotNull())
    return panel.groupBy("price_date").agg(
        *(get_asset_return(asset).alias(asset.lower()) for asset in assets),
        (n_returns == len(assets)).alias("complete"),
    )


def pivot_complete_days(panel: DataFrame, assets: Sequence[str] = ASSETS) -> DataFrame:
    """Pivot returns, keeping only the dates on which every asset has a return."""
    return pivot_returns(panel, assets).filter("complete").drop("complete")
