"""Build the star schema from the raw zone."""

from functools import partial

from pyspark.sql import DataFrame

from tierfolio.operators import bars, dimensions, factors, screener
from tierfolio.plans.lake import Lake
from tierfolio.plans.price_store import PriceStore
from tierfolio.plans.reporting import warn_if_rows
from tierfolio.runtime import run_concurrently
from tierfolio.sources.raw_zone import sort_for_write


def publish_screener(
    lake: Lake, prices: DataFrame, securities: DataFrame, period: screener.Period
) -> DataFrame:
    """Overwrite `fact_stock_screener`, sorted by descending return, and return the table."""
    screener_rows = screener.fact_stock_screener(prices, securities, period)
    return lake.curated.publish(
        sort_for_write(screener_rows, "rank_gainer", "ticker"), "fact_stock_screener"
    )


def screen_stored_prices(lake: Lake, securities: DataFrame) -> DataFrame:
    """Rebuild `fact_stock_screener` from the stored price fact table and return it."""
    store = PriceStore(lake.curated)
    return publish_screener(lake, store.read(), securities, store.screening_period())


def get_current_securities(lake: Lake) -> DataFrame:
    """Build the security dimension from the latest raw snapshots."""
    return dimensions.dim_security(
        *map(lake.raw.newest, ("raw_constituents", "raw_fundamentals"))
    )


def rebuild_prices(
    lake: Lake, history: DataFrame, nightly: DataFrame, quarantine: bool = False
) -> DataFrame:
    """Rebuild the price fact table and return it.

    If `quarantine` is set, invalid bars are quarantined before deduplication, so that a valid bar
    from another load is used instead. Dates with only invalid bars are then dropped.
    """
    nightly = bars.filter_nightly_bars(nightly)
    if quarantine:
        quarantined = lake.set_aside(
            bars.invalid_bars(history, nightly), "quarantined_bars"
        )
        warn_if_rows("quarantined bars", quarantined)
        history = bars.valid_bars(history)
        nightly = bars.valid_bars(nightly)
    return PriceStore(lake.curated).rebuild(bars.union_sources([history], nightly))


def build_star_schema(lake: Lake) -> dict[str, DataFrame]:
    """Write and register the eight curated tables, and return the stored tables by name.

    Seven of them depend only on the raw zone and are built concurrently. The screener is built
    afterwards from the stored prices and securities.
    """
    spark, read = lake.spark, lake.raw.read
    nightly = read("raw_nightly")
    builders = {
        "dim_security": lambda: get_current_securities(lake),
        "dim_date": lambda: dimensions.dim_date(spark),
        "dim_risk_tier": lambda: dimensions.dim_risk_tier(spark),
        "fact_benchmark": lambda: bars.fact_benchmark(read("raw_benchmark"), nightly),
        "fact_asset_class": lambda: bars.fact_asset_class(
            read("raw_asset_class"), nightly
        ),
        "fact_factor_returns": lambda: factors.fact_factor_returns(
            lake.raw.newest("raw_factors")
        ),
    }

    def publish(table: str) -> DataFrame:
        return lake.curated.publish(builders[table](), table)

    prices, *published = run_concurrently(
        spark,
        lambda: rebuild_prices(lake, read("raw_history"), nightly),
        *(partial(publish, table) for table in builders),
    )
    tables = dict(zip(builders, published, strict=True), fact_prices=prices)
    tables["fact_stock_screener"] = screen_stored_prices(lake, tables["dim_security"])
    return tables
