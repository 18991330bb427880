"""Set up a data lake and run all pipeline stages in order."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tierfolio.operators.panel import build_return_panel
from tierfolio.operators.quality import compute_table_sizes
from tierfolio.plans import history, nightly
from tierfolio.plans.curate import build_star_schema
from tierfolio.plans.lake import Lake
from tierfolio.plans.model import run_portfolio_model
from tierfolio.plans.model_report import publish_model_report
from tierfolio.plans.reference_data import land_reference_sources
from tierfolio.runtime import run_concurrently
from tierfolio.sources.catalog import list_partitions
from tierfolio.sources.raw_zone import PARTITION_COLUMN, RawZone, sort_for_write
from tierfolio.sources.schemas import RAW_TABLES


def import_raw_tables(raw: RawZone, tables: Mapping[str, DataFrame]) -> None:
    """Import externally stored raw tables into the raw zone, partitioned by ingestion date."""
    tasks = (
        partial(raw.land, sort_for_write(df, PARTITION_COLUMN), name)
        for name, df in tables.items()
    )
    run_concurrently(raw.spark, *tasks)


def register_raw_tables(
    raw: RawZone, tables: Sequence[str] = tuple(RAW_TABLES)
) -> DataFrame:
    """Register raw tables in the catalog and return their partitions with row counts."""

    def register_table(table: str) -> DataFrame:
        name = raw.register(table)
        counts = raw.spark.table(name).groupBy(PARTITION_COLUMN).count()
        partition_spec = concat(lit(f"{PARTITION_COLUMN}="), PARTITION_COLUMN)
        catalog_partitions = list_partitions(raw.spark, name).withColumn(
            "count", lit(0)
        )
        return catalog_partitions.union(
            counts.select(partition_spec, "count")
        ).withColumn("table_name", lit(table))

    partition_counts = run_concurrently(
        raw.spark, *(partial(register_table, table) for table in tables)
    )
    partitions = reduce(DataFrame.unionByName, partition_counts).groupBy(
        "table_name", "partition_spec"
    )
    return partitions.agg(F.sum("count").alias("n_rows"))


def run_model_on_curated_data(
    lake: Lake,
    questionnaires: DataFrame,
    purge_labels: bool = False,
    execution_lag: int = 0,
) -> dict[str, DataFrame]:
    """Run the portfolio model on the curated facts and standard tiers, and publish its report."""
    read_curated = lake.curated.read
    panel = build_return_panel(
        read_curated("fact_asset_class"), read_curated("fact_benchmark")
    )
    tiers = read_curated("dim_risk_tier")
    model_run = run_portfolio_model(
        lake, panel, tiers, questionnaires, purge_labels, execution_lag
    )
    publish_model_report(lake, model_run)
    return model_run.tables


def full_refresh(
    lake: Lake,
    deliveries: DataFrame,
    feed_bars: DataFrame,
    requested_constituents: DataFrame,
    questionnaires: DataFrame,
) -> DataFrame:
    """Run ingestion, curation and modeling, and return row counts for all twelve tables.

    `requested_constituents` holds the constituents that the prices were fetched for. Constituent
    pages landed in the same refresh do not affect price filtering, so a restart lands the same
    rows. Each stage reads the previous stage's stored output.
    """
    raw = lake.raw
    run_concurrently(
        lake.spark,
        lambda: land_reference_sources(raw, deliveries),
        lambda: history.land_price_archives(raw, deliveries, requested_constituents),
        lambda: history.land_benchmark_history(raw, feed_bars),
        lambda: nightly.land_nightly_bars(raw, feed_bars, requested_constituents),
    )
    run_concurrently(
        lake.spark, *(partial(raw.register, table) for table in RAW_TABLES)
    )
    curated_sizes = compute_table_sizes(build_star_schema(lake)).withColumn(
        "stage", lit("curated")
    )
    result_sizes = compute_table_sizes(run_model_on_curated_data(lake, questionnaires))
    sizes = curated_sizes.unionByName(result_sizes.withColumn("stage", lit("result")))
    return sizes.select("table_name", "stage", "n_rows")
