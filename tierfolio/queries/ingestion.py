"""Queries that ingest source files and provider responses into the raw zone, or read the files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierfolio.operators import extract, quality, universe
from tierfolio.plans import history, nightly, reference_data, refresh
from tierfolio.plans.lake import Lake
from tierfolio.queries import inputs
from tierfolio.runtime import new_scratch_path
from tierfolio.sources import archives, delimited, deliveries
from tierfolio.sources.schemas import RAW_TABLES
from tierfolio.sources.tables import read_table, read_tables


def _read_deliveries(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return deliveries.filter_by_kind(read_table(spark, data_dir, "landed_files"), kind)


def _stage_partitioned_files(spark: SparkSession, data_dir: str, kind: str) -> str:
    staging_dir = new_scratch_path(spark)
    deliveries.write_date_partitions(
        _read_deliveries(spark, data_dir, kind), staging_dir
    )
    return staging_dir


def ingest_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the index constituents from each delivered web page as dated snapshots."""
    files = read_table(spark, data_dir, "landed_files")
    return reference_data.land_constituents(Lake.scratch(spark).raw, files).rows


def ingest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fundamentals for each scraped constituent, marking those with none as `rejected`."""
    constituents = extract.extract_constituents(
        extract.parse_constituent_pages(_read_deliveries(spark, data_dir, "page"))
    )
    files = read_table(spark, data_dir, "landed_files")
    valid_df, rejected_df = reference_data.land_fundamentals(
        Lake.scratch(spark).raw, files, constituents
    )
    return valid_df.withColumn("status", lit("ok")).unionByName(
        rejected_df.withColumn("status", lit("rejected")), allowMissingColumns=True
    )


def ingest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly rows from each delivered factor archive as dated snapshots."""
    files = read_table(spark, data_dir, "landed_files")
    return reference_data.land_factors(Lake.scratch(spark).raw, files).rows


def ingest_reference_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest constituents, fundamentals and factors; count rows and rejects by source and date."""
    files = read_table(spark, data_dir, "landed_files")
    return reference_data.land_reference_sources(Lake.scratch(spark).raw, files)


def ingest_benchmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the benchmark bars from each day's latest run."""
    feed_bars = read_table(spark, data_dir, "feed_bars")
    return history.land_benchmark_history(Lake.scratch(spark).raw, feed_bars)


def build_history_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV baseline of constituent bars from the delivered per-symbol files."""
    scratch_dir = new_scratch_path(spark)
    files = _read_deliveries(spark, data_dir, "history")
    deliveries.write_files(files, f"{scratch_dir}/tree")
    constituents = read_table(spark, data_dir, "raw_constituents")
    return history.build_baseline(
        f"{scratch_dir}/tree", constituents, f"{scratch_dir}/baseline", files
    )


def convert_staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every row of the staged CSV baseline to typed Parquet."""
    staging_dir = _stage_partitioned_files(spark, data_dir, "staged")
    return history.convert_to_parquet(spark, staging_dir, new_scratch_path(spark))


def promote_staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each history load, promote it to the raw zone, and profile the promoted data."""
    staging_dir = new_scratch_path(spark)
    read_table(spark, data_dir, "raw_history").write.parquet(
        staging_dir, partitionBy="ingestion_date"
    )
    return history.promote_staged(Lake.scratch(spark).raw, staging_dir)


def ingest_price_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the index constituents' bars from the delivered bulk archives."""
    files, constituents = read_tables(
        spark, data_dir, "landed_files", "raw_constituents"
    )
    return history.land_price_archives(Lake.scratch(spark).raw, files, constituents)


def ingest_nightly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest recent bars for the nightly universe from each provider run."""
    feed_bars, constituents = read_tables(
        spark, data_dir, "feed_bars", "raw_constituents"
    )
    return nightly.land_nightly_bars(Lake.scratch(spark).raw, feed_bars, constituents)


def register_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the raw zone, register its tables, and list catalog partitions with row counts."""
    return refresh.register_raw_tables(
        inputs.create_scratch_lake(spark, data_dir, *RAW_TABLES).raw
    )


def scan_quoted_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read constituents from date-partitioned CSV with quoted fields and backslash escapes."""
    staging_dir = _stage_partitioned_files(spark, data_dir, "constituents")
    columns = RAW_TABLES["raw_constituents"]
    return delimited.scan_csv(spark, staging_dir, columns, delimited.BACKSLASH_ESCAPES)


def scan_unquoted_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fundamentals from CSV with quoting disabled, and flag rows with shifted columns."""
    staging_dir = _stage_partitioned_files(spark, data_dir, "fundamentals")
    df = delimited.scan_csv(
        spark, staging_dir, RAW_TABLES["raw_fundamentals"], delimited.NO_QUOTES
    )
    return df.withColumn("shifted", quality.has_shifted_columns())


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symbol files from the delivered price archives, flagging unusable ones."""
    entries = archives.expand_archives(_read_deliveries(spark, data_dir, "price_zip"))
    return entries.drop("ingestion_date")


def universe_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile constituents with symbol files, reporting matched, unmatched and colliding keys."""
    constituents = read_table(spark, data_dir, "raw_constituents")
    return universe.build_match_report(
        constituents, _read_deliveries(spark, data_dir, "history")
    )


def nightly_missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each nightly ingestion date, return the tickers in that date's universe with no bars."""
    nightly_bars, constituents = read_tables(
        spark, data_dir, "raw_nightly", "raw_constituents"
    )
    return nightly.backfill_missing_tickers(
        Lake.scratch(spark).raw, nightly_bars, constituents
    )
