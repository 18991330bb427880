"""Backfill historical prices.

Stock history has two ingestion paths. A directory of per-symbol files is written as a CSV baseline,
converted to Parquet, staged and promoted. Bulk archives are loaded directly into the raw zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_set, count_if, flatten

from tierfolio.operators import extract, feed, quality, universe
from tierfolio.plans.reporting import DataError, log, report
from tierfolio.runtime import materialize, run_concurrently, new_scratch_path
from tierfolio.sources.archives import expand_archives
from tierfolio.sources.delimited import DOUBLED_QUOTES, scan_csv
from tierfolio.sources.deliveries import filter_by_kind, scan_price_files
from tierfolio.sources.raw_zone import RawZone, sort_for_write, get_ingestion_dates
from tierfolio.sources.schemas import HISTORY_BAR, RAW_TABLES, to_ddl
from tierfolio.sources.tables import read_external_parquet

BASELINE_BAR_SCHEMA = {**HISTORY_BAR, "date": "date"}


def _report_matches(matches: DataFrame, reports_dir: str) -> int:
    """Report constituent-to-file match counts by status, and return the number matched."""
    statuses = ("matched", "missing", "collision", "unlisted")
    count_exprs = (
        count_if(col("status") == status).alias(status) for status in statuses
    )
    counts = report("symbols", matches.agg(*count_exprs), reports_dir)
    if counts.missing or counts.collision:
        log.warning(
            "members without a file: %d, collisions: %d",
            counts.missing,
            counts.collision,
        )
    return counts.matched


def build_baseline(
    source: str, constituents: DataFrame, target: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Write constituent bars from the per-symbol files in `source` to `target/bars` as sorted CSV.

    `target` must be a new directory. Unmatched constituents are written to `target/unmatched`.
    Spark skips empty files; pass a `manifest` of all delivered paths to include them in matching.
    """
    spark = constituents.sparkSession
    files = scan_price_files(spark, source)
    inventory = files if manifest is None else manifest
    matches = materialize(universe.build_match_report(constituents, inventory))
    _report_matches(matches, f"{target}/reports")
    universe.get_unmatched_members(matches).write.parquet(f"{target}/unmatched")

    parsed = extract.parse_price_files(
        universe.select_price_files_with_key(files).select("match_key", "content")
    )
    bars = materialize(
        universe.join_matched_tickers(parsed, matches).select(*BASELINE_BAR_SCHEMA)
    )
    sort_for_write(bars, "ticker", "date").write.csv(
        f"{target}/bars",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **DOUBLED_QUOTES,
    )
    baseline = scan_csv(spark, f"{target}/bars", BASELINE_BAR_SCHEMA, DOUBLED_QUOTES)
    report(
        "history_baseline",
        baseline.agg(*quality.bar_summary_aggregates()),
        f"{target}/reports",
    )
    return baseline


def convert_to_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert CSV bars to typed Parquet in the new directory `target`; return the stored rows."""
    scan_csv(spark, source, HISTORY_BAR, DOUBLED_QUOTES).write.parquet(target)
    converted = spark.read.schema(to_ddl(HISTORY_BAR)).parquet(target)
    report(
        "converted_history",
        converted.agg(*quality.bar_summary_aggregates()),
        f"{target}/_reports",
    )
    return converted


def promote_staged(
    raw: RawZone, staging_dir: str, table: str = "raw_history"
) -> DataFrame:
    """Copy the Parquet loads in `staging_dir/ingestion_date=<day>/` to a raw table and profile them.

    Data quality issues are reported but never block a load, since curation handles invalid bars.
    """
    staged = read_external_parquet(raw.spark, staging_dir, RAW_TABLES[table])
    raw.land(staged, table)
    load_profiles = materialize(
        quality.profile_loads(raw.read(table, get_ingestion_dates(staged)))
    )
    totals = load_profiles.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_null", "n_negative", "n_high_below_low")
        ),
        array_distinct(flatten(collect_set("empty_columns"))).alias("empty_columns"),
    )
    summary = report(f"promoted_{table}", totals, raw.reports)
    if summary.empty_columns:
        log.warning(
            "expected columns missing or empty in a load: %s", summary.empty_columns
        )
    return load_profiles.drop("empty_columns")


def _filter_readable_files(entries: DataFrame) -> DataFrame:
    return entries.filter(col("status") == "ok").withColumnRenamed("member", "path")


def land_price_archives(
    raw: RawZone, deliveries: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Load constituent bars from bulk archives into the raw zone.

    Archives with the same ingestion date are matched together. Each archive is extracted once to
    shared storage. Matching reads only the file names, and only parsed bars are joined and sorted.
    """
    archives = filter_by_kind(deliveries, "price_zip")
    scratch_path = new_scratch_path(raw.spark)
    entries = expand_archives(archives)
    dates, _ = run_concurrently(
        raw.spark,
        lambda: get_ingestion_dates(archives),
        lambda: entries.write.parquet(scratch_path),
    )
    entries = raw.spark.read.schema(entries.schema).parquet(scratch_path)
    matches = materialize(
        universe.build_match_report(
            constituents, _filter_readable_files(entries), dates
        )
    )
    if not _report_matches(matches, raw.reports):
        raise DataError("no member of the price archives matches an index member")

    files = universe.select_price_files_with_key(_filter_readable_files(entries))
    parsed = extract.parse_price_files(
        files.select("ingestion_date", "match_key", "content")
    )
    bar_timestamp = col("date").cast("timestamp_ntz")
    bars = materialize(
        universe.join_matched_tickers(parsed, matches).withColumn("date", bar_timestamp)
    )
    rejected_entries = entries.filter(col("status") != "ok").drop("content")
    run_concurrently(
        raw.spark,
        lambda: raw.land(
            sort_for_write(bars, "ingestion_date", "ticker", "date"), "raw_history"
        ),
        lambda: raw.reject(
            universe.get_unmatched_members(matches), "history_symbols", dates
        ),
        lambda: raw.reject(rejected_entries, "history_archives", dates),
    )
    return raw.read("raw_history", dates)


def land_benchmark_history(raw: RawZone, responses: DataFrame) -> DataFrame:
    """Load benchmark bars into the raw zone, using the latest run for each ingestion date."""
    bars = materialize(feed.extract_benchmark_loads(responses))
    dates = get_ingestion_dates(bars)
    if not dates:
        raise DataError("the provider's answers hold no benchmark bar")
    raw.land(sort_for_write(bars, "ingestion_date", "date"), "raw_benchmark")
    landed = raw.read("raw_benchmark", dates)
    report(
        "benchmark_history", landed.agg(*quality.bar_summary_aggregates()), raw.reports
    )
    return landed
