"""Land slowly changing reference data: index constituents, fundamentals and factor returns."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tierfolio.operators import extract
from tierfolio.plans.reporting import warn_if_rows
from tierfolio.runtime import materialize, run_concurrently
from tierfolio.sources.delimited import DOUBLED_QUOTES, parse_csv
from tierfolio.sources.deliveries import filter_by_kind
from tierfolio.sources.raw_zone import RawZone, repartition_by_date, get_ingestion_dates
from tierfolio.sources.schemas import FUNDAMENTALS


class LandingResult(NamedTuple):
    """The valid and rejected rows written by a landing job, read back from storage."""

    rows: DataFrame
    rejects: DataFrame


def _land_parsed_files(
    raw: RawZone, parsed_files: DataFrame, valid_df: DataFrame, source: str
) -> LandingResult:
    """Land valid rows and record rejected files.

    A date whose files are all rejected keeps its previous load, so error pages cannot erase data.
    """
    table = f"raw_{source}"
    dates = get_ingestion_dates(parsed_files)
    _, rejects = run_concurrently(
        raw.spark,
        lambda: raw.land(repartition_by_date(valid_df), table),
        lambda: raw.reject(extract.get_rejected_files(parsed_files), source, dates),
    )
    warn_if_rows(f"rejected files of {source}", rejects)
    return LandingResult(raw.read(table, dates), rejects)


def land_constituents(raw: RawZone, deliveries: DataFrame) -> LandingResult:
    """Parse delivered web pages and land them as dated snapshots of the index constituents."""
    parsed_files = materialize(
        extract.parse_constituent_pages(filter_by_kind(deliveries, "page"))
    )
    return _land_parsed_files(
        raw, parsed_files, extract.extract_constituents(parsed_files), "constituents"
    )


def land_factors(raw: RawZone, deliveries: DataFrame) -> LandingResult:
    """Unpack delivered archives and land them as dated snapshots of monthly factor returns."""
    parsed_files = materialize(
        extract.unpack_factor_archives(filter_by_kind(deliveries, "factor_zip"))
    )
    return _land_parsed_files(
        raw, parsed_files, extract.extract_monthly_factors(parsed_files), "factors"
    )


def land_fundamentals(
    raw: RawZone, deliveries: DataFrame, constituents: DataFrame
) -> LandingResult:
    """Land fundamentals for each snapshot's `constituents` and reject tickers that have none."""
    expected = materialize(
        constituents.select("ingestion_date", "ticker").dropna().distinct()
    )
    dates = get_ingestion_dates(expected)
    fundamentals = parse_csv(
        filter_by_kind(deliveries, "fundamentals"), FUNDAMENTALS, DOUBLED_QUOTES
    )
    raw.land(
        repartition_by_date(extract.filter_valid_fundamentals(fundamentals, expected)),
        "raw_fundamentals",
    )
    landed = raw.read("raw_fundamentals", dates)
    rejects = raw.reject(
        extract.find_missing_fundamentals(expected, landed), "fundamentals", dates
    )
    warn_if_rows("members without company figures", rejects)
    return LandingResult(landed, rejects)


def _summarize_landing(source: str, landing: LandingResult) -> DataFrame:
    valid_df, rejected_df = (
        df.select(
            lit(source).alias("source"), "ingestion_date", lit(is_valid).alias("ok")
        )
        for df, is_valid in ((landing.rows, True), (landing.rejects, False))
    )
    return valid_df.unionByName(rejected_df)


def land_reference_sources(raw: RawZone, deliveries: DataFrame) -> DataFrame:
    """Land all reference sources and return row and reject counts by source and ingestion date."""
    constituents = land_constituents(raw, deliveries)
    landings = {
        "constituents": constituents,
        "fundamentals": land_fundamentals(raw, deliveries, constituents.rows),
        "factors": land_factors(raw, deliveries),
    }
    row_statuses = reduce(
        DataFrame.unionByName, map(_summarize_landing, landings, landings.values())
    )
    return row_statuses.groupBy("source", "ingestion_date").agg(
        count_if("ok").alias("n_rows"), count_if(~col("ok")).alias("n_rejected")
    )
