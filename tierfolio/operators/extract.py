"""Extract rows from delivered web pages, factor files, price files and fundamentals responses.

The task that reads a file only splits it into lines. The lines are then repartitioned, so even a
single very large file is parsed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from tierfolio.domain import OHLCV
from tierfolio.functions.dates import parse_compact_date
from tierfolio.functions.markup import cell_texts, first_table_rows
from tierfolio.functions.numeric import parse_number
from tierfolio.functions.reuse import pushdown_barrier
from tierfolio.functions.text import skip_header, split_lines, strip
from tierfolio.functions.tickers import canonical_ticker
from tierfolio.operators.factors import FACTOR_COLUMNS
from tierfolio.sources.archives import extract_first_member_text
from tierfolio.sources.deliveries import explode_evenly

# Output column names mapped to vendor headers.
CONSTITUENT_HEADERS = {
    "ticker": "Symbol",
    "company_name": "Security",
    "gics_sector": "GICS Sector",
    "gics_sub_industry": "GICS Sub-Industry",
}
PRICE_FILE_HEADERS = {
    "date": "DATE",
    "open": "OPEN",
    "high": "HIGH",
    "low": "LOW",
    "close": "CLOSE",
    "volume": "VOL",
}

FILE_KEY = ("file_id", "ingestion_date", "path")

_MONTHLY_LINE_PATTERN = r"[ \t]*\d{6}[ \t]*(?:,|\r?\n|\z)"


def _positions(header: Column, header_map: dict[str, str]) -> Column:
    """Return the 1-based position of each required header, or 0 if it is missing."""
    return array(
        *(array_position(header, name).cast("int") for name in header_map.values())
    )


def _cells_by_name(header_map: dict[str, str]) -> dict[str, Column]:
    return {
        name: try_element_at("cells", col("positions")[index])
        for index, name in enumerate(header_map)
    }


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return files rejected by `parse_constituent_pages` or `unpack_factor_archives`, and why."""
    return parsed_files.filter(col("reason").isNotNull()).select(*FILE_KEY, "reason")


def parse_constituent_pages(pages: DataFrame) -> DataFrame:
    """Locate each page's first table and its constituent columns, or set a rejection `reason`."""
    tables = pages.withColumn(
        "rows", pushdown_barrier(first_table_rows(col("content")))
    )
    with_header = tables.withColumn(
        "header", cell_texts(try_element_at("rows", lit(1)))
    )
    with_positions = with_header.withColumn(
        "positions", _positions(col("header"), CONSTITUENT_HEADERS)
    )
    reason = (
        when(col("rows").isNull(), "no_content")
        .when(col("header").isNull(), "no_table")
        .when(array_contains("positions", 0), "missing_header")
    )
    return with_positions.select(
        *FILE_KEY,
        "positions",
        skip_header(col("rows")).alias("rows"),
        reason.alias("reason"),
    )


def extract_constituents(parsed_pages: DataFrame) -> DataFrame:
    """Extract index constituents from parsed pages and canonicalize their tickers."""
    valid_pages = parsed_pages.filter(col("reason").isNull()).select(
        "ingestion_date", "positions", "rows"
    )
    rows = explode_evenly(valid_pages, "rows", "row").withColumn(
        "cells", cell_texts(col("row"))
    )
    cells = _cells_by_name(CONSTITUENT_HEADERS)
    fields = {name: nullif(cell, lit("")) for name, cell in cells.items()}
    fields["ticker"] = canonical_ticker(fields["ticker"])
    return rows.withColumns(fields).select(*fields, "ingestion_date")


def unpack_factor_archives(archives: DataFrame) -> DataFrame:
    """Unpack each archive's first CSV file as `text`, or set a rejection `reason`."""
    texts = archives.select(
        *FILE_KEY, extract_first_member_text(col("payload"), ".csv").alias("text")
    )
    return texts.withColumn("reason", when(col("text").isNull(), "no_readable_csv"))


def extract_monthly_factors(factor_files: DataFrame) -> DataFrame:
    """Parse the monthly section of each unpacked factor file.

    The section starts at the first line whose first field is six digits and ends at the next blank
    line, which precedes the annual data. Notes within the section are skipped.
    """
    body = regexp_extract("text", rf"(?s)(?:^|\n)({_MONTHLY_LINE_PATTERN}.*)", 1)
    section = regexp_replace(body, r"(?s)\n\s*?\n.*", "\n")
    sections = factor_files.select(
        "ingestion_date", split_lines(section).alias("lines")
    )
    lines = explode_evenly(sections, "lines", "line")
    cells = split("line", ",")
    return lines.filter(col("line").rlike(f"^{_MONTHLY_LINE_PATTERN}")).select(
        strip(cells[0]).alias("date"),
        *(
            parse_number(get(cells, index)).alias(name)
            for index, name in enumerate(FACTOR_COLUMNS, start=1)
        ),
        "ingestion_date",
    )


def parse_price_files(files: DataFrame) -> DataFrame:
    """Parse price file lines with a valid date into bars, keeping all columns except `content`.

    Column positions come from each file's header. A file missing a required column yields no rows.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    file_lines = files.select(
        *metadata_cols, split_lines(col("content")).alias("lines")
    )
    header = transform(split(upper(translate(get("lines", 0), "<>", "")), ","), strip)
    with_positions = file_lines.withColumn("header", header).select(
        *metadata_cols,
        _positions(col("header"), PRICE_FILE_HEADERS).alias("positions"),
        skip_header(col("lines")).alias("lines"),
    )
    validated = with_positions.withColumn(
        "lines", when(~array_contains("positions", 0), col("lines"))
    )
    lines = explode_evenly(validated, "lines", "line")
    cells = _cells_by_name(PRICE_FILE_HEADERS)
    return (
        lines.withColumn("cells", pushdown_barrier(split("line", ",")))
        .withColumn("date", pushdown_barrier(parse_compact_date(cells["date"])))
        .filter(col("date").isNotNull())
        .select(
            *metadata_cols,
            "date",
            *(parse_number(cells[name]).alias(name) for name in OHLCV),
        )
    )


def filter_valid_fundamentals(
    fundamentals: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Keep distinct fundamentals with a quote type and a matching constituent on the same date."""
    join_keys = ["ingestion_date", "ticker"]
    deduped = fundamentals.dropna(subset="quotetype").distinct()
    return deduped.join(
        constituents.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def find_missing_fundamentals(
    constituents: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Return the constituent tickers that have no valid fundamentals, per ingestion date."""
    join_keys = ["ingestion_date", "ticker"]
    expected = constituents.select(*join_keys).dropna().distinct()
    return expected.join(
        fundamentals.select(*join_keys).distinct(), join_keys, "left_anti"
    )
