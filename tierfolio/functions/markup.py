"""Column expressions for parsing HTML tables with closed tags and no nesting or merged cells."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType

# Matches the rest of a tag after its name. Quoted attribute values may contain '>'.
_TAG_END = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_NOT_RENDERED = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"


def _element_pattern(tag: str) -> str:
    """Build a regex that captures an element's content, of any length, without backtracking."""
    return rf"(?is)<{tag}(?=[\s>]){_TAG_END}((?:[^<]++|<(?!/{tag}\s*>))*+)<"


@pandas_udf(ArrayType(StringType()))
def _decode_entities(rows: pd.Series) -> pd.Series:
    return rows.map(
        lambda cells: [html.unescape(cell) for cell in cells], na_action="ignore"
    )


def first_table_rows(page: Column) -> Column:
    """Extract the HTML of each row in a page's first table; empty if the page has no table."""
    table = regexp_extract(
        regexp_replace(page, _NOT_RENDERED, ""), _element_pattern("table"), 1
    )
    return regexp_extract_all(table, lit(_element_pattern("tr")), 1)


def cell_texts(row: Column) -> Column:
    """Extract each cell's text, stripping tags, decoding entities and collapsing whitespace."""
    cells = regexp_extract_all(row, lit(_element_pattern("t[dh]")), 1)
    stripped = transform(
        cells, lambda cell: regexp_replace(cell, f"</?[A-Za-z]{_TAG_END}", "")
    )
    # Only send cell text to the Python UDF for rows that contain an HTML entity.
    decoded = coalesce(_decode_entities(when(row.contains("&"), stripped)), stripped)
    return transform(decoded, lambda cell: trim(regexp_replace(cell, r"\s+", " ")))
