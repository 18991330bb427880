"""Column expressions for processing raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, btrim, lit, split


def strip(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; `trim` alone leaves tabs and newlines."""
    return btrim(text, lit(" \t\n\r\f\v"))


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only whitespace."""
    return strip(text) == ""


def split_lines(text: Column) -> Column:
    """Split `text` on LF or CRLF line endings."""
    return split(text, r"\r?\n")


def skip_header(lines: Column) -> Column:
    """Drop the first element from an array of lines."""
    return F.slice(lines, 2, array_size(lines))
