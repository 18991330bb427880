"""Column expressions for normalizing and classifying ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    upper,
    when,
)

from tierfolio.domain import BENCHMARK, FUNDS

# Case-insensitive suffix of a file containing one US symbol's price history.
PRICE_FILE_SUFFIX = ".us.txt"
_PRICE_FILE_ENDING = rf"(?i)\Q{PRICE_FILE_SUFFIX}\E\z"


def canonical_ticker(symbol: Column) -> Column:
    """Hyphenate the share class to get the join key used by all tables: ABC.B becomes ABC-B."""
    return translate(symbol, ".", "-")


def match_key(symbol: Column) -> Column:
    """Build a vendor-independent join key: ABC.B, abc-b.us and ABCB all map to ABCB."""
    return translate(replace(upper(symbol), lit(".US")), ".-", "")


def is_price_file(path: Column) -> Column:
    """Check whether `path` has the suffix of a per-symbol price history file."""
    return path.rlike(_PRICE_FILE_ENDING)


def file_symbol(path: Column) -> Column:
    """Extract the symbol from a price file path."""
    return regexp_replace(substring_index(path, "/", -1), _PRICE_FILE_ENDING, "")


def role(ticker: Column) -> Column:
    """Classify a ticker as the benchmark, an asset-class fund or an index constituent."""
    return (
        when(ticker == BENCHMARK, "benchmark")
        .when(ticker.isin(*FUNDS), "asset_class")
        .otherwise("constituent")
    )
