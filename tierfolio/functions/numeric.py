"""Numeric column expressions that return null for missing or undefined values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide, when

from tierfolio.domain import TRADING_DAYS_PER_YEAR

# A cast alone would also accept Java literals such as 1f and 0x1p3.
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(value), value)


def relative_change(value: Column, base: Column) -> Column:
    """Return `(value - base) / base`, or null when `base` is 0."""
    return try_divide(value - base, base)


def drawdown(value: Column, peak: Column) -> Column:
    """Return the drawdown from `peak` as a fraction, or null when `peak` is 0."""
    return try_divide(value, peak) - 1


def annualize(daily_stddev: Column) -> Column:
    """Annualize the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage rounded to two decimal places."""
    return F.round(fraction * 100, 2)
