"""Date parsers that return null on invalid input, and timestamp and time zone conversions."""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    from_json,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86400


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_array(dates: Iterable[date | str]) -> Column:
    """Build a constant date array, passed to the JVM as a single literal."""
    return from_json(lit(json.dumps([str(day) for day in dates])), "array<date>")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is not a valid date."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string, returning null if it is not a valid date."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"^(?!0000)\d{8}\z"), iso_text.try_cast("date"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def local_day(timestamp: Column, time_zone: Column) -> Column:
    """Return the date of `timestamp` in the given IANA time zone."""
    return utc_day(from_utc_timestamp(timestamp, time_zone))


def utc_stamp(timestamp: Column) -> Column:
    """Format as yyyyMMdd'T'HHmmss'Z' in UTC; `date_format` would use the session time zone."""
    seconds = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    hhmmss = (
        floor(seconds / 3600) * 10000 + floor(seconds / 60) % 60 * 100 + seconds % 60
    )
    date_text = lpad(date_key(utc_day(timestamp)).cast("string"), 8, "0")
    return concat(date_text, lit("T"), lpad(hhmmss.cast("string"), 6, "0"), lit("Z"))
