"""Job reporting helpers. Summary metrics are logged and saved; row-level details go to tables."""

import json
import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row

from tierfolio.sources import storage

log = logging.getLogger("tierfolio")


class DataError(RuntimeError):
    """Raised when invalid or missing input data requires the job to abort."""


def report(name: str, summary_df: DataFrame, folder: str) -> Row:
    """Log a single-row aggregate, write it to `<name>.json` in `folder`, and return the row."""
    summary = summary_df.first()
    summary_json = json.dumps(summary.asDict(), default=str)
    log.info("%s: %s", name, summary_json)
    storage.write_text(summary_df.sparkSession, f"{folder}/{name}.json", summary_json)
    return summary


def warn_if_rows(message: str, df: DataFrame) -> int:
    """Return the row count of `df`, logging it as a warning if it is nonzero."""
    count = df.count()
    if count:
        log.warning("%s: %d", message, count)
    return count


def warn_if_dates(message: str, dates: Collection[date]) -> None:
    """Log a warning that lists `dates`, if there are any."""
    if dates:
        log.warning("%s: %s", message, ", ".join(map(str, sorted(dates))))
