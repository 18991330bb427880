"""Builders for small synthetic test rows and tables."""

import io
import uuid
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tierfolio.domain import ASSETS
from tierfolio.sources.schemas import INPUT_TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}
PANEL_SCHEMA = "ticker string, price_date date, daily_return double"


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(day_number - 1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(columns, records) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(records), schema)


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples and a DDL schema of primitive types."""
    columns = dict(field.split() for field in schema.split(","))
    records = (dict(zip(columns, row, strict=True)) for row in rows)
    return spark.createDataFrame(_to_arrow_table(columns, records), schema)


def table(spark, name: str, records=()):
    """Create a DataFrame for input table `name` from dicts. Missing columns default to null."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_TABLES[name], records), to_ddl(INPUT_TABLES[name])
    )


def write_input_file(data_dir: Path, name: str, records) -> Path:
    """Append a Parquet file to input table `name` in `data_dir` and return its path."""
    (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
    path = data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[name], records), path.with_name(".arriving")
    )
    return path.with_name(".arriving").rename(path)


def bar(ticker, bar_date, close, load="2025-01-01", run="1", **overrides) -> dict:
    """Build a row compatible with any raw price bar table."""
    timestamp = bar_date and datetime.fromisoformat(str(bar_date))
    base_fields = {
        "ticker": ticker,
        "date": timestamp,
        "ingestion_date": load,
        "run_id": run,
    }
    return {**base_fields, "close": close, **overrides}


def make_feed_row(ticker, bar_ts, run_ts, timezone="UTC", **overrides) -> dict:
    """Build a provider feed row."""
    time_fields = {
        "bar_ts": parse_utc(bar_ts),
        "run_ts": parse_utc(run_ts),
        "exchange_tz": timezone,
    }
    return {"ticker": ticker, **time_fields, "close": 1.0, **overrides}


def members(spark, *tickers, load="2025-01-01"):
    return table(
        spark,
        "raw_constituents",
        [{"ticker": t, "ingestion_date": load} for t in tickers],
    )


def create_deliveries_df(spark, kind, *bodies, load="2025-01-01"):
    """Create `landed_files` rows with IDs from 0. ZIP kinds use `payload`; others use `content`."""
    body_column = "payload" if kind.endswith("_zip") else "content"
    records = [
        {
            "file_id": i,
            "kind": kind,
            "ingestion_date": load,
            "path": f"f{i}",
            body_column: body,
        }
        for i, body in enumerate(bodies)
    ]
    return table(spark, "landed_files", records)


def make_zip_archive(files: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, body in files.items():
            archive.writestr(name, body)
    return buffer.getvalue()


def make_constituents_html(*symbols) -> str:
    header = "<tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th></tr>"
    rows = (
        f"<tr><td>{symbol}</td><td>n</td><td>s</td><td>i</td></tr>"
        for symbol in symbols
    )
    return f"<table>{header}{''.join(rows)}</table>"


def random_returns(num_days: int, tickers=ASSETS, seed: int = 1) -> pd.DataFrame:
    """Generate correlated returns with slowly varying volatility, one column per ticker."""
    rng = np.random.default_rng(seed)
    shocks = rng.normal(size=(num_days, len(tickers))) + rng.normal(size=(num_days, 1))
    vol_scale = np.exp(
        np.sin(np.arange(num_days)[:, None] / 60 + np.arange(len(tickers)))
    )
    dates = pd.Index([day(n + 1) for n in range(num_days)], name="price_date")
    return pd.DataFrame(
        0.005 * vol_scale * shocks, dates, pd.Index(tickers, name="ticker")
    )


def create_panel_df(spark, returns: pd.DataFrame):
    """Unpivot `returns` into a long-format DataFrame, dropping missing values."""
    long_pdf = returns.melt(ignore_index=False).dropna()
    return create_df(
        spark,
        PANEL_SCHEMA,
        zip(long_pdf.iloc[:, 0], long_pdf.index, long_pdf.value, strict=True),
    )


def column(df, name: str, *order_by: str) -> list:
    """Collect a column's values as a list, optionally sorted by the `order_by` columns."""
    return (
        (df.orderBy(*order_by) if order_by else df)
        .select(name)
        .toArrow()[0]
        .to_pylist()
    )
