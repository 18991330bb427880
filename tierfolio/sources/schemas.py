"""Input table schemas, defined as ordered mappings of column name to data type."""

from collections.abc import Mapping

from tierfolio.domain import OHLC

Columns = Mapping[str, str]

_OHLC_COLUMNS = dict.fromkeys(OHLC, "double")
_BAR = {"ticker": "string", "date": "timestamp_ntz", **_OHLC_COLUMNS}

INGESTION_DATE_COLUMN = {"ingestion_date": "string"}
HISTORY_BAR = {**_BAR, "volume": "double"}
BENCHMARK_BAR = {**_BAR, "volume": "bigint"}
ADJUSTED_BAR = {**_BAR, "adj_close": "double", "volume": "bigint"}

CONSTITUENT = {
    "ticker": "string",
    "company_name": "string",
    "gics_sector": "string",
    "gics_sub_industry": "string",
}
FUNDAMENTALS = {
    "ticker": "string",
    "sector": "string",
    "industry": "string",
    "marketcap": "double",
    "trailingpe": "double",
    "forwardpe": "double",
    "beta": "double",
    "dividendyield": "double",
    "currency": "string",
    "quotetype": "string",
}
FACTORS = {
    "date": "string",
    "mkt_rf": "double",
    "smb": "double",
    "hml": "double",
    "rf": "double",
}

RAW_TABLES: Mapping[str, Columns] = {
    "raw_history": {**HISTORY_BAR, **INGESTION_DATE_COLUMN},
    "raw_benchmark": {**BENCHMARK_BAR, **INGESTION_DATE_COLUMN},
    "raw_asset_class": {**ADJUSTED_BAR, **INGESTION_DATE_COLUMN},
    "raw_nightly": {**ADJUSTED_BAR, **INGESTION_DATE_COLUMN, "run_id": "string"},
    "raw_constituents": {**CONSTITUENT, **INGESTION_DATE_COLUMN},
    "raw_fundamentals": {**FUNDAMENTALS, **INGESTION_DATE_COLUMN},
    "raw_factors": {**FACTORS, **INGESTION_DATE_COLUMN},
}

INPUT_TABLES: Mapping[str, Columns] = {
    **RAW_TABLES,
    "feed_bars": {
        "ticker": "string",
        "bar_ts": "timestamp_ltz",
        "exchange_tz": "string",
        **_OHLC_COLUMNS,
        "adj_close": "double",
        "volume": "bigint",
        "run_ts": "timestamp_ltz",
    },
    "landed_files": {
        "file_id": "bigint",
        "kind": "string",
        **INGESTION_DATE_COLUMN,
        "path": "string",
        "content": "string",
        "payload": "binary",
    },
    "questionnaires": {
        "persona_id": "string",
        "label": "string",
        "age": "bigint",
        "horizon_years": "bigint",
        "risk_reaction": "string",
        "income_stability": "string",
        "has_emergency_fund": "boolean",
        "liquidity_event_1_5yr": "boolean",
        "primary_goal": "string",
    },
    "tier_bounds": {
        "tier_key": "bigint",
        "tier_name": "string",
        "risk_level": "int",
        "asset_class": "string",
        "ticker": "string",
        "min_weight": "double",
        "max_weight": "double",
    },
    "target_weights": {
        "tier_key": "bigint",
        "tier_name": "string",
        "rebal_date": "date",
        "spy": "double",
        "agg": "double",
        "vxus": "double",
        "gld": "double",
        "bil": "double",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
