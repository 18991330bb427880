"""DuckDB SQL for the ingestion queries that involve neither HTML nor ZIP archives."""

from tierfolio.domain import OHLC
from tierfolio.queries.sql_parts import ASSETS, FUNDS
from tierfolio.sources.schemas import RAW_TABLES


def _parse_finite_double(expr: str) -> str:
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def _data_lines(kind: str) -> str:
    return rf"""
    SELECT *, string_split(line, ',') AS cells FROM (
      SELECT path, ingestion_date, lines[1] AS header, unnest(lines[2:]) AS line
      FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines FROM landed_files)
      WHERE kind = '{kind}'
    ) WHERE trim(line) <> ''
    """


_LATEST_CONSTITUENTS = """
SELECT DISTINCT ticker FROM raw_constituents
WHERE ticker IS NOT NULL AND ingestion_date = (SELECT max(ingestion_date) FROM raw_constituents)
"""
_TRIMMED_TICKER = r"regexp_replace(ticker, '^\s+|\s+$', '', 'g')"

# Compare as text: Parquet statistics exclude NaN, so DuckDB uses them to optimize away `isnan`.
_PRICES_WITHOUT_NAN = ", ".join(
    f"nullif({price_col}::VARCHAR, 'nan')::DOUBLE AS {price_col}"
    for price_col in (*OHLC, "adj_close")
)

_CONFORMED_FEED = f"""
SELECT ticker, timezone(exchange_tz, bar_ts)::DATE::TIMESTAMP AS date,
       {_PRICES_WITHOUT_NAN}, volume,
       strftime(timezone('UTC', run_ts), '%Y-%m-%d') AS ingestion_date,
       strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%SZ') AS run_id
FROM feed_bars
"""

INGEST_BENCHMARK_HISTORY = f"""
SELECT * EXCLUDE (adj_close, run_id) FROM ({_CONFORMED_FEED}) WHERE ticker = 'SPY'
QUALIFY run_id = max(run_id) OVER (PARTITION BY ingestion_date)
"""

INGEST_NIGHTLY_BARS = f"""
SELECT * FROM ({_CONFORMED_FEED})
WHERE date::DATE BETWEEN ingestion_date::DATE - 5 AND ingestion_date::DATE
  AND (ticker IN {ASSETS} OR ticker IN (SELECT {_TRIMMED_TICKER} FROM ({_LATEST_CONSTITUENTS})))
"""

PROVIDER_RUNS = f"""
SELECT run_id, received.ingestion_date, n_received, count(ticker) AS n_landed,
       count(DISTINCT ticker) AS n_tickers, min(date)::DATE AS first_date,
       max(date)::DATE AS last_date, count(*) FILTER (high < low) AS n_high_below_low,
       if(count(ticker) = 0, 'failed', 'ok') AS status
FROM (
  SELECT run_id, ingestion_date, count(*) AS n_received FROM ({_CONFORMED_FEED}) GROUP BY ALL
) received LEFT JOIN ({INGEST_NIGHTLY_BARS}) USING (run_id)
GROUP BY ALL
"""

UNIVERSE_MATCH_REPORT = rf"""
WITH symbols AS (
  SELECT ticker AS symbol, ticker FROM ({_LATEST_CONSTITUENTS})
  UNION ALL BY NAME
  SELECT regexp_extract(path, '(?i)([^/]*)\.us\.txt$', 1) AS symbol, path FROM landed_files
  WHERE kind = 'history' AND path ILIKE '%.us.txt'
)
SELECT regexp_replace(replace(upper(symbol), '.US', ''), '[.-]', '', 'g') AS match_key,
       count(ticker) AS n_tickers, count(path) AS n_files, min(ticker) AS ticker, min(path) AS path,
       CASE WHEN n_tickers = 0 THEN 'unlisted' WHEN n_files = 0 THEN 'missing'
            WHEN n_tickers + n_files > 2 THEN 'collision' ELSE 'matched' END AS status
FROM symbols GROUP BY match_key
"""

BUILD_HISTORY_BASELINE = f"""
SELECT ticker, try_strptime(cells[list_position(heads, 'DATE')], '%Y%m%d')::DATE AS date,
       {_parse_finite_double("cells[list_position(heads, 'OPEN')]")} AS open,
       {_parse_finite_double("cells[list_position(heads, 'HIGH')]")} AS high,
       {_parse_finite_double("cells[list_position(heads, 'LOW')]")} AS low,
       {_parse_finite_double("cells[list_position(heads, 'CLOSE')]")} AS close,
       {_parse_finite_double("cells[list_position(heads, 'VOL')]")} AS volume
FROM (
  SELECT *, string_split(regexp_replace(upper(header), '[<> ]', '', 'g'), ',') AS heads
  FROM ({_data_lines("history")})
) JOIN ({UNIVERSE_MATCH_REPORT}) USING (path)
WHERE status = 'matched' AND list_has_all(heads, ['DATE', 'OPEN', 'HIGH', 'LOW', 'CLOSE', 'VOL'])
  AND regexp_full_match(cells[list_position(heads, 'DATE')], '[0-9]{{8}}') AND date IS NOT NULL
"""

CONVERT_STAGED_HISTORY = rf"""
SELECT nullif(cells[1], '') AS ticker,
       CASE WHEN regexp_full_match(cells[2], '\d\d\d\d-\d\d-\d\d')
            THEN try_strptime(cells[2], '%Y-%m-%d') END AS date,
       {_parse_finite_double("cells[3]")} AS open, {_parse_finite_double("cells[4]")} AS high, {_parse_finite_double("cells[5]")} AS low,
       {_parse_finite_double("cells[6]")} AS close, {_parse_finite_double("cells[7]")} AS volume
FROM ({_data_lines("staged")})
"""

SCAN_QUOTED_CONSTITUENTS = rf"""
SELECT f[1] AS ticker, f[2] AS company_name, f[3] AS gics_sector, f[4] AS gics_sub_industry,
       ingestion_date
FROM (
  SELECT ingestion_date, [
    nullif(if(field[1] = '"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
  ] AS f
  FROM ({_data_lines("constituents")})
)
"""

SCAN_UNQUOTED_FUNDAMENTALS = f"""
SELECT nullif(cells[1], '') AS ticker, nullif(cells[2], '') AS sector,
       nullif(cells[3], '') AS industry, {_parse_finite_double("cells[4]")} AS marketcap,
       {_parse_finite_double("cells[5]")} AS trailingpe, {_parse_finite_double("cells[6]")} AS forwardpe,
       {_parse_finite_double("cells[7]")} AS beta, {_parse_finite_double("cells[8]")} AS dividendyield,
       nullif(cells[9], '') AS currency, nullif(cells[10], '') AS quotetype, ingestion_date,
       (sector LIKE '%"%' OR industry LIKE '%"%' OR quotetype LIKE '%"%') IS TRUE AS shifted
FROM ({_data_lines("fundamentals")})
"""

PROMOTE_STAGED_HISTORY = """
SELECT ingestion_date, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       min(date)::DATE AS first_date, max(date)::DATE AS last_date,
       sum(len([v FOR v IN [open, high, low, close, volume] IF v IS NULL]))::BIGINT AS n_null,
       sum(len([v FOR v IN [open, high, low, close, volume] IF v < 0]))::BIGINT AS n_negative,
       count(*) FILTER (high < low) AS n_high_below_low
FROM raw_history GROUP BY ingestion_date
"""

REGISTER_RAW_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, 'ingestion_date=' || ingestion_date AS partition_spec,
           count(*) AS n_rows
    FROM {table} GROUP BY ingestion_date
    """ for table in RAW_TABLES)

NIGHTLY_MISSING_TICKERS = f"""
WITH nights AS (SELECT DISTINCT ingestion_date AS night FROM raw_nightly),
missing AS (
  SELECT night AS ingestion_date, {_TRIMMED_TICKER} AS ticker FROM nights, raw_constituents
  WHERE ticker IS NOT NULL AND ingestion_date = (
    SELECT max(c.ingestion_date) FROM raw_constituents c WHERE c.ingestion_date <= night)
  UNION SELECT night, unnest({ASSETS}) FROM nights
  EXCEPT SELECT ingestion_date, ticker FROM raw_nightly
)
SELECT *, CASE WHEN ticker = 'SPY' THEN 'benchmark' WHEN ticker IN {FUNDS} THEN 'asset_class'
               ELSE 'constituent' END AS role
FROM missing
"""
