"""DuckDB SQL for the curated tables. Each statement references the input tables by name."""

from tierfolio.queries.ingestion_sql import INGEST_NIGHTLY_BARS
from tierfolio.queries.sql_parts import (
    FUNDS,
    price_candidates_sql,
    price_facts_sql,
    screener_sql,
    deduplicated_prices_sql,
)

DIM_SECURITY = """
SELECT c.ticker, company_name, gics_sector, gics_sub_industry,
       sector AS yf_sector, industry AS yf_industry,
       marketcap, trailingpe, forwardpe, beta, dividendyield, currency, quotetype
FROM raw_constituents c
LEFT JOIN (
  SELECT * FROM raw_fundamentals
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_fundamentals)
) f ON f.ticker = c.ticker
WHERE c.ingestion_date = (SELECT max(ingestion_date) FROM raw_constituents)
"""

FACT_PRICES = price_facts_sql(price_candidates_sql("raw_nightly"))

QUARANTINE_BAD_BARS = price_facts_sql(f"""
SELECT * FROM ({price_candidates_sql("raw_nightly")})
WHERE close IS NOT NULL
  AND (high < low OR open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0) IS NOT TRUE
""")

_BENCHMARK_CANDIDATES = """
SELECT *, 1 AS priority, NULL::DOUBLE AS adj_close FROM raw_benchmark
UNION ALL BY NAME
SELECT * EXCLUDE (adj_close), 2 AS priority FROM raw_nightly WHERE ticker = 'SPY'
"""

FACT_BENCHMARK = f"""
SELECT ticker, price_date, date_key, open, high, low, close, volume, price_return AS daily_return
FROM ({deduplicated_prices_sql(_BENCHMARK_CANDIDATES)})
"""

_FUND_CANDIDATES = f"""
SELECT *, 1 AS priority FROM raw_asset_class
UNION ALL BY NAME
SELECT * EXCLUDE (adj_close), 2 AS priority FROM raw_nightly WHERE ticker IN {FUNDS}
"""

FACT_ASSET_CLASS = f"""
SELECT ticker, price_date, date_key, open, high, low, close, adj_close, volume,
       total_return AS daily_return
FROM ({deduplicated_prices_sql(_FUND_CANDIDATES)})
"""

ALL_CANDIDATES = """
SELECT *, 1 AS priority FROM raw_history WHERE date IS NOT NULL
UNION ALL BY NAME SELECT *, 1 AS priority FROM raw_benchmark
UNION ALL BY NAME SELECT *, 1 AS priority FROM raw_asset_class
UNION ALL BY NAME SELECT *, 2 AS priority FROM raw_nightly
"""

TOTAL_RETURN_PRICES = f"""
SELECT ticker, price_date, close, adj_close, price_return, total_return
FROM ({deduplicated_prices_sql(ALL_CANDIDATES, ("close", "adj_close"))})
"""

FACT_FACTOR_RETURNS = """
SELECT year(month_end)::INT AS year, month(month_end)::INT AS month, month_end AS month_end_date,
       strftime(month_end, '%Y%m%d')::INT AS date_key, mkt_rf, smb, hml, rf
FROM (
  SELECT *, last_day(try_strptime(date || '01', '%Y%m%d')::DATE) AS month_end FROM raw_factors
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_factors)
    AND regexp_full_match(date, '[0-9]{4}(0[1-9]|1[0-2])') AND date NOT LIKE '0000%'
)
"""

_MERGED_PRICES = price_facts_sql(
    price_candidates_sql(
        f"(FROM raw_nightly UNION ALL BY NAME FROM ({INGEST_NIGHTLY_BARS}))"
    )
)

MERGE_NIGHTLY_PRICES = f"""
WITH earlier AS ({FACT_PRICES}), changed AS (FROM ({_MERGED_PRICES}) EXCEPT FROM earlier)
SELECT c.*, if(e.ticker IS NULL, 'insert', 'update') AS change
FROM changed c LEFT JOIN earlier e ON e.ticker = c.ticker AND e.price_date = c.price_date
"""

NIGHTLY_SCREENER_REFRESH = screener_sql(_MERGED_PRICES, DIM_SECURITY)

BUILD_STAR_SCHEMA = f"""
SELECT 'dim_security' AS table_name, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
FROM ({DIM_SECURITY})
UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '1962-01-01', NULL
UNION ALL SELECT 'dim_risk_tier', 25, 5
UNION ALL SELECT 'fact_prices', count(*), count(DISTINCT ticker) FROM ({FACT_PRICES})
UNION ALL SELECT 'fact_benchmark', count(*), count(DISTINCT ticker) FROM ({FACT_BENCHMARK})
UNION ALL SELECT 'fact_asset_class', count(*), count(DISTINCT ticker) FROM ({FACT_ASSET_CLASS})
UNION ALL SELECT 'fact_factor_returns', count(*), NULL FROM ({FACT_FACTOR_RETURNS})
UNION ALL SELECT 'fact_stock_screener', count(*), count(DISTINCT ticker)
FROM ({screener_sql(FACT_PRICES, DIM_SECURITY)})
"""

MEMBERSHIP_HISTORY = r"""
WITH snapshots AS (
  SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS n
  FROM raw_constituents GROUP BY ingestion_date
),
listed AS (
  SELECT regexp_replace(ticker, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS symbol, n,
         company_name, gics_sector, gics_sub_industry
  FROM raw_constituents JOIN snapshots USING (ingestion_date) WHERE symbol <> ''
  QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, n ORDER BY gics_sub_industry, gics_sector, company_name)
),
versions AS (
  SELECT * EXCLUDE (n), min(n) AS opens, max(n) + 1 AS closes
  FROM (
    SELECT *, n - row_number() OVER (
      PARTITION BY symbol, company_name, gics_sector, gics_sub_industry ORDER BY n) AS island
    FROM listed
  ) GROUP BY ALL
)
SELECT symbol AS ticker, a.ingestion_date::DATE AS valid_from, b.ingestion_date::DATE AS valid_to,
       company_name, gics_sector, gics_sub_industry,
       CASE lag(closes, 1, 0) OVER (PARTITION BY symbol ORDER BY opens)
         WHEN 0 THEN 'joined' WHEN opens THEN 'changed' ELSE 'rejoined' END AS change
FROM versions JOIN snapshots a ON a.n = opens LEFT JOIN snapshots b ON b.n = closes
"""
