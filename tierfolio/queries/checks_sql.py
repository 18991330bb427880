"""DuckDB SQL for the data quality and model validation checks."""

from tierfolio.domain import OHLCV
from tierfolio.queries.curation_sql import ALL_CANDIDATES, FACT_PRICES
from tierfolio.queries.forecasting_sql import FORECAST_COVERAGE, VOL_FEATURES
from tierfolio.queries.ingestion_sql import PROVIDER_RUNS
from tierfolio.queries.portfolios_sql import DIM_USER_PROFILE, UNPIVOT_WEIGHTS
from tierfolio.queries.screening_sql import FACT_STOCK_SCREENER
from tierfolio.queries.sql_parts import ASSETS, price_candidates_sql, rounded

PROFILE_BARS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) - count({column}) AS n_null, count(*) FILTER ({column} < 0) AS n_negative,
           count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, min(date)::DATE AS first_date,
           max(date)::DATE AS last_date, count(*) FILTER (high < low) AS n_high_below_low
    FROM {table}
    """
    for table in ("raw_history", "raw_benchmark", "raw_asset_class", "raw_nightly")
    for column in OHLCV
)

BAR_OVERLAP_AUDIT = f"""
SELECT ticker, date::DATE AS price_date, count(*) FILTER (priority = 1) AS n_history,
       count(*) FILTER (priority = 2) AS n_nightly, count(DISTINCT close) AS n_closes,
       min(close) AS min_close, max(close) AS max_close
FROM ({ALL_CANDIDATES}) WHERE close IS NOT NULL GROUP BY ALL HAVING n_closes > 1
"""

QUARANTINED_BARS = f"""
SELECT ticker, date, open, high, low, close, volume, ingestion_date, run_id,
       ['history', 'nightly'][priority] AS source,
       CASE WHEN high < low THEN 'high_below_low'
            WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 THEN 'negative_value'
            WHEN close IS NULL THEN 'no_close' END AS reason
FROM ({price_candidates_sql("raw_nightly")}) WHERE reason IS NOT NULL
"""

NIGHTLY_RUN_LOG = PROVIDER_RUNS

MARKET_CLOSURES = f"""
WITH traded AS (SELECT DISTINCT price_date FROM ({FACT_PRICES})),
closed AS (
  SELECT unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE
           AS full_date
  FROM traded EXCEPT FROM traded
)
SELECT *, count(*) OVER (PARTITION BY last_open) AS closed_weekdays FROM (
  SELECT full_date, dayname(full_date) AS day_name,
         (SELECT max(price_date) FROM traded WHERE price_date < full_date) AS last_open,
         (SELECT min(price_date) FROM traded WHERE price_date > full_date) AS next_open
  FROM closed WHERE isodow(full_date) <= 5
)
"""

CHECK_SHIFTED_ROWS = """
SELECT max(ingestion_date) AS ingestion_date, count(*) AS n_rows,
       count(*) FILTER (contains(concat(sector, industry, quotetype), '"')) AS shifted_rows
FROM (FROM raw_fundamentals QUALIFY ingestion_date = max(ingestion_date) OVER ())
"""

CHECK_SCREENER_COVERAGE = f"""
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(*) - count(sector) AS n_null_sector
FROM ({FACT_STOCK_SCREENER})
"""

ROWS_PER_YEAR = f"""
SELECT year, count(*) AS row_count, min(price_date) AS first_date, max(price_date) AS last_date
FROM ({FACT_PRICES}) GROUP BY year
"""

AUDIT_LOOKAHEAD = f"""
SELECT ticker, price_date, lag(price_date, 20) OVER w AS feature_start,
       lead(price_date, 1) OVER w AS label_start, lead(price_date, 30) OVER w AS label_end,
       vol_21 AS audited_vol_21, target_fwd_vol_30 AS audited_target, true AS passed
FROM ({VOL_FEATURES})
WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
QUALIFY row_number() OVER w >= 126 AND label_end IS NOT NULL
"""

CHECK_FORECAST_COVERAGE = FORECAST_COVERAGE

EFFECTIVE_BOUNDS = """
SELECT tier_key, ticker, min(tier_name) AS name, max(min_weight) AS lo, min(max_weight) AS hi
FROM tier_bounds GROUP BY ALL
"""

CHECK_TIER_FEASIBILITY = f"""
SELECT tier_key, min(name) AS tier_name, count(lo + hi) AS n_assets,
       {rounded("sum(if(lo + hi IS NULL, 0, lo))", 9)} AS min_sum,
       {rounded("sum(if(lo + hi IS NULL, 0, hi))", 9)} AS max_sum,
       count(*) FILTER (ticker IN {ASSETS} AND lo <= hi) = 5 AND 1 BETWEEN min_sum AND max_sum
         AS feasible
FROM ({EFFECTIVE_BOUNDS}) GROUP BY tier_key
"""

CHECK_WEIGHT_BOUNDS = f"""
SELECT tier_key, ticker, count(*) AS n_breaches, min(rebal_date) AS first_breach,
       max(excess) AS worst_excess
FROM (
  SELECT *, {rounded("greatest(lo - weight, weight - hi)", 9)} AS excess
  FROM ({UNPIVOT_WEIGHTS}) JOIN ({EFFECTIVE_BOUNDS}) USING (tier_key, ticker)
) WHERE excess > 0.0001 GROUP BY ALL
"""

CHECK_ORPHAN_PROFILES = f"""
SELECT persona_id, label, final_tier_name, coalesce(n, 0) AS n_weight_rows
FROM ({DIM_USER_PROFILE})
LEFT JOIN (SELECT tier_name, count(*) AS n FROM ({UNPIVOT_WEIGHTS}) GROUP BY ALL)
  ON tier_name = final_tier_name
"""

REJECTED_QUESTIONNAIRES = f"""
SELECT *, CASE WHEN horizon_years IS NULL THEN 'no_horizon'
               WHEN risk_reaction IN ('sell', 'hold', 'buy_more') THEN 'unknown_income_stability'
               ELSE 'unknown_risk_reaction' END AS reason
FROM questionnaires ANTI JOIN ({DIM_USER_PROFILE}) USING (persona_id)
"""
