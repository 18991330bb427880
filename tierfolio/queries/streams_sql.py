"""DuckDB SQL for the final state of each streaming job."""

from tierfolio.queries.curation_sql import FACT_PRICES
from tierfolio.queries.ingestion_sql import PROVIDER_RUNS
from tierfolio.queries.portfolios_sql import DIM_USER_PROFILE
from tierfolio.queries.sql_parts import deduplicated_prices_sql

STREAM_NIGHTLY_INGEST = (
    f"SELECT * EXCLUDE (first_date, last_date) FROM ({PROVIDER_RUNS})"
)

STREAM_PRICE_UPSERT = FACT_PRICES

STREAM_LATEST_BARS = f"""
SELECT * EXCLUDE (recent),
       if(len(recent) = 21, list_stddev_samp(recent) * sqrt(252), NULL) AS vol_21
FROM (
  SELECT ticker, max(price_date) AS price_date, last(close ORDER BY price_date) AS close,
         last(price_return ORDER BY price_date) AS daily_return,
         (list(price_return ORDER BY price_date DESC) FILTER (price_return IS NOT NULL))[:21]
           AS recent
  FROM ({deduplicated_prices_sql("SELECT *, 2 AS priority FROM raw_nightly")}) GROUP BY ticker
)
"""

STREAM_FEED_QUALITY = """
SELECT ingestion_date, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       min(date)::DATE AS first_date, max(date)::DATE AS last_date,
       count(*) FILTER (date::DATE < ingestion_date::DATE - 5) AS n_late,
       count(*) FILTER (high < low) AS n_high_below_low,
       count(*) FILTER (open + high + low + close + volume IS NULL) AS n_null,
       count(*) FILTER (open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0) AS n_negative
FROM raw_nightly GROUP BY ingestion_date
"""

STREAM_INVESTOR_TIERS = f"""
SELECT coalesce(scored_tier, 0) AS scored_tier, coalesce(final_tier, 0) AS final_tier,
       coalesce(gates_applied, 'rejected') AS gates_applied, count(*) AS n_investors
FROM questionnaires LEFT JOIN ({DIM_USER_PROFILE}) USING (persona_id) GROUP BY ALL
"""
