"""DuckDB SQL for the stock screening queries."""

from tierfolio.queries.curation_sql import DIM_SECURITY, FACT_PRICES
from tierfolio.queries.sql_parts import (
    PERFORMANCE_METRICS,
    curves,
    rounded,
    screener_sql,
    shrunk_correlations_sql,
    yearly_metrics_sql,
)

FACT_STOCK_SCREENER = screener_sql(FACT_PRICES, DIM_SECURITY)


def _top_movers_query(sort_order: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY ytd_return {sort_order}, ticker)::INT AS place, ticker,
           {rounded("100 * ytd_return", 2)} AS ytd_return_pct
    FROM ({FACT_STOCK_SCREENER}) WHERE ytd_return IS NOT NULL QUALIFY place <= 10
    """


TOP_GAINERS = _top_movers_query("DESC")
TOP_LOSERS = _top_movers_query("ASC")

SECTOR_RISK_RETURN = f"""
SELECT sector, count(*) AS n_rows, avg(ytd_return) AS avg_ytd_return,
       avg(annual_vol) AS avg_annual_vol
FROM ({FACT_STOCK_SCREENER}) GROUP BY sector
"""

LATEST_PRICES = f"""
SELECT row_number() OVER (ORDER BY gics_sector NULLS LAST, company_name NULLS LAST, ticker)::INT
         AS place,
       ticker, company_name, gics_sector, date_key AS latest_price_date,
       {rounded("close", 2)} AS latest_close
FROM (FROM ({FACT_PRICES}) QUALIFY price_date = max(price_date) OVER (PARTITION BY ticker))
JOIN ({DIM_SECURITY}) USING (ticker)
QUALIFY place <= 25
"""

TRADING_CALENDAR = f"""
SELECT price_date, count(*) AS n_tickers, row_number() OVER (ORDER BY price_date DESC) AS recency,
       recency <= 252 AS in_trailing_window
FROM ({FACT_PRICES}) GROUP BY price_date
"""

STOCK_DRAWDOWNS = f"""
SELECT ticker, price_date, close, max(close) OVER (PARTITION BY ticker ORDER BY price_date) AS peak,
       close / nullif(peak, 0) - 1 AS drawdown
FROM (FROM ({FACT_PRICES}) QUALIFY dense_rank() OVER (ORDER BY price_date DESC) <= 252)
"""

SCREENER_BY_YEAR = f"""
SELECT year, ticker, ytd_return,
       rank() OVER (PARTITION BY year ORDER BY ytd_return DESC NULLS LAST) AS rank_gainer,
       rank() OVER (PARTITION BY year ORDER BY ytd_return ASC NULLS LAST) AS rank_loser,
       annual_vol, max_drawdown, high_52w, low_52w, avg_dollar_volume
FROM ({yearly_metrics_sql(FACT_PRICES)})
"""

_STOCK_RETURNS = f"""
SELECT ticker, price_date AS date, daily_return FROM ({FACT_PRICES}) WHERE daily_return IS NOT NULL
"""

STOCK_PERFORMANCE_METRICS = f"""
SELECT ticker, count(*) AS n_days, {PERFORMANCE_METRICS}
FROM ({curves(_STOCK_RETURNS, "ticker")}) GROUP BY ticker
"""

_SECTOR_RETURNS = f"""
SELECT series, date AS price_date, avg(daily_return) AS r
FROM ({_STOCK_RETURNS})
JOIN (SELECT ticker, min(gics_sector) AS series FROM ({DIM_SECURITY}) GROUP BY ALL) USING (ticker)
WHERE series IS NOT NULL GROUP BY ALL
"""
_MONTH_ENDS = (
    "SELECT max(price_date) AS as_of FROM series_returns GROUP BY last_day(price_date)"
)

SECTOR_CORRELATION = f"""
SELECT as_of AS as_of_date, i AS sector_i, j AS sector_j, correlation, shrinkage
FROM ({shrunk_correlations_sql(_SECTOR_RETURNS, _MONTH_ENDS, 2)})
"""

SCREENER_BACKTEST = f"""
WITH bars AS (
  SELECT ticker, price_date, close,
         first(close) OVER (PARTITION BY ticker, year ORDER BY price_date) AS opening
  FROM ({FACT_PRICES}) WHERE close > 0
),
ends AS (
  SELECT max(price_date) AS rebal_date, lead(max(price_date)) OVER (ORDER BY max(price_date)) AS due
  FROM bars GROUP BY last_day(price_date)
),
screens AS (
  SELECT rebal_date, due, b.ticker, (b.close - b.opening) / b.opening AS ytd,
         sold.close / b.close - 1 AS r
  FROM ends JOIN bars b ON b.price_date = rebal_date AND due IS NOT NULL
  ASOF JOIN bars sold ON sold.ticker = b.ticker AND due >= sold.price_date
),
holdings AS (
  SELECT *, 1 / count(*) OVER w AS bought, (1 + r) / sum(1 + r) OVER w AS drifted
  FROM (
    FROM screens, (VALUES ('gainers', -1), ('losers', 1), ('all', 0)) AS s (strategy, direction)
    QUALIFY direction = 0 OR 10 >= row_number() OVER (
      PARTITION BY strategy, rebal_date ORDER BY direction * ytd, ticker)
  ) WINDOW w AS (PARTITION BY strategy, rebal_date)
),
periods AS (
  SELECT strategy, rebal_date, count(r) AS n_holdings, avg(r) AS gross_return,
         if(count(held) = 0, 0, sum(abs(coalesce(bought, 0) - coalesce(held, 0)))) AS turnover
  FROM holdings
  FULL JOIN (SELECT strategy, due AS rebal_date, ticker, drifted AS held FROM holdings)
    USING (strategy, rebal_date, ticker)
  GROUP BY ALL HAVING count(r) > 0
)
SELECT *, gross_return - turnover / 1000 AS net_return,
       product(1 + net_return) OVER (PARTITION BY strategy ORDER BY rebal_date) AS equity
FROM periods
"""

STOCK_PEERS = f"""
WITH recent AS (
  SELECT ticker, price_date, daily_return AS r FROM ({FACT_PRICES})
  QUALIFY dense_rank() OVER (ORDER BY price_date DESC) <= 126 AND r IS NOT NULL
),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.r, b.r) AS correlation
  FROM recent a JOIN recent b ON a.price_date = b.price_date AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 63 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)::INT
         AS place,
       peer, correlation
FROM pairs QUALIFY place <= 10
"""
