"""DuckDB SQL for the forecasting queries that do not depend on a trained model."""

from tierfolio.queries.curation_sql import FACT_ASSET_CLASS, FACT_BENCHMARK, FACT_PRICES
from tierfolio.queries.sql_parts import (
    FUNDS,
    complete_rows_sql,
    features,
    shrunk_correlations_sql,
)

RETURN_PANEL = f"""
SELECT * FROM (
  SELECT ticker, price_date, daily_return FROM ({FACT_ASSET_CLASS}) WHERE ticker IN {FUNDS}
  UNION ALL SELECT ticker, price_date, daily_return FROM ({FACT_BENCHMARK}) WHERE ticker = 'SPY'
) WHERE daily_return IS NOT NULL
"""

PIVOT_RETURNS = f"""
SELECT price_date,
       max(daily_return) FILTER (ticker = 'SPY') AS spy,
       max(daily_return) FILTER (ticker = 'AGG') AS agg,
       max(daily_return) FILTER (ticker = 'VXUS') AS vxus,
       max(daily_return) FILTER (ticker = 'GLD') AS gld,
       max(daily_return) FILTER (ticker = 'BIL') AS bil,
       count(*) = 5 AS complete
FROM ({RETURN_PANEL}) GROUP BY price_date
"""

VOL_FEATURES = features(RETURN_PANEL)
STOCK_VOL_FEATURES = features(FACT_PRICES)


def _time_split(features_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (daily_return),
           if(epoch(price_date) <= quantile_cont(epoch(price_date), 0.8) OVER (), 'train', 'test')
             AS split
    FROM ({complete_rows_sql(features_sql)})
    """


TRAINING_SPLIT = _time_split(VOL_FEATURES)
STOCK_TRAINING_SPLIT = _time_split(STOCK_VOL_FEATURES)

REBALANCE_DATES = f"""
WITH feature_rows AS ({VOL_FEATURES}),
span AS (
  SELECT max(earliest) AS span_start, min(latest) AS span_end FROM (
    SELECT min(price_date) AS earliest, max(price_date) AS latest
    FROM ({complete_rows_sql("FROM feature_rows")}) GROUP BY ticker
  )
)
SELECT max(price_date) AS rebal_date, span_start, span_end
FROM feature_rows JOIN span ON price_date BETWEEN span_start AND span_end
GROUP BY last_day(price_date), span_start, span_end
"""

FORECAST_COVERAGE = f"""
WITH days AS (
  SELECT price_date, count(*) AS n_returns,
         count(vol_21 + vol_63 + mom_21 + mom_63 + mom_126) AS n_ready,
         count(vol_21 + vol_63 + mom_21 + mom_63 + mom_126 + target_fwd_vol_30) AS n_complete
  FROM ({VOL_FEATURES}) GROUP BY price_date
),
past AS (
  SELECT *, row_number() OVER (PARTITION BY rebal_date ORDER BY price_date DESC) AS age
  FROM ({REBALANCE_DATES}) JOIN days ON price_date <= rebal_date
)
SELECT rebal_date, sum(if(age > 1, n_complete, 0))::BIGINT AS n_train,
       max(n_ready) FILTER (age = 1) AS n_assets,
       count(*) FILTER (age <= 126 AND n_returns = 5) AS n_full_days,
       CASE WHEN n_train < 2000 THEN 'too_few_rows' WHEN n_assets < 5 THEN 'asset_missing'
            WHEN n_full_days < 126 THEN 'window_gap' ELSE 'usable' END AS status
FROM past GROUP BY rebal_date
"""

_ASSET_SERIES = (
    f"SELECT ticker AS series, price_date, daily_return AS r FROM ({RETURN_PANEL})"
)
_USABLE_DATES = (
    f"SELECT rebal_date AS as_of FROM ({FORECAST_COVERAGE}) WHERE status = 'usable'"
)

SHRUNK_CORRELATION = f"""
SELECT as_of AS rebal_date, i AS ticker_i, j AS ticker_j, correlation, shrinkage
FROM ({shrunk_correlations_sql(_ASSET_SERIES, _USABLE_DATES, 5)})
"""

STOCK_BASELINE_ERROR = f"""
SELECT coalesce(ticker, 'POOLED') AS ticker, grouping(ticker) = 1 AS pooled, count(*) AS n_rows,
       avg(target_fwd_vol_30) AS mean_vol,
       sqrt(avg((vol_21 - target_fwd_vol_30) ** 2)) AS base_rmse,
       avg(abs(vol_21 - target_fwd_vol_30)) AS base_mae
FROM ({complete_rows_sql(STOCK_VOL_FEATURES)}) GROUP BY ROLLUP (ticker) HAVING count(*) > 0
"""

APPROX_SPLIT_CUTOFF = f"""
SELECT count(*) AS n_rows, max(cutoff) AS cutoff_date,
       count(*) FILTER (price_date <= cutoff) AS n_train,
       count(*) FILTER (price_date > cutoff) AS n_test
FROM (
  SELECT price_date, quantile_disc(price_date, 0.8) OVER () AS cutoff
  FROM ({complete_rows_sql(STOCK_VOL_FEATURES)})
)
"""
