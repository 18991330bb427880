"""DuckDB SQL for the manual portfolio and investor queries."""

from tierfolio.queries.forecasting_sql import RETURN_PANEL
from tierfolio.queries.sql_parts import ASSETS, PERFORMANCE_METRICS, curves, rounded

_TIER_NAMES = """
['conservative', 'moderate_conservative', 'moderate', 'moderate_aggressive', 'aggressive']
"""

UNPIVOT_WEIGHTS = f"""
SELECT rebal_date, tier_key, tier_name, ticker, amount / sum(amount) OVER portfolio AS weight
FROM (
  SELECT DISTINCT rebal_date, tier_key, unnest({ASSETS}) AS ticker,
         greatest(coalesce(unnest([spy, agg, vxus, gld, bil]), 0), 0) AS amount
  FROM target_weights
) JOIN (SELECT tier_key, min(tier_name) AS tier_name FROM target_weights GROUP BY ALL)
  USING (tier_key)
WINDOW portfolio AS (PARTITION BY tier_key, rebal_date)
QUALIFY sum(amount) OVER portfolio > 0
"""


def _backtest_query(select_sql: str, in_force: str = ">=") -> str:
    """Prefix `select_sql` with CTEs: `targets`, `days`, `holdings`, `trades`, `tier_returns`."""
    return f"""
    WITH targets AS ({UNPIVOT_WEIGHTS}),
    days AS (
      SELECT price_date AS date, ticker, daily_return AS r FROM ({RETURN_PANEL})
      QUALIFY count(*) OVER (PARTITION BY price_date) = 5
    ),
    schedule AS (
      SELECT tier_key, date, max(rebal_date) AS rebal_date
      FROM (SELECT DISTINCT tier_key, rebal_date FROM targets)
      JOIN (SELECT DISTINCT date FROM days) ON date {in_force} rebal_date GROUP BY ALL
    ),
    positions AS (
      SELECT *, weight * coalesce(product(1 + r) OVER (
        PARTITION BY tier_key, rebal_date, ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS worth
      FROM schedule JOIN targets USING (tier_key, rebal_date) JOIN days USING (date, ticker)
    ),
    holdings AS (
      SELECT *, worth / nullif(sum(worth) OVER w, 0) AS opening,
             worth * (1 + r) / nullif(sum(worth * (1 + r)) OVER w, 0) AS closing
      FROM positions WINDOW w AS (PARTITION BY tier_key, date)
    ),
    trades AS (
      SELECT tier_key, rebal_date, date, sum(if(earlier IS NULL, 0, abs(weight - held))) AS turnover
      FROM (
        SELECT *, lag(rebal_date) OVER w AS earlier, lag(closing) OVER w AS held
        FROM holdings WINDOW w AS (PARTITION BY tier_key, ticker ORDER BY date)
      ) WHERE earlier IS DISTINCT FROM rebal_date GROUP BY ALL
    ),
    tier_returns AS (
      SELECT tier_key, tier_name, date, gross, gross - 0.001 * coalesce(turnover, 0) AS daily_return
      FROM (SELECT tier_key, tier_name, date, sum(opening * r) AS gross FROM holdings GROUP BY ALL)
      LEFT JOIN trades USING (tier_key, date)
      UNION ALL
      SELECT 0, 'SPY_benchmark', date, r, r FROM days
      WHERE ticker = 'SPY' AND date {in_force} (SELECT min(rebal_date) FROM targets)
    )
    {select_sql}
    """


DRIFTED_HOLDINGS = _backtest_query(
    "SELECT tier_key, date, ticker, rebal_date, opening AS weight FROM holdings"
)

TURNOVER_COSTS = _backtest_query(
    "SELECT tier_key, rebal_date, date AS trade_date, turnover, turnover / 1000 AS cost FROM trades"
)

_CURVES = curves("FROM tier_returns", "tier_key")

FACT_BACKTEST = _backtest_query(
    f"SELECT date, daily_return, equity, drawdown, tier_key, tier_name FROM ({_CURVES})"
)

_METRICS = f"""
SELECT tier_key, name AS tier_name, cumulative_return, cum_gross, annualized_return, annualized_vol,
       sharpe_ratio, max_drawdown, cum_gross - cumulative_return AS cost_drag,
       coalesce(list_position({_TIER_NAMES} || ['SPY (benchmark)'], name), 9)::INT AS sort_key
FROM (
  SELECT tier_key, if(tier_key = 0, 'SPY (benchmark)', min(tier_name)) AS name,
         product(1 + gross) - 1 AS cum_gross, {PERFORMANCE_METRICS}
  FROM ({_CURVES}) GROUP BY tier_key
)
"""

FACT_METRICS = _backtest_query(_METRICS)
LAGGED_BACKTEST_METRICS = _backtest_query(_METRICS, in_force=">")

TIER_KPIS = f"""
SELECT tier_key, tier_name, count(*) AS n_days, avg(daily_return) AS avg_daily_return,
       arg_max(equity, date) AS ending_equity, min(drawdown) AS max_drawdown
FROM ({FACT_BACKTEST}) GROUP BY ALL
"""

TIER_ALLOCATION = f"""
SELECT row_number() OVER (ORDER BY allocation_pct DESC, ticker)::INT AS place, * FROM (
  SELECT tier_name, ticker, {rounded("100 * avg(weight)", 2)} AS allocation_pct
  FROM ({UNPIVOT_WEIGHTS}) WHERE tier_name = 'moderate' GROUP BY ALL
)
"""

_SELECTED_CURVES = (
    f"FROM ({FACT_BACKTEST}) WHERE tier_name IN ('moderate', 'SPY_benchmark')"
)

GROWTH_VS_BENCHMARK = f"""
SELECT date, tier_key, tier_name, {rounded("equity", 3)} AS growth_of_1 {_SELECTED_CURVES}
"""

DRAWDOWN_VS_BENCHMARK = f"""
SELECT row_number() OVER (ORDER BY max_drawdown_pct DESC, tier_name)::INT AS place, * FROM (
  SELECT tier_name, {rounded("100 * min(drawdown)", 2)} AS max_drawdown_pct
  {_SELECTED_CURVES} GROUP BY ALL
)
"""

DIM_USER_PROFILE = f"""
SELECT *,
       (CASE WHEN horizon_years < 3 THEN 0 WHEN horizon_years <= 7 THEN 1
             WHEN horizon_years <= 15 THEN 2 WHEN horizon_years > 15 THEN 3 END
        + CASE risk_reaction WHEN 'sell' THEN 0 WHEN 'hold' THEN 1 WHEN 'buy_more' THEN 2 END
        + CASE income_stability WHEN 'unstable' THEN 0 WHEN 'stable' THEN 1
                                WHEN 'very_secure' THEN 2 END) AS score_pts,
       [1, 1, 2, 2, 3, 4, 4, 5][score_pts + 1] AS scored_tier,
       {_TIER_NAMES}[scored_tier] AS scored_tier_name,
       least(scored_tier, if(horizon_years < 3, 1, 5), if(has_emergency_fund, 5, 2),
             if(liquidity_event_1_5yr, 3, 5)) AS final_tier,
       {_TIER_NAMES}[final_tier] AS final_tier_name,
       coalesce(nullif(concat_ws('; ',
         if(horizon_years < 3, 'horizon<3yr->cap Conservative', NULL),
         if(has_emergency_fund, NULL, 'no e-fund->cap Mod-Conservative'),
         if(liquidity_event_1_5yr, 'liquidity event->cap Moderate', NULL)), ''), 'none')
         AS gates_applied
FROM questionnaires WHERE score_pts IS NOT NULL
"""

INVESTOR_ALLOCATIONS = f"""
SELECT persona_id, final_tier_name, ticker, weight, latest_weight
FROM ({DIM_USER_PROFILE}) JOIN (
  SELECT tier_name, ticker, avg(weight) AS weight, avg(weight) FILTER (newest) AS latest_weight
  FROM (
    SELECT *, rebal_date = max(rebal_date) OVER (PARTITION BY tier_key) AS newest
    FROM ({UNPIVOT_WEIGHTS})
  ) GROUP BY ALL
) ON tier_name = final_tier_name
"""

PUBLISH_RESULT_TABLES = f"""
SELECT 'dim_user_profile' AS table_name, count(*) AS n_rows, 15 AS n_columns
FROM ({DIM_USER_PROFILE})
UNION ALL SELECT 'fact_tier_weights', count(*), 5 FROM ({UNPIVOT_WEIGHTS})
UNION ALL SELECT 'fact_backtest', count(*), 6 FROM ({FACT_BACKTEST})
UNION ALL SELECT 'fact_metrics', count(*), 10 FROM ({FACT_METRICS})
"""

TIER_STRESS_TEST = f"""
WITH held AS (
  SELECT tier_key, tier_name, ticker, weight FROM ({UNPIVOT_WEIGHTS})
  QUALIFY rebal_date = max(rebal_date) OVER (PARTITION BY tier_key)
  UNION ALL SELECT 0, 'SPY_benchmark', 'SPY', 1
),
days AS (
  SELECT *, dense_rank() OVER (ORDER BY price_date) AS n
  FROM (FROM ({RETURN_PANEL}) QUALIFY count(*) OVER (PARTITION BY price_date) = 5)
),
runs AS (
  SELECT horizon_days, ticker, n - back AS start, product(1 + daily_return) AS growth
  FROM days, (SELECT h AS horizon_days, unnest(range(h)) AS back FROM unnest([1, 21, 126]) t (h))
  GROUP BY ALL HAVING count(*) = horizon_days
),
tails AS (
  SELECT *, count(*) OVER (PARTITION BY tier_key, horizon_days) AS n_scenarios
  FROM (
    SELECT tier_key, tier_name, horizon_days, start, sum(weight * growth) - 1 AS r
    FROM held JOIN runs USING (ticker) GROUP BY ALL
  ) QUALIFY row_number() OVER (PARTITION BY tier_key, horizon_days ORDER BY r)
    <= ceil(n_scenarios / 20)
)
SELECT tier_key, tier_name, horizon_days, n_scenarios, min(r) AS worst_return,
       max(r) AS value_at_risk, avg(r) AS expected_shortfall
FROM tails GROUP BY ALL
"""

REBALANCING_ALERTS = _backtest_query("""
SELECT tier_key, ticker, min(date) AS start_date, cleared_date, count(*) AS n_days,
       max(excess) AS worst_excess, if(arg_min(planned, date) > 1e-4, 'target', 'drift') AS cause
FROM (
  SELECT *, round(greatest(low - opening, opening - high), 9) AS excess,
         round(greatest(low - weight, weight - high), 9) AS planned,
         min(if(excess > 1e-4, NULL, date)) OVER (PARTITION BY tier_key, ticker ORDER BY date DESC)
           AS cleared_date
  FROM holdings JOIN (
    SELECT tier_key, ticker, max(min_weight) AS low, min(max_weight) AS high
    FROM tier_bounds GROUP BY ALL
  ) USING (tier_key, ticker)
) WHERE excess > 1e-4 GROUP BY tier_key, ticker, cleared_date
""")
