"""DuckDB SQL for computations that several statements apply to different inputs.

These fragments favor readability over performance and share no logic with the Spark operators.
"""

from collections.abc import Sequence

FUNDS = "('AGG', 'VXUS', 'GLD', 'BIL')"
ASSETS = "['SPY', 'AGG', 'VXUS', 'GLD', 'BIL']"
_PRICE_VALUE_COLUMNS = ("close", "open", "high", "low", "volume", "adj_close")


def rounded(expr: str, decimals: int) -> str:
    """Build SQL that rounds a double's shortest decimal representation, half away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {decimals})::DOUBLE"


def price_candidates_sql(nightly_relation: str) -> str:
    """Build SQL that unions the historical stock bars with those in `nightly_relation`."""
    return f"""
    SELECT *, 1 AS priority FROM raw_history WHERE date IS NOT NULL
    UNION ALL BY NAME SELECT *, 2 AS priority FROM {nightly_relation} WHERE ticker <> 'SPY'
    """


def deduplicated_prices_sql(
    candidates: str, tiebreakers: Sequence[str] = _PRICE_VALUE_COLUMNS
) -> str:
    """Build SQL that deduplicates bars by ticker and date, then adds price and total returns."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in tiebreakers)
    return f"""
    SELECT *, strftime(price_date, '%Y%m%d')::INT AS date_key,
           (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS price_return,
           (price - lag(price) OVER w) / nullif(lag(price) OVER w, 0) AS total_return
    FROM (
      SELECT *, date::DATE AS price_date, coalesce(adj_close, close) AS price FROM ({candidates})
      QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, date::DATE
        ORDER BY priority, ingestion_date DESC, run_id DESC, {order_by})
    )
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
    """


def price_facts_sql(candidates: str) -> str:
    """Build SQL that derives the price fact table from `candidates`."""
    return f"""
    SELECT ticker, price_date, date_key, open, high, low, close, round(volume)::BIGINT AS volume,
           price_return AS daily_return, year(price_date)::INT AS year
    FROM ({deduplicated_prices_sql(candidates)})
    """


def yearly_metrics_sql(prices: str) -> str:
    """Build SQL for each ticker's yearly return and trailing 252-day risk metrics at year end."""
    return f"""
    WITH bars AS ({prices}),
    spans AS (
      SELECT year, price_date
      FROM (SELECT DISTINCT year FROM bars) JOIN (SELECT DISTINCT price_date FROM bars)
        ON year(price_date) <= year
      QUALIFY row_number() OVER (PARTITION BY year ORDER BY price_date DESC) <= 252
    ),
    peaks AS (
      SELECT spans.year, ticker, close, volume, daily_return,
             max(close) OVER (PARTITION BY spans.year, ticker ORDER BY price_date) AS peak
      FROM spans JOIN bars USING (price_date)
    ),
    risks AS (
      SELECT year, ticker, sqrt(252 * var_samp(daily_return)) AS annual_vol,
             min(close / nullif(peak, 0) - 1) AS max_drawdown, max(close) AS high_52w,
             min(close) AS low_52w, avg(close * volume) AS avg_dollar_volume
      FROM peaks GROUP BY ALL
    ),
    ends AS (
      SELECT year, ticker, first(close ORDER BY price_date) AS year_open_close,
             last(close ORDER BY price_date) AS current_close
      FROM bars GROUP BY ALL
    )
    SELECT *, (current_close - year_open_close) / nullif(year_open_close, 0) AS ytd_return
    FROM ends LEFT JOIN risks USING (year, ticker)
    """


def screener_sql(prices: str, securities: str) -> str:
    """Build SQL for the stock screener."""
    return f"""
    SELECT ticker, gics_sector AS sector, year_open_close, current_close, ytd_return,
           rank() OVER (ORDER BY ytd_return DESC NULLS LAST) AS rank_gainer,
           rank() OVER (ORDER BY ytd_return ASC NULLS LAST) AS rank_loser,
           annual_vol, max_drawdown, high_52w, low_52w,
           (current_close - high_52w) / nullif(high_52w, 0) AS pct_from_52w_high,
           (current_close - low_52w) / nullif(low_52w, 0) AS pct_from_52w_low,
           avg_dollar_volume, marketcap, trailingpe, dividendyield, beta
    FROM (FROM ({yearly_metrics_sql(prices)}) QUALIFY year = max(year) OVER ())
    LEFT JOIN ({securities}) USING (ticker)
    """


def features(facts: str) -> str:
    """Build SQL that computes the features and label from the non-null returns in `facts`."""

    def rolling_sql(agg_expr: str, window_size: int, frame: str = "") -> str:
        frame = frame or f"{window_size - 1} PRECEDING AND CURRENT ROW"
        window = f"OVER (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN {frame})"
        return (
            f"CASE WHEN count(*) {window} = {window_size} THEN {agg_expr} {window} END"
        )

    stddev = "stddev_samp(daily_return)"
    growth = "product(1 + daily_return)"
    return f"""
    SELECT ticker, price_date, daily_return,
           {rolling_sql(stddev, 21)} * sqrt(252) AS vol_21, {rolling_sql(stddev, 63)} * sqrt(252) AS vol_63,
           {rolling_sql(growth, 21)} - 1 AS mom_21, {rolling_sql(growth, 63)} - 1 AS mom_63,
           {rolling_sql(growth, 126)} - 1 AS mom_126,
           {rolling_sql(stddev, 30, "1 FOLLOWING AND 30 FOLLOWING")} * sqrt(252) AS target_fwd_vol_30
    FROM ({facts}) WHERE daily_return IS NOT NULL
    """


def complete_rows_sql(feature_rows: str) -> str:
    """Build SQL that drops rows with a null feature or label."""
    return f"SELECT * FROM ({feature_rows}) WHERE COLUMNS(*) IS NOT NULL"


def shrunk_correlations_sql(returns: str, as_of_dates: str, min_series: int) -> str:
    """Build SQL for shrunk correlations of `returns` (series, price_date, r) per `as_of` date."""
    return f"""
    WITH series_returns AS ({returns}),
    windows AS (
      SELECT as_of, price_date
      FROM ({as_of_dates}) JOIN (SELECT DISTINCT price_date FROM series_returns) ON price_date <= as_of
      QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY price_date DESC) <= 126
    ),
    scores AS (
      SELECT as_of, price_date, series, (r - avg(r) OVER w) / stddev_pop(r) OVER w AS z
      FROM windows JOIN series_returns USING (price_date)
      WINDOW w AS (PARTITION BY as_of, series)
      QUALIFY count(*) OVER w = 126 AND min(r) OVER w < max(r) OVER w
    ),
    samples AS (
      SELECT as_of, a.series AS i, b.series AS j, avg(a.z * b.z) AS s
      FROM scores a JOIN scores b USING (as_of, price_date) GROUP BY ALL
    ),
    norms AS (SELECT as_of, sum(s * s) AS f, count(DISTINCT i) AS p FROM samples GROUP BY ALL),
    fourth AS (
      SELECT as_of, avg(q * q) AS m
      FROM (SELECT as_of, price_date, sum(z * z) AS q FROM scores GROUP BY ALL) GROUP BY ALL
    )
    SELECT as_of, i, j, if(f = p, 0, least((m - f) / 126, f - p) / (f - p)) AS shrinkage,
           if(i = j, 1, (1 - shrinkage) * s) AS correlation
    FROM samples JOIN norms USING (as_of) JOIN fourth USING (as_of) WHERE p >= {min_series}
    """


def curves(returns: str, key: str) -> str:
    """Build SQL that adds equity and drawdown to `returns` (`key`, date, daily_return)."""
    return f"""
    SELECT *,
           equity / nullif(max(equity) OVER (PARTITION BY {key} ORDER BY date), 0) - 1 AS drawdown
    FROM (
      SELECT *, product(1 + daily_return) OVER (PARTITION BY {key} ORDER BY date) AS equity
      FROM ({returns})
    )
    """


PERFORMANCE_METRICS = """
arg_max(equity, date) - 1 AS cumulative_return,
CASE WHEN arg_max(equity, date) >= 0 THEN pow(arg_max(equity, date), 252 / count(*)) - 1 END
  AS annualized_return,
stddev_samp(daily_return) * sqrt(252) AS annualized_vol,
annualized_return / nullif(annualized_vol, 0) AS sharpe_ratio,
min(drawdown) AS max_drawdown
"""
