"""Test that the daily rows sorted per task stay bounded as the number of tiers grows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import day, create_panel_df, random_returns, table
from tests.comparing import assert_same_rows
from tierfolio import runtime
from tierfolio.operators.backtest import Backtest
from tierfolio.operators.portfolio_risk import build_rebalancing_alerts
from tierfolio.operators.weights import normalize_portfolios


def test_partition_size_stays_bounded_with_many_tiers(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", 1000, raising=False)
    tier_keys = range(1, 801)
    target_weights = [
        {"tier_key": k, "tier_name": "t", "rebal_date": day(1), "spy": 1.0}
        for k in tier_keys
    ]
    bounds = [{"tier_key": k, "ticker": "SPY", "max_weight": 0.75} for k in tier_keys]
    portfolios = normalize_portfolios(table(spark, "target_weights", target_weights))
    holdings_df = Backtest.of(
        create_panel_df(spark, random_returns(10)), portfolios
    ).holdings()

    partition_sizes_df = holdings_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 2000
    assert_same_rows(
        build_rebalancing_alerts(holdings_df, table(spark, "tier_bounds", bounds)),
        [(k, "SPY", day(1), None, 10, 0.25, "target") for k in tier_keys],
    )
