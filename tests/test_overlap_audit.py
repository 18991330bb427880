"""Test that the bar overlap audit aggregates a bounded number of rows per task."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import bar, day, table
from tests.comparing import assert_same_rows
from tierfolio import runtime
from tierfolio.operators.quality import find_overlap_conflicts


def test_partition_size_stays_bounded_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", 200, raising=False)
    tickers = [f"T{i}" for i in range(1000)]
    history_bars = [bar(ticker, day(n), 1.0) for ticker in tickers for n in (1, 2)]
    nightly_closes = [(1, 2.0), (1, 2.0), (1, 1.0), (1, None), (2, 1.0)]
    nightly_bars = [
        bar(ticker, day(n), close) for n, close in nightly_closes for ticker in tickers
    ]
    conflicts_df = find_overlap_conflicts(
        [table(spark, "raw_history", history_bars)],
        table(spark, "raw_nightly", nightly_bars),
    )

    partition_sizes_df = conflicts_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 70
    assert_same_rows(
        conflicts_df, [(ticker, day(1), 1, 3, 2, 1.0, 2.0) for ticker in tickers]
    )
