"""Streaming data quality metrics per ingestion date: row counts, date range and violations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
)
from pyspark.sql.streaming import StreamingQuery

from tierfolio.domain import OHLCV
from tierfolio.operators.feed import LOOKBACK_DAYS
from tierfolio.operators.quality import date_range_aggregates, high_below_low
from tierfolio.streaming import runner

_VIOLATION_COLUMNS = ("n_late", "n_high_below_low", "n_null", "n_negative")
_TOTALS_SCHEMA = "first_date date, last_date date, " + ", ".join(
    f"{name} bigint" for name in _VIOLATION_COLUMNS
)
_TICKER_METRICS_SCHEMA = (
    f"ingestion_date string, ticker string, n_rows bigint, {_TOTALS_SCHEMA}"
)
_NIGHTLY_METRICS_SCHEMA = f"ingestion_date string, n_rows bigint, n_tickers bigint, {_TOTALS_SCHEMA}, batches array<long>"


def _aggregate_ticker_metrics(nightly_df: DataFrame) -> DataFrame:
    """Compute partial aggregates per ingestion date and ticker, mergeable across batches."""
    age_days = datediff(
        col("ingestion_date").try_cast("date"), col("date").cast("date")
    )
    return nightly_df.groupBy("ingestion_date", "ticker").agg(
        count("*").alias("n_rows"),
        *date_range_aggregates(),
        count_if(age_days > LOOKBACK_DAYS).alias("n_late"),
        high_below_low(),
        count_if(greatest(*(col(name).isNull() for name in OHLCV))).alias("n_null"),
        count_if(least(*OHLCV) < 0).alias("n_negative"),
    )


def _aggregate_nightly_metrics(ticker_metrics_df: DataFrame) -> DataFrame:
    return ticker_metrics_df.groupBy("ingestion_date").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in _VIOLATION_COLUMNS),
        collect_set("batch_id").alias("batches"),
    )


@dataclass(frozen=True)
class FeedMonitor:
    """Maintains nightly metrics and per-batch aggregates in `folder`, without streaming state.

    Each ingestion date's metrics record the batches that contributed to it. A batch therefore
    rereads only the aggregates for the dates it affects, however late its rows arrive.
    """

    spark: SparkSession
    folder: str

    def start(
        self, nightly_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the metrics (one row per ingestion date) after each batch."""
        return runner.start(
            nightly_df, self._update, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the metrics as of the latest completed batch."""
        return self._figures.read(self._figures.batch_ids()[-1:]).drop(
            "batches", "batch_id"
        )

    @property
    def _figures(self) -> runner.BatchTable:
        return runner.BatchTable(
            self.spark, f"{self.folder}/figures", _NIGHTLY_METRICS_SCHEMA
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        ticker_metrics = runner.BatchTable(
            self.spark, f"{self.folder}/parts", _TICKER_METRICS_SCHEMA
        )
        ticker_metrics.put(_aggregate_ticker_metrics(batch_df), batch_id)
        (ingestion_dates,) = (
            ticker_metrics.read([batch_id]).agg(collect_set("ingestion_date")).first()
        )
        is_affected = col("ingestion_date").isin(ingestion_dates)
        previous_df = self._figures.read([batch_id - 1] if batch_id else []).drop(
            "batch_id"
        )
        source_batch_ids = {
            n for row in previous_df.filter(is_affected).collect() for n in row.batches
        }
        updated_df = _aggregate_nightly_metrics(
            ticker_metrics.read(source_batch_ids | {batch_id}).filter(is_affected)
        )
        self._figures.put(
            updated_df.unionByName(previous_df.filter(~is_affected)).repartition(1),
            batch_id,
        )
