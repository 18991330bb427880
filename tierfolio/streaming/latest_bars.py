"""Maintain a live snapshot of each ticker's latest close, daily return and trailing volatility.

A late correction can change any return, so deduplicated closes and their returns are kept in a
dedicated price store. The snapshot is recomputed from that table for the tickers in each batch.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tierfolio.functions.numeric import annualize
from tierfolio.operators import bars
from tierfolio.operators.joins import filter_by_keys
from tierfolio.plans.price_store import PriceStore
from tierfolio.runtime import materialize
from tierfolio.sources.catalog import Warehouse
from tierfolio.streaming import runner

VOLATILITY_WINDOW_SIZE = 21

_SNAPSHOT_SCHEMA = (
    "ticker string, price_date date, close double, daily_return double, vol_21 double"
)


def build_latest_snapshot(prices_df: DataFrame) -> DataFrame:
    """Return each ticker's latest row and annualized volatility of its last 21 non-null returns."""

    def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
        # Spark also applies the rank limit within each scan task, before the shuffle.
        recency_rank = row_number().over(
            Window.partitionBy("ticker").orderBy(desc("price_date"))
        )
        return df.withColumn("age", recency_rank).filter(col("age") <= limit)

    volatility = when(
        count("*") == VOLATILITY_WINDOW_SIZE, annualize(stddev_samp("daily_return"))
    )
    recent_df = get_latest_rows(
        prices_df.dropna(subset="daily_return"), VOLATILITY_WINDOW_SIZE
    )
    latest_df = get_latest_rows(prices_df, 1).select(
        "ticker", "price_date", "close", "daily_return"
    )
    return latest_df.join(
        recent_df.groupBy("ticker").agg(volatility.alias("vol_21")), "ticker", "left"
    )


def _get_latest_per_ticker(df: DataFrame) -> DataFrame:
    latest_row = max_by(struct("*"), "batch_id").alias("row")
    return df.groupBy("ticker").agg(latest_row).select("row.*").drop("batch_id")


@dataclass(frozen=True)
class LatestBars:
    """Maintains the snapshot and its underlying closing prices in `folder`.

    Each batch writes only the rows it updated. A full snapshot is written every `full_copy_every`
    batches, so readers never need to scan further back than the latest one.
    """

    spark: SparkSession
    folder: str
    full_copy_every: int = 20

    @property
    def _stored(self) -> runner.BatchTable:
        return runner.BatchTable(self.spark, f"{self.folder}/board", _SNAPSHOT_SCHEMA)

    def _rows_through(self, batch_id: int) -> DataFrame:
        full_snapshot_batch_id = max(batch_id - batch_id % self.full_copy_every, 0)
        return self._stored.read(range(full_snapshot_batch_id, batch_id + 1))

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        database = f"board_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}"
        price_store = PriceStore(
            Warehouse(self.spark, f"{self.folder}/closes", database)
        )
        if price_store.exists():
            price_store.merge(batch_df)
        else:
            price_store.rebuild(batch_df)
        batch_tickers_df = materialize(batch_df.select("ticker").distinct())
        snapshot_df = build_latest_snapshot(
            filter_by_keys(price_store.read(), batch_tickers_df, "ticker")
        )
        if batch_id and batch_id % self.full_copy_every == 0:
            updated_df = snapshot_df.withColumn("batch_id", lit(batch_id))
            snapshot_df = _get_latest_per_ticker(
                updated_df.unionByName(self._rows_through(batch_id - 1))
            )
        self._stored.put(snapshot_df, batch_id)

    def start(
        self, nightly_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the snapshot after each micro-batch of `nightly_df`."""
        closes_df = nightly_df.select(
            "ticker", "date", "close", "ingestion_date", "run_id"
        )
        candidates_df = bars.select_candidates(closes_df, is_history=False)
        return runner.start(
            candidates_df, self._update, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the snapshot as of the latest completed batch."""
        return _get_latest_per_ticker(
            self._rows_through(max(self._stored.batch_ids(), default=-1))
        )
