"""Ingest the provider's bars as files arrive, with exactly-once semantics."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tierfolio.operators import feed, universe
from tierfolio.plans import nightly
from tierfolio.runtime import run_concurrently
from tierfolio.sources.raw_zone import RawZone, get_ingestion_dates
from tierfolio.sources.schemas import RAW_TABLES, to_ddl
from tierfolio.streaming import runner

_BATCH_KEY_COLUMN = "batch_key"


@dataclass(frozen=True)
class NightlyIngest:
    """Appends to the same raw table as the nightly batch job, keeping its own state in `folder`.

    Index membership is read from the raw zone for every batch: the latest membership by default,
    or the membership for each run's ingestion date if `members_by_day` is set.

    A run may span batches and contain legitimate duplicates, so neither its ID nor its values can
    be used to detect a replay. Each stored row is therefore tagged with its batch key.
    """

    raw: RawZone
    folder: str
    members_by_day: bool = False

    def start(
        self, bars_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that ingests the `bars_df` stream."""
        return runner.start(
            bars_df, self._land, f"{self.folder}/checkpoint", trigger_interval
        )

    def run_log(self) -> DataFrame:
        """Return one row per run seen so far, with received and landed counts and its status."""
        received_df = self._receipts.read()
        return feed.run_log(
            received_df, self.raw.read(nightly.TABLE, get_ingestion_dates(received_df))
        )

    def ticker_accounts(self) -> DataFrame:
        """Reconcile received and landed bars per ingestion date and listed or received ticker."""
        received_df = self._receipts.read()
        dates = get_ingestion_dates(received_df)
        raw_df = self.raw.spark.table(self.raw.register(nightly.TABLE))
        landed_df = raw_df.filter(col("ingestion_date").isin(dates))
        return universe.ticker_accounts(self._universe(dates), received_df, landed_df)

    @property
    def _receipts(self) -> runner.BatchTable:
        schema = (
            "ingestion_date string, run_id string, ticker string, n_received bigint"
        )
        return runner.BatchTable(self.raw.spark, f"{self.folder}/receipts", schema)

    @property
    def _stream_key(self) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex

    def _universe(self, dates: Sequence[str]) -> DataFrame:
        return nightly.load_universe_by_date(self.raw, dates, self.members_by_day)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        self._receipts.put(feed.count_bars_per_run(batch_df, "ticker"), batch_id)
        received_df = self._receipts.read([batch_id])
        dates = get_ingestion_dates(received_df)
        universe_df = self._universe(dates)
        new_bars_df = self._not_yet_landed(
            feed.filter_bars_by_daily_universe(batch_df, universe_df),
            received_df,
            dates,
            batch_id,
        )
        batch_key = lit(f"{self._stream_key}-{batch_id}").alias(_BATCH_KEY_COLUMN)
        load_keys_df = self.raw.spark.range(1).select(batch_key)
        self.raw.append_once(
            new_bars_df.select("*", batch_key), nightly.TABLE, dates, load_keys_df
        )

        run_counts_df = self._receipts.read().filter(col("ingestion_date").isin(dates))
        run_concurrently(
            self.raw.spark,
            lambda: self.raw.register(nightly.TABLE),
            lambda: nightly.record_missing_tickers(self.raw, universe_df, dates),
            lambda: nightly.log_runs(self.raw, run_counts_df, dates),
        )

    def _not_yet_landed(
        self,
        bars_df: DataFrame,
        received_df: DataFrame,
        dates: Sequence[str],
        batch_id: int,
    ) -> DataFrame:
        """Exclude bars ingested by another job, matching rows one-to-one across batches."""
        columns = RAW_TABLES[nightly.TABLE]
        is_from_this_stream = (
            col(_BATCH_KEY_COLUMN).startswith(self._stream_key).eqNullSafe(True)
        )
        other_jobs_df = self.raw.read(
            nightly.TABLE, dates, extra=[_BATCH_KEY_COLUMN]
        ).filter(~is_from_this_stream)
        other_jobs_df = other_jobs_df.join(
            received_df.select("run_id").distinct(), "run_id", "left_semi"
        )
        if other_jobs_df.isEmpty():
            return bars_df
        matches_table = runner.BatchTable(
            self.raw.spark, f"{self.folder}/cancelled", to_ddl(columns)
        )
        prior_matches_df = matches_table.read(
            n for n in matches_table.batch_ids() if n < batch_id
        )
        already_matched_df = prior_matches_df.filter(
            col("ingestion_date").isin(dates)
        ).select(*columns)
        bars_df = bars_df.select(*columns)
        matches_table.put(
            bars_df.intersectAll(
                other_jobs_df.select(*columns).exceptAll(already_matched_df)
            ),
            batch_id,
        )
        return bars_df.exceptAll(matches_table.read([batch_id]).select(*columns))
