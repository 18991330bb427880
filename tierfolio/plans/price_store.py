"""Price fact storage: Parquet partitioned by year, with full rebuilds and incremental merges."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    format_string,
    lit,
    when,
)

from tierfolio.domain import OHLC
from tierfolio.operators import bars, upsert
from tierfolio.operators.joins import broadcast_if_small
from tierfolio.operators.screener import Period
from tierfolio.operators.upsert import STORED_COLUMNS
from tierfolio.runtime import materialize
from tierfolio.sources import storage
from tierfolio.sources.catalog import Warehouse, register_external_table
from tierfolio.sources.schemas import to_ddl

TABLE = "fact_prices"

_PUBLIC_SCHEMA = {
    "ticker": "string",
    "price_date": "date",
    "date_key": "int",
    **dict.fromkeys(OHLC, "double"),
    "volume": "bigint",
    "daily_return": "double",
    "year": "int",
}
_PROVENANCE_SCHEMA = {
    "is_history": "boolean",
    "ingestion_date": "string",
    "run_id": "string",
}
# Table subfolders that are hidden from readers. Superseded files are archived, not deleted.
SUPERSEDED_PATH = ".merging/superseded"
_JOURNAL = ".merging/journal"
_CONFIRMED = ".merging/confirmed"
_CLOSES = ".merging/closes"
_APPLIED = "_APPLIED"
_RECENT_YEARS = 3


def _parse_partition_year(path: str) -> int:
    return int(path.split("/")[-2].removeprefix("year="))


@dataclass(frozen=True)
class PriceStore:
    """Manages a warehouse's `fact_prices` table. Supports only one writer at a time.

    The files also record each bar's source load in provenance columns that are not registered in
    the catalog. This lets a merge rank an incoming bar against the existing one without reading
    the raw zone, and makes the result independent of arrival order.
    """

    warehouse: Warehouse

    @property
    def folder(self) -> str:
        """The root path of the table's partitions."""
        return self.warehouse.path(TABLE)

    def exists(self) -> bool:
        """Return whether a full rebuild has ever completed."""
        return storage.is_complete(self._spark, self.folder)

    def read(self) -> DataFrame:
        """Refresh the table's catalog registration and return the price facts."""
        database = self.warehouse.database
        name = register_external_table(
            self._spark, database, TABLE, self.folder, _PUBLIC_SCHEMA, "year"
        )
        return self._spark.table(name).select(*_PUBLIC_SCHEMA)

    def screening_period(self) -> Period:
        """Return the screening period, scanning old partitions only if the window may span them."""
        prices = self.read()
        years = sorted(
            map(int, storage.list_partition_values(self._spark, self.folder, "year"))
        )
        if len(years) > _RECENT_YEARS:
            cutoff_year = years[-_RECENT_YEARS]
            period = Period.of(prices.filter(col("year") >= cutoff_year))
            if period.window_start.year > cutoff_year:
                return period
        return Period.of(prices)

    def rebuild(self, candidates: DataFrame) -> DataFrame:
        """Overwrite the table with the deduplicated `candidates` and return it."""
        self._write(
            bars.with_returns(bars.dedupe_bars(candidates)), self.folder, "overwrite"
        )
        return self.read()

    def merge(self, candidates: DataFrame) -> DataFrame:
        """Upsert `candidates` and return the rows whose values changed, with their `change` type.

        Only tickers in the batch are shuffled, and only files containing stale rows are rewritten.
        Bars that only confirm existing values are appended to a sidecar dataset.
        """
        self._finish_interrupted_merges()
        batch = materialize(bars.dedupe_bars(candidates))
        batch_aggs = F.min("price_date"), F.max("price_date"), count_distinct("ticker")
        start_date, end_date, n_tickers = batch.agg(*batch_aggs).first()
        if start_date is None:
            return self.read().limit(0).withColumn("change", lit(None).cast("string"))

        date_ranges = broadcast_if_small(
            upsert.get_ticker_date_ranges(batch), n_tickers
        )
        changes = materialize(
            upsert.compute_price_changes(
                self._incumbents(date_ranges, start_date, end_date), batch
            )
        )
        is_confirmation = col("change") == "confirm"
        stale_files_agg = collect_set(when(~is_confirmation, col("file")))
        summary = changes.agg(
            count_if(is_confirmation), count_if(~is_confirmation), stale_files_agg
        )
        n_confirmed, n_changed, stale_files = summary.first()
        if n_changed:
            self._replace(stale_files, changes.filter(~is_confirmation), n_changed)
        if n_confirmed:
            self._write(
                changes.filter(is_confirmation), f"{self.folder}/{_CONFIRMED}", "append"
            )
        return changes.filter(~is_confirmation).select(*bars.PRICE_COLUMNS, "change")

    @property
    def _spark(self) -> SparkSession:
        return self.warehouse.spark

    def _incumbents(
        self, date_ranges: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Return the existing rows and confirmations needed to merge a batch in this date range."""
        file_path = format_string("year=%d/%s", "year", "_metadata.file_name")
        recent = (
            self._scan(self.folder)
            .filter(col("year") >= start_date.year)
            .withColumn("file", file_path)
        )
        existing = recent.unionByName(
            self._closes_before(start_date.year), allowMissingColumns=True
        )
        storage.make_folder(self._spark, f"{self.folder}/{_CONFIRMED}")
        price_date = col("price_date")
        confirmations = (
            self._scan(f"{self.folder}/{_CONFIRMED}")
            .filter(
                col("year").between(start_date.year, end_date.year)
                & price_date.between(start_date, end_date)
            )
            .join(date_ranges, "ticker")
            .filter(price_date.between(col("first"), col("last")))
            .drop("daily_return", "first", "last")
        )
        return upsert.get_affected_rows(existing, date_ranges).unionByName(
            confirmations, allowMissingColumns=True
        )

    def _closes_before(self, year: int) -> DataFrame:
        """Return each ticker's last close before `year`, cached until the source files change."""
        spark = self._spark
        existing = self._scan(self.folder)
        closes = upsert.get_latest_closes(existing.filter(col("year") < year))
        files = sorted(
            path for path in existing.inputFiles() if _parse_partition_year(path) < year
        )
        if not files:
            return closes.limit(0)
        cache_path = (
            f"{self.folder}/{_CLOSES}/{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(files))}"
        )
        if not storage.is_complete(spark, cache_path):
            closes.write.options(**storage.MARK_COMPLETE).parquet(
                cache_path, "overwrite"
            )
        return spark.read.schema(closes.schema).parquet(cache_path)

    def _replace(
        self, stale_files: Sequence[str], changes: DataFrame, n_changed: int
    ) -> None:
        """Stage `changes` and the unchanged rows of `stale_files`, then swap in the new files.

        The swap is not atomic. It starts only after the new files are fully written, and the next
        merge completes any interrupted swap before doing anything else.
        """
        output_df = changes.select(*STORED_COLUMNS)
        if stale_files:
            keys = broadcast_if_small(changes.select(*bars.BAR_KEY), n_changed)
            unchanged = self._scan(self.folder, stale_files).join(
                keys, keys.columns, "left_anti"
            )
            output_df = output_df.unionByName(unchanged)
        with storage.working_folder(
            self._spark, f"{self.folder}/{_JOURNAL}"
        ) as staging_path:
            storage.write_text(
                self._spark, f"{staging_path}/outdated", " ".join(stale_files)
            )
            self._write(output_df, f"{staging_path}/rows", "error")
            storage.mark_complete(self._spark, staging_path)
            self._swap(staging_path)

    def _swap(self, staging_path: str) -> None:
        spark, table_path = self._spark, self.folder
        for name in storage.read_text(spark, f"{staging_path}/outdated").split():
            if storage.exists(spark, f"{table_path}/{name}"):
                storage.move(
                    spark,
                    f"{table_path}/{name}",
                    f"{table_path}/{SUPERSEDED_PATH}/{name}",
                )
        for name in storage.list_partition_files(spark, f"{staging_path}/rows"):
            storage.move(spark, f"{staging_path}/rows/{name}", f"{table_path}/{name}")
        self.read()
        storage.touch(spark, f"{staging_path}/{_APPLIED}")

    def _finish_interrupted_merges(self) -> None:
        spark = self._spark
        for staging_path in storage.list_subfolders(spark, f"{self.folder}/{_JOURNAL}"):
            if storage.is_complete(spark, staging_path) and not storage.exists(
                spark, f"{staging_path}/{_APPLIED}"
            ):
                self._swap(staging_path)

    def _scan(self, folder: str, files: Sequence[str] = ()) -> DataFrame:
        reader = self._spark.read.schema(
            to_ddl({**_PUBLIC_SCHEMA, **_PROVENANCE_SCHEMA})
        ).option("basePath", folder)
        return reader.parquet(*[f"{folder}/{name}" for name in files] or [folder])

    @staticmethod
    def _write(df: DataFrame, folder: str, mode: str) -> None:
        writer = df.select(*STORED_COLUMNS).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**storage.MARK_COMPLETE).parquet(folder, mode, "year")
