"""Utilities for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierfolio.runtime import task_count
from tierfolio.sources import storage

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch of `stream_df`, resuming from `checkpoint_location`.

    With a `trigger_interval` such as "1 minute", the query keeps running. Without one it processes
    all available data and stops, which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch)
    # A query clones the session on start, so its batches keep the shuffle partition count set here.
    spark = stream_df.sparkSession
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, task_count(spark))
    try:
        return (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
            .start()
        )
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by `batch_id`. A replayed batch overwrites its own partition."""

    spark: SparkSession
    folder: str
    schema: str

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition."""
        df.write.options(**storage.MARK_COMPLETE).parquet(
            self._path(batch_id), "overwrite"
        )

    def batch_ids(self) -> list[int]:
        """Return the IDs of completed batches in ascending order."""
        all_ids = sorted(
            map(int, storage.list_partition_values(self.spark, self.folder, "batch_id"))
        )
        return [n for n in all_ids if storage.is_complete(self.spark, self._path(n))]

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all completed batches by default) with a `batch_id` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        storage.make_folder(self.spark, self.folder)
        return self.spark.read.load(
            [self._path(batch_id) for batch_id in selected_ids],
            "parquet",
            f"{self.schema}, batch_id bigint",
            basePath=self.folder,
        )
