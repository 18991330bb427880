"""Session settings, shared scratch space and small helpers for running jobs on a cluster."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Staged files may come from pandas, which writes nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs build many query plans, so enlarge the codegen cache and disable call site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of tickers, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Number of narrow rows a task can sort or aggregate in a few hundred megabytes of memory.
_ROWS_PER_TASK = 2**21


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("tierfolio")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def _on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _on_one_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tierfolio-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/tierfolio_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the result can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost is not reflected in its input size.

    Local mode gains nothing from more tasks than cores. A cluster may not have all its executors
    yet, so the configured shuffle partition count is used as a lower bound there.
    """
    sc = spark.sparkContext
    if _on_one_machine(spark):
        return sc.defaultParallelism
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), sc.defaultParallelism
    )


def spread(rows: DataFrame, *keys: str, expected_rows: int = 0) -> DataFrame:
    """Repartition across the cluster ahead of a fan-out or an expensive per-row operation.

    Adaptive execution sizes partitions by input bytes and would coalesce such rows into too few.
    `expected_rows` raises the partition count so that many rows can be sorted or grouped in memory.
    """
    num_partitions = max(
        task_count(rows.sparkSession), math.ceil(expected_rows / _ROWS_PER_TASK)
    )
    return rows.repartition(num_partitions, *keys)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
