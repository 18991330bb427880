"""The raw zone: one directory per source table, partitioned by ingestion date.

Rejected input is quarantined under a separate root so readers cannot mistake it for valid data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tierfolio.runtime import materialize, spread, task_count
from tierfolio.sources import storage
from tierfolio.sources.catalog import register_external_table
from tierfolio.sources.delimited import BACKSLASH_ESCAPES
from tierfolio.sources.schemas import RAW_TABLES, Columns, to_ddl

PARTITION_COLUMN = "ingestion_date"
CSV_TABLES = ("raw_constituents", "raw_fundamentals", "raw_factors")

# CSV options that round-trip any text, including surrounding whitespace and line breaks.
_CSV = {
    **BACKSLASH_ESCAPES,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# Empty fields are null regardless of `nullValue`. An unused sentinel preserves quoted empty strings.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": "true", "nullValue": "\ue000"},
}

# Maximum salt buckets per date. Spark then coalesces small partitions and splits large ones.
_SALTS_PER_DATE = 16


def get_ingestion_dates(df: DataFrame) -> list[str]:
    """Return the distinct ingestion dates, validated because they become directory names."""
    dates = sorted(
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    )
    if invalid_dates := [
        value for value in dates if str(date.fromisoformat(value)) != value
    ]:
        raise ValueError(f"load dates must read yyyy-MM-dd: {invalid_dates}")
    return dates


def sort_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows for writing. Unlike `orderBy`, this can split equal keys across partitions."""
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*keys)


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ingestion date so a small load writes one file and a large one is split."""
    salted_df = df.withColumn("_origin", spark_partition_id() % _SALTS_PER_DATE)
    return salted_df.hint("rebalance", PARTITION_COLUMN, "_origin").drop("_origin")


def _file_format(table: str) -> str:
    return "csv" if table in CSV_TABLES else "parquet"


def _overwrite_partitions(df: DataFrame, root: str, file_format: str) -> None:
    writer = df.write.options(
        partitionOverwriteMode="dynamic", **_WRITE_OPTIONS[file_format]
    )
    writer.save(root, file_format, "overwrite", PARTITION_COLUMN)


@dataclass(frozen=True)
class RawZone:
    """Reads, writes and registers the tables of `schemas.RAW_TABLES` under `root`."""

    spark: SparkSession
    root: str
    rejects_root: str
    database: str = "default"

    def path(self, table: str) -> str:
        """Return the directory of a raw table."""
        return f"{self.root}/{table}"

    @property
    def reports(self) -> str:
        """The directory for the ingestion jobs' logs and latest totals."""
        return f"{self.root}/reports"

    def read(
        self, table: str, dates: Sequence[str] | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read a raw table, or only its partitions for `dates`; empty if nothing is loaded yet.

        `extra` names string columns present in only some files, such as the `append_once` key.
        """
        columns = {**RAW_TABLES[table], **dict.fromkeys(extra, "string")}
        return self._scan(table, columns, self._folders(self.path(table), dates))

    def loads(self, table: str) -> list[str]:
        """List a raw table's ingestion dates, oldest first."""
        return storage.list_partition_values(
            self.spark, self.path(table), PARTITION_COLUMN
        )

    def newest(self, table: str) -> DataFrame:
        """Read the latest partition of a raw table without opening older files."""
        return self.read(table, self.loads(table)[-1:])

    def land(self, df: DataFrame, table: str) -> None:
        """Overwrite the date partitions present in `df`, leaving other partitions unchanged.

        Does not shuffle. Apply `repartition_by_date` or `sort_for_write` first for fewer files.
        """
        _overwrite_partitions(
            df.select(*RAW_TABLES[table]), self.path(table), _file_format(table)
        )

    def append_once(
        self, df: DataFrame, table: str, dates: Sequence[str], load_ids_df: DataFrame
    ) -> None:
        """Idempotently append bars to the partitions for `dates`.

        The single column of `load_ids_df` identifies each load. For an existing load, only missing
        rows are appended, so a rerun is a no-op and an interrupted load is completed.
        """
        (key,) = load_ids_df.columns
        columns = {**RAW_TABLES[table], key: "string"}
        df = df.select(*columns)
        if paths := self._folders(self.path(table), dates):
            existing_df = self._scan(table, columns, paths).join(
                load_ids_df, key, "left_semi"
            )
            existing_ids_df = materialize(existing_df.select(key).distinct())
            if not existing_ids_df.isEmpty():
                missing_df = df.join(existing_ids_df, key, "left_semi").exceptAll(
                    existing_df
                )
                df = (
                    df.join(existing_ids_df, key, "left_anti")
                    .union(missing_df)
                    .select(*columns)
                )
        sorted_df = repartition_by_date(df).sortWithinPartitions(
            PARTITION_COLUMN, "ticker", "date"
        )
        sorted_df.write.parquet(self.path(table), "append", PARTITION_COLUMN)

    def reject(self, df: DataFrame, source: str, dates: Sequence[str]) -> DataFrame:
        """Quarantine the rejected records for `dates` and read them back from storage."""
        return self.record(df, f"{self.rejects_root}/{source}", dates)

    def record(self, df: DataFrame, path: str, dates: Sequence[str]) -> DataFrame:
        """Overwrite the Parquet partitions for `dates` with `df` and read them back from storage.

        A date with no rows creates no partition; any partition from an earlier run is emptied.
        """
        existing_paths = self._folders(path, dates)
        more_dates_than_tasks = len(dates) > task_count(self.spark)
        partitioned_df = (
            spread(df, PARTITION_COLUMN)
            if more_dates_than_tasks
            else repartition_by_date(df)
        )
        _overwrite_partitions(partitioned_df, path, "parquet")
        if existing_paths:
            for stale_path in set(existing_paths) - set(
                self._folders(path, get_ingestion_dates(df))
            ):
                df.drop(PARTITION_COLUMN).limit(0).write.parquet(
                    stale_path, "overwrite"
                )
        return self.recorded(path, df.schema, dates).select(*df.columns)

    def recorded(
        self, path: str, schema: StructType | str, dates: Sequence[str]
    ) -> DataFrame:
        """Read the rows that `record` wrote to `path` for `dates`."""
        return self._load(path, self._folders(path, dates), "parquet", schema)

    def register(self, table: str) -> str:
        """Register a raw table as an external table and sync its partitions, including new ones.

        Returns the table's qualified name.
        """
        return register_external_table(
            self.spark,
            self.database,
            table,
            self.path(table),
            RAW_TABLES[table],
            PARTITION_COLUMN,
            _file_format(table),
            _READ_OPTIONS[_file_format(table)],
        )

    def _folders(self, root: str, dates: Iterable[str] | None) -> list[str]:
        """Return the existing paths for `dates`. Explicit paths avoid listing the whole table."""
        if not storage.exists(self.spark, root):
            return []
        paths = (
            [root]
            if dates is None
            else [f"{root}/{PARTITION_COLUMN}={day}" for day in dates]
        )
        return [path for path in paths if storage.exists(self.spark, path)]

    def _scan(self, table: str, columns: Columns, paths: list[str]) -> DataFrame:
        df = self._load(self.path(table), paths, _file_format(table), to_ddl(columns))
        return df.select(*columns)

    def _load(
        self, root: str, paths: list[str], file_format: str, schema: StructType | str
    ) -> DataFrame:
        options = {
            **_READ_OPTIONS[file_format],
            **({"basePath": root} if paths else {}),
        }
        return self.spark.read.load(paths, file_format, schema, **options)
