"""Spark catalog helpers: external table registration and the warehouse that jobs publish to."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierfolio.sources import storage
from tierfolio.sources.schemas import Columns, to_ddl


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _prepare_table_registration(
    spark: SparkSession, database: str, table: str, path: str
) -> str:
    """Create the database if needed and check that the table name is unused or points to `path`."""
    # Dropping a database deletes its location, so use a directory that holds no data.
    location = _quote_literal(f"{path.rpartition('/')[0]}/.database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )
    qualified_name = _quote_identifier(database, table)
    if spark.catalog.tableExists(qualified_name):
        (metadata_json,) = spark.sql(
            f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON"
        ).first()
        existing_path = json.loads(metadata_json).get("location")
        if not existing_path or storage.qualify_path(spark, existing_path) != path:
            raise ValueError(
                f"{qualified_name} already stands for {existing_path or 'a view'}, not for {path}"
            )
    return qualified_name


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    columns: Columns,
    partition_key: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Register a partitioned directory as an external table and sync its partitions.

    Registration is idempotent. Returns the table's qualified name.
    """
    path = storage.qualify_path(spark, path)
    qualified_name = _prepare_table_registration(spark, database, table, path)
    table_options = {**(options or {}), "path": path}
    storage.make_folder(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({to_ddl(columns)}) USING {file_format} "
        f"OPTIONS ({', '.join(f'{key} {_quote_literal(value)}' for key, value in table_options.items())}) "
        f"PARTITIONED BY ({partition_key})"
    )
    spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    return qualified_name


def list_partitions(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Return a table's registered partitions in a `partition_spec` column."""
    return spark.sql(f"SHOW PARTITIONS {qualified_name}").toDF("partition_spec")


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables stored under `root` and registered in `database`."""

    spark: SparkSession
    root: str
    database: str = "default"

    def path(self, table: str) -> str:
        """Return a table's fully qualified path.

        The catalog would resolve a relative path against the database location.
        """
        return storage.qualify_path(self.spark, f"{self.root}/{table}")

    def publish(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df`, register it and read it back from storage."""
        qualified_name = _prepare_table_registration(
            self.spark, self.database, table, self.path(table)
        )
        df.write.saveAsTable(
            qualified_name,
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by),
            path=self.path(table),
            partitionOverwriteMode="static",
        )
        return self.spark.table(qualified_name)

    def read(self, table: str) -> DataFrame:
        """Read a published table through the catalog, registering it first if needed."""
        if not storage.exists(self.spark, self.path(table)):
            raise FileNotFoundError(f"{table} has not been published in {self.root}")
        qualified_name = _prepare_table_registration(
            self.spark, self.database, table, self.path(table)
        )
        catalog = self.spark.catalog
        if not catalog.tableExists(qualified_name):
            catalog.createTable(qualified_name, self.path(table), "parquet")
            if any(
                column.isPartition for column in catalog.listColumns(qualified_name)
            ):
                catalog.recoverPartitions(qualified_name)
        return self.spark.table(qualified_name)
