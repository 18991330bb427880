"""Readers for input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tierfolio.functions.dates import from_epoch_micros
from tierfolio.sources.schemas import INPUT_TABLES, Columns, to_ddl

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_external_parquet(
    spark: SparkSession, folder: str, columns: Columns
) -> DataFrame:
    """Read external Parquet and conform it to `columns`, matching names case-insensitively.

    Values are cast to the declared types and missing columns are filled with null. Nanosecond
    timestamps written by pandas require `spark.sql.legacy.parquet.nanosAsLong`.
    """
    declared_df = spark.read.schema(to_ddl(columns)).parquet(folder)
    if declared_df.select().isEmpty():
        return declared_df
    source_df = spark.read.parquet(folder, mergeSchema=True)
    source_types = {name.lower(): dtype for name, dtype in source_df.dtypes}

    def conform_column(name: str, dtype: str) -> Column:
        if (source_types.get(name), dtype) == ("bigint", "timestamp_ntz"):
            return from_epoch_micros(expr(f"`{name}` DIV 1000"))
        return (col(name) if name in source_types else lit(None)).cast(dtype)

    return source_df.select(
        *(conform_column(name, dtype).alias(name) for name, dtype in columns.items())
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a directory unless the path is a glob; the braces make it a glob.
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        .option("maxBytesPerTrigger", bytes_per_batch)
        # By default a file is skipped if it arrives with a modification time over a week old.
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
