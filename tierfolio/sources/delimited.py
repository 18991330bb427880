"""Read vendor CSV dialects with an explicit schema.

Fields are matched by position. Empty or missing fields become null and extra fields are ignored.
Unparseable numbers and dates also become null, so a malformed field never drops the record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_csv,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from tierfolio.functions.dates import parse_iso_date
from tierfolio.functions.numeric import parse_number
from tierfolio.functions.reuse import pushdown_barrier
from tierfolio.functions.text import skip_header, is_blank, split_lines
from tierfolio.sources.deliveries import explode_evenly
from tierfolio.sources.schemas import Columns, to_ddl

Dialect = Mapping[str, str]

BACKSLASH_ESCAPES: Dialect = {"quote": '"', "escape": "\\"}
DOUBLED_QUOTES: Dialect = {"quote": '"', "escape": '"'}
NO_QUOTES: Dialect = {"quote": ""}
# The reader only splits lines and skips headers. Without `lineSep`, it also splits on a bare CR.
_RAW_LINE_OPTIONS = {**NO_QUOTES, "header": "true", "lineSep": "\n", "sep": "\uffff"}


def _string_schema(columns: Columns) -> str:
    return to_ddl(dict.fromkeys(columns, "string"))


def _cast_column(name: str, dtype: str) -> Column:
    if dtype == "double":
        return parse_number(col(name)).alias(name)
    if dtype in ("date", "timestamp_ntz"):
        return parse_iso_date(col(name)).cast(dtype).alias(name)
    return col(name).try_cast(dtype)


def _parse_records(
    lines_df: DataFrame, columns: Columns, dialect: Dialect
) -> DataFrame:
    """Parse each non-blank `line` into typed columns, followed by the other input columns."""
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    record = from_csv("line", _string_schema(columns), dict(dialect))
    return (
        lines_df.filter(~is_blank(col("line")))
        .withColumn("record", pushdown_barrier(record))
        .select("record.*", *passthrough_cols)
        .select(
            *(_cast_column(name, dtype) for name, dtype in columns.items()),
            *passthrough_cols
        )
    )


def _recover_skipped_records(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Recover the first record of each file with a blank header line.

    The CSV reader mistakes that record for the header and skips it.
    """
    lines_df = spark.read.schema(_string_schema(columns)).text(path, lineSep="\n")
    numbered_df = lines_df.filter(col("_metadata.file_block_start") == 0).select(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("number"),
        col("line").rlike(r"[^\x00-\x20]").alias("filled"),
        struct(*columns).alias("row"),
    )
    headers_df = numbered_df.groupBy("file").agg(
        min_by("filled", "number").alias("filled")
    )
    # Safe to broadcast: at most one row per file, and Spark already holds the full file listing.
    blank_headers_df = broadcast(headers_df.filter(~col("filled")))
    records_df = numbered_df.filter("filled").join(
        blank_headers_df, "file", "left_semi"
    )
    return (
        records_df.groupBy("file")
        .agg(min_by("row", "number").alias("row"))
        .select("row.*")
    )


def scan_csv(
    spark: SparkSession, path: str, columns: Columns, dialect: Dialect
) -> DataFrame:
    """Read a directory of CSV files, each with one header line and LF or CRLF line endings.

    If `columns` ends in `ingestion_date`, its value comes from the partition directory names.
    """
    fields = {
        name: dtype for name, dtype in columns.items() if name != "ingestion_date"
    }
    read_cols = ["line", *(columns.keys() - fields.keys())]
    lines_df = (
        spark.read.schema(_string_schema(read_cols))
        .options(**_RAW_LINE_OPTIONS)
        .csv(path)
        .select(*read_cols)
    )
    if lines_df.inputFiles():
        lines_df = lines_df.unionByName(
            _recover_skipped_records(spark, path, read_cols)
        )
    return _parse_records(
        lines_df.withColumn("line", regexp_replace("line", r"\r\z", "")),
        fields,
        dialect,
    )


def parse_csv(files_df: DataFrame, columns: Columns, dialect: Dialect) -> DataFrame:
    """Parse each file's CSV `content` into `columns` and `ingestion_date`, skipping the header."""
    split_df = files_df.select(
        "ingestion_date", split_lines(col("content")).alias("lines")
    )
    lines_df = explode_evenly(
        split_df.withColumn("lines", skip_header(col("lines"))), "lines", "line"
    )
    return _parse_records(lines_df, columns, dialect)
