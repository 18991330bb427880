"""Read and write files delivered by vendors.

A deliveries DataFrame has one row per file: `file_id`, `kind`, `ingestion_date`, `path`, and the
file itself as `content` (text) or `payload` (ZIP). It can be stored as a single table, read from
a landing directory, or written back out as files.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    greatest,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sequence,
    split_part,
    substring_index,
    transform,
    try_url_decode,
    when,
    xxhash64,
)

from tierfolio.functions.tickers import PRICE_FILE_SUFFIX
from tierfolio.runtime import spread
from tierfolio.sources import storage

LINES_PER_CHUNK = 2000


def filter_by_kind(deliveries_df: DataFrame, kind: str) -> DataFrame:
    """Return the delivered files of the given `kind`."""
    return deliveries_df.filter(col("kind") == kind)


def explode_evenly(files_df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode `array_col` into `output_col`, splitting large arrays across tasks to avoid skew."""
    starts = sequence(
        lit(1), greatest(array_size(array_col), lit(1)), lit(LINES_PER_CHUNK)
    )
    chunks = transform(starts, lambda start: F.slice(array_col, start, LINES_PER_CHUNK))
    chunks_df = spread(files_df.withColumn(array_col, explode(chunks)))
    return chunks_df.withColumn(output_col, explode(array_col)).drop(array_col)


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def scan_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `root/<kind>/<yyyy-MM-dd>/` into a deliveries DataFrame."""
    root_depth = storage.qualify_path(spark, root).count("/") + 1
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files_df = files_df.select(
        regexp_replace("path", rf"^(?:[^/]*/){{{root_depth}}}", "").alias("path"),
        "content",
    )
    kind = substring_index("path", "/", 1)
    return files_df.filter(col("path").rlike(r"^[^/]+/\d{4}-\d\d-\d\d/")).select(
        xxhash64("path").alias("file_id"),
        kind.alias("kind"),
        split_part("path", lit("/"), lit(2)).alias("ingestion_date"),
        "path",
        when(
            ~kind.endswith("_zip"), make_valid_utf8(col("content").cast("string"))
        ).alias("content"),
        when(kind.endswith("_zip"), col("content")).alias("payload"),
    )


def scan_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read per-symbol price history files as `path` (file name) and `content`."""
    suffix_glob = "".join(f"[{char}{char.upper()}]" for char in PRICE_FILE_SUFFIX)
    files_df = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix_glob}"
    )
    # Decode twice: Spark URL-encodes file names on top of the encoding from `write_files`.
    file_name = _url_decode(_url_decode(col("_metadata.file_name")))
    return files_df.select(file_name.alias("path"), col("value").alias("content"))


def _sanitize_path(path: str) -> str:
    """URL-encode a path to prevent traversal, files hidden from Spark and invalid file names."""
    parts = (quote(part, safe=" =") for part in path.split("/") if part)
    return "/".join(
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):X}", part) for part in parts
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its relative `path` under `root`, from the executors.

    Each file is written to a temporary path and then renamed, so task retries are safe.
    """
    location = storage.qualify_path(files_df.sparkSession, root)
    uri = quote(re.sub(r"^s3a:", "s3:", location), safe=":/@")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                directory, name = posixpath.split(
                    f"{base_path}/{_sanitize_path(path.as_py())}"
                )
                temp_path = f"{directory}/.{uuid.uuid4().hex}"
                file_system.create_dir(directory)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{directory}/{name}")
            yield batch.select(["path"])

    storage.make_folder(files_df.sparkSession, root)
    text_df = files_df.filter(col("content").isNotNull()).select("path", "content")
    text_df.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()


def write_date_partitions(files_df: DataFrame, root: str) -> None:
    """Write delivered CSV files under `root`, partitioned by `ingestion_date`."""
    path = format_string("ingestion_date=%s/%d.csv", "ingestion_date", "file_id")
    write_files(files_df.withColumn("path", path), root)
