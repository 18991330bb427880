"""File system utilities built on the Hadoop FileSystem API, for any scheme Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# The success marker, and the writer option that enables it on clusters where it is disabled.
_COMPLETE = "_SUCCESS"
MARK_COMPLETE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/{_COMPLETE}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark `folder` as fully written by creating a `_SUCCESS` marker."""
    touch(spark, f"{folder}/{_COMPLETE}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent directories as needed. Fail if `target` already exists."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_partition_files(spark: SparkSession, path: str) -> list[str]:
    """List a table's Parquet files as `<partition>/<name>`."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/*=*/*.parquet")
    file_paths = (
        status.getPath().toString() for status in fs.globStatus(pattern) or []
    )
    return sorted("/".join(file_path.split("/")[-2:]) for file_path in file_paths)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate subdirectory paths of `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


def list_partition_values(spark: SparkSession, path: str, key: str) -> list[str]:
    """List the values of partition column `key` from directory names, in lexicographic order."""
    names = (folder.rpartition("/")[2] for folder in list_subfolders(spark, path))
    return [
        name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
    ]


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent`, deleted on success and kept on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    make_folder(spark, folder)
    yield folder
    # Delete the success marker first so a partially deleted directory never looks complete.
    for cleanup_path in (f"{folder}/{_COMPLETE}", folder):
        fs, hadoop_path = _get_fs_and_path(spark, cleanup_path)
        fs.delete(hadoop_path, True)
