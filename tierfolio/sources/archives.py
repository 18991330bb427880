"""Extract delivered ZIP archives. Each archive is opened by the task that reads it."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from tierfolio.functions.tickers import PRICE_FILE_SUFFIX

# Standard library errors for a truncated, corrupt, encrypted or undecodable archive or member.
_UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Flush extracted text to Spark once this many characters are buffered.
_FLUSH_SIZE = 16 * 2**20
# Larger members are rejected without being read. A century of one symbol's bars is only a few MB.
MAX_MEMBER_BYTES = 2**29

_MEMBER_DDL = "file_id bigint, ingestion_date string, member string, status string, content string"
_MEMBER_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "ingestion_date": pa.string(),
        "member": pa.string(),
        "status": pa.string(),
        "content": pa.string(),
    }
)


def _list_entries(archive: zipfile.ZipFile, suffix: str) -> list[zipfile.ZipInfo]:
    return [
        entry for entry in archive.infolist() if entry.filename.lower().endswith(suffix)
    ]


def _read_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> bytes:
    if entry.file_size > MAX_MEMBER_BYTES:
        raise ValueError(f"{entry.filename} is too large for one row")
    return archive.read(entry)


def _extract_members(payload: bytes | None, suffix: str) -> Iterator[dict]:
    try:
        zip_bytes = payload if payload and payload.startswith(b"PK") else b""
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    except _UNREADABLE:
        yield {"status": "bad_archive"}
        return
    for entry in _list_entries(archive, suffix):
        try:
            text = _read_entry(archive, entry).decode("utf-8")
            result = {"status": "ok", "content": text} if text else {"status": "empty"}
        except _UNREADABLE:
            result = {"status": "unreadable"}
        yield {"member": entry.filename, **result}


def expand_archives(
    archives_df: DataFrame, suffix: str = PRICE_FILE_SUFFIX
) -> DataFrame:
    """Return one row per archive member whose lowercased name ends in `suffix`.

    `status` is `ok`, `empty` or `unreadable` (corrupt, oversized or not UTF-8); only `ok` rows have
    `content`. An invalid ZIP payload produces one `bad_archive` row with a null `member`.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for batch in batches:
            for file_id, ingestion_date, payload in zip(*batch.columns, strict=True):
                metadata = {
                    "file_id": file_id.as_py(),
                    "ingestion_date": ingestion_date.as_py(),
                }
                for member in _extract_members(payload.as_py(), suffix):
                    buffer.append(metadata | member)
                    buffered_chars += sum(map(len, member.values()))
                    if buffered_chars >= _FLUSH_SIZE:
                        yield pa.RecordBatch.from_pylist(buffer, _MEMBER_SCHEMA)
                        buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _MEMBER_SCHEMA)

    return archives_df.select("file_id", "ingestion_date", "payload").mapInArrow(
        extract_batches, _MEMBER_DDL
    )


def extract_first_member_text(payload: Column, suffix: str) -> Column:
    """Extract the text of the first member ending in `suffix`, replacing invalid UTF-8 bytes.

    Returns null if the archive is unreadable or has no matching member.
    """

    def extract_text(zip_bytes: bytes | None) -> str | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
            entries = _list_entries(archive, suffix)
            return (
                _read_entry(archive, entries[0]).decode("utf-8", "replace")
                if entries
                else None
            )
        except _UNREADABLE:
            return None

    @pandas_udf("string")
    def extract_text_udf(payloads: pd.Series) -> pd.Series:
        return payloads.map(extract_text)

    return extract_text_udf(payload)
