"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tierfolio.llm.batches import ROW_BYTES, share, iter_sorted_groups
from tierfolio.llm.subwords import SubwordEncoder
from tierfolio.runtime import task_count

PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, padding long, ids binary"
)
_SEQUENCES_PER_SHARD = 2**32
_SHARDS_PER_TASK = 64


class Piece(NamedTuple):
    """A span of `length` tokens from document `row`, beginning at offset `start`."""

    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
    tokenizer_path: str | None = None,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize `doc_id, text` rows, append `end_id`, and pack into sequences of `capacity` tokens.

    Documents are hash-partitioned by id into shards of about `shard_bytes` of text. This single
    shuffle mixes the sources and makes the result independent of input partitioning.
    Each shard is then packed independently by `plan_windows`.

    Returns one `PIECE_SCHEMA` row per piece, with each sequence's pieces contiguous and in order.
    `start` is the piece's token offset in the document and `offset` its offset in the sequence.
    `ids` holds little-endian unsigned 32-bit token ids. `padding` is `capacity` minus the sequence
    length, or 0 if that length is a power of two. Sequence ids are unique but not consecutive.

    A null or empty text produces only the end token, and a long text spans multiple sequences. Every
    row is packed: rows that share a doc_id, including null, get a zero-based `copy` index. Ties in
    length are broken by doc_id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = share(docs.sparkSession, SubwordEncoder(tokenizer_path))
    rows = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    total_bytes = rows.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    num_partitions = min(
        num_shards, max(task_count(docs.sparkSession), num_shards // _SHARDS_PER_TASK)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        next_id = 0
        copy_counts = Counter()
        for chunk in iter_sorted_groups(batches, "shard", max_bytes=16 * shard_bytes):
            if chunk["shard"][0].as_py() != current_shard:
                current_shard = chunk["shard"][0].as_py()
                next_id = current_shard * _SEQUENCES_PER_SHARD
                copy_counts = Counter()
            doc_keys = []
            for doc_id in chunk["doc_id"].to_pylist():
                doc_keys.append((doc_id, copy_counts[doc_id]))
                copy_counts[doc_id] += 1
            tokens = encoder.value.encode(chunk["text"]).ending_with(end_id).rows()
            windows = plan_windows([len(ids) for ids in tokens], capacity, max_padding)
            yield _piece_rows(windows, doc_keys, tokens, next_id, capacity)
            next_id += len(windows)

    shard = pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
    partitioned = rows.withColumn("shard", shard).repartitionById(
        num_partitions, "shard"
    )
    return partitioned.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths into windows of at most `capacity` tokens.

    Long documents are first split into full windows. The remainders are balanced across the fewest
    windows that could hold them, and windows are added while any overflows. Overflowing windows are
    split at capacity only when another window would push padding above the `max_padding` fraction
    of all tokens; the overflow is then rebalanced with the underfilled windows.
    """
    full_windows, pieces = [], []
    for row, length in enumerate(lengths):
        remainder_start = length - length % capacity
        full_windows += [
            [Piece(capacity, row, start)]
            for start in range(0, remainder_start, capacity)
        ]
        if remainder_start < length:
            pieces.append(Piece(length - remainder_start, row, remainder_start))

    num_windows = math.ceil(_load(pieces) / capacity)
    max_windows = int((_load(pieces) + max_padding * sum(lengths)) // capacity)
    spare_windows = max(max_windows - num_windows, 0)
    step = math.ceil(spare_windows / 3)
    while pieces:
        windows = difference(pieces, num_windows)
        excess = sum(max(_load(window) - capacity, 0) for window in windows)
        if not excess:
            return full_windows + windows
        if spare_windows:
            increment = min(max(math.ceil(excess / capacity), step), spare_windows)
            num_windows = num_windows + increment
            spare_windows = spare_windows - increment
            step = 2 * increment
            continue
        pieces = []
        for window in windows:
            if _load(window) < capacity:
                pieces += window
            else:
                packed, overflow = _split_at_capacity(window, capacity)
                full_windows.append(packed)
                pieces += overflow
                num_windows -= 1
    return full_windows


def difference(pieces: Sequence[Piece], num_windows: int) -> list[list[Piece]]:
    """Partition pieces into at most `num_windows` windows of nearly equal load.

    Each piece starts as its own partition. The two partitions with the largest difference between
    their heaviest and lightest window are merged, pairing heaviest with lightest, until one remains.
    A partition stores only its non-empty windows, as (load, pieces), in descending order of load.
    """
    heap = [
        (-piece.length, tiebreaker, [(piece.length, [piece])])
        for tiebreaker, piece in enumerate(pieces)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, merged), (_, _, other) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # The heaviest windows of `other` fill empty slots in `merged`; the rest join its lightest.
        num_empty = num_windows - len(merged)
        for i, (load, window) in enumerate(other[num_empty:], start=1):
            merged[-i] = (merged[-i][0] + load, merged[-i][1] + window)
        is_sorted = len(other) <= num_empty and other[0][0] <= merged[-1][0]
        merged += other[:num_empty]
        if not is_sorted:
            merged.sort(key=itemgetter(0), reverse=True)
        min_load = merged[-1][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[0][0], tiebreaker, merged))
    return [window for _, _, partition in heap for _, window in partition]


def _load(pieces: Sequence[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _split_at_capacity(
    window: list[Piece], capacity: int
) -> tuple[list[Piece], list[Piece]]:
    packed, overflow, remaining = [], [], capacity
    for length, row, start in sorted(window, reverse=True):
        packed_length = min(length, remaining)
        remaining -= packed_length
        if packed_length:
            packed.append(Piece(packed_length, row, start))
        if packed_length < length:
            overflow.append(Piece(length - packed_length, row, start + packed_length))
    return packed, overflow


def _piece_rows(
    windows: list[list[Piece]],
    doc_keys: list,
    tokens: list[np.ndarray],
    first_id: int,
    capacity: int,
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, start=first_id):
        num_tokens, offset = _load(window), 0
        padding = 0 if num_tokens.bit_count() == 1 else capacity - num_tokens
        for length, row, start in window:
            ids = tokens[row][start : start + length].astype("<u4").tobytes()
            sequence_fields = (sequence_id, offset, padding)
            rows.append(
                (*doc_keys[row], start, length, len(tokens[row]), *sequence_fields, ids)
            )
            offset += length
    *int_columns, ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    )
