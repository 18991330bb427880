"""Arrow utilities for Spark tasks: size-bounded blocks, sorted groups and ragged arrays."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Kernels use tens of bytes of memory per byte of text, so limit the text passed to each call.
BLOCK_BYTES = 2**21
# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
ROW_BYTES = 64


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 8_000_000) -> None:
    """Limit the size of the Arrow batches the session sends to Python. Results are unaffected.

    A default batch of documents is tens of megabytes, with several copies in the JVM and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        values = pc.list_flatten(lists)
        lengths = pc.list_value_length(lists)
        return cls.of_lengths(values.to_numpy(), lengths.to_numpy())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def ending_with(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., n - 1 for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def block_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive (start, stop) ranges whose sizes total at most `limit` plus one item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return list(pairwise([0, *split_points.tolist(), len(sizes)])) if len(sizes) else []


def text_blocks(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in blocks of about `block_bytes`. Nulls become empty strings."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(chunk).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in block_bounds(sizes, block_bytes):
            yield chunk[start:stop].fill_null("").cast(pa.string())


def make_text_udf(
    compute: Callable[[pa.Array], Mapping], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[[Column | str], Column]:
    """Build a text-to-struct Arrow UDF; `compute` returns the fields for a block of texts."""

    @arrow_udf(schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        blocks = text_blocks(texts, block_bytes)
        return pa.concat_arrays(
            [pa.record_batch(compute(b)).to_struct_array() for b in blocks]
        )

    # Prevent the optimizer from duplicating the UDF call in each filter on its result.
    return text_udf.asNondeterministic()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: float = float("inf")
) -> Iterator[pa.Table]:
    """Yield a table per `key` value from sorted batches. Groups over `max_bytes` may be split.

    This is much cheaper than a grouped map when there are many small groups.
    """
    buffer, current_key, buffered_bytes = [], None, 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
            if buffer and (keys[start] != current_key or buffered_bytes > max_bytes):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:stop])
            current_key = keys[start]
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


class _PortablePickle:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size once per Python worker, where it is cached across tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(model))
