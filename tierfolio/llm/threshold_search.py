"""Exact top-k inner-product search by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from tierfolio.llm.vectors import (
    SHARD_ROWS,
    as_matrix,
    best_of,
    finite_vectors,
    search_in_tiles,
)
from tierfolio.runtime import materialize

_LONG = np.iinfo(np.int64)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The `k` highest integer inner products of each query, as `query_id, rank, vec_id, score`.

    Both tables hold `vec_id, embedding`, and each component x counts as floor(`scale` * x). Ties go
    to the smaller vec_id, and a query never finds its own id. With fewer than `k` candidates all
    are returned, so an empty table on either side gives no rows.

    Rows without an id, and vectors that are null or hold a null or non-finite component, take no
    part. A repeated id keeps its greatest vector. Shorter vectors count as filled with zeros. A
    component or score beyond the range of a long becomes the nearest long. Other columns are
    ignored.
    """

    def integers(table: DataFrame) -> DataFrame:
        scaled = transform("embedding", lambda component: floor(component * scale))
        return materialize(finite_vectors(table).withColumn("embedding", scaled))

    search = partial(_search_shard, k=k)
    return search_in_tiles(
        integers(queries), integers(candidates), search, k, "long", shard_rows
    )


class SortedLists:
    """For each dimension, the rows of an integer matrix in order of their value there."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._order = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._extremes = np.abs(vectors.astype(np.float64)).max(axis=0)

    def top(
        self, query: np.ndarray, k: int, skip: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The `k` best rows but those marked in `skip`, their scores, and how many were scored.

        The lists are read from their best ends, twice as deep each time, and each new row is scored
        whole. An unseen row scores at most the sum of the values reached. The search stops once
        that bound is below the k-th score: at equality, an unseen row could still win the tie.
        """
        if np.abs(query.astype(np.float64)) @ self._extremes > _LONG.max / 2:
            query = query.astype(object)
        rising = np.flatnonzero(query < 0)
        falling = np.flatnonzero(query > 0)
        size, unseen = len(self._vectors), ~skip
        if not len(rising) + len(falling):
            rows = np.flatnonzero(unseen)[:k]
            return rows, np.zeros(len(rows), np.int64), 0

        dimensions = np.concatenate([rising, falling])
        rows = scores = np.zeros(0, np.int64)
        depth = scored = 0
        while unseen.any():
            span = slice(depth, depth := min(max(2 * depth, 4 * k), size))
            reached = np.concatenate(
                [self._order[rising, span], self._order[:, ::-1][falling, span]]
            )
            met = np.zeros(size, bool)
            met[reached] = True
            new = np.flatnonzero(met & unseen)
            unseen[new], scored = False, scored + len(new)
            fresh = _as_long(self._vectors.take(new, axis=0) @ query)
            rows, scores = best_of(
                np.concatenate([rows, new]), np.concatenate([scores, fresh]), k
            )
            bound = self._vectors[reached[:, -1], dimensions] @ query[dimensions]
            if len(rows) == k and max(bound, _LONG.min) < scores[-1]:
                break
        return rows, scores, scored


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        return scores.clip(_LONG.min + 1, _LONG.max).astype(np.int64)
    return scores


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    lists = SortedLists(vectors)
    queries = as_matrix(block["embedding"], vectors.shape[1])
    for own, query in zip(block["vec_id"].to_numpy(), queries):
        yield lists.top(query, k, skip=ids == own)[:2]
