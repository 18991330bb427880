"""Approximate inner-product search with a permutation index (Amato and Savino, 2008).

Vectors that point the same way see the same pivots nearest, in much the same order. So a vector is
represented by its ordered nearest pivots, and posted with that position in each pivot's inverted
file. A query reads only the files of its own nearest pivots.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists, xxhash64

from tierfolio.llm.batches import Ragged
from tierfolio.llm.vectors import (
    SHARD_ROWS,
    as_matrix,
    best_of,
    finite_vectors,
    search_in_tiles,
)
from tierfolio.runtime import materialize

_ORDERED_AT_ONCE = 1024
_PROBES = 127
_SAME_DIRECTION = 0.99999


@dataclass(frozen=True)
class PermutationIndex:
    """`entries` has `vec_id, embedding, nearest`: each vector's first `prefix` pivots, in order.

    Rows without an id, and vectors that are null, empty, zero or hold a null or non-finite
    component, take no part, neither here nor as queries. A repeated id keeps its greatest vector.
    Shorter vectors count as filled with zeros. Other columns are ignored.
    """

    entries: DataFrame
    pivots: Broadcast
    prefix: int

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 1024, prefix: int = 96
    ) -> "PermutationIndex":
        """Index every row of `vec_id, embedding`. Pivots are picked from twice as many rows."""
        usable = materialize(_directed(vectors))
        sample = (
            usable.orderBy(xxhash64("vec_id"), "vec_id").limit(2 * pivots).collect()
        )
        drawn = as_matrix(
            pa.array([row.embedding for row in sample], pa.list_(pa.float64()))
        )
        directions = _far_apart(_split_norms(drawn)[0].astype(np.float32), pivots)
        shared = vectors.sparkSession.sparkContext.broadcast(directions)
        prefix = min(prefix, len(directions))
        return cls(materialize(_with_nearest(usable, shared, prefix)), shared, prefix)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        rerank_share: float = 0.08,
        rerank_per_result: int = 20,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """The `k` largest inner products found for each query, as `query_id, rank, vec_id, score`.

        Each shard of the index ranks its vectors by footrule distance, weighted by their length as
        an inner product is. The best `rerank_share` of them, and at least `rerank_per_result` times
        `k`, are scored exactly, and more where winners turn up late in the ranking. Ties go to the
        smaller vec_id, and a query never finds its own id. With fewer than `k` candidates all are
        returned, so an empty table on either side gives no rows.
        """
        asked = materialize(_with_nearest(_directed(queries), self.pivots, self.prefix))
        search = partial(
            _search_shard,
            pivots=len(self.pivots.value),
            k=k,
            share=rerank_share,
            least=k * max(rerank_per_result, 1),
        )
        return search_in_tiles(asked, self.entries, search, k, "double", shard_rows)


class InvertedFiles:
    """For each pivot, the rows whose prefix holds it, and how far from the prefix's end."""

    def __init__(self, nearest: np.ndarray, pivots: int):
        self.size, prefix = nearest.shape
        self.weights = np.arange(prefix, 0, -1, dtype=np.int16)
        order = np.argsort(nearest.ravel(), kind="stable")
        self._lengths = np.bincount(nearest.ravel(), minlength=pivots)
        self._rows = Ragged.of_lengths(order // prefix, self._lengths).rows()
        self._weights = Ragged.of_lengths(
            self.weights[order % prefix], self._lengths
        ).rows()

    def footrule(self, nearest: np.ndarray) -> np.ndarray:
        """Each row's summed difference in pivot positions; an absent pivot follows the prefix."""
        files = nearest.tolist()
        theirs = np.concatenate([self._weights[pivot] for pivot in files])
        shared = np.minimum(theirs, np.repeat(self.weights, self._lengths[nearest]))
        rows = np.concatenate([self._rows[pivot] for pivot in files])
        return 2 * (self.weights.sum() - np.bincount(rows, shared, self.size))


def _search_shard(
    block: pa.Table, shard: pa.Table, pivots: int, k: int, share: float, least: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    files = InvertedFiles(as_matrix(shard["nearest"]), pivots)
    directions, norms = _split_norms(vectors)
    probes = slice(None, None, math.ceil(len(ids) / _PROBES))
    shortlist = max(least, math.ceil(share * len(ids)))

    queries = as_matrix(block["embedding"], vectors.shape[1])
    orders = as_matrix(block["nearest"])
    for own, query, nearest in zip(block["vec_id"].to_numpy(), queries, orders):
        # A few probes put the distances on the scale of cosines, so that lengths can weigh them.
        distances = files.footrule(nearest)
        cosines = directions[probes] @ query
        slope = (cosines.std() or 1) / (distances[probes].std() or distances.max() + 1)
        promise = (
            cosines.mean() + slope * (distances[probes].mean() - distances)
        ) * norms
        ranking = np.argsort(-promise, kind="stable")
        yield _rerank(ranking[ids[ranking] != own], vectors, query, k, shortlist)


def _rerank(
    ranking: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score the top of `ranking` exactly, and twice as deep while its lower half holds a winner."""
    while True:
        rows = ranking[:depth]
        # Unlike a matrix product, this rounds every row alike, so equal vectors tie.
        best, scores = best_of(
            rows, np.einsum("ij,j->i", vectors.take(rows, axis=0), query), k
        )
        if depth >= len(ranking) or not np.isin(best, rows[depth // 2 :]).any():
            return best, scores
        depth *= 2


def _far_apart(directions: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` unit vectors, each the farthest from those before, so no cluster gets many."""
    chosen = []
    closeness = np.full(len(directions), -np.inf)
    while len(chosen) < count and closeness.min(initial=1) < _SAME_DIRECTION:
        chosen.append(closeness.argmin())
        closeness = np.maximum(closeness, directions @ directions[chosen[-1]])
    return directions[chosen]


def _directed(vectors: DataFrame) -> DataFrame:
    return finite_vectors(
        vectors.filter(exists("embedding", lambda component: component != 0))
    )


def _split_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _with_nearest(vectors: DataFrame, pivots: Broadcast, prefix: int) -> DataFrame:
    @arrow_udf("array<int>")
    def nearest_pivots(embeddings: pa.Array) -> pa.Array:
        orders = []
        for start in range(0, len(embeddings), _ORDERED_AT_ONCE):
            part = as_matrix(
                embeddings[start : start + _ORDERED_AT_ONCE], pivots.value.shape[1]
            )
            distance = -(_split_norms(part)[0].astype(np.float32) @ pivots.value.T)
            orders.append(
                np.argsort(distance, axis=1)[:, :prefix].astype(np.int32).ravel()
            )
        lengths = np.full(len(embeddings), prefix)
        return Ragged.of_lengths(np.concatenate(orders), lengths).to_lists()

    return vectors.withColumn("nearest", nearest_pivots("embedding"))
