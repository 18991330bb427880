"""Shared vector search utilities: input cleaning, bounded-size tiling and top-k merging."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tierfolio.llm.batches import Ragged, positions_within
from tierfolio.runtime import spread

SHARD_ROWS, BLOCK_ROWS = 2**14, 2**10
# Takes a query block and a shard sorted by id; yields each query's top (shard row indices, scores).
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def finite_vectors(table: DataFrame) -> DataFrame:
    """Return `vec_id, embedding` in double precision, dropping rows with null or non-finite values.

    Duplicate ids keep the lexicographically largest valid vector.
    """
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return (
        table.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("embedding"))
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width` (default: the longest vector)."""
    ragged = Ragged.of_lists(vectors)
    max_length = int(ragged.lengths.max(initial=1))
    matrix = np.zeros((len(vectors), max(max_length, width or 0)), ragged.values.dtype)
    matrix[ragged.owners(), positions_within(ragged.lengths)] = ragged.values
    return matrix[:, :width]


def select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` rows and scores by descending score, breaking ties by lowest row index."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    search: TileSearch,
    k: int,
    score_type: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Run `search` on every (query block, candidate shard) pair and keep each query's top `k`.

    Both inputs are hash-partitioned by `vec_id`, so identical vectors do not cause skew. They are
    counted first, so callers should materialize them. Returns `query_id, rank, vec_id, score`.
    """
    partition_counts = {
        "block": math.ceil(queries.count() / BLOCK_ROWS) or 1,
        "shard": math.ceil(candidates.count() / shard_rows) or 1,
    }

    def group_by_tile(table: DataFrame, hash_col: str, fanout_col: str):
        replicated = table.select(
            *(col(name).alias(name) for name in table.columns),
            pmod(xxhash64("vec_id"), lit(partition_counts[hash_col]))
            .cast("int")
            .alias(hash_col),
            explode(sequence(lit(0), lit(partition_counts[fanout_col] - 1))).alias(
                fanout_col
            ),
        )
        return spread(replicated, *partition_counts).groupBy(*partition_counts)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return pa.table({})
        shard = shard.sort_by("vec_id")
        rows, scores = zip(*search(block, shard))
        return pa.table(
            {
                "query_id": np.repeat(
                    block["vec_id"].to_numpy(), [len(hits) for hits in rows]
                ),
                "vec_id": shard["vec_id"].take(np.concatenate(rows)),
                "score": np.concatenate(scores),
            }
        )

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(candidates, "shard", "block")
    )
    hits = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
