"""Find each stock's most correlated peers with an exact search across the whole market."""

import math
from datetime import date
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tierfolio.kernels.overlap_correlation import overlap_correlations
from tierfolio.runtime import materialize, task_count

PEER_LOOKBACK_DAYS = 126
_DECIMALS = 9
# Every series is shuffled once per group, so use only enough groups to balance load across the
# cluster and fit two groups in a task's memory.
_MIN_GROUPS = 8
_MAX_TICKERS_PER_GROUP = 2**15


def find_correlated_peers(
    prices: DataFrame,
    start_date: date | None,
    top_k: int = 10,
    min_days: int = 63,
    block_tickers: int = 1024,
) -> DataFrame:
    """Return each ticker's `top_k` most correlated peers, using overlapping days from `start_date`.

    A pair needs `min_days` overlapping days over which neither series is constant. Ties are broken
    by peer name. Tickers are hashed into a few groups, and each pair of groups (a tile) is processed
    by one task, which compares `block_tickers` at a time and keeps only each ticker's top peers.
    Computation is quadratic in the number of tickers, but no row is materialized per pair.
    """
    series = materialize(
        prices.filter(
            (col("price_date") >= lit(start_date)) & col("daily_return").isNotNull()
        )
        .groupBy("ticker")
        .agg(collect_list(struct("price_date", "daily_return")).alias("returns"))
        .filter(F.size("returns") >= min_days)
    )
    n_tickers = series.count()
    groups_for_parallelism = max(
        _MIN_GROUPS, math.isqrt(2 * task_count(prices.sparkSession))
    )
    groups_for_memory = math.ceil(n_tickers / _MAX_TICKERS_PER_GROUP)
    n_groups = max(
        min(groups_for_parallelism, math.ceil(n_tickers / block_tickers)),
        groups_for_memory,
        1,
    )

    def find_top_peers_in_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        low_rows, high_rows = (
            np.flatnonzero(pc.equal(tile["group"], tile[side]))
            for side in ("low", "high")
        )
        if np.array_equal(low_rows, high_rows):
            block_pairs = combinations_with_replacement(
                _blocks(low_rows, block_tickers), 2
            )
        else:
            block_pairs = product(
                _blocks(low_rows, block_tickers), _blocks(high_rows, block_tickers)
            )
        returns = _build_return_matrix(tile["returns"])
        top_peers = _TopPeers(len(tile), top_k)
        for left, right in block_pairs:
            corr_matrix = overlap_correlations(returns[left], returns[right], min_days)
            if left is right:
                np.fill_diagonal(corr_matrix, np.nan)
                top_peers.offer(left, left, (corr_matrix + corr_matrix.T) / 2)
            else:
                top_peers.offer(left, right, corr_matrix)
                top_peers.offer(right, left, corr_matrix.T)
        return top_peers.table(tile["ticker"])

    tiles = (
        series.select(
            "*",
            pmod(xxhash64("ticker"), lit(n_groups)).alias("group"),
            explode(sequence(lit(0), lit(n_groups - 1))).alias("met"),
        )
        .withColumns({"low": least("group", "met"), "high": greatest("group", "met")})
        .withColumn("tile", expr("int(high * (high + 1) DIV 2 + low)"))
    )
    # Hash partitioning so few tiles would leave some tasks with several and others with none.
    partitioned_tiles = tiles.repartitionById(math.comb(n_groups + 1, 2), "tile")
    candidates = partitioned_tiles.groupBy("tile").applyInArrow(
        find_top_peers_in_tile,
        "ticker string, peer string, correlation double, rounded double",
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("rounded"), "peer")
    )
    ranked = candidates.select("ticker", rank.alias("place"), "peer", "correlation")
    return ranked.filter(col("place") <= top_k)


def _build_return_matrix(series: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per ticker and one column per date. Missing returns are NaN."""
    list_array = series.combine_chunks()
    dates, values = (
        field.to_numpy(zero_copy_only=False) for field in list_array.flatten().flatten()
    )
    unique_dates, date_indices = np.unique(dates, return_inverse=True)
    matrix = np.full((len(list_array), len(unique_dates)), np.nan)
    matrix[pc.list_parent_indices(list_array), date_indices] = values
    return matrix


def _blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


class _TopPeers:
    """Track each ticker's top peers by descending correlation. Tickers are indexed in name order."""

    def __init__(self, n_tickers: int, count: int) -> None:
        self.count = count
        self.peers = np.zeros((n_tickers, count), np.intp)
        self.correlations = np.full((n_tickers, count), -np.inf)

    def offer(
        self, rows: np.ndarray, columns: np.ndarray, corr_matrix: np.ndarray
    ) -> None:
        """Merge in a correlation matrix, sorting only candidates that can still reach the top k."""
        rounded = corr_matrix.round(_DECIMALS)
        current_top = self.correlations[rows]
        thresholds = current_top.min(axis=1, initial=np.inf).round(_DECIMALS)
        if len(columns) > self.count:
            unfilled = np.isneginf(thresholds)
            thresholds[unfilled] = -np.partition(-rounded[unfilled], self.count)[
                :, self.count
            ]
        candidates = np.flatnonzero(rounded >= np.fmax(thresholds, -1)[:, None])
        row, column = np.divmod(candidates, len(columns))

        row_indices = np.append(np.arange(len(rows)).repeat(self.count), row)
        peers = np.append(self.peers[rows], columns[column])
        correlations = np.append(current_top, corr_matrix[row, column])
        order = np.lexsort((peers, -correlations.round(_DECIMALS), row_indices))
        row_starts = np.searchsorted(row_indices[order], np.arange(len(rows)))
        top_indices = order[row_starts[:, None] + np.arange(self.count)]
        self.peers[rows], self.correlations[rows] = (
            peers[top_indices],
            correlations[top_indices],
        )

    def table(self, tickers: pa.ChunkedArray) -> pa.Table:
        row, rank = np.nonzero(np.isfinite(self.correlations))
        correlations = self.correlations[row, rank]
        return pa.table(
            {
                "ticker": tickers.take(row),
                "peer": tickers.take(self.peers[row, rank]),
                "correlation": correlations,
                "rounded": correlations.round(_DECIMALS),
            }
        )
