"""Fit gradient-boosted trees at any scale using distributed histogram aggregation.

Rows stay on the executors as cached blocks of bins and residuals. Each pass aggregates the
histograms of one tree level, and only the aggregates reach the driver. Several trees share each
pass, each with its own row and feature sample. Their splits are found on the same residuals, and
their leaves are then fitted sequentially, each on the exact residuals of the preceding trees.

Sums are exact, so histogram subtraction limits the work per pass: out-of-bag rows are subtracted
from all rows to get a sample, and the smaller child from its parent to get its sibling.

Blocks are stored in an RDD because the many short passes gain nothing from query planning.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    floor,
    rint,
    sinh,
    sort_array,
)

from tierfolio.kernels import boosting
from tierfolio.kernels.boosting import BINS, BoostingSettings, Trees
from tierfolio.runtime import materialize

TREES_PER_PASS = 10
# Quantiles come from exact counts on a fine grid: relative steps of 1/128, and linear steps near
# zero. Unlike a sketch, this gives the same bins under any partitioning.
_STEPS_PER_LOG_UNIT = 128
_LINEAR_BELOW = 1e-6
# Residuals are quantized to multiples of this so that sums do not depend on summation order.
_UNIT = 2.0**-24
_LEAST_ROWS_PER_TASK = 2**15
_MOST_ROWS_PER_TASK = 2**22
# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 2**16
_CHECKPOINT_EVERY = 8


class _Block(NamedTuple):
    bins: np.ndarray
    keys: np.ndarray
    residuals: np.ndarray


@dataclass
class _PartialTree:
    """A partially grown tree: its sampling parameters and its splits so far, in heap order.

    `smaller` holds the index of the child with fewer sampled rows for each split of the last level.
    """

    offered: np.ndarray
    salt: np.uint64
    share: float
    features: list[int] = field(default_factory=list)
    first_right: list[int] = field(default_factory=list)
    smaller: list[int] = field(default_factory=list)

    def sampled(self, block: _Block) -> np.ndarray:
        return block.keys * self.salt < int(self.share * 2**32) << 32

    def nodes(self, block: _Block) -> np.ndarray:
        return boosting.route_to_nodes(block.bins, self.features, self.first_right)


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: Column,
    settings: BoostingSettings,
    trees_per_pass: int = TREES_PER_PASS,
) -> Trees:
    """Fit on all rows of `train_df`, which must have no nulls. If empty, the model predicts 0.

    `key` is a 64-bit hash that identifies a row. Sampling is based on it, so the model does not
    depend on partitioning. With one tree per pass this is standard sequential boosting.
    """
    count, label_sum = train_df.agg(
        F.count("*"), F.sum(rint(col(label) / _UNIT))
    ).first()
    model = Trees.flat(
        label_sum * _UNIT / count if count else 0.0, len(features), settings
    )
    if not count:
        return model

    edges = compute_bin_edges(train_df, features)
    rng = np.random.default_rng(settings.seed)
    residual = col(label) - model.intercept
    rows = train_df.select(*features, residual.alias("residual"), key.alias("key"))
    blocks = _blocks(rows, edges, _tasks_per_pass(train_df.sparkSession, count))
    prev_blocks = None
    for iteration, batch_start in enumerate(
        range(0, settings.trees, trees_per_pass), start=1
    ):
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if iteration % _CHECKPOINT_EVERY == 0:
            blocks.checkpoint()
        partial_trees = [
            _PartialTree(
                settings.draw_features(rng, len(features)),
                rng.integers(2**64, dtype=np.uint64) | np.uint64(1),
                settings.row_sampling,
            )
            for _ in range(min(trees_per_pass, settings.trees - batch_start))
        ]
        _grow_trees(blocks, partial_trees, settings.depth, model.gains)
        leaves = _fit_leaves(blocks, partial_trees, settings.learning_rate)
        for tree_idx, (tree, leaf_values) in enumerate(
            zip(partial_trees, leaves), start=batch_start
        ):
            last_left_bin = np.subtract(tree.first_right, 1)
            model.features[tree_idx, 1:] = tree.features
            model.thresholds[tree_idx, 1:] = edges[tree.features, last_left_bin]
            model.leaves[tree_idx] = leaf_values
        if prev_blocks:
            prev_blocks.unpersist()
        prev_blocks = blocks
        blocks = blocks.map(
            partial(_update_residuals, saplings=partial_trees, leaves=leaves)
        )
    if prev_blocks:
        prev_blocks.unpersist()
    return model


def compute_bin_edges(train_df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the upper edges of each feature's quantile bins; infinite from the last bin onward."""
    values = train_df.unpivot([], list(features), "feature", "value")
    step = floor(asinh(col("value") / _LINEAR_BELOW) * _STEPS_PER_LOG_UNIT)
    counts = values.groupBy("feature", step.alias("step")).count()
    feature_window = Window.partitionBy("feature")
    rows_below = F.sum("count").over(feature_window.orderBy("step")) - col("count")
    bin_starts = (
        counts.withColumn(
            "bin", floor(BINS * rows_below / F.sum("count").over(feature_window))
        )
        .groupBy("feature", "bin")
        .agg((sinh(F.min("step") / _STEPS_PER_LOG_UNIT) * _LINEAR_BELOW).alias("start"))
        .groupBy("feature")
        .agg(sort_array(collect_list("start")))
    )
    edges = np.full((len(features), BINS), np.inf)
    for name, (_, *inner_edges) in bin_starts.collect():
        edges[features.index(name), : len(inner_edges)] = inner_edges
    return edges


def _tasks_per_pass(spark: SparkSession, count: int) -> int:
    """Choose a low task count, in full waves across cores, to limit per-pass launch overhead."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(count / (cores * _MOST_ROWS_PER_TASK))
    return min(math.ceil(count / _LEAST_ROWS_PER_TASK), waves * cores)


def _blocks(rows: DataFrame, edges: np.ndarray, tasks: int) -> RDD:
    """Pack rows of features, residual and key into compact blocks across `tasks` partitions."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, residuals, keys = (column.to_numpy() for column in batch.columns)
            bins = boosting.to_bins(edges, np.column_stack(columns)).astype(np.uint8)
            block = _Block(bins, keys, _quantize(residuals))
            yield pa.record_batch(
                [[array.tobytes()] for array in block], list(block._fields)
            )

    def unpack(row: Row) -> _Block:
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1)
        return _Block(
            bins, np.frombuffer(row.keys, np.uint64), np.frombuffer(row.residuals)
        )

    packed = rows.mapInArrow(pack, "bins binary, keys binary, residuals binary")
    return (
        materialize(packed.repartition(tasks))
        .rdd.map(unpack)
        .mapPartitions(_merge_small_blocks)
    )


def _merge_small_blocks(blocks: Iterator[_Block]) -> Iterator[_Block]:
    """Concatenate blocks until they have at least `_BLOCK_ROWS` rows; the last may have fewer."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block.keys)
        if n_rows >= _BLOCK_ROWS:
            yield _Block(*map(np.hstack, zip(*buffer)))
            buffer, n_rows = [], 0
    if buffer:
        yield _Block(*map(np.hstack, zip(*buffer)))


def _grow_trees(
    blocks: RDD, saplings: list[_PartialTree], depth: int, gains: np.ndarray
) -> None:
    """Grow the trees to `depth`, one pass per level, adding each feature's split gain to `gains`."""
    histograms = _add_up(blocks.map(partial(_build_root_histograms, saplings=saplings)))
    for level in range(depth):
        if level:
            child_histograms = _add_up(
                blocks.map(partial(_build_smaller_child_histograms, saplings=saplings))
            )
            histograms = list(
                map(_add_sibling_histograms, saplings, child_histograms, histograms)
            )
        for tree, node_histograms in zip(saplings, histograms):
            feature_idx, last_left_bin, gain = boosting.find_best_splits(
                node_histograms
            )
            node_ids = np.arange(len(node_histograms))
            cum_counts = node_histograms[node_ids, feature_idx].imag.cumsum(axis=1)
            tree.smaller = (
                2 * node_ids
                + (2 * cum_counts[node_ids, last_left_bin] > cum_counts[:, -1])
            ).tolist()
            tree.features += tree.offered[feature_idx].tolist()
            tree.first_right += (last_left_bin + 1).tolist()
            np.add.at(gains, tree.offered[feature_idx], gain)


def _build_root_histograms(block: _Block, saplings: list[_PartialTree]) -> np.ndarray:
    """Build each tree's root histograms by subtracting its out-of-bag rows from the block totals."""
    row_stats = block.residuals + 1j
    full_histograms = np.array(
        [boosting.totals(column, row_stats, BINS) for column in block.bins]
    )
    root_histograms = []
    for tree in saplings:
        oob_rows = np.flatnonzero(~tree.sampled(block))
        bins = [block.bins[feature].take(oob_rows) for feature in tree.offered]
        oob_histograms = boosting.build_histograms(
            bins, np.zeros_like(oob_rows), row_stats.take(oob_rows), level=0
        )
        root_histograms.append(full_histograms[tree.offered] - oob_histograms)
    return np.array(root_histograms)


def _build_smaller_child_histograms(
    block: _Block, saplings: list[_PartialTree]
) -> np.ndarray:
    """Build the histograms of each tree's `smaller` child nodes."""
    row_stats = block.residuals + 1j
    child_histograms = []
    for tree in saplings:
        node_ids = tree.nodes(block)
        in_smaller_child = reduce(
            operator.or_, (node_ids == child for child in tree.smaller)
        )
        rows = np.flatnonzero(in_smaller_child & tree.sampled(block))
        bins = [block.bins[feature].take(rows) for feature in tree.offered]
        parent_ids = (node_ids.take(rows) >> 1).astype(np.intp)
        level = int(math.log2(len(tree.smaller)))
        child_histograms.append(
            boosting.build_histograms(bins, parent_ids, row_stats.take(rows), level)
        )
    return np.array(child_histograms)


def _add_sibling_histograms(
    sapling: _PartialTree, smaller: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Complete a level's histograms by subtracting each smaller child from its parent."""
    histograms = np.repeat(parents - smaller, 2, axis=0)
    histograms[sapling.smaller] = smaller
    return histograms


def _cells(leaves: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Group rows sharing a leaf in every tree; return each row's group and each group's leaves."""
    codes = np.zeros(leaves.shape[1], np.int64)
    cardinality = 1
    for leaf_ids in leaves:
        if cardinality * width >= 2**63:
            codes, cardinality = pd.factorize(codes)[0], len(codes)
        codes *= width
        codes += leaf_ids
        cardinality *= width
    group_ids, unique_codes = pd.factorize(codes, size_hint=width**2)
    representative_rows = np.empty(len(unique_codes), np.intp)
    representative_rows[group_ids] = np.arange(len(group_ids))
    return group_ids, leaves[:, representative_rows].astype(np.intp)


def _fit_leaves(blocks: RDD, saplings: list[_PartialTree], rate: float) -> np.ndarray:
    """Fit each tree's leaf values sequentially, using leaf co-occurrence counts from one pass."""
    n_trees = len(saplings)
    n_leaves = len(saplings[0].features) + 1

    def compute_leaf_stats(block: _Block) -> np.ndarray:
        group_ids, leaves = _cells(
            np.array([tree.nodes(block) for tree in saplings]), n_leaves
        )
        row_stats = block.residuals + 1j
        n_groups = leaves.shape[1]
        group_stats = boosting.totals(group_ids, row_stats, n_groups)
        oob_rows = (np.flatnonzero(~tree.sampled(block)) for tree in saplings)
        sample_stats = [
            group_stats - boosting.totals(group_ids[rows], row_stats[rows], n_groups)
            for rows in oob_rows
        ]
        cooccurrence = np.zeros((n_trees, n_leaves, n_trees, n_leaves))
        for prev_idx, tree_idx in combinations(range(n_trees), 2):
            pair_counts = np.bincount(
                leaves[tree_idx] * n_leaves + leaves[prev_idx],
                sample_stats[tree_idx].imag,
                n_leaves**2,
            )
            cooccurrence[tree_idx, :, prev_idx] = pair_counts.reshape(
                n_leaves, n_leaves
            )
        leaf_stats = np.array(
            [boosting.totals(*pair, n_leaves) for pair in zip(leaves, sample_stats)]
        )
        return np.dstack(
            [
                leaf_stats.real,
                leaf_stats.imag,
                cooccurrence.reshape(n_trees, n_leaves, -1),
            ]
        )

    leaf_values = np.zeros((n_trees, n_leaves))
    for tree_idx, stats in enumerate(_add_up(blocks.map(compute_leaf_stats))):
        residual_sums = stats[:, 0] - stats[:, 2:] @ leaf_values.ravel()
        leaf_values[tree_idx] = rate * boosting.leaf_value(
            residual_sums + 1j * stats[:, 1]
        )
    return leaf_values


def _update_residuals(
    block: _Block, saplings: list[_PartialTree], leaves: np.ndarray
) -> _Block:
    predictions = sum(
        leaf_values.take(tree.nodes(block))
        for tree, leaf_values in zip(saplings, leaves)
    )
    return block._replace(residuals=_quantize(block.residuals - predictions))


def _add_up(arrays: RDD) -> np.ndarray:
    """Sum arrays with a tree reduction, limiting fan-in to about 64 partial results per process."""
    stages = math.ceil(math.log(arrays.getNumPartitions(), 64))
    return arrays.treeReduce(operator.add, depth=max(stages, 1))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _UNIT) * _UNIT
