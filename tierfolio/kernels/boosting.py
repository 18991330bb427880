"""Histogram-based gradient-boosted regression trees with squared error loss.

See Friedman (2002), "Stochastic gradient boosting". Trees are complete and stored in heap order:
node k has children 2k and 2k + 1, and a row goes right when its feature value is >= the threshold.
Each row's residual (real) and count (imaginary) form one complex number, so one pass sums both.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
# L2 regularization: added to each leaf's row count to shrink the values of small leaves toward 0.
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the volatility model."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.03
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42

    def draw_features(self, rng: np.random.Generator, n_features: int) -> np.ndarray:
        """Sample the feature indices that one tree may split on."""
        sample_size = max(1, round(n_features * self.feature_sampling))
        return np.sort(rng.permutation(n_features)[:sample_size])


@dataclass(frozen=True)
class Trees:
    """A fitted ensemble, with one row per tree in `features`, `thresholds` and `leaves`."""

    intercept: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray

    @classmethod
    def flat(
        cls, intercept: float, n_features: int, settings: BoostingSettings
    ) -> "Trees":
        """Create an untrained ensemble that always predicts `intercept`."""
        shape = (settings.trees, 2**settings.depth)
        splits = np.zeros(shape, np.intp), np.full(shape, np.inf)
        return cls(intercept, *splits, np.zeros(shape), np.zeros(n_features))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a feature matrix."""
        columns = np.ascontiguousarray(rows.T)
        y_pred = np.full(len(rows), self.intercept)
        trees = zip(self.features, self.thresholds, self.leaves, strict=True)
        for feature, threshold, leaf in trees:
            y_pred += leaf.take(
                route_to_nodes(columns, feature[1:].tolist(), threshold[1:].tolist())
            )
        return y_pred


def route_to_nodes(
    columns: np.ndarray, features: Sequence[int], thresholds: Sequence[float]
) -> np.ndarray:
    """Return each row's zero-based node index after applying full levels of heap-ordered splits.

    Every split is evaluated on an entire column. For shallow trees, this is several times faster
    than looking up the split for each row.
    """
    node_ids = np.zeros(columns.shape[1], np.min_scalar_type(len(features)))
    for level in range(len(features).bit_length()):
        goes_right = np.zeros(len(node_ids), bool)
        for node_id in range(2**level):
            split = 2**level - 1 + node_id
            goes_right |= (node_ids == node_id) & (
                columns[features[split]] >= thresholds[split]
            )
        node_ids = node_ids + node_ids + goes_right.view(np.uint8)
    return node_ids


def to_bins(edges: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Map feature values to bin indices, returning one row per feature."""
    return np.array(
        [np.searchsorted(*pair, "right") for pair in zip(edges, rows.T, strict=True)]
    )


def totals(slots: np.ndarray, tallies: np.ndarray, size: int) -> np.ndarray:
    """Sum `tallies` by their indices in `slots` into an array of length `size`."""
    sums = np.zeros(size, dtype=complex)
    np.add.at(sums, slots, tallies)
    return sums


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the L2-regularized mean residual."""
    return sums.real / (sums.imag + _LEAF_PENALTY)


def build_histograms(
    bins: np.ndarray, node_ids: np.ndarray, tallies: np.ndarray, level: int
) -> np.ndarray:
    """Sum residuals and counts by node, feature and bin for one tree level."""
    node_offsets = node_ids * BINS
    size = 2**level * BINS
    sums = np.array([totals(node_offsets + column, tallies, size) for column in bins])
    return sums.reshape(len(bins), -1, BINS).swapaxes(0, 1)


def find_best_splits(
    histograms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split as (feature, last bin of the left child, gain)."""
    left = histograms.cumsum(axis=2)
    right = left[..., -1:] - left
    score = left.real * leaf_value(left) + right.real * leaf_value(right)
    gain = (score - score[..., -1:]).reshape(len(histograms), -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
    best_gain = gain.max(axis=1)
    return feature, np.where(best_gain > 0, split_bin, BINS - 1), best_gain


def apply_splits(
    bins: np.ndarray, node_ids: np.ndarray, feature: np.ndarray, split_bin: np.ndarray
) -> np.ndarray:
    """Apply one level's splits and return each row's node index on the next level."""
    flat_indices = (feature * len(node_ids)).take(node_ids) + np.arange(len(node_ids))
    return 2 * node_ids + (bins.take(flat_indices) > split_bin.take(node_ids))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, using infinity for the last bin and unused bins."""
    distinct = np.unique(values)
    edge_indices = np.unique(np.arange(BINS) * len(distinct) // BINS)[1:]
    return np.concatenate(
        [distinct[edge_indices], np.full(BINS - len(edge_indices), np.inf)]
    )


def _grow_tree(
    bins: np.ndarray, tallies: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level. Return each row's leaf index, then the splits in heap order."""
    node_ids = np.zeros(bins.shape[1], dtype=np.intp)
    level_splits = []
    for level in range(depth):
        feature, split_bin, gain = find_best_splits(
            build_histograms(bins, node_ids, tallies, level)
        )
        level_splits.append((feature, split_bin, gain))
        node_ids = apply_splits(bins, node_ids, feature, split_bin)
    return node_ids, *map(np.concatenate, zip(*level_splits, strict=True))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> Trees:
    """Fit an ensemble on a training set of bounded size."""
    row_rng, feature_rng = np.random.default_rng(settings.seed).spawn(2)
    n_rows, n_features = rows.shape
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = to_bins(edges, rows)

    model = Trees.flat(float(labels.mean()), n_features, settings)
    residuals = labels - model.intercept
    tallies = np.empty(n_rows, dtype=complex)
    for tree in range(settings.trees):
        tallies.imag = row_rng.random(n_rows) < settings.row_sampling
        tallies.real = residuals * tallies.imag
        feature_ids = settings.draw_features(feature_rng, n_features)
        leaf_ids, feature, split_bin, gain = _grow_tree(
            bins[feature_ids], tallies, settings.depth
        )

        model.features[tree, 1:] = feature_ids[feature]
        model.thresholds[tree, 1:] = edges[feature_ids[feature], split_bin]
        sums = totals(leaf_ids, tallies, 2**settings.depth)
        model.leaves[tree] = settings.learning_rate * leaf_value(sums)
        np.add.at(model.gains, feature_ids[feature], gain)
        residuals = residuals - model.leaves[tree][leaf_ids]
    return model
