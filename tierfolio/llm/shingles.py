"""Word shingling, MinHash signatures and exact Jaccard similarity for batches of texts."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tierfolio.llm.batches import Ragged, block_bounds, positions_within
from tierfolio.llm.words import hash_strings, splitmix64, split_words

SIGNATURE_TOKENS = 128
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 2**15
_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A text shorter than `width` words yields a single shingle. A text with no words yields none.
    """
    vocabulary, words = split_words(texts)
    padding = width - 1
    # Zero-pad between texts so that shingles never cross a text boundary.
    padded = np.zeros(len(words.values) + padding * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.values)) + padding * words.owners()
    padded[positions] = hash_strings(vocabulary)[words.values]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER + padded[
            shift : shift + len(hashes)
        ]

    counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
    starts = np.repeat(words.offsets[:-1] + padding * np.arange(len(texts)), counts)
    shingles = Ragged.of_lengths(
        splitmix64(hashes[starts + positions_within(counts)]), counts
    )
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    offsets = shingles.offsets - np.searchsorted(
        np.flatnonzero(~is_first), shingles.offsets
    )
    return Ragged(shingles.values[is_first[:-1]], offsets).rows()


def sketch(texts: pa.Array, width: int, seed: int) -> dict[str, np.ndarray | pa.Array]:
    """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set.

    Signature token i is a hash of the minimum shingle under the i-th random permutation, so the
    probability that two sets agree on it is their Jaccard similarity.
    """
    rows = shingle_sets(texts, width)
    sets = Ragged.of_lengths(np.concatenate(rows), np.array([len(row) for row in rows]))
    nonempty = np.flatnonzero(sets.lengths)
    bounds = np.append(sets.offsets[nonempty], len(sets.values))
    fingerprints = np.zeros((2, len(rows)), np.uint64)
    fingerprints[:, nonempty] = [
        np.add.reduceat(v, bounds[:-1]) for v in (sets.values, splitmix64(sets.values))
    ]

    coeffs = (
        np.random.default_rng(seed).integers(
            2**32, size=SIGNATURE_TOKENS, dtype=np.uint32
        )
        | 1
    )
    hashes = sets.values.astype(np.uint32)
    mins = np.zeros((len(coeffs), len(nonempty)), np.uint32)
    for first, last in block_bounds(np.diff(bounds), _HASH_BATCH_SIZE):
        values = hashes[bounds[first] : bounds[last]]
        starts = bounds[first:last] - bounds[first]
        for coeff, batch_mins in zip(coeffs, mins[:, first:last]):
            np.minimum.reduceat(values * coeff, starts, out=batch_mins)
    tokens = np.zeros((len(rows), len(coeffs)), np.int16)
    tokens[nonempty] = splitmix64(mins.T.astype(np.uint64)).astype(np.int16)
    return {
        "n_shingles": sets.lengths,
        "print_low": fingerprints[0].view(np.int64),
        "print_high": fingerprints[1].view(np.int64),
        "tokens": Ragged.of_lengths(
            tokens.ravel(), np.full(len(rows), len(coeffs))
        ).to_lists(),
    }


def adjacency_matrix(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a mask of set pairs with Jaccard similarity >= `threshold`. Sets must be non-empty."""
    sizes = np.array([len(row) for row in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
    # Shingles unique to one set contribute to no intersection, so omit their columns.
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = int(columns.max(initial=-1)) + 1
    step = max(_MATRIX_CELLS // len(sets), 1)
    for first_column in range(0, n_columns, step):
        start, stop = np.searchsorted(columns, [first_column, first_column + step])
        incidence = np.zeros(
            (len(sets), min(step, n_columns - first_column)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
