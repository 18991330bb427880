"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierfolio.llm.adam import Adam
from tierfolio.llm.batches import Ragged
from tierfolio.llm.words import hash_strings, normalize_letters, splitmix64, split_words

_STEM_CHARS = 5
# Priors: 0.1% of words are markers of the positive class, and 90% of the texts that contain a
# marker word are positive.
_MARKER_PRIOR, _MARKER_PRECISION = 1e-3, 0.9


class HashedTexts(NamedTuple):
    """Texts encoded as vocabulary indices, with three hashes per vocabulary word.

    Two hashes cover the whole word, so a single collision cannot conflate two words. The third
    covers the word's prefix, which its inflected forms share.
    """

    hashes: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        vocabulary, words = split_words(normalize_letters(texts))
        vocabulary = pc.replace_substring_regex(vocabulary, r"[^\p{L}\p{M}]+", "")
        stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_CHARS).dictionary_encode()
        word_hash = hash_strings(vocabulary)
        stem_hash = hash_strings(stems.dictionary)[stems.indices]
        return cls(np.stack([word_hash, word_hash >> 32, splitmix64(stem_hash)]), words)

    def take(self, rows: Sequence[int]) -> "HashedTexts":
        """Select texts by row index, giving each word occurrence its own vocabulary entry."""
        values, offsets = self.texts
        words = np.concatenate(
            [values[offsets[row] : offsets[row + 1]] for row in rows]
        )
        texts = Ragged.of_lengths(np.arange(len(words)), self.texts.lengths[rows])
        return HashedTexts(self.hashes.take(words, axis=1), texts)


class TextCnn:
    """CNN with embeddings, `filters` filters per width, ReLU, max pooling and a sigmoid output."""

    def __init__(
        self,
        buckets: int = 2**20,
        dimensions: int = 8,
        widths: Sequence[int] = (1, 2, 3),
        filters: int = 8,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self.embeddings = self._normal(0.02, buckets, dimensions)
        # All filters are zero-padded to the maximum width.
        filter_sizes = np.repeat(widths, filters)[:, None] * dimensions
        self._taps = np.arange(max(widths) * dimensions) < filter_sizes
        self.filters = self._normal(0.2, *self._taps.shape) * self._taps
        self.biases = np.zeros(len(self.filters), np.float32)
        self.output = self._normal(0.1, len(self.filters))
        self.intercept = np.zeros(1, np.float32)

    def probabilities(self, texts: HashedTexts) -> np.ndarray:
        """Return the positive-class probability for each text."""
        features, spans, _ = self._convolve(texts)
        pooled = np.maximum.reduceat(features, spans.ravel(), axis=1)[:, ::2].T
        return self._decide(np.maximum(pooled + self.biases, 0))

    def train(
        self,
        texts: HashedTexts,
        labels: np.ndarray,
        epochs: int = 3,
        batch_size: int = 32,
    ) -> None:
        """Initialize from positive-class marker words, then minimize log loss over mini-batches."""
        self._start_from_markers(texts, labels)
        params = [self.filters, self.biases, self.output, self.intercept]
        optimizers = [Adam(param, rate=0.005) for param in params]
        shuffled = np.concatenate(
            [self._random.permutation(len(labels)) for _ in range(epochs)]
        )
        for rows in np.split(shuffled, range(batch_size, len(shuffled), batch_size)):
            *gradients, (buckets, embedding_grads) = self.gradients(
                texts.take(rows), labels[rows]
            )
            np.subtract.at(self.embeddings, buckets, 0.2 * embedding_grads)
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)

    def gradients(self, texts: HashedTexts, labels: np.ndarray) -> list:
        """Return mean-loss gradients: filters, biases, output, intercept, (buckets, embeddings)."""
        features, spans, (padded_ids, vectors) = self._convolve(texts)
        argmax = np.array(
            [start + features[:, start:stop].argmax(axis=1) for start, stop in spans]
        )
        pooled = np.maximum(features[np.arange(len(features)), argmax] + self.biases, 0)
        logit_grads = (self._decide(pooled) - labels) / len(labels)
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)

        # Max pooling backpropagates only to the window with each filter's highest activation.
        words = padded_ids[argmax[..., None] + np.arange(self._width)]
        inputs = vectors[words].reshape(*argmax.shape, -1)
        word_grads = (conv_grads[..., None] * self.filters).reshape(*words.shape, -1)
        non_pad = words < len(vectors) - 1
        return [
            np.einsum("tf,tfi->fi", conv_grads, inputs) * self._taps,
            conv_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
            (
                self._buckets(texts)[:, words[non_pad]].ravel(),
                np.tile(word_grads[non_pad], (3, 1)),
            ),
        ]

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _convolve(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the feature maps, each text's (start, stop) span and the inputs for backprop."""
        vectors = sum(
            self.embeddings.take(buckets, axis=0) for buckets in self._buckets(texts)
        )
        # Pad after each text so that no filter spans two texts and empty texts still get a window.
        vectors = np.pad(vectors, ((0, 1), (0, 0)))
        words = texts.texts
        width = self._width
        padded_ids = np.full(
            len(words.values) + width * len(words.offsets), len(vectors) - 1
        )
        padded_ids[np.arange(len(words.values)) + width * words.owners()] = words.values
        windows = vectors.take(
            np.lib.stride_tricks.sliding_window_view(padded_ids, width), axis=0
        )
        starts = words.offsets[:-1] + width * np.arange(len(words.lengths))
        spans = np.stack([starts, starts + words.lengths + 1], axis=1)
        return (
            self.filters @ windows.reshape(len(windows), -1).T,
            spans,
            (padded_ids, vectors),
        )

    def _decide(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(pooled.astype(np.float64) @ self.output + self.intercept)

    def _buckets(self, texts: HashedTexts) -> np.ndarray:
        return (texts.hashes % len(self.embeddings)).astype(np.int64)

    def _start_from_markers(self, texts: HashedTexts, labels: np.ndarray) -> None:
        """Set embedding dimension 0 to the probability that a bucket is a positive-class marker.

        With random initialization, max pooling would rarely select the one discriminative word in
        a long text.
        """
        buckets = self._buckets(texts)
        counts = np.zeros((2, len(self.embeddings)), np.float32)
        for label, words in zip(labels, texts.texts.rows()):
            counts[label][buckets.take(words, axis=1)] += 1
        priors = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
        log_ratios = (
            np.log(np.array([1 - _MARKER_PRECISION, _MARKER_PRECISION]) / priors)
            @ counts
        )
        self.embeddings[:, 0] = _sigmoid(log_ratios + np.log(_MARKER_PRIOR))
        self.filters[0], self.filters[0, 0], self.output[0], self.intercept[0] = (
            0,
            2,
            2,
            -2.5,
        )

    def _normal(self, std: float, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * np.float32(std)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
