"""A single-layer causal self-attention model in NumPy that predicts the next symbol's class."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierfolio.llm.batches import Ragged, positions_within

# Logits are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_MAX_LOGIT = 30


class Windows(NamedTuple):
    """Sliding windows over a `stream` of padded texts.

    Window i starts at `starts[i]`, belongs to text `owners[i]`, and predicts `counts[i]`
    tokens.
    """

    stream: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. In a window of `context` tokens, the first `overlap` are input only."""

    symbols: int = 2048
    classes: int = 32
    dimensions: int = 16
    context: int = 32
    overlap: int = 8

    def __post_init__(self):
        if not (0 <= self.overlap < self.context and 0 < self.classes <= self.symbols):
            raise ValueError(
                "overlap must be less than context, and classes no more than symbols"
            )

    @property
    def stride(self) -> int:
        return self.context - self.overlap

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """Shapes of the token embedding, position embedding, query-key and output matrices."""
        d = self.dimensions
        return [(self.symbols, d), (self.context, d), (d, d), (2 * d, self.classes)]

    def random_weights(self, seed: int) -> np.ndarray:
        n_weights = sum(rows * columns for rows, columns in self.shapes)
        return np.random.default_rng(seed).normal(0, 0.1, n_weights).astype(np.float32)

    def windows(self, texts: Ragged, pad_id: int) -> Windows:
        """Build windows that predict every token exactly once without crossing text boundaries."""
        window_counts = -(-texts.lengths // self.stride)
        padded_lengths = window_counts * self.stride + self.overlap + 1
        text_offsets = np.cumsum(padded_lengths) - padded_lengths
        stream = np.full(padded_lengths.sum(), pad_id, np.int32)
        for start, row in zip((text_offsets + self.overlap + 1).tolist(), texts.rows()):
            stream[start : start + len(row)] = row
        text_ids = np.repeat(np.arange(len(padded_lengths)), window_counts)
        window_offsets = positions_within(window_counts) * self.stride
        target_counts = np.minimum(
            texts.lengths[text_ids] - window_offsets, self.stride
        )
        return Windows(
            stream, text_offsets[text_ids] + window_offsets, target_counts, text_ids
        )


class AttentionNetwork:
    """A single-head, attention-only transformer whose matrices are all views of `weights`.

    With one head, the query and key matrices appear only as a product, as do the value and output
    matrices. Each product is learned directly.
    """

    def __init__(self, config: Architecture, weights: np.ndarray):
        self.shape, self.weights = config, weights
        ends = np.cumsum([rows * columns for rows, columns in config.shapes])
        params = [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends), config.shapes)
        ]
        self._embeddings, self._positions, self._query_key, self._output = params
        # Much smaller than the usual 1 / sqrt(d), to avoid saturating the softmax in early steps.
        self._scale = config.dimensions**-1.5
        # The causal mask includes a recency bias, which gives attention a useful initialization.
        distance = np.arange(config.overlap, config.context)[:, None] - np.arange(
            config.context
        )
        self._visible = ((distance >= 0) / (1 + np.abs(distance))).astype(weights.dtype)

    def log_probabilities(self, symbols: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return target log probabilities for the last `stride` positions of each context window."""
        *_, scores = self._forward(symbols)
        return np.log(scores.take(self._cells(targets)) / _row_sums(scores)).reshape(
            targets.shape
        )

    def gradient(
        self, symbols: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over `mask`, in the layout of `weights`."""
        inputs, queries, attention, states, scores = self._forward(symbols)
        loss_weights = mask.ravel().astype(scores.dtype) / int(mask.sum())
        scores *= (loss_weights / _row_sums(scores))[:, None]
        scores.ravel()[self._cells(targets)] -= loss_weights

        d = self.shape.dimensions
        grad_attn_output = (scores @ self._output[d:].T).reshape(queries.shape)
        grad_attn_logits = grad_attn_output @ inputs.transpose(0, 2, 1)
        grad_attn_logits -= _row_sums(grad_attn_logits * attention)[..., None]
        grad_attn_logits *= attention
        grad_queries = (grad_attn_logits @ inputs).reshape(-1, d)
        grad_inputs = attention.transpose(0, 2, 1) @ grad_attn_output
        grad_inputs += grad_attn_logits.transpose(0, 2, 1) @ queries
        grad_token_inputs = scores @ self._output[:d].T
        grad_token_inputs += grad_queries @ (self._scale * self._query_key.T)
        grad_inputs[:, self.shape.overlap :] += grad_token_inputs.reshape(queries.shape)

        grads = [
            _sums_by_symbol(
                grad_inputs.reshape(-1, d), symbols.ravel(), self.shape.symbols
            ),
            grad_inputs.sum(axis=0),
            self._scale * (states[:, :d].T @ grad_queries),
            states.T @ scores,
        ]
        return np.concatenate(grads, axis=None, dtype=self.weights.dtype)

    def _forward(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass. `states` concatenates each token's input and attention output."""
        n_windows = len(symbols)
        stride = self.shape.stride
        d = self.shape.dimensions
        inputs = self._embeddings.take(symbols, axis=0)
        inputs += self._positions
        states = np.empty((n_windows * stride, 2 * d), inputs.dtype)
        token_inputs, attn_output = np.split(
            states.reshape(n_windows, stride, -1), 2, axis=2
        )
        token_inputs[:] = inputs[:, self.shape.overlap :]
        queries = (states[:, :d] @ (self._scale * self._query_key)).reshape(
            token_inputs.shape
        )
        attention = _exponentiate(queries @ inputs.transpose(0, 2, 1))
        attention *= self._visible
        attention *= (1 / _row_sums(attention))[..., None]
        np.matmul(attention, inputs, out=attn_output)
        return inputs, queries, attention, states, _exponentiate(states @ self._output)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(targets.size) * self.shape.classes + targets.ravel()


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Exponentiate `logits` in place to get unnormalized softmax scores.

    For float32, the logit is written directly into the exponent bits (Schraudolph, 1999). This
    overestimates e^x by up to 6%, but is several times faster where NumPy has no SIMD exp. The
    scores are later normalized by their sum, so probabilities still add up to 1.
    """
    flat = logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits).reshape(-1)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    flat *= 2**23 / math.log(2)
    flat += 127 * 2**23
    flat.view(np.int32)[:] = flat
    return flat.reshape(logits.shape)


def _sums_by_symbol(
    rows: np.ndarray, symbols: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Sum `rows` by symbol, returning one row for each of the `vocab_size` symbols."""
    order = np.argsort(symbols.astype(np.min_scalar_type(vocab_size)), kind="stable")
    counts = np.bincount(symbols)
    sums = np.zeros((vocab_size, rows.shape[1]), rows.dtype)
    present = np.flatnonzero(counts)
    sums[present] = np.add.reduceat(
        rows.take(order, axis=0), (counts.cumsum() - counts)[present]
    )
    return sums


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, which is several times faster on short axes."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        values.shape[:-1]
    )
