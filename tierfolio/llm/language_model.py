"""Train a small causal self-attention model on the subwords of a corpus, and score texts with it.

A softmax over the whole vocabulary would cost a hundred times more than the attention itself, so
the output is factored by class (Goodman, 2001). The network predicts the class of the next subword,
and that probability is distributed among the class's members according to corpus counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, struct, xxhash64

from tierfolio.llm.adam import Adam
from tierfolio.llm.attention import Architecture, AttentionNetwork, Windows
from tierfolio.llm.batches import (
    BLOCK_BYTES,
    ROW_BYTES,
    Ragged,
    block_bounds,
    share,
    make_text_udf,
)
from tierfolio.llm.subwords import SubwordEncoder
from tierfolio.llm.words import normalize_words, utf8_bytes
from tierfolio.runtime import materialize

_WINDOWS_PER_BATCH = 128
_MAX_BATCHES_PER_STEP = 8
_LEARNING_RATE = 0.03
# Pseudo-count for smoothing bigram counts towards the unigram distribution within each class.
_BACKOFF_TOKENS = 4
_CLUSTERING_PASSES = 10
_CLUSTERING_SMOOTHING = 0.01


@dataclass(frozen=True)
class Vocabulary:
    """Mappings from token ids to network symbols and classes, with ln P(id | class).

    The most frequent ids each get their own symbol, and the rest share the last one. `given_class`
    is indexed by (previous symbol, symbol), and `given_symbol` by id.
    """

    symbol_of: np.ndarray
    class_of: np.ndarray
    given_class: np.ndarray
    given_symbol: np.ndarray

    @property
    def end_id(self) -> int:
        """The end-of-text token id, also used to left-pad the context."""
        return len(self.symbol_of) - 1

    @classmethod
    def count(cls, train_df: DataFrame, size: int, arch: Architecture) -> "Vocabulary":
        """Build the vocabulary from all `ids` in `train_df`, which must be less than `size`."""
        token_counts = _count_codes(train_df, size, lambda texts: texts.values) + 0.5
        symbol_of = np.minimum(
            np.argsort(np.argsort(-token_counts, kind="stable")), arch.symbols - 1
        )
        symbol_counts = np.bincount(symbol_of, token_counts, arch.symbols)

        def encode_bigrams(texts: Ragged) -> np.ndarray:
            symbols = symbol_of.take(texts.values)
            return np.roll(symbols, 1) * arch.symbols + symbols

        bigrams = _count_codes(train_df, arch.symbols**2, encode_bigrams).reshape(
            arch.symbols, -1
        )
        class_of = cluster_symbols(bigrams, symbol_counts, arch.classes)
        for in_class in (class_of == class_id for class_id in np.unique(class_of)):
            smoothed = (
                bigrams[:, in_class]
                + _BACKOFF_TOKENS
                * symbol_counts[in_class]
                / symbol_counts[in_class].sum()
            )
            bigrams[:, in_class] = np.log(
                smoothed / smoothed.sum(axis=1, keepdims=True)
            )
        given_symbol = np.log(token_counts / symbol_counts[symbol_of]).astype(
            np.float32
        )
        return cls(symbol_of, class_of, bigrams.astype(np.float32), given_symbol)


def cluster_symbols(
    bigram_counts: np.ndarray, symbol_counts: np.ndarray, num_classes: int
) -> np.ndarray:
    """Assign each symbol a class, grouping symbols with similar predecessor distributions.

    `bigram_counts` is indexed by (previous symbol, symbol), and `symbol_counts` is in descending
    order. Each iteration reassigns symbols to the class that maximizes the likelihood of their
    predecessors. The more homogeneous the classes, the more of a text's probability is modelled by
    the network.
    """
    # Initialize classes with equal token mass, but limit a very frequent symbol to one class.
    mass_buckets = (
        (np.cumsum(symbol_counts) - symbol_counts) / symbol_counts.sum() * num_classes
    ).astype(int)
    class_of = np.minimum(mass_buckets, np.arange(len(symbol_counts)))
    class_ids, seed_symbols = np.unique(class_of, return_index=True)
    for _ in range(_CLUSTERING_PASSES):
        context_counts = (
            bigram_counts @ (class_of[:, None] == class_ids) + _CLUSTERING_SMOOTHING
        )
        class_of = class_ids[
            (
                bigram_counts.T @ np.log(context_counts / context_counts.sum(axis=0))
            ).argmax(axis=1)
        ]
        # Pin each class's first symbol so that no class becomes empty.
        class_of[seed_symbols] = class_ids
    return class_of


def score_with_attention(
    docs: DataFrame,
    is_training: Column,
    arch: Architecture = Architecture(),
    epochs: int = 1,
    rounds_per_epoch: int = 2,
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train on every token of the rows matching `is_training`, then score the `text` of all rows.

    Each text is normalized to its words, with A-Z lowercased, followed by an end token. Texts are
    tokenized once and materialized to shared storage. Each task trains its own replica of the
    network, and the weights are averaged `rounds_per_epoch` times per epoch, so scores vary
    slightly with the input partitioning.

    Replaces `text` with `n_subwords` and `score`, the log10 probability of the whole text. Other
    columns pass through unless they have one of those names or are named `ids`. A null, empty or
    blank text is encoded as just the end token, and long texts are scored window by window. A null
    `is_training` is treated as false. Duplicate rows each count in training and get the same score.
    With no training rows, the untrained model is used. Empty input gives empty output.
    """
    spark = docs.sparkSession
    encoder = SubwordEncoder(tokenizer_path)
    encoded_df = docs.withColumn(
        "ids", struct(is_training.alias("learn"), _encode_subwords(docs, encoder))
    )
    tokens_df = materialize(encoded_df.drop("text"))
    train_df = tokens_df.filter("ids.learn").select("ids.ids")
    broadcast_vocab = share(spark, Vocabulary.count(train_df, encoder.size + 1, arch))

    weights = arch.random_weights(seed)
    for round_index in range(epochs * rounds_per_epoch):
        shard_df = train_df.filter(
            pmod(xxhash64("ids"), lit(rounds_per_epoch))
            == round_index % rounds_per_epoch
        )
        weights = _train(
            shard_df,
            broadcast_vocab,
            arch,
            weights,
            _LEARNING_RATE / math.sqrt(1 + round_index),
        )

    @arrow_udf("double")
    def score(ids: pa.Array) -> pa.Array:
        network = AttentionNetwork(arch, weights)
        scores = [
            log10_probabilities(texts, network, broadcast_vocab.value)
            for texts in _blocks(ids)
        ]
        return pa.array(np.concatenate(scores))

    subword_count = (octet_length("ids.ids") / 2).cast("long")
    return tokens_df.withColumns(
        {"n_subwords": subword_count, "score": score("ids.ids")}
    ).drop("ids")


def log10_probabilities(
    texts: Ragged, network: AttentionNetwork, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the log10 probability of each token id sequence."""
    arch = network.shape
    windows = arch.windows(texts, vocabulary.end_id)
    window_scores = []
    for ids, mask in _iter_batches(windows, np.arange(len(windows.starts)), arch):
        symbols = vocabulary.symbol_of.take(ids)
        previous = symbols[:, arch.overlap : -1]
        targets = symbols[:, arch.overlap + 1 :]
        log_probs = network.log_probabilities(
            symbols[:, :-1], vocabulary.class_of.take(targets)
        )
        log_probs += vocabulary.given_class.take(previous * arch.symbols + targets)
        log_probs += vocabulary.given_symbol.take(ids[:, arch.overlap + 1 :])
        window_scores.append((log_probs * mask).sum(axis=1, dtype=np.float64))
    return np.bincount(windows.owners, np.concatenate(window_scores)) / math.log(10)


def _encode_subwords(docs: DataFrame, encoder: SubwordEncoder) -> Column:
    """Encode each text as its token ids followed by the end id, packed as two bytes per id."""
    if encoder.size >= 2**16:
        raise ValueError("the vocabulary must have fewer than 65,536 ids")
    broadcast_encoder = share(docs.sparkSession, encoder)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_encoder.value.encode(normalize_words(texts)).ending_with(
            broadcast_encoder.value.size
        )
        offsets = (2 * ids.offsets).astype(np.int32)
        data = ids.values.astype("<u2")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return {"ids": pa.Array.from_buffers(pa.binary(), len(texts), buffers)}

    return make_text_udf(encode, "ids binary")("text")["ids"].alias("ids")


def _blocks(ids: pa.Array) -> Iterator[Ragged]:
    for start, stop in block_bounds(
        pc.binary_length(ids).to_numpy() + ROW_BYTES, BLOCK_BYTES
    ):
        data, offsets = utf8_bytes(ids[start:stop].cast(pa.binary()))
        yield Ragged(data.view("<u2"), offsets // 2)


def _iter_batches(
    windows: Windows, order: np.ndarray, arch: Architecture
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of token ids (each window plus its next token) and a mask of valid targets."""
    views = np.lib.stride_tricks.sliding_window_view(windows.stream, arch.context + 1)
    for start in range(0, len(order), _WINDOWS_PER_BATCH):
        indices = order[start : start + _WINDOWS_PER_BATCH]
        yield views[windows.starts[indices]], np.arange(arch.stride) < windows.counts[
            indices, None
        ]


def _train(
    train_df: DataFrame,
    broadcast_vocab: Broadcast,
    arch: Architecture,
    initial_weights: np.ndarray,
    lr: float,
) -> np.ndarray:
    """Train one pass per partition from `initial_weights`; return the token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = AttentionNetwork(arch, initial_weights.copy())
        vocabulary = broadcast_vocab.value
        optimizer = Adam(network.weights, lr)
        rng = np.random.default_rng(0)
        token_count, gradients = 0, []
        for texts in (texts for batch in batches for texts in _blocks(batch["ids"])):
            windows = arch.windows(texts, vocabulary.end_id)
            token_count += len(texts.values)
            for ids, mask in _iter_batches(
                windows, rng.permutation(len(windows.starts)), arch
            ):
                symbols = vocabulary.symbol_of.take(ids)
                classes = vocabulary.class_of.take(symbols[:, arch.overlap + 1 :])
                gradients.append(network.gradient(symbols[:, :-1], classes, mask))
                # Update often at first, then accumulate more batches to reduce gradient noise.
                if len(gradients) >= min(
                    1 + optimizer.steps // 100, _MAX_BATCHES_PER_STEP
                ):
                    optimizer.step(np.mean(gradients, axis=0))
                    gradients.clear()
        if gradients:
            optimizer.step(np.mean(gradients, axis=0))
        return np.append(network.weights, 1).astype(np.float64) * token_count

    *weighted_sums, total_tokens = _add_up(
        train_df, len(initial_weights) + 1, train_partition
    )
    return (
        (np.array(weighted_sums) / total_tokens).astype(np.float32)
        if total_tokens
        else initial_weights
    )


def _count_codes(
    train_df: DataFrame, size: int, extract_codes: Callable[[Ragged], np.ndarray]
) -> np.ndarray:
    """Count how often `extract_codes` produces each integer below `size` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size)
        for texts in (texts for batch in batches for texts in _blocks(batch["ids"])):
            np.add.at(counts, extract_codes(texts), 1.0)
        return counts

    return _add_up(train_df, size, count_partition)


def _add_up(df: DataFrame, size: int, partition_func: Callable) -> np.ndarray:
    """Compute an array of length `size` per partition and sum the arrays element-wise in Spark."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partition_func(batches)
        indices = np.flatnonzero(values)
        yield pa.record_batch({"place": indices, "value": values[indices]})

    partial_sums = df.mapInArrow(emit_nonzero_entries, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size)
    totals[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return totals
