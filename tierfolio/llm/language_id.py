"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's labelled sample.
Encoding a phrase takes about log2(sample length) bits, so the phrase count estimates the cross
entropy. The predicted language is the one that needs the fewest bits.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from tierfolio.llm.batches import Ragged, positions_within, share, make_text_udf
from tierfolio.llm.words import normalize_letters, utf8_bytes

UNDETERMINED = "und"
# Texts are split into segments of this size for vectorized parsing. Phrases never span segments.
SEGMENT_BYTES = 256
_LETTER = r"\p{L}"
_EXCERPT_CHARS = 256
_BUCKETS_PER_EXCERPT = 4
# Adjacent phrases are not independent evidence, so it takes this many bits to double the odds.
_BITS_PER_DOUBLING = 8


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of `sample` (Blumer et al., 1985)."""

    def __init__(self, sample: bytes):
        transitions = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3)
        self._states = len(transitions)
        self._column = self._table = None
        # A phrase is encoded as an offset into the sample or as a literal byte.
        self.phrase_bits = math.log2(len(sample) + 256)

    def count_phrases(
        self, segments: np.ndarray, active_counts: np.ndarray
    ) -> np.ndarray:
        """Count longest-match phrases per column; row i uses its first `active_counts[i]` bytes."""
        if self._table is None:
            self._tabulate()
        state, restarts = np.zeros((2, segments.shape[1]), np.int32)
        for step, width in enumerate(active_counts):
            entries = self._table.take(
                state[:width] + self._column.take(segments[step, :width])
            )
            if step:
                restarts[:width] += entries & 1
            state = entries >> 1
        return restarts + 1

    def _tabulate(self) -> None:
        """Build the transition table: 2 * (next state's row offset) + (end-of-phrase flag)."""
        source, byte, target = self._edges.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 1
        self._column = np.full(256, len(alphabet), np.int32)
        self._column[alphabet] = np.arange(len(alphabet))
        # An unseen byte leads to an extra state with no edges, so it forms a single-byte phrase.
        restart = np.full(width, 2 * width * self._states + 1, np.int32)
        restart[self._column[byte[source == 0]]] = 2 * width * target[source == 0] + 1
        table = np.tile(restart, (self._states + 1, 1))
        table[source, self._column[byte]] = 2 * width * target
        self._table = table.ravel()


class LanguageIdentifier:
    """Language classifier with one suffix automaton per language in `samples`."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        texts = normalize_letters(
            pa.array([samples[lang] for lang in self.languages], pa.string())
        )
        self._automata = [SuffixAutomaton(text.encode()) for text in texts.to_pylist()]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        excerpts_per_language: int = 256,
        max_excerpts: int = 4096,
    ) -> "LanguageIdentifier":
        """Fit on a bounded sample of the rows with a non-null `lang` and a letter in their `text`.

        Samples one 256-character excerpt from each of `excerpts_per_language` distinct texts per
        language, selected by hash. If the total exceeds `max_excerpts`, that limit is split evenly
        across languages. Each excerpt uses about 70 KB in every Python worker.
        """
        text_hash = xxhash64("text")
        start = (
            pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))) + 1
        )
        excerpts = labelled_docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        ).select(
            "lang",
            text_hash.alias("draw"),
            substring("text", start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
        )
        # Keep one text per hash bucket to avoid skew from a dominant language or many duplicates.
        bucket = pmod("draw", lit(_BUCKETS_PER_EXCERPT * excerpts_per_language))
        candidates = excerpts.groupBy("lang", bucket).agg(
            F.min("draw").alias("draw"), min_by("excerpt", "draw").alias("excerpt")
        )
        rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
        selected = candidates.withColumn("turn", rank).filter(
            col("turn") <= excerpts_per_language
        )
        samples = {}
        for row in selected.orderBy("turn", "lang").limit(max_excerpts).collect():
            samples.setdefault(row.lang, []).append(row.excerpt)
        return cls({language: " ".join(parts) for language, parts in samples.items()})

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `entropy` columns computed from `text`, without a shuffle.

        `score` is the estimated fraction of the text in the predicted language, so it is low for
        both mixed-language and ambiguous texts. `entropy` is that language's bits per byte.

        Texts are never truncated. Null texts and texts without letters get `und`, score 0 and null
        entropy, as do all texts if the model had no training data. Ties are broken by language
        name. Rows are classified independently, so duplicates are preserved and empty input gives
        empty output. Existing columns with the three output names are replaced; the rest pass
        through.
        """
        broadcast_model = share(docs.sparkSession, self)
        predict_udf = make_text_udf(
            lambda texts: broadcast_model.value.judge(texts),
            "lang_pred string, score double, entropy double",
        )
        fields = {
            name: col("lang_pred")[name] for name in ("lang_pred", "score", "entropy")
        }
        return docs.withColumn("lang_pred", predict_udf("text")).withColumns(fields)

    def judge(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the output columns of `identify` for one block of texts."""
        is_identifiable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_identifiable &= bool(self.languages)
        text_bytes = utf8_bytes(normalize_letters(texts))
        bits, text_indices, lengths = self.parse(text_bytes)
        total_bits = np.array(
            [np.bincount(text_indices, lang_bits, len(texts)) for lang_bits in bits]
        )
        predicted = total_bits.argmin(axis=0)
        sizes = np.maximum(text_bytes.lengths, 1)
        odds = np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING)
        confidence = odds[
            predicted[text_indices], np.arange(len(text_indices))
        ] / odds.sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(is_identifiable, predicted, len(self.languages))
            ),
            "score": pa.array(
                is_identifiable
                * np.bincount(text_indices, confidence * lengths, len(texts))
                / sizes
            ),
            "entropy": pa.array(total_bits.min(axis=0) / sizes, mask=~is_identifiable),
        }

    def parse(self, text_bytes: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bit costs (languages x segments), and each segment's text index and length."""
        segment_counts = -(-text_bytes.lengths // SEGMENT_BYTES)
        segment_offsets = positions_within(segment_counts) * SEGMENT_BYTES
        text_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
        lengths = np.minimum(
            text_bytes.lengths[text_indices] - segment_offsets, SEGMENT_BYTES
        )
        # Sort by descending length so the active segments always form a prefix.
        order = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(-lengths[order], -np.arange(SEGMENT_BYTES))
        padded = np.pad(text_bytes.values, (0, SEGMENT_BYTES))
        views = np.lib.stride_tricks.sliding_window_view(padded, SEGMENT_BYTES)
        segments = np.ascontiguousarray(
            views[(text_bytes.offsets[text_indices] + segment_offsets)[order]].T
        )
        bits = [
            automaton.phrase_bits
            * automaton.count_phrases(segments, active_counts[active_counts > 0])
            for automaton in self._automata
        ]
        return (
            np.array(bits or [np.zeros(len(order))]),
            text_indices[order],
            lengths[order],
        )
