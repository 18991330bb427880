"""Score texts for toxicity with a CNN classifier and flag them using per-language thresholds."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tierfolio.llm.batches import Ragged, share, text_blocks, make_text_udf
from tierfolio.llm.joins import skew_aware_join
from tierfolio.llm.shingles import shingle_sets
from tierfolio.llm.text_cnn import HashedTexts, TextCnn
from tierfolio.runtime import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that uses only the document text as input."""

    network: TextCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 4000,
        bytes_per_label: int = 2**24,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on a bounded sample of `docs` (`doc_id, text`) with `labels` (`doc_id, toxic`).

        For each label, whole documents are sampled in hash order until either limit is reached.
        Near-duplicates are removed from the sample. Null ids and labels other than 0 and 1 are
        ignored, and conflicting labels for an id resolve to 1. With no labels, every text scores
        0.08.
        """
        sample = _draw_sample(docs, labels, rows_per_label, bytes_per_label, seed)
        return cls.from_sample(sample["text"], sample["toxic"].to_numpy(), seed)

    @classmethod
    def from_sample(
        cls, texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0
    ) -> "ToxicityModel":
        """Train on an in-memory sample of texts and labels."""
        network = TextCnn(seed=seed)
        if len(labels):
            is_first = _first_occurrence_mask(texts)
            network.train(_hash_texts(texts.filter(is_first)), labels[is_first])
        else:
            network.output[:], network.intercept[:] = 0, -2.5
        return cls(network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the toxicity probability of the full `text`, without a shuffle.

        Null text is treated as empty. Rows are scored independently, so duplicates are preserved
        and empty input gives empty output. Other columns pass through; an existing `score` is
        replaced.
        """
        network = share(docs.sparkSession, self.network)

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            return {"score": network.value.probabilities(HashedTexts.of(texts))}

        score_udf = make_text_udf(score_batch, "score double", _BLOCK_BYTES)
        return docs.withColumn("score", score_udf("text")["score"])


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 10
) -> DataFrame:
    """Find the per-language `threshold` that maximizes F1 on all labelled `doc_id, lang, score`.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default. Null is
    treated as a separate language. Languages with fewer than `min_toxic` toxic documents are
    omitted.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = (
        scored.select("doc_id", "lang", score_bin.alias("step"))
        .join(_clean_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("all"))
    )
    cutoffs = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    predicted = (col("step") >= col("cut")).cast("int")
    f1 = try_divide(
        2 * F.sum(predicted * col("toxic")),
        F.sum(predicted * col("all") + col("toxic")),
    )
    metrics = (
        histogram.withColumn("cut", cutoffs)
        .groupBy("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(f1.alias("f1"), F.sum("toxic").alias("toxic"))
        .filter(col("toxic") >= min_toxic)
    )
    sort_keys = [desc("f1"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"]
    rank = row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    return (
        metrics.withColumn("place", rank)
        .filter("place = 1")
        .select("lang", "threshold", "f1")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace `threshold` (looked up by `lang`, else the default) and `flagged`."""
    join_key = struct("lang").alias("key")
    keyed = scored.select(join_key, struct("*").alias("row"))
    joined = skew_aware_join(
        keyed, thresholds.select(join_key, "threshold"), "key", how="left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    row = col("row").withField("threshold", threshold)
    flagged = row.withField("flagged", col("row.score") >= threshold)
    return joined.select(flagged.alias("row")).select("row.*")


def _clean_labels(labels: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    return (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )


def _draw_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, size: int, seed: int
) -> pa.Table:
    """Sample using ids and sizes, so that only the selected texts are shuffled or collected."""
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).withColumn(
        "draw", xxhash64(lit(seed), "text")
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
    candidates = materialize(
        sizes.join(_clean_labels(labels), "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
        .filter(col("bytes") <= size)
    )
    selected = []
    for label in (0, 1):
        sampled = (
            candidates.filter(col("toxic") == label).orderBy("draw").take(max_rows)
        )
        cumulative_bytes = accumulate(row.bytes for row in sampled)
        selected += [
            row.asDict()
            for row, total in zip(sampled, cumulative_bytes)
            if total <= size
        ]
    schema = pa.schema({"doc_id": pa.int64(), "draw": pa.int64(), "toxic": pa.int32()})
    keys = docs.sparkSession.createDataFrame(pa.Table.from_pylist(selected, schema))
    return (
        texts.join(broadcast(keys), ["doc_id", "draw"])
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def _first_occurrence_mask(texts: pa.ChunkedArray, sketch_size: int = 8) -> np.ndarray:
    """Mask out near-duplicates of earlier texts, which would make all their words look predictive."""
    seen, is_first = set(), []
    for block in text_blocks(texts):
        for shingles in shingle_sets(block, width=4):
            min_hashes = set(shingles[:sketch_size].tolist())
            is_first.append(2 * len(min_hashes & seen) <= len(min_hashes))
            seen |= min_hashes
    return np.array(is_first)


def _hash_texts(texts: pa.ChunkedArray) -> HashedTexts:
    parts = [HashedTexts.of(block) for block in text_blocks(texts)]
    offsets = accumulate((part.hashes.shape[1] for part in parts), initial=0)
    words = np.concatenate(
        [part.texts.values + offset for part, offset in zip(parts, offsets)]
    )
    lengths = np.concatenate([part.texts.lengths for part in parts])
    return HashedTexts(
        np.hstack([part.hashes for part in parts]), Ragged.of_lengths(words, lengths)
    )
