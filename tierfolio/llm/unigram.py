"""Baseline unigram language model that scores texts using exact word counts."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tierfolio.llm.batches import text_blocks, make_text_udf
from tierfolio.llm.joins import skew_aware_join
from tierfolio.llm.words import split_words
from tierfolio.runtime import materialize

_SMOOTHING = 0.5
_MAX_COMMON_WORD_LENGTH = 48
_BLOCK_BYTES = 2**23


def score_with_unigrams(
    docs: DataFrame, is_training: Column, common_words: int = 2**19
) -> DataFrame:
    """Fit a unigram model on the rows matching `is_training` and score the `text` of every row.

    Tokens are a text's ASCII-lowercased words plus an end-of-sequence (EOS) token. Given N training
    tokens and vocabulary size V, a token with count c has probability
    (c + 0.5) / (N + 0.5 * (V + 1)). Up to `common_words` frequent words are broadcast to avoid
    shuffling hot keys; the rest are looked up with a join.

    Replaces `text` with `n_tokens`, `n_known` (tokens with c > 0), `train_tokens` (N) and
    `base_score` (the log10 probability). Existing columns with these names are overwritten and
    others pass through. Null, empty or blank text has only the EOS token, and long text is not
    truncated. A null `is_training` is treated as false. Duplicate rows are each counted, and empty
    input gives empty output.
    """
    training = docs.filter(is_training).select("text")
    counts = materialize(word_counts(training))
    n_eos = training.count()
    # Safe to collect: N tokens produce fewer than sqrt(2 * N) distinct counts.
    histogram = counts.groupBy("seen").agg(count("*").alias("words")).collect()
    histogram.sort(reverse=True)
    n_train = n_eos + sum(entry.seen * entry.words for entry in histogram)
    n_vocab = bool(n_eos) + sum(entry.words for entry in histogram)
    ranks = accumulate(entry.words for entry in histogram)
    cutoff = next(
        (entry.seen for entry, rank in zip(histogram, ranks) if rank > common_words), 0
    )
    is_common = (col("seen") > cutoff) & (
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    common_counts = docs.sparkSession.sparkContext.broadcast(
        counts.filter(is_common).toArrow()
    )

    score_common_udf = make_text_udf(
        lambda texts: _score_common(texts, common_counts.value),
        "words long, known long, logs double, others array<string>",
        _BLOCK_BYTES,
    )
    row = (
        struct("*")
        .withField("train_tokens", lit(n_train).cast("long"))
        .dropFields("text")
    )
    partials = materialize(
        docs.select(row.alias("row"), score_common_udf("text").alias("found")).select(
            "row", "found.*", monotonically_increasing_id().alias("serial")
        )
    )
    rare_words = partials.select("serial", explode("others").alias("word"))
    # Word length is unbounded, so this lookup table is never safe to broadcast.
    rare_scores = (
        skew_aware_join(rare_words, counts.filter(~is_common), "word", size=math.inf)
        .groupBy("serial")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(col("seen") + _SMOOTHING)).alias("more_logs"),
        )
    )
    length = col("words") + 1
    n_known = col("known") + zeroifnull("more_known")
    log_sum = col("logs") + zeroifnull("more_logs") + math.log10(n_eos + _SMOOTHING)
    log_sum += (col("words") - n_known) * math.log10(_SMOOTHING)
    result = (
        col("row")
        .withField("n_tokens", length)
        .withField("n_known", n_known + int(n_eos > 0))
        .withField(
            "base_score",
            log_sum - length * math.log10(n_train + _SMOOTHING * (n_vocab + 1)),
        )
    )
    return (
        partials.join(rare_scores, "serial", "left")
        .select(result.alias("row"))
        .select("row.*")
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each word in the `text` column, returning `word, seen`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], _BLOCK_BYTES):
                vocabulary, words = split_words(block)
                yield pa.record_batch(
                    {"word": vocabulary, "seen": np.bincount(words.values)}
                )

    partial_counts = texts.mapInArrow(count_words, "word string, seen long")
    return partial_counts.groupBy("word").agg(F.sum("seen").alias("seen"))


def _score_common(
    texts: pa.Array, common_counts: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    vocabulary, words = split_words(texts)
    counts = common_counts["seen"].take(
        pc.index_in(vocabulary, value_set=common_counts["word"])
    )
    counts = counts.fill_null(0).to_numpy()
    missing = np.flatnonzero((counts == 0).take(words.values))
    offsets = np.searchsorted(missing, words.offsets)
    rare_words = vocabulary.take(words.values[missing])
    return {
        "words": words.lengths,
        "known": words.lengths - np.diff(offsets),
        "logs": words.sums(
            (np.log10(counts + _SMOOTHING) * (counts > 0)).take(words.values)
        ),
        "others": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare_words),
    }
