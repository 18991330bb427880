"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within k edits only if deleting at most k characters from each makes them equal
(Bocek, Hunt and Stiller, 2007). A line has at least as many deletion variants as characters, so two
lossless filters run first: exact duplicates are collapsed, and lines that share no long segment
with any other line are pruned because they cannot match.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tierfolio.llm.joins import join_texts, skew_aware_join, with_join_hint
from tierfolio.llm.words import WORD_PATTERN, splitmix64
from tierfolio.runtime import materialize, spread

_MAX_ID = 2**63 - 1
_HASH_BASE = 0x9E3779B97F4A7C15
_VARIANTS_PER_BATCH = 2**18


def dedupe_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Remove lines from `text` that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on LF and ordered by `doc_id`, then by line number. Two lines of at least
    `min_chars` characters are near duplicates if their Levenshtein distance is at most `max_edits`;
    shorter lines must match exactly. An earlier line counts as a match even if it is also removed.
    The cost per candidate line grows with its length to the power `max_edits`.

    Returns every row with its cleaned `text` and a `lines_removed` count, which overwrites any
    existing column of that name. Other columns pass through. Blank lines and null or empty texts
    are preserved; a text whose lines are all removed becomes empty. Lines are never truncated for
    comparison. A null doc_id sorts last. Rows with the same doc_id and text are treated as one
    document and get the same result, while different texts with the same id are ordered by their
    hash. Empty input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    duplicates = materialize(
        find_duplicate_lines(docs, max_edits, max(min_chars, max_edits + 1))
        .groupBy("id", "version")
        .agg(array_sort(collect_set("number")).alias("numbers"))
    )
    removed_count = duplicates.agg(F.sum(size("numbers"))).first()[0] or 0
    rows = docs.select(*_document_key(), struct("*").alias("row"))
    joined = join_texts(
        rows, duplicates, "id", "version", how="left", size=removed_count
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), array_size(lines) - 1), "numbers")
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    cleaned = when(
        col("numbers").isNotNull(), _apply_to_lines("row.text", join_remaining_lines)
    )
    row = (
        col("row")
        .withField("text", coalesce(cleaned, "row.text"))
        .withField("lines_removed", coalesce(array_size("numbers"), lit(0)))
    )
    return joined.select(row.alias("row")).select("row.*")


def find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the position (`id, version, number`) of every line that matches an earlier line."""
    lines = _explode_lines(docs.select(*_document_key(), "text"))
    # Use a 128-bit hash, because 64 bits would collide across the lines of a large corpus.
    hashed_lines = materialize(
        lines.select(
            "place",
            xxhash64("line").alias("low"),
            xxhash64(lit(1), "line").alias("high"),
            _segment_keys(max_edits, min_chars).alias("segments"),
        )
    )
    first_occurrences = (
        hashed_lines.groupBy("low", "high")
        .agg(F.min("place").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined = skew_aware_join(hashed_lines, first_occurrences, "low", "high", how="left")
    is_duplicate = col("place") != coalesce("original", "place")
    exact = joined.filter(is_duplicate).select("place.*")
    if not max_edits:
        return exact

    segments = joined.filter(~is_duplicate).select(
        "place", explode("segments").alias("segment")
    )
    candidates = (
        _filter_to_duplicate_keys(segments, "segment").select("place.*").distinct()
    )
    texts = docs.select(*_document_key(), "text")
    return exact.unionByName(
        _find_near_duplicate_lines(
            _fetch_lines(texts, materialize(candidates)), max_edits
        )
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of the line with up to `max_edits` deletions, and their encoded positions.

    The hash is a polynomial over the characters, so one pass covers every choice of final deletion.
    """
    chars = splitmix64(_code_points(line) + np.uint64(1))
    powers = np.cumprod(np.full(len(chars) + 1, _HASH_BASE, np.uint64))
    yield (chars * powers[1:]).sum(keepdims=True), np.zeros(1, np.uint64)
    for num_deleted in range(max_edits):
        for deleted in combinations(range(len(chars) - 1), num_deleted):
            remaining = np.delete(chars, deleted) if deleted else chars
            terms = remaining * powers[1 : len(remaining) + 1]
            shifted = remaining * powers[: len(remaining)]
            hashes = np.cumsum(terms) - terms + np.cumsum(shifted[::-1])[::-1] - shifted
            start = deleted[-1] + 1 - num_deleted if deleted else 0
            code = sum(
                (pos + 1) * (len(chars) + 1) ** n
                for n, pos in enumerate(deleted, start=1)
            )
            yield hashes[start:], np.arange(start, len(remaining), dtype=np.uint64) + (
                code + 1
            ) % 2**64


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within `max_edits` of an earlier line.

    Expects distinct lines with columns `line_id, place, line`.
    """
    variants = spread(lines.select("line_id", "line"), "line_id").mapInArrow(
        partial(_variant_rows, max_edits=max_edits),
        "line_id long, variant long, deleted long",
    )
    line_count = lines.count()
    shared_variants = materialize(
        _filter_to_duplicate_keys(variants, "variant").join(
            with_join_hint(lines.drop("line"), line_count), "line_id"
        )
    )
    # Lines with the same variant and deletion positions align with any other line in the same way.
    # Using the earliest as their representative limits the pairs per line for a frequent variant.
    earliest = shared_variants.groupBy("variant", "deleted").agg(
        F.min("place").alias("earlier")
    )
    candidate_pairs = (
        skew_aware_join(shared_variants, earliest.drop("deleted"), "variant")
        .filter(col("earlier") < col("place"))
        .select("place", "earlier")
        .distinct()
    )
    earlier_lines = lines.select(
        col("place").alias("earlier"), col("line").alias("partner")
    )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [
                _within_edit_distance(_code_points(a), _code_points(b), max_edits)
                for a, b in pairs
            ]
        )

    line_pairs = candidate_pairs.join(earlier_lines, "earlier").join(lines, "place")
    return line_pairs.filter(is_near_duplicate("line", "partner")).select("place.*")


def _code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), np.uint32)


def _within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check if the edit distance is at most `max_edits`. Spark's built-in is quadratic in length."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return abs(len(left) - len(right)) <= max_edits
    left = left[mismatches[0] :]
    right = right[mismatches[0] :]
    suffix_pairs = ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))
    return max_edits > 0 and any(
        _within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _variant_rows(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0

    def flush_buffer() -> pa.RecordBatch:
        columns = [np.concatenate(parts).view(np.int64) for parts in zip(*buffer)]
        buffer.clear()
        return pa.record_batch(columns, ["line_id", "variant", "deleted"])

    for batch in batches:
        for line_id, line in zip(
            batch["line_id"].to_pylist(), batch["line"].to_pylist()
        ):
            for hashes, deletion_codes in deletion_variants(line, max_edits):
                buffer.append((np.full(len(hashes), line_id), hashes, deletion_codes))
                buffered_rows += len(hashes)
                if buffered_rows >= _VARIANTS_PER_BATCH:
                    yield flush_buffer()
                    buffered_rows = 0
    if buffer:
        yield flush_buffer()


def _document_key() -> list[Column]:
    """Return the columns of a non-null document key that sorts by doc_id."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [non_null_id.alias("id"), F.hash("text").alias("version")]


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one `place, line, chars` row per non-blank line."""
    return (
        texts.select(
            "id", "version", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .select(
            struct("id", "version", "number").alias("place"),
            "line",
            length("line").alias("chars"),
        )
    )


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up `line_id, place, line` for the given distinct positions."""
    line_numbers = positions.groupBy("id", "version").agg(
        collect_list("number").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return transform("numbers", lambda number: struct(number, get(lines, number)))

    return materialize(
        join_texts(texts, line_numbers, "id", "version", size=positions.count())
        .select(
            "id",
            "version",
            inline(_apply_to_lines("text", select_lines)).alias("number", "line"),
        )
        .select(struct("id", "version", "number").alias("place"), "line")
        .withColumn("line_id", monotonically_increasing_id())
    )


def _apply_to_lines(text_col: str, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a text's array of lines. A plain column might be re-split on every lookup."""
    return transform(array(split(text_col, "\n")), func)[0]


def _segment_keys(max_edits: int, min_chars: int) -> Column:
    """Build blocking keys so that lines within `max_edits` share one (Li et al., "Pass-Join", 2011).

    Split the longer line into `max_edits + 1` segments. At least one is unaffected by the edits and
    also occurs in the shorter line, with its shift bounded by the edits before and after it.
    """
    num_segments, keys = max_edits + 1, []
    for length_diff in range(num_segments):
        longer_length = col("chars") + length_diff
        for index in range(num_segments):
            start, stop = (
                floor(longer_length * end / num_segments).cast("int")
                for end in (index, index + 1)
            )
            edits_after = max_edits - index
            for shift in range(
                max(-index, -length_diff - edits_after),
                min(index, edits_after - length_diff) + 1,
            ):
                segment = substring("line", start + shift + 1, stop - start)
                keys.append(xxhash64(longer_length, lit(index), segment))
    return when(col("chars") >= min_chars, array_distinct(array(*keys)))


def _filter_to_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    return skew_aware_join(df, duplicate_keys, key, how="left_semi")
