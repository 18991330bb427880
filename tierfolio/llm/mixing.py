"""Mix sources to target weights by capped water-filling, using only built-in Spark functions."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tierfolio.llm.joins import skew_aware_join
from tierfolio.llm.words import WORD_PATTERN
from tierfolio.runtime import materialize

# Maps a column of source names (one row per source) to a column of weights.
WeightFunction = Callable[[Column], Column]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using `default` for unlisted and null sources."""

    def get_weight(source: Column) -> Column:
        entries = chain.from_iterable(
            (name, float(weight)) for name, weight in weights.items()
        )
        weight_map = create_map(*map(lit, entries)).cast("map<string, double>")
        return coalesce(try_element_at(weight_map, source), lit(default))

    return get_weight


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to sources sorted by code point, with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[source_index % len(weights)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each `doc_id, text, source` row appears in a weighted source mix.

    A budget of `volume` times the corpus word count is allocated to sources by weight. Each source
    is capped at `max_epochs` times its own word count, and the excess is redistributed by weight.
    Full epochs include all of a source's documents. The remaining partial epoch samples whole
    documents in an order determined by `seed`, so each source is within half a document of its
    target.

    Returns `doc_id, size` (word count), `source_size, target, taken` (word count including repeats),
    `copies` and `source` for each row. Results are deterministic regardless of input partitioning.

    A null or empty text has size 0, and texts are never truncated. Null sources and null doc_ids
    are treated as ordinary values. A source with no words or no positive weight is allocated
    nothing. If the budget exceeds the combined caps, every source stops at its cap. Rows that match
    on all three columns are sampled together as one document. Other columns are ignored, and empty
    input returns no rows.
    """
    doc_sizes = _document_sizes(docs, seed)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _with_copy_counts(
        doc_sizes, _compute_quotas(doc_sizes, weight_fn, volume, max_epochs)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs` by its `plan_mix` copy count, leaving all columns unchanged.

    The count depends only on the row's hash and source quota, so rows are replicated in the scan.
    """
    quotas = _compute_quotas(_document_sizes(docs, seed), weight_fn, volume, max_epochs)
    rows = _with_copy_counts(
        docs.select(*_sampling_keys(seed), struct("*").alias("row")), quotas
    )
    return rows.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def water_fill(sources: DataFrame, budget: float, cap: Column) -> DataFrame:
    """Add `target` by allocating `budget` by `weight` and redistributing any excess over `cap`.

    Each pass clamps sources that reach their cap at the current level, then raises it for the rest.
    """
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (cap <= level * col("weight"))
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, level * col("weight")))
        level = next_level


def _sampling_keys(seed: int) -> list[Column]:
    """Return `origin`, the source join key, and `draw`, the sampling order within that source."""
    # A struct is never null, so wrapping the source makes the join null-safe.
    source_key = struct("source").alias("origin")
    return [source_key, xxhash64(lit(seed), "doc_id", xxhash64("text")).alias("draw")]


def _document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", *_sampling_keys(seed), word_count.alias("size"))
    )


def _compute_quotas(
    doc_sizes: DataFrame, weight_fn: WeightFunction, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, full `epochs` and partial-epoch sampling cutoff (`last`)."""
    if volume < 0 or max_epochs < 0 or max_epochs != int(max_epochs):
        raise ValueError(
            "volume and max_epochs must not be negative, and max_epochs must be whole"
        )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("lots"))
        .withColumn("weight", greatest(weight_fn(col("origin.source")), lit(0.0)))
    )
    source_count, total_words = sources.agg(count("*"), F.sum("source_size")).first()
    targets = (
        water_fill(
            sources, volume * (total_words or 0), col("source_size") * max_epochs
        )
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("room", col("target") - col("epochs") * col("source_size"))
    )
    bucketed = skew_aware_join(
        doc_sizes, targets, "origin", size=source_count
    ).withColumn("lot", pmod("draw", "lots"))
    return targets.join(_sampling_cutoffs(bucketed), "origin", "left")


def _sampling_cutoffs(bucketed: DataFrame) -> DataFrame:
    """Return each source's cutoff `last`: the final `lot, draw` of which over half fits in `room`.

    A source's n documents are hashed into about sqrt(n) buckets (`lot`) of sqrt(n) each. Bucket
    totals locate where the remaining budget (`room`) runs out, so only that bucket is sorted.
    """

    def compute_remaining_budget(df: DataFrame, *order_cols: str) -> DataFrame:
        """Return each ordered group's total `size` and the budget (`room`) remaining before it."""
        running_total = F.sum("size").over(
            Window.partitionBy("origin").orderBy(*order_cols)
        )
        return (
            df.groupBy("origin", *order_cols)
            .agg(F.sum("size").alias("size"), F.max("room").alias("room"))
            .withColumn("room", col("room") - (running_total - col("size")))
        )

    last_buckets = (
        compute_remaining_budget(bucketed, "lot")
        .filter(col("room") > 0)
        .groupBy("origin")
        .agg(F.max("lot").alias("lot"), F.min("room").alias("room"))
    )
    candidates = compute_remaining_budget(
        skew_aware_join(bucketed.drop("room"), last_buckets, "origin", "lot"),
        "lot",
        "draw",
    )
    # A null `draw` sorts first, so it represents a bucket in which no document fits.
    accepted_draw = when(col("size") / 2 < col("room"), col("draw")).alias("draw")
    return candidates.groupBy("origin").agg(
        F.max(struct("lot", accepted_draw)).alias("last")
    )


def _with_copy_counts(df: DataFrame, quotas: DataFrame) -> DataFrame:
    sort_key = struct(pmod("draw", "lots").alias("lot"), "draw")
    copies = col("epochs") + when(sort_key <= col("last"), 1).otherwise(0)
    return skew_aware_join(df, quotas, "origin").withColumn(
        "copies", copies.cast("int")
    )
