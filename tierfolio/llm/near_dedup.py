"""Cluster near-duplicate documents by verifying chosen-path candidates on full shingle sets."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierfolio.llm.batches import iter_sorted_groups, text_blocks, make_text_udf
from tierfolio.llm.chosen_path import ForestConfig, candidate_groups
from tierfolio.llm.components import connected_components, replace_by_root
from tierfolio.llm.joins import join_texts, skew_aware_join, with_join_hint
from tierfolio.llm.shingles import (
    label_components,
    adjacency_matrix,
    shingle_sets,
    sketch,
)
from tierfolio.runtime import materialize, spread

# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 512
# Up to this many blocks, comparing all pairs is cheaper than pruning by shingle counts first.
_SMALL_GROUP_BLOCKS = 4


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    block_shingles: int = 2**18,
    seed: int = 0,
) -> DataFrame:
    """Cluster `doc_id, text` rows whose shingle sets have Jaccard similarity at least `threshold`.

    Returns `doc_id, n_shingles, component_id` (the smallest doc_id in the connected component) and
    `kept` (true for that document) for each row. There are no false positives, and each match is
    found with probability at least `recall`. Identical sets are deduplicated first, and no task
    compares more than two blocks of about `block_shingles`, so cost is linear in the number of exact
    or near duplicates. Only large groups of texts just below the threshold cost more, because their
    blocks must be compared pairwise.

    Only A-Z is lower-cased, and texts are never truncated. A null, empty or blank text has no
    shingles and no matches. A row with a null doc_id matches nothing and is kept with a null
    component. Rows that share a doc_id are treated as one document, with the matches of all its
    texts. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    forest_config = ForestConfig(threshold, recall, seed=seed)
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketch_udf = make_text_udf(
        partial(sketch, width=shingle_words, seed=seed),
        "n_shingles long, print_low long, print_high long, tokens array<short>",
    )
    sketches = materialize(
        texts.select("id", sketch_udf("text").alias("set")).select("id", "set.*")
    )
    distinct_sets, exact_edges = _dedupe_shingle_sets(sketches)

    members = _merge_overlapping_groups(
        candidate_groups(distinct_sets, forest_config), distinct_sets, block_shingles
    )
    verify = partial(
        _verify_candidates, texts=texts, width=shingle_words, threshold=threshold
    )
    roots = connected_components(exact_edges.union(verify(_intra_block_tiles(members))))
    multi_block_members = members.filter(col("blocks") > 1)
    if not multi_block_members.isEmpty():
        unresolved = _unresolved_group_members(multi_block_members, roots)
        if not unresolved.filter(col("stray_blocks") > _SMALL_GROUP_BLOCKS).isEmpty():
            candidates = _prune_candidates(unresolved, texts, shingle_words, threshold)
            unresolved = _unresolved_group_members(candidates, roots)
        if not unresolved.isEmpty():
            cross_block_edges = verify(_cross_block_tiles(unresolved))
            roots = connected_components(
                cross_block_edges.union(roots.select("root", "id"))
            )

    rows = sketches.selectExpr("id AS doc_id", "n_shingles", "id AS component_id")
    labelled = replace_by_root(rows, "component_id", roots, roots.count())
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in the `near_duplicates` result, unchanged."""
    duplicate_ids = components.filter(~col("kept")).select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    return join_texts(rows, duplicate_ids, "doc_id", how="left_anti").select("row.*")


def _dedupe_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `id, n_shingles, tokens` per distinct set, and `low, high` edges to its duplicates."""
    hash_cols = ["print_low", "print_high"]
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    distinct_sets = materialize(
        valid_sketches.groupBy(*hash_cols, "n_shingles", "tokens").agg(
            F.min("id").alias("id"), F.max("id").alias("last")
        )
    )
    canonical_ids = distinct_sets.filter(col("id") < col("last")).select(
        *hash_cols, col("id").alias("low")
    )
    joined = skew_aware_join(
        valid_sketches.select(*hash_cols, col("id").alias("high")),
        canonical_ids,
        *hash_cols
    )
    exact_edges = joined.filter(col("low") < col("high")).select("low", "high")
    return distinct_sets.select("id", "n_shingles", "tokens"), exact_edges


def _merge_overlapping_groups(
    groups: DataFrame, distinct_sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Merge overlapping groups so that each text is fetched about once instead of once per pair.

    Each group is assigned to `home`, the smallest id in any group it overlaps. The merge is a single
    hop, so chains of groups do not collapse into one. Returns `home, id`, the member's `load` as a
    fraction of a block, and the number of `blocks` in its merged group.
    """
    member_id = explode(array("first", "id")).alias("id")
    groups = materialize(groups.select("first", member_id).distinct())
    row_count = groups.count()
    by_member = groups.groupBy("id").agg(F.min("first").alias("home"))
    overlaps = groups.join(with_join_hint(by_member, row_count), "id")
    by_group = overlaps.groupBy("first").agg(F.min("home").alias("home"))
    merged = skew_aware_join(groups, by_group, "first", size=row_count)
    load = least(greatest("n_shingles", lit(_MIN_WEIGHT)) / block_shingles, lit(1.0))
    assignments = with_join_hint(merged.select("home", "id").distinct(), row_count)
    members = materialize(
        distinct_sets.select("id", load.alias("load")).join(assignments, "id")
    )
    group_sizes = members.groupBy("home").agg(ceil(F.sum("load")).alias("blocks"))
    return skew_aware_join(members, group_sizes, "home", size=row_count)


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, adding the `home` document to each to connect near duplicates."""
    tile = xxhash64("home", pmod(xxhash64("id"), "blocks")).alias("tile")
    return members.select(tile, explode(array("id", "home")).alias("id")).distinct()


def _unresolved_group_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of groups that still span more than one connected component.

    Adds each member's `root`, the root of the largest component (`core`), and the block counts for
    that component (`core_blocks`) and for all remaining members (`stray_blocks`).
    """
    members = members.select("home", "id", "load", col("id").alias("root"))
    labelled = materialize(replace_by_root(members, "root", roots, roots.count()))
    component_sizes = labelled.groupBy("home", "root").agg(F.sum("load").alias("load"))
    group_stats = component_sizes.groupBy("home").agg(
        F.max(struct("load", "root"))["root"].alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    return skew_aware_join(
        labelled, group_stats.filter(col("stray_blocks") > 0), "home"
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Drop members that share too few shingles with their whole group to match any other member.

    This loses no matches and avoids pairwise comparison of documents that only share a long passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(["home", "id"])
            for block in text_blocks(batch["text"]):
                sets = shingle_sets(block, width)
                sizes = np.array([len(row) for row in sets])
                keys = remaining.take(np.repeat(range(len(sets)), sizes))
                remaining = remaining[len(sets) :]
                columns = [
                    *keys.columns,
                    np.repeat(sizes, sizes),
                    np.concatenate(sets).view(int),
                ]
                yield pa.record_batch(columns, ["home", "id", "size", "shingle"])

    member_shingles = join_texts(texts, members.select("home", "id"), "id").mapInArrow(
        explode_shingles, "home long, id long, size long, shingle long"
    )
    below_threshold = (
        member_shingles.groupBy("home", "shingle")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter(col("holders") == 1)
        .groupBy("home", "id")
        .agg((1 - count("*") / F.max("size")).alias("shared"))
        .filter(col("shared") < threshold - 1e-6)
    )
    # The counts are not meaningful for ids with multiple texts, so those are never pruned.
    single_text_ids = texts.groupBy("id").count().filter(col("count") == 1)
    return members.join(
        below_threshold.join(single_text_ids, "id", "left_semi"),
        ["home", "id"],
        "left_anti",
    )


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core block with every block, skipping core-to-core pairs."""
    is_non_core = col("root") != col("core")
    last_non_core_block = col("stray_blocks") - 1
    core_blocks = col("core_blocks")

    def assign_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("id"), num_blocks)

    # Non-core blocks are numbered up from 0, and core blocks down from -1.
    block_id = when(is_non_core, assign_block(col("stray_blocks"))).otherwise(
        -1 - assign_block(core_blocks)
    )
    other_blocks = sequence(
        when(is_non_core, -core_blocks).otherwise(0), last_non_core_block
    )
    tile = xxhash64("home", least("own", "other"), greatest("own", "other"))
    block_pairs = members.select(
        "home", "id", block_id.alias("own"), explode(other_blocks).alias("other")
    )
    return block_pairs.select(tile.alias("tile"), "id")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Compare all sets within each tile and link each to the smallest id in its local component."""
    rational_threshold = Fraction(threshold).limit_denominator(10**6)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            blocks = text_blocks(tile["text"])
            sets = [row for block in blocks for row in shingle_sets(block, width)]
            ids = tile["id"].to_numpy()[[len(row) > 0 for row in sets]]
            root_ids = ids[
                label_components(
                    adjacency_matrix(list(filter(len, sets)), rational_threshold)
                )
            ]
            duplicate_indices = np.flatnonzero(root_ids < ids)
            if len(duplicate_indices):
                yield pa.record_batch(
                    {"low": root_ids[duplicate_indices], "high": ids[duplicate_indices]}
                )

    tile_texts = join_texts(texts, tiles, "id")
    partitioned = (
        spread(tile_texts, "tile").distinct().sortWithinPartitions("tile", "id")
    )
    return partitioned.mapInArrow(find_edges, "low long, high long")
