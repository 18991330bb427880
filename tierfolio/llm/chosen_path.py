"""Generate set similarity join candidates with chosen-path trees (Christiani et al., 2018).

Each node partitions its sets by a few of their MinHash tokens. The tokens are selected by hashing
the node's path, so every node and tree samples independently. Similar sets tend to land in the
same node until it is small enough for an all-pairs comparison.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zip_with,
)

from tierfolio.llm.joins import skew_aware_join, with_join_hint
from tierfolio.llm.shingles import SIGNATURE_TOKENS
from tierfolio.runtime import materialize


@dataclass(frozen=True)
class ForestConfig:
    """Tree parameters, and the number of trees needed to reach `recall` for pairs at `threshold`.

    The tree count assumes the worst case: a pair exactly at the threshold that reaches the maximum
    depth. Most pairs share a first-level leaf, where false negatives are orders of magnitude rarer.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 16
    branches: int = 2
    levels: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def tokens_per_level(self) -> int:
        """Maximum token count (2 to 8) at which a threshold pair is expected to share a branch."""
        return max(
            n for n in range(2, 9) if self.branches * self.threshold**n >= 1 or n == 2
        )

    @property
    def step_chance(self) -> float:
        """Probability that a pair at the threshold collides in a given branch."""
        return self.threshold**self.tokens_per_level

    @property
    def trees(self) -> int:
        match_probs = list(enumerate(self._agreement_chances()))
        miss_probs = [
            (1 - self._survival(matches / SIGNATURE_TOKENS), p)
            for matches, p in match_probs
        ]
        return next(
            n
            for n in count(1)
            if sum(p * m**n for m, p in miss_probs) <= 1 - self.recall
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens per pair; adds up to 0.1% of the allowed false negative rate."""
        cdf = accumulate(self._agreement_chances())
        return next(n for n, prob in enumerate(cdf) if prob > (1 - self.recall) / 1000)

    def _agreement_chances(self) -> list[float]:
        size, p = SIGNATURE_TOKENS, self.threshold
        return [
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        ]

    def _survival(self, similarity: float) -> float:
        """Return the probability that a pair collides at every level of a single tree."""
        collision_prob = similarity**self.tokens_per_level
        subtree_prob = 1.0
        for _ in range(self.levels - 1):
            subtree_prob = 1 - (1 - collision_prob * subtree_prob) ** self.branches
        return collision_prob * subtree_prob


def candidate_groups(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Group distinct `id, tokens` rows into candidates, returned as distinct `first, id` rows.

    Each group is keyed by its minimum id, `first`, which may have no row of its own. Groups come
    from pairs in a leaf whose tokens mostly match, and from dense nodes: nodes above the leaf size
    whose sets are too similar for further branching to split effectively.
    """
    members = signatures.select(
        "id", "tokens", _explode_child_nodes(lit(config.seed), config.trees)
    )
    leaves, dense_nodes = [], []
    for level in range(1, config.levels + 1):
        nodes = _split_nodes(members, config)
        is_leaf = col("size") <= config.leaf_size
        leaves.append(nodes.filter(is_leaf))
        large_nodes = nodes.filter(~is_leaf)
        if level == config.levels or not (row_count := large_nodes.count()):
            dense_nodes.append(large_nodes)
            break
        large_nodes = _with_cohesion(large_nodes, row_count)
        # The cutoff is the expected collision rate for sets at the similarity threshold.
        is_dense = col("cohesion") >= config.step_chance
        dense_nodes.append(large_nodes.filter(is_dense))

        paths = (
            large_nodes.filter(~is_dense)
            .groupBy("id")
            .agg(collect_list("node").alias("nodes"))
        )
        members = (
            signatures.join(with_join_hint(paths, row_count), "id")
            .select("id", "tokens", explode("nodes").alias("parent"))
            .select(
                "id", "tokens", _explode_child_nodes(col("parent"), config.branches)
            )
        )
    pairs = _find_similar_pairs(
        reduce(DataFrame.union, leaves), signatures, config.min_agreement
    )
    return reduce(
        DataFrame.union, (df.select("first", "id") for df in dense_nodes), pairs
    ).distinct()


def _explode_child_nodes(parent: Column, num_children: int) -> Column:
    return explode(
        array(*(xxhash64(parent, lit(n)) for n in range(num_children)))
    ).alias("node")


def _extend_path(members: DataFrame, path_col: str, steps: int) -> DataFrame:
    """Hash `steps` tokens into `path_col`, selecting each token by the current path hash."""
    for _ in range(steps):
        token = col("tokens")[pmod(path_col, lit(SIGNATURE_TOKENS)).cast("int")]
        members = members.withColumn(path_col, xxhash64(path_col, token))
    return members


def _split_nodes(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign each member to its child node and drop singleton nodes.

    Returns `node, size, first, id` and `probe`, the member's bucket after a further trial split.
    """
    assigned = _extend_path(members, "node", config.tokens_per_level)
    node_stats = assigned.groupBy("node").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    probed = _extend_path(
        assigned.withColumn("probe", col("node")), "probe", config.tokens_per_level
    )
    return materialize(
        skew_aware_join(
            probed.drop("tokens"), node_stats.filter(col("size") > 1), "node"
        )
    )


def _with_cohesion(members: DataFrame, row_count: int) -> DataFrame:
    """Add `cohesion`, the fraction of each node's members in its largest probe bucket."""
    probe_counts = members.groupBy("node", "probe").count()
    cohesion = probe_counts.groupBy("node").agg(
        (F.max("count") / F.sum("count")).alias("cohesion")
    )
    return materialize(skew_aware_join(members, cohesion, "node", size=row_count))


def _find_similar_pairs(
    leaves: DataFrame, signatures: DataFrame, min_agreement: int
) -> DataFrame:
    """Return same-leaf pairs with enough matching tokens, deduplicating leaves across trees."""
    leaf_members = leaves.groupBy("node").agg(
        array_sort(collect_list("id")).alias("ids")
    )
    pairs = materialize(
        leaf_members.select("ids")
        .distinct()
        .select("ids", posexplode("ids").alias("earlier", "id"))
        .select(explode(F.slice("ids", 1, col("earlier"))).alias("first"), "id")
        .distinct()
    )
    pair_ids = pairs.select("id").union(pairs.select("first")).distinct()
    candidates = signatures.select("id", "tokens").join(
        with_join_hint(pair_ids, 2 * pairs.count()), "id", "left_semi"
    )
    match_count = F.size(
        array_remove(zip_with("theirs", "tokens", lambda a, b: a == b), False)
    )
    return (
        pairs.join(candidates.toDF("first", "theirs"), "first")
        .join(candidates, "id")
        .filter(match_count >= min_agreement)
        .select("first", "id")
    )
