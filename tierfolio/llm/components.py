"""Compute connected components from an edge list."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tierfolio.llm.joins import skew_aware_join
from tierfolio.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `id, root` rows that map each id to the minimum id in its component.

    `edges` has columns `low, high`, with low < high. Roots have no row of their own. Each iteration
    links every id to its smallest neighbour, then compresses and contracts the resulting trees, so
    the iteration count is logarithmic in component size. Only counts are collected to the driver.
    """
    edges, roots = materialize(edges), None
    while edge_count := edges.count():
        parents = edges.groupBy(col("high").alias("id")).agg(F.min("low").alias("root"))
        new_roots = _compress_paths(materialize(parents), edge_count)
        relabel = partial(replace_by_root, roots=new_roots, size=edge_count)
        roots = (
            materialize(relabel(roots, "root").union(new_roots)) if roots else new_roots
        )
        contracted = relabel(relabel(edges, "low"), "high").filter(
            col("low") != col("high")
        )
        ordered = contracted.select(least("low", "high"), greatest("low", "high"))
        edges = materialize(ordered.toDF("low", "high"))
    return roots or edges.toDF("id", "root")


def replace_by_root(
    rows: DataFrame, column: str, roots: DataFrame, size: int
) -> DataFrame:
    """Replace each id in `column` with its root, if any. `roots` has at most `size` rows."""
    joined = skew_aware_join(
        rows, roots.toDF(column, "_root"), column, how="left", size=size
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*rows.columns)


def _compress_paths(parents: DataFrame, size: int) -> DataFrame:
    """Resolve every id to its root by pointer jumping, halving path lengths each iteration."""
    while True:
        non_root_ids = parents.select(col("id").alias("root"))
        if skew_aware_join(
            parents, non_root_ids, "root", how="left_semi", size=size
        ).isEmpty():
            return parents
        parents = materialize(replace_by_root(parents, "root", parents, size))
