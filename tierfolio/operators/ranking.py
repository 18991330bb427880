"""Compute exact global ranks without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    signum,
    when,
)

from tierfolio.runtime import materialize

# Values are ranked within buckets 1/256 wide on a log scale. Real returns fill a few thousand
# buckets, and the full range of doubles needs fewer than 750,000.
_BUCKETS_PER_LOG_UNIT = 256
_MIN_LOG = -746
# Tied values are salted into this many groups so that a frequent value cannot skew a single task.
_TIE_GROUPS = 256


def _value_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is monotonically non-decreasing in `value`."""
    magnitude = (log(F.abs(value)) - _MIN_LOG) * _BUCKETS_PER_LOG_UNIT
    return when(value == 0, 0).otherwise(floor(signum(value) * magnitude))


def _count_rows_below_and_above(
    partition_cols: Sequence[str], order_col: str
) -> tuple[Column, Column]:
    """Return the sums of `_rows` over groups with a strictly lower and higher `order_col`."""
    window = Window.partitionBy(*partition_cols)
    running_count = F.sum("_rows").over(window.orderBy(order_col))
    tied_count = F.sum("_rows").over(window.orderBy(order_col).rangeBetween(0, 0))
    return running_count - tied_count, F.sum("_rows").over(window) - running_count


def with_ranks(
    df: DataFrame,
    value_col: str,
    desc_rank_col: str,
    asc_rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add descending and ascending ranks of `value_col`, partitioned by the non-null keys `within`.

    Ranks start at 1, ties share a rank and leave gaps, and nulls rank last in both directions.
    Rows are counted per value, values are ranked within narrow buckets in parallel, and only the
    bucket totals are accumulated in a single task.
    """
    salted = materialize(
        df.withColumn("_group", monotonically_increasing_id() % _TIE_GROUPS)
    )
    keyed = salted.withColumn("_value", coalesce(value_col, lit(0.0)))
    value_counts = (
        keyed.groupBy(*within, "_value", "_group")
        .agg(F.count(value_col).alias("_rows"))
        .withColumn("_range", _value_bucket(col("_value")))
    )
    bucket_key = [*within, "_range"]
    n_lower, n_higher = _count_rows_below_and_above(within, "_range")
    bucket_offsets = (
        value_counts.groupBy(*bucket_key)
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *bucket_key,
            n_lower.alias("_lower"),
            n_higher.alias("_higher"),
            (n_lower + n_higher + col("_rows")).alias("_total"),
        )
    )
    n_below, n_above = _count_rows_below_and_above(bucket_key, "_value")
    rank_offsets = value_counts.withColumns(
        {"_below": n_below, "_above": n_above}
    ).join(bucket_offsets, bucket_key)

    def to_rank(n_preceding: Column) -> Column:
        return when(col(value_col).isNull(), col("_total")).otherwise(n_preceding) + 1

    return keyed.join(rank_offsets, [*within, "_value", "_group"]).select(
        *df.columns,
        to_rank(col("_higher") + col("_above")).alias(desc_rank_col),
        to_rank(col("_lower") + col("_below")).alias(asc_rank_col),
    )


def get_top_n(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top `count` rows, numbered in `place`. Each task keeps only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), *df.columns
    )
