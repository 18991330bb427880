"""Skew-resistant joins that avoid sending all rows for a hot key to a single task.

Adaptive query execution (AQE) can split a skewed partition only on the left side of a left join,
and only directly after a shuffle. These joins do not rely on AQE.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tierfolio.runtime import spread

# Broadcasting this many short keys uses a few tens of megabytes per executor.
MAX_BROADCAST_KEYS = 500_000
HOT_KEY_ROWS = 1000
# Keys outside the top 100 each account for under 1% of the rows and are not salted.
_MAX_HOT_KEYS = 100
_SALTS = 64


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the most frequent non-null values of `key` that have over `HOT_KEY_ROWS` rows."""
    counts = (
        rows.dropna(subset=key).groupBy(key).count().filter(col("count") > HOT_KEY_ROWS)
    )
    return [row[key] for row in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def _salt(
    skewed: DataFrame, other: DataFrame, key: str, hot: Sequence, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows in `skewed` and replicate matching rows in `other` for every salt."""
    is_hot = col(key).isin(hot)
    # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
    row_salt = pmod(xxhash64(spark_partition_id(), *skewed.columns), lit(_SALTS))
    salt_values = sequence(lit(0), when(is_hot, _SALTS - 1).otherwise(0))
    return (
        skewed.withColumn(salt_col, when(is_hot, row_salt).otherwise(0).cast("int")),
        other.withColumn(salt_col, explode(salt_values)),
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: Sequence = (),
    hot_right: Sequence = (),
) -> DataFrame:
    """Compute `left.join(right, key, "left")`, salting each side's keys from `find_hot_keys`."""
    if not hot_left and not hot_right:
        return left.join(right, key, "left")

    left, right = _salt(left, right, key, list(hot_left), "_left_salt")
    right, left = _salt(right, left, key, list(hot_right), "_right_salt")
    join_keys = [key, "_left_salt", "_right_salt"]
    joined = spread(left, *join_keys).join(
        right.withColumn("_found", lit(True)), join_keys, "left"
    )
    # A key that is hot on the right always has a match, so its unmatched replicas can be dropped.
    is_unmatched_replica = col(key).isin(list(hot_right)) & col("_found").isNull()
    return joined.filter(~is_unmatched_replica.eqNullSafe(True)).drop(
        *join_keys[1:], "_found"
    )


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to narrow `keys` if their row count bound, `max_rows`, is small enough."""
    return broadcast(keys) if max_rows <= MAX_BROADCAST_KEYS else keys


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` appears in `keys`, which must be distinct.

    Small key sets are broadcast to avoid shuffling `rows`. Larger ones use a salted join.
    """
    keys = keys.select(key)
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), key, "left_semi").select(*rows.columns)
    flagged_keys = keys.withColumn("_wanted", lit(True))
    joined = salted_left_join(
        rows, flagged_keys, key, hot_left=find_hot_keys(rows, key)
    )
    return joined.filter("_wanted").select(*rows.columns)
