"""Join helpers that choose a strategy by table size. Size affects the plan, never the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tierfolio.runtime import materialize, task_count

# Broadcast threshold in rows: a few tens of megabytes for a narrow table.
BROADCAST_ROWS = 1_000_000
# Approximate row count, estimated from a sample, at which a key is considered hot.
HOT_KEY_ROWS = 10_000
_SAMPLED_ROWS_OF_A_HOT_KEY = 50
# Any key beyond this limit accounts for less than 0.1% of the rows.
_MOST_HOT_KEYS = 1000
# Bloom filter size in 64-bit words. Above 32 keys per word, the false positive rate is too high.
_FILTER_WORDS = 1_000_000
MOST_FILTERED_KEYS = 32 * _FILTER_WORDS


def with_join_hint(table: DataFrame, size: float | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow `table` if it is small, or a sort-merge hint otherwise.

    Intended for joins without hot keys. If `size` is omitted, the table is materialized and
    counted. For a table of arrays, pass their total length.
    """
    table, can_broadcast = _check_broadcastable(table, size)
    return broadcast(table) if can_broadcast else table.hint("merge")


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "inner",
    size: float | None = None,
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a narrow `table` with few rows per key.

    A small table is broadcast, as in `with_join_hint`. Otherwise hot keys are salted to spread
    their rows across all tasks, and the matching `table` rows are replicated for each salt.
    """
    table, can_broadcast = _check_broadcastable(table, size)
    if can_broadcast:
        return rows.join(broadcast(table), list(keys), how)

    fraction = min(_SAMPLED_ROWS_OF_A_HOT_KEY / HOT_KEY_ROWS, 1.0)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_counts = counts.filter(col("count") >= fraction * HOT_KEY_ROWS).orderBy(
        desc("count")
    )
    hot_keys = materialize(
        hot_counts.limit(_MOST_HOT_KEYS).select(*keys, lit(True).alias("_salt"))
    )
    num_salts = when(col("_salt"), task_count(rows.sparkSession)).otherwise(1)
    salted, replicated = (
        side.join(broadcast(hot_keys), list(keys), "left").withColumn("_salt", salt)
        for side, salt in (
            (rows, spark_partition_id() % num_salts),
            (table, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_texts(
    texts: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "inner",
    size: float | None = None,
) -> DataFrame:
    """Inner, left or anti join wide rows to a narrow `table` that matches only some of them.

    A small table is broadcast, as in `with_join_hint`. For a larger table, a fixed-size Bloom
    filter is broadcast instead, and only the texts that pass it are shuffled. Above
    `MOST_FILTERED_KEYS`, the filter is skipped and all texts are shuffled.
    """
    table, can_broadcast = _check_broadcastable(table, size)
    if can_broadcast:
        return texts.join(broadcast(table), list(keys), how)
    if table.count() > MOST_FILTERED_KEYS:
        return texts.join(table.hint("merge"), list(keys), how)

    word_index, mask = _bloom_filter_bits(
        *(col(key).cast(table.schema[key].dataType) for key in keys)
    )
    bloom = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask)
    candidates, unmatched = (
        texts.join(broadcast(bloom), might_match, join_type)
        for join_type in ("semi", "anti")
    )
    joined = candidates.join(table.hint("merge"), list(keys), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _bloom_filter_bits(*keys: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for `keys` and a mask of three bit positions in it."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    return word_index, bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _check_broadcastable(
    table: DataFrame, size: float | None
) -> tuple[DataFrame, bool]:
    if size is None:
        table = materialize(table)
        size = table.count()
    return table, size <= BROADCAST_ROWS
