import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.comparing import assert_same_rows
from tierfolio.llm import joins


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_distributes_hot_key_and_preserves_rows(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "task_count", lambda _: 32)
    join_key = when(col("id") % 4 > 0, 0).when(col("id") > 0, col("id"))
    skewed_df = spark.range(80_000, numPartitions=32).select(
        join_key.alias("key"), "id"
    )
    lookup_df = spark.range(0, 80_000, 8).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        result = joins.skew_aware_join(
            skewed_df, lookup_df, "key", how=how, size=math.inf
        )
        partition_ids = (
            result.where("key = 0")
            .select(spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
        assert partition_ids.value_counts(normalize=True).max() < 0.4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_same_rows(result, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "most_keys", [joins.MOST_FILTERED_KEYS, 0], ids=["filter", "shuffle"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_texts_is_unaffected_by_filter_false_positives(
    spark, monkeypatch, how, most_keys
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 16)
    monkeypatch.setattr(joins, "MOST_FILTERED_KEYS", most_keys)
    join_key = nullif(col("id") % 1500, lit(0))
    texts_df = spark.range(2000).select(
        join_key.cast("int").alias("key"), F.hex("id").alias("text")
    )
    lookup_df = spark.range(0, 2000, 5).select(
        join_key.alias("key"), col("id").alias("value")
    )
    result = joins.join_texts(texts_df, lookup_df, "key", how=how, size=math.inf)
    assert_same_rows(result, texts_df.join(lookup_df, "key", how))
