import pytest

from tests.builders import create_df
from tests.comparing import assert_same_rows
from tierfolio.operators import joins
from tierfolio.operators.joins import HOT_KEY_ROWS, find_hot_keys, salted_left_join


def test_hot_keys_exceed_threshold_and_exclude_nulls(spark):
    keys = ["hot", None] * (HOT_KEY_ROWS + 1) + ["warm"] * HOT_KEY_ROWS
    assert find_hot_keys(
        create_df(spark, "key string", zip(keys, strict=True)), "key"
    ) == ["hot"]


@pytest.mark.parametrize(
    ("hot_left", "hot_right"),
    [
        (["both", "left"], []),
        ([], ["both", "right"]),
        (["both", "left"], ["both", "right"]),
    ],
)
def test_salted_join_matches_unsalted_left_join(spark, hot_left, hot_right):
    def create_join_input(side):
        keys = ["both", side, "cold", f"cold {side}", None]
        rows = [(key, value) for key in keys for value in (1, 1, 2, None)]
        return create_df(spark, f"key string, from_{side} int", rows).repartition(3)

    left_df = create_join_input("left")
    right_df = create_join_input("right")
    result_df = salted_left_join(left_df, right_df, "key", hot_left, hot_right)
    assert_same_rows(result_df, left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "salted"]
)
def test_filter_by_keys_preserves_duplicates(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    matched_rows = [(1, "hot")] * (HOT_KEY_ROWS + 1) + [(2, "cold")]
    unmatched_rows = [(3, "unwanted")] * (HOT_KEY_ROWS + 1) + [(4, None)]
    df = create_df(spark, "value int, key string", matched_rows + unmatched_rows)
    keys_df = create_df(
        spark, "key string", [("hot",), ("cold",), ("absent",), (None,)]
    )
    assert_same_rows(joins.filter_by_keys(df, keys_df, "key"), matched_rows)
