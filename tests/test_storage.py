"""Tests for the raw zone, the catalog and the price store."""

import itertools
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import bar, column, day, create_df, members, table
from tests.comparing import assert_same_rows
from tierfolio import runtime
from tierfolio.operators import bars, joins, upsert
from tierfolio.operators.screener import Period
from tierfolio.plans.price_store import PriceStore
from tierfolio.plans.refresh import register_raw_tables
from tierfolio.sources import storage
from tierfolio.sources.raw_zone import get_ingestion_dates


def test_csv_round_trip_preserves_special_characters(spark, lake):
    # All strings of up to four characters from an alphabet that exercises CSV edge cases.
    texts = [
        "".join(t) for n in range(5) for t in itertools.product('a ,"\\\n#', repeat=n)
    ]
    text_cols = ("ticker", "company_name", "gics_sector", "gics_sub_industry")
    records = [
        {**dict.fromkeys(text_cols, text), "ingestion_date": "2025-01-01"}
        for text in [*texts, None, "\t商会\r\n"]
    ]
    constituents_df = table(spark, "raw_constituents", records)
    lake.raw.land(constituents_df, "raw_constituents")
    assert_same_rows(lake.raw.read("raw_constituents"), constituents_df)
    assert_same_rows(
        spark.table(lake.raw.register("raw_constituents")), constituents_df
    )


def test_reregistering_discovers_new_and_overwritten_partitions(spark, lake):
    def register_partitions():
        return register_raw_tables(lake.raw, ["raw_constituents"]).drop("table_name")

    assert register_partitions().isEmpty()
    lake.raw.land(members(spark, "A"), "raw_constituents")
    assert_same_rows(register_partitions(), [("ingestion_date=2025-01-01", 1)])
    lake.raw.land(
        members(spark, "A", None).union(members(spark, "B", load="2025-02-01")),
        "raw_constituents",
    )
    assert_same_rows(
        register_partitions(),
        [("ingestion_date=2025-01-01", 2), ("ingestion_date=2025-02-01", 1)],
    )


@pytest.mark.parametrize("load", ["../elsewhere", "20250101"])
def test_rejects_invalid_ingestion_date(spark, load):
    with pytest.raises(ValueError):
        get_ingestion_dates(members(spark, "A", load=load))


def test_publish_overwrites_only_target_table(spark, lake):
    lake.results.publish(members(spark, "KEPT"), "other")
    lake.results.publish(
        members(spark, "OLD", load="2020-01-01"), "result", ["ingestion_date"]
    )
    lake.results.publish(members(spark, "NEW"), "result", ["ingestion_date"])
    lake_with_new_db = replace(lake, database=f"{lake.database}_later")
    for warehouse in (lake.results, lake_with_new_db.results):
        tickers = [
            column(warehouse.read(name), "ticker") for name in ("other", "result")
        ]
        assert tickers == [["KEPT"], ["NEW"]]


def test_publish_rejects_table_name_registered_at_another_location(spark, lake):
    lake.results.publish(members(spark, "A"), "shared_name")
    with pytest.raises(ValueError, match="already stands for"):
        lake.curated.publish(members(spark, "B"), "shared_name")
    assert column(lake.results.read("shared_name"), "ticker") == ["A"]


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def create_store(spark, lake, history_bars, nightly_bars):
    store = PriceStore(lake.curated)
    store.rebuild(
        bars.union_sources(
            [table(spark, "raw_history", history_bars)],
            table(spark, "raw_nightly", nightly_bars),
        )
    )
    return store


def merge(store, *nightly_bars):
    nightly_df = table(store.warehouse.spark, "raw_nightly", nightly_bars)
    return store.merge(bars.nightly_candidates(nightly_df)).select(
        "year", "close", "daily_return", "change"
    )


def year_partition_path(store, year):
    return Path(store.folder.removeprefix("file:"), f"year={year}")


def list_year_files(store, year):
    return set(year_partition_path(store, year).iterdir())


def list_data_files(store):
    return set(storage.list_partition_files(store.warehouse.spark, store.folder))


def test_correction_recomputes_next_return_and_skips_unaffected_partitions(spark, lake):
    history_bars = [bar("A", "2020-06-01", 10.0)]
    nightly_bars = [bar("A", f"{year}-12-31", 20.0) for year in (2022, 2024, 2025)]
    store = create_store(spark, lake, history_bars, nightly_bars)
    unaffected_files = [list_year_files(store, year) for year in (2020, 2025)]
    batch = [
        bar("A", "2022-12-31", 5.0, run="2"),
        bar("A", "2020-06-01", 1.0),
        bar("B", "2023-01-01", 1.0),
    ]
    assert_same_rows(
        merge(store, *batch),
        [
            (2022, 5.0, -0.5, "update"),
            (2024, 20.0, 3.0, "update"),
            (2023, 1.0, None, "insert"),
        ],
    )
    assert [list_year_files(store, year) for year in (2020, 2025)] == unaffected_files
    assert merge(store, *batch).isEmpty() and merge(store).isEmpty()
    assert store.read().count() == 5


@pytest.mark.parametrize(
    "most_keys", [joins.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffle"]
)
def test_merge_finds_previous_close_of_inactive_tickers_including_corrections(
    spark, lake, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_keys)
    store = create_store(
        spark, lake, [], [bar(ticker, "2010-01-01", 1.0) for ticker in "AB"]
    )
    assert_same_rows(merge(store, bar("A", day(1), 3.0)), [(2024, 3.0, 2.0, "insert")])
    merge(store, bar("B", "2010-01-01", 2.0, run="2"))
    assert_same_rows(merge(store, bar("B", day(1), 3.0)), [(2024, 3.0, 0.5, "insert")])


def test_affected_rows_cover_only_batch_range_and_adjacent_rows(spark, lake):
    store = create_store(
        spark, lake, [bar(t, day(n), 1.0) for t in "ABC" for n in range(0, 40, 2)], []
    )
    batch_df = create_df(
        spark, "ticker string, price_date date", [("A", day(9)), ("B", day(20))]
    )
    affected_df = upsert.get_affected_rows(
        store.read(), upsert.get_ticker_date_ranges(batch_df)
    )
    expected = [
        (t, day(n)) for t, days in (("A", (8, 10)), ("B", (18, 20, 22))) for n in days
    ]
    assert_same_rows(affected_df.select(*bars.BAR_KEY), expected)


def test_merge_rewrites_only_files_with_stale_rows(spark, lake):
    store = create_store(spark, lake, [], [bar(ticker, day(1), 1.0) for ticker in "AB"])
    initial_files = list_data_files(store)
    merge(store, bar("A", day(1), 1.0, run="2"))
    assert list_data_files(store) == initial_files
    merge(store, bar("A", day(2), 2.0))
    (added_file,) = list_data_files(store) - initial_files
    merge(store, bar("A", day(2), 3.0, run="2"))
    assert initial_files < list_data_files(store) and added_file not in list_data_files(
        store
    )
    assert column(store.read(), "close", "close") == [1.0, 1.0, 3.0]


@pytest.mark.parametrize("days_apart", [1, 30])
def test_store_screening_period_matches_full_table(spark, lake, days_apart):
    store = create_store(
        spark, lake, [bar("A", day(n), 1.0) for n in range(-1500, 9, days_apart)], []
    )
    assert store.screening_period() == Period.of(store.read())


def test_late_arriving_older_run_does_not_overwrite_confirmed_bar(spark, lake):
    store = create_store(spark, lake, [], [bar("A", day(1), 10.0, run="1")])
    assert merge(store, bar("A", day(1), 10.0, run="3")).isEmpty()
    assert merge(store, bar("A", day(1), 99.0, run="2")).isEmpty()


def test_out_of_order_merges_match_full_rebuild(spark, lake):
    rng = random.Random(7)

    def generate_bars(count, days):
        closes = [None, 0.0, 1.0, 2.0, 3.0]
        return [
            bar(
                rng.choice("ABC"),
                day(rng.choice(days)),
                rng.choice(closes),
                run=rng.choice("123"),
            )
            for _ in range(count)
        ]

    history_bars = generate_bars(8, range(355, 380))
    batches = [
        generate_bars(15, range(start_day, start_day + 6))
        for start_day in (370, 356, 364, 361)
    ]
    store = create_store(spark, lake, history_bars, [])
    for batch in batches:
        merge(store, *batch)
    all_nightly_df = table(spark, "raw_nightly", itertools.chain(*batches))
    assert_same_rows(
        store.read(),
        bars.fact_prices(table(spark, "raw_history", history_bars), all_nightly_df),
    )


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_merge_interrupted_during_file_swap_loses_no_data(
    spark, lake, monkeypatch, moves
):
    store = create_store(
        spark, lake, [bar("OTHER", day(1), 7.0)], [bar("A", day(1), 0.5)]
    )
    allowed_moves = iter(range(moves))
    original_move = storage.move

    def move_or_raise(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    batch = [bar("A", day(1), 1.0, run="2"), bar("A", day(2), 2.0)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", move_or_raise)
        merge(store, *batch)
    merge(store, *batch)
    merge(store, bar("A", day(3), 3.0))
    merge(store, bar("A", day(4), 4.0))
    assert column(store.read(), "close", "close") == [1.0, 2.0, 3.0, 4.0, 7.0]
