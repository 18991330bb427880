from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.builders import column, create_df, parse_utc
from tierfolio.functions import dates, numeric, text, tickers

CASES = {
    tickers.canonical_ticker: {"ABC.B": "ABC-B", "abc": "abc", None: None},
    tickers.match_key: {
        "ABC.B": "ABCB",
        "abc-b.us": "ABCB",
        "ABCB": "ABCB",
        " a.US.b": " AB",
    },
    tickers.file_symbol: {"x y/1/abc.b.US.txt": "abc.b", "abc.us.txt": "abc"},
    tickers.is_price_file: {
        "a/B.US.TXT": True,
        "b.us.txt.bak": False,
        "b.us.txt\n": False,
    },
    tickers.role: {"SPY": "benchmark", "GLD": "asset_class", "spy": "constituent"},
    text.strip: {"\t a b\r\n": "a b", "\xa0a": "\xa0a"},
    numeric.parse_number: {
        **{" -1.5e2 ": -150.0, ".5": 0.5, "+5.": 5.0},
        **dict.fromkeys(
            ["", "-", "n/a", "NaN", "Infinity", "1e999", "1f", "0x1p3", "1,5", None]
        ),
    },
    dates.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-1-5", "2025", "2025-01-05 x", "0000-01-01", "", None]
        ),
    },
    dates.parse_compact_date: {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(
            ["20251301", "2025011", "202501011", " 20250101", "20250101\n", None]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    input_df = create_df(spark, "text string", [(value,) for value in CASES[function]])
    result_df = input_df.select(function(col("text")).alias("result"))
    assert column(result_df, "result") == list(CASES[function].values())


def test_local_day_uses_exchange_time_zone(spark):
    rows = [
        (parse_utc("2025-03-09 15:00"), "Asia/Tokyo"),
        (parse_utc("2025-03-10 03:59"), "America/New_York"),
        (parse_utc("1969-12-31 23:59:59"), "UTC"),
    ]
    result_df = create_df(spark, "at timestamp_ltz, zone string", rows).select(
        dates.local_day(col("at"), col("zone")).alias("day")
    )
    assert column(result_df, "day") == [
        date(2025, 3, 10),
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]


def test_utc_stamp_ignores_session_time_zone_dst_gap(spark):
    runs_df = create_df(
        spark,
        "at timestamp_ltz",
        [(parse_utc("2025-03-09 02:30:07"),), (parse_utc("2025-01-01"),)],
    )
    result_df = runs_df.select(dates.utc_stamp(col("at")).alias("stamp"))
    assert column(result_df, "stamp") == ["20250309T023007Z", "20250101T000000Z"]
