"""Tests for ingestion jobs on small inputs. All files, including corrupt ones, are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import dayofmonth

from tests.builders import (
    make_feed_row,
    bar,
    column,
    day,
    create_deliveries_df,
    create_df,
    make_constituents_html,
    members,
    table,
    make_zip_archive,
)
from tests.comparing import assert_same_rows
from tierfolio.plans import history, nightly, reference_data
from tierfolio.plans.reporting import DataError
from tierfolio.sources import archives, delimited
from tierfolio.sources.deliveries import (
    LINES_PER_CHUNK,
    scan_landing_folder,
    write_files,
)

PRICE_FILE = "<DATE>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>\n20240101,1,1,1,1,1"


def test_html_parsing_extracts_rendered_text_and_rejects_invalid_pages(spark, lake):
    page = """
    <!-- <table><tr><th>Symbol</th></tr></table> -->
    <TABLE summary="a > b"><thead><TR><th>GICS
      Sector</th><th><a href='x>y'>Symbol</a></th><th>GICS Sub&#45;Industry</th><th>Security</th>
    </TR></thead>
    <tr><td> </td><TD>ab.B\r\n</TD><td>a < b &lt;i&gt;</td>
    <td>Caf&eacute;&nbsp;&amp;amp; "\\",</td></tr>
    <tr><td>short</td></tr><tr></tr></TABLE>
    """
    invalid_pages = [
        None,
        "<h1>Slow down</h1>",
        make_constituents_html("A").replace("Security", "Name"),
    ]
    pages_df = create_deliveries_df(
        spark, "page", page + make_constituents_html("SECOND"), *invalid_pages
    )
    valid_df, rejected_df = reference_data.land_constituents(lake.raw, pages_df)
    assert_same_rows(
        valid_df.drop("ingestion_date"),
        [
            ("ab-B", 'Café\xa0&amp; "\\",', None, "a < b <i>"),
            (None, None, "short", None),
            (None,) * 4,
        ],
    )
    assert column(rejected_df, "reason", "file_id") == [
        "no_content",
        "no_table",
        "missing_header",
    ]


def test_reads_all_chunks_of_large_file(spark, lake):
    symbols = [f"T{i:05}" for i in range(2 * LINES_PER_CHUNK + 1)]
    result = reference_data.land_constituents(
        lake.raw, create_deliveries_df(spark, "page", make_constituents_html(*symbols))
    )
    assert column(result.rows, "ticker", "ticker") == symbols


def test_rerun_overwrites_only_its_partition_and_error_page_preserves_data(spark, lake):
    def ingest(page, ingestion_date):
        result = reference_data.land_constituents(
            lake.raw, create_deliveries_df(spark, "page", page, load=ingestion_date)
        )
        return (
            column(lake.raw.read("raw_constituents"), "ticker", "ticker"),
            result.rejects.count(),
        )

    assert ingest(make_constituents_html("A"), "2025-01-01") == (["A"], 0)
    assert ingest(make_constituents_html("B"), "2025-02-01") == (["A", "B"], 0)
    assert ingest("Slow down", "2025-02-01") == (["A", "B"], 1)
    assert ingest(make_constituents_html("C"), "2025-02-01") == (["A", "C"], 0)


def test_every_constituent_has_fundamentals_or_is_rejected(spark, lake):
    valid_line = 'A,"x, ""y""",,n/a,Infinity,1.5,,,USD,EQUITY,extra'
    lines = [
        "header",
        valid_line,
        valid_line,
        "",
        "B,s,i,1,1,1,1,1,USD,",
        "C",
        "X,s,i,1,1,1,1,1,USD,EQUITY",
    ]
    files_df = create_deliveries_df(spark, "fundamentals", "\r\n".join(lines), None, "")
    valid_df, rejected_df = reference_data.land_fundamentals(
        lake.raw, files_df, members(spark, *"AABCD", None)
    )
    assert_same_rows(
        valid_df,
        [("A", 'x, "y"', *[None] * 3, 1.5, None, None, "USD", "EQUITY", "2025-01-01")],
    )
    assert column(rejected_df, "ticker", "ticker") == ["B", "C", "D"]


def test_ingests_only_first_monthly_section_of_factor_file(spark, lake):
    text = b"\xe9dition\r\n\r\n2024011,9\r\n"
    text += b"\t202401 , 1, x,3\r\nnote\r\n202402\r\n \t\r\n202403,9,9,9,9"
    files = [
        make_zip_archive({"notes.txt": "202409,9", "a.CSV": text, "b.csv": "202409,9"}),
        make_zip_archive({"a.csv": "202404,1,2,3,4,5"}),
        *[make_zip_archive({"notes.txt": ""}), b"<html>", None],
    ]
    valid_df, rejected_df = reference_data.land_factors(
        lake.raw, create_deliveries_df(spark, "factor_zip", *files)
    )
    expected = [
        ("202401", 1, None, 3, None),
        ("202402", *[None] * 4),
        ("202404", 1, 2, 3, 4),
    ]
    assert_same_rows(valid_df.drop("ingestion_date"), expected)
    assert column(rejected_df, "file_id", "file_id") == [2, 3, 4]


def test_corrupt_archive_or_member_does_not_affect_others(spark):
    files = {
        "a.US.txt": "é\r\n",
        "b.us.txt": "",
        "c.us.txt": b"\xff",
        "d.us.txt": "intact",
        "e": "x",
    }
    corrupt_zip = make_zip_archive(files).replace(b"intact", b"broken")
    archives_df = create_deliveries_df(
        spark, "price_zip", corrupt_zip, corrupt_zip[:40], b"x" + corrupt_zip, b"", None
    )
    assert_same_rows(
        archives.expand_archives(archives_df).drop("ingestion_date"),
        [
            (0, "a.US.txt", "ok", "é\r\n"),
            (0, "b.us.txt", "empty", None),
            (0, "c.us.txt", "unreadable", None),
            (0, "d.us.txt", "unreadable", None),
            *[(file_id, None, "bad_archive", None) for file_id in (1, 2, 3, 4)],
        ],
    )


def test_matches_tickers_across_same_day_archives_and_writes_sorted_bars(spark, lake):
    unordered_csv = " <vol>,<Close>,low,high,open,date\r\n"
    unordered_csv += "7,NaN,,x,2,20240103\r\n1,1\r\n,,,,,20240230\r\n,5,,,,20240102"
    first_zip = make_zip_archive(
        {
            "x/a.b.us.txt": unordered_csv,
            "c.us.txt": PRICE_FILE,
            "e.us.txt": "<DATE>\n20240101",
        }
    )
    files_df = create_deliveries_df(
        spark, "price_zip", first_zip, make_zip_archive({"C.us.txt": PRICE_FILE})
    )
    ingested_df = history.land_price_archives(
        lake.raw, files_df, members(spark, "A-B", "C", "D", "E")
    )
    assert_same_rows(
        ingested_df.select("ticker", "open", "close", "volume"),
        [("A-B", 2, None, 7), ("A-B", None, 5, None)],
    )
    parquet_files = sorted(Path(lake.raw.path("raw_history")).glob("*/*.parquet"))
    assert [
        d.day for file in parquet_files for d in pq.read_table(file)["date"].to_pylist()
    ] == [2, 3]
    unmatched_df = spark.read.parquet(f"{lake.rejects_root}/history_symbols")
    assert_same_rows(
        unmatched_df.select("ticker", "status"), [("C", "collision"), ("D", "missing")]
    )
    with pytest.raises(DataError, match="no member"):
        history.land_price_archives(lake.raw, files_df, members(spark, "Z"))


def test_files_with_unsafe_paths_stay_under_root_and_are_all_read(spark, tmp_path):
    paths = ["../../a.us.txt", "_x/k=v/ b+c.US.TXT", "/é:%41.us.txt", "d.us.txt"]
    rows = [*((path, PRICE_FILE) for path in paths), ("twin/d.us.txt", "")]
    files_df = create_df(spark, "path string, content string", rows)
    write_files(files_df, f"{tmp_path}/my tree")
    assert [path.name for path in tmp_path.iterdir()] == ["my tree"]
    constituents_df = members(spark, "A", " B+C", "É:%41", "D")
    baseline_df = history.build_baseline(
        f"{tmp_path}/my tree", constituents_df, f"{tmp_path}/out", files_df
    )
    assert column(baseline_df, "ticker", "ticker") == [" B+C", "A", "É:%41"]


def test_scan_landing_folder_returns_deliveries(spark, tmp_path):
    files = {
        "page/2025-01-02/a b/x.html": b"\xc3\xa9",
        "price_zip/2025-01-03/y.zip": b"\xff",
        "z": b"z",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    page_path, archive_path, _ = files
    assert_same_rows(
        scan_landing_folder(spark, f"{tmp_path}/").drop("file_id"),
        [
            ("page", "2025-01-02", page_path, "é", None),
            ("price_zip", "2025-01-03", archive_path, None, b"\xff"),
        ],
    )


def test_promotes_pandas_staged_load_despite_quality_issues(
    spark, lake, tmp_path, caplog
):
    partition_dir = tmp_path / "ingestion_date=2025-01-01"
    partition_dir.mkdir()
    columns = {"Ticker": "A", "High": 1.0, "Low": 2.0, "Close": -1.0, "Volume": 7}
    pd.DataFrame(
        {"Date": pd.to_datetime(["2024-01-01"]).as_unit("ns"), **columns}
    ).to_parquet(partition_dir / "a")
    profile_df = history.promote_staged(lake.raw, str(tmp_path))
    assert_same_rows(profile_df, [("2025-01-01", 1, 1, day(1), day(1), 1, 1, 1)])
    expected_row = ("A", datetime(2024, 1, 1), None, 1.0, 2.0, -1.0, 7.0, "2025-01-01")
    assert_same_rows(lake.raw.read("raw_history"), [expected_row])
    assert "missing or empty in a load: ['open']" in caplog.text


def test_keeps_only_latest_benchmark_run_per_day(spark, lake):
    feed = [
        make_feed_row("SPY", "2001-01-01", "2025-01-10 01:00", close=1.0),
        make_feed_row("SPY", "2002-01-01", "2025-01-10 02:00", close=float("nan")),
        make_feed_row("spy", "2003-01-01", "2025-01-10 03:00"),
    ]
    ingested_df = history.land_benchmark_history(
        lake.raw, table(spark, "feed_bars", feed)
    )
    assert_same_rows(
        ingested_df.select("date", "close"), [(datetime(2002, 1, 1), None)]
    )
    with pytest.raises(DataError, match="no benchmark bar"):
        history.land_benchmark_history(lake.raw, table(spark, "feed_bars", feed[2:]))


def test_nightly_ingestion_is_incremental_and_idempotent(spark, lake):
    def ingest(feed):
        nightly.land_nightly_bars(
            lake.raw, table(spark, "feed_bars", feed), members(spark, "A\t", "B")
        )
        missing_df = spark.read.parquet(
            f"{lake.rejects_root}/{nightly.MISSING_TICKERS}"
        )
        bars_df = lake.raw.read("raw_nightly").withColumn("day", dayofmonth("date"))
        return column(bars_df, "day", "day"), column(
            missing_df.where("role = 'constituent'"), "ticker"
        )

    first_run = [
        make_feed_row("A", f"2025-01-{n:02}", "2025-01-10 01:00")
        for n in (4, 5, 5, 10, 11)
    ]
    second_run = [
        make_feed_row(ticker, "2025-01-09", "2025-01-10 02:00")
        for ticker in ("B", "b", "GLD")
    ]
    stale_run = [make_feed_row("A", "2024-01-01", "2025-01-10 03:00")]
    assert ingest(first_run[:2]) == ([5], ["B"])
    assert ingest(first_run) == ([5, 5, 10], ["B"])
    assert (
        ingest(second_run + stale_run)
        == ingest(first_run + second_run + stale_run)
        == ([5, 5, 9, 9, 10], [])
    )
    run_log_df = spark.read.parquet(f"{lake.raw.reports}/{nightly.RUN_LOG}")
    assert column(run_log_df, "status", "run_id") == ["ok", "ok", "failed"]
    assert column(run_log_df, "n_landed", "run_id") == [3, 2, 0]
    totals = spark.read.json(f"{lake.raw.reports}/nightly_bars.json").first()
    assert (totals.n_runs, totals.n_failed, totals.n_landed) == (3, 1, 5)


def test_scan_csv_treats_blank_first_line_as_header(spark, tmp_path):
    partition_dir = tmp_path / "ingestion_date=2025-01-02"
    partition_dir.mkdir()
    for i, text in enumerate(
        ["\nA\nB", " \r\n\r\nC\r\nC\r\n", "Ticker\n\nD", "\n\n", ""]
    ):
        (partition_dir / f"{i}.csv").write_bytes(text.encode())
    schema = {"ticker": "string", "ingestion_date": "string"}
    rows = delimited.scan_csv(
        spark, str(tmp_path), schema, delimited.NO_QUOTES
    ).collect()
    assert sorted(rows) == [(ticker, "2025-01-02") for ticker in "ABCCD"]


def test_csv_conversion_splits_only_on_line_feed_and_reports_counts(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_bytes(
        b'Ticker\r\nA\rB,,1\r\n\r\n"C"\r\n#D\n C\r\nC'
    )
    converted_df = history.convert_to_parquet(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out"
    )
    assert column(converted_df, "ticker", "ticker") == [" C", "#D", "A\rB", "C", "C"]
    totals = json.loads(
        (tmp_path / "out" / "_reports" / "converted_history.json").read_text()
    )
    assert (totals["n_rows"], totals["n_tickers"]) == (5, 4)


def test_rejects_oversized_archive_member_without_extracting(spark, monkeypatch):
    monkeypatch.setattr(archives, "MAX_MEMBER_BYTES", 10)
    payload = make_zip_archive({"a.us.txt": "small", "b.us.txt": "0" * 11})
    result_df = archives.expand_archives(
        create_deliveries_df(spark, "price_zip", payload)
    )
    assert column(result_df, "status", "member") == ["ok", "unreadable"]


def test_nightly_job_requires_constituents_snapshot(spark, lake):
    with pytest.raises(DataError, match="no snapshot"):
        nightly.land_nightly_bars(lake.raw, table(spark, "feed_bars"), members(spark))


def test_missing_ticker_backfill_uses_snapshot_as_of_ingestion_date(spark, lake):
    all_tickers = ("SPY", "AGG", "VXUS", "GLD", "BIL", "A")
    nightly_bars = [
        bar(ticker, day(1), None, load=f"2025-01-0{n}")
        for ticker in all_tickers
        for n in (2, 3)
    ]
    nightly_bars.append(bar("SPY", day(1), 1.0, load="2025-01-01"))
    snapshots_df = members(spark, " A", None, load="2025-01-02").union(
        members(spark, "B", load="2025-01-03")
    )
    missing_df = nightly.backfill_missing_tickers(
        lake.raw, table(spark, "raw_nightly", nightly_bars), snapshots_df
    )
    missing_tickers = column(missing_df, "ticker", "ingestion_date", "ticker")
    assert missing_tickers == ["AGG", "BIL", "GLD", "VXUS", "B"]
    assert not Path(
        lake.rejects_root, nightly.MISSING_TICKERS, "ingestion_date=2025-01-02"
    ).exists()
