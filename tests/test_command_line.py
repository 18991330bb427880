"""End-to-end CLI tests of the data lake lifecycle, simulating a new session for each step."""

import os
import uuid
from pathlib import Path

import pytest

from tests.builders import write_input_file
from tests.comparing import assert_same_rows, run_sql
from tierfolio.cli import REPORTS, STREAMS, main
from tierfolio.operators.bars import PRICE_COLUMNS
from tierfolio.plans.lake import Lake
from tierfolio.queries import curation_sql, ingestion_sql, screening_sql
from tierfolio.queries.listing import all_queries


def run(*args, lake=None):
    lake_args = (
        ["--lake", lake, "--database", f"session_{uuid.uuid4().hex}"] if lake else []
    )
    main([str(arg) for arg in (*args, *lake_args)])


@pytest.fixture(scope="module")
def root(spark, small_data, tmp_path_factory):
    """Build a curated and modelled lake at a relative path that contains a space."""
    root = os.path.relpath(tmp_path_factory.mktemp("lake") / "my lake")
    run("import-raw", "--data", small_data, lake=root)
    run("curate", lake=root)
    run(
        "model", "--data", small_data, "--purge-labels", "--execution-lag", 1, lake=root
    )
    return root


def test_list_prints_one_line_per_query(capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())


def test_query_writes_full_result(spark, small_data, tmp_path):
    run("query", "top_losers", "--data", small_data, "--output", tmp_path / "out")
    expected = run_sql(small_data, screening_sql.TOP_LOSERS)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_invalid_input_exits_with_error_message(spark, tmp_path):
    write_input_file(tmp_path, "feed_bars", [])
    with pytest.raises(SystemExit, match="no benchmark bar"):
        run("land-benchmark", "--data", tmp_path, lake=tmp_path / "lake")
    with pytest.raises(SystemExit, match="fact_backtest has not been published"):
        run("report", "kpis", lake=tmp_path / "lake")


@pytest.mark.parametrize("report", REPORTS)
def test_reports_read_published_tables(spark, root, tmp_path, report):
    run(
        "report",
        report,
        "--tier",
        "aggressive",
        "--output",
        tmp_path / "out",
        lake=root,
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_nightly_cycle_is_idempotent(spark, root, small_data):
    for _ in range(2):
        run("nightly", "--data", small_data, lake=root)
    lake = Lake.under(spark, str(root), f"reader_{uuid.uuid4().hex}")
    expected_raw_sql = (
        f"FROM raw_nightly UNION ALL BY NAME FROM ({ingestion_sql.INGEST_NIGHTLY_BARS})"
    )
    assert_same_rows(
        lake.raw.read("raw_nightly"), run_sql(small_data, expected_raw_sql)
    )
    expected = run_sql(small_data, curation_sql.NIGHTLY_SCREENER_REFRESH)
    assert_same_rows(lake.published("fact_stock_screener"), expected)
    assert lake.published("fact_prices").columns == list(PRICE_COLUMNS)


def test_ingests_landing_files_into_raw_zone(spark, small_data, tmp_path):
    landing_dir = tmp_path / "landing"
    root = tmp_path / "lake"
    for file in run_sql(small_data, "FROM landed_files").to_pylist():
        path = Path(landing_dir, file["path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["payload"] or (file["content"] or "").encode())
    run("land-sources", "--landing", landing_dir, lake=root)
    run("land-archives", "--landing", landing_dir, lake=root)
    run(
        "land-tree",
        "--tree",
        landing_dir / "history",
        "--date",
        "2026-01-01",
        lake=root,
    )
    raw_zone = Lake.under(spark, str(root)).raw
    assert (
        not raw_zone.read("raw_fundamentals").isEmpty()
        and not raw_zone.read("raw_factors").isEmpty()
    )
    assert raw_zone.read("raw_history").select("ingestion_date").distinct().count() == 2


@pytest.mark.parametrize("stream", [name for name in STREAMS if name != "ingest"])
def test_streams_start_on_an_empty_lake(spark, small_data, tmp_path, capsys, stream):
    run("stream", stream, "--data", small_data, lake=tmp_path)
    assert capsys.readouterr().out.count("\n|") > 1
