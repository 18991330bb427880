"""Test HTML and ZIP ingestion queries against single-node reference parsers on the sample data."""

from collections import Counter
from functools import cache

import pyarrow as pa

from tests import by_hand
from tests.comparing import assert_same_rows, run_sql
from tierfolio.queries import curation, curation_sql, ingestion, ingestion_sql
from tierfolio.queries.forecasting_sql import PIVOT_RETURNS, SHRUNK_CORRELATION
from tierfolio.queries.portfolios_sql import DIM_USER_PROFILE


@cache
def delivered(data_dir, kind):
    return run_sql(data_dir, f"FROM landed_files WHERE kind = '{kind}'").to_pylist()


def parse_deliveries(data_dir, kind, parser, content_column):
    """Return all parsed rows with their ingestion dates, and the dates of rejected files."""
    results = [
        (parser(file[content_column]), file["ingestion_date"])
        for file in delivered(data_dir, kind)
    ]
    rows = [
        (*row, ingestion_date)
        for parsed, ingestion_date in results
        for row in parsed or []
    ]
    return rows, [
        (ingestion_date,) for parsed, ingestion_date in results if parsed is None
    ]


def constituents(data_dir):
    return parse_deliveries(data_dir, "page", by_hand.page_members, "content")


def factors(data_dir):
    return parse_deliveries(data_dir, "factor_zip", by_hand.factor_months, "payload")


def fundamentals(data_dir):
    constituent_keys = {
        (row[0], row[-1]) for row in constituents(data_dir)[0] if row[0]
    }
    parsed_rows, _ = parse_deliveries(
        data_dir, "fundamentals", by_hand.company_answers, "content"
    )
    valid_rows = {
        row for row in parsed_rows if row[9] and (row[0], row[-1]) in constituent_keys
    }
    return list(valid_rows), list(
        constituent_keys - {(row[0], row[-1]) for row in valid_rows}
    )


def expected_archive_bars(data_dir):
    tickers = (
        run_sql(data_dir, curation_sql.DIM_SECURITY)["ticker"].drop_null().unique()
    )
    archives = [
        (f["ingestion_date"], f["payload"]) for f in delivered(data_dir, "price_zip")
    ]
    return by_hand.parse_archive_bars(archives, tickers.to_pylist())


def test_constituents(spark, data_dir):
    assert_same_rows(
        ingestion.ingest_constituents(spark, data_dir), constituents(data_dir)[0]
    )


def test_factors(spark, data_dir):
    assert_same_rows(ingestion.ingest_factors(spark, data_dir), factors(data_dir)[0])


def test_fundamentals(spark, data_dir):
    valid_rows, unmatched_keys = fundamentals(data_dir)
    expected = [(*row, "ok") for row in valid_rows]
    expected += [
        (ticker, *[None] * 9, ingestion_date, "rejected")
        for ticker, ingestion_date in unmatched_keys
    ]
    assert_same_rows(ingestion.ingest_fundamentals(spark, data_dir), expected)


def test_row_and_reject_counts_per_reference_source(spark, data_dir):
    expected = []
    for source in (constituents, fundamentals, factors):
        row_counts, reject_counts = (
            Counter(row[-1] for row in rows) for rows in source(data_dir)
        )
        expected += [
            (source.__name__, day, row_counts[day], reject_counts[day])
            for day in row_counts | reject_counts
        ]
    assert_same_rows(ingestion.ingest_reference_sources(spark, data_dir), expected)


def test_archive_members(spark, data_dir):
    expected = [
        (file["file_id"], *member)
        for file in delivered(data_dir, "price_zip")
        for member in by_hand.archive_members(file["payload"])
    ]
    assert_same_rows(ingestion.expand_archives(spark, data_dir), expected)


def test_archive_bars(spark, data_dir):
    assert_same_rows(
        ingestion.ingest_price_archives(spark, data_dir),
        expected_archive_bars(data_dir),
    )


def enlarged_raw_tables(data_dir):
    new_rows_by_table = {
        "raw_constituents": constituents(data_dir)[0],
        "raw_fundamentals": fundamentals(data_dir)[0],
        "raw_factors": factors(data_dir)[0],
        "raw_history": expected_archive_bars(data_dir),
    }
    tables = {}
    for name, rows in new_rows_by_table.items():
        existing = run_sql(data_dir, f"FROM {name}")
        records = [dict(zip(existing.column_names, row, strict=True)) for row in rows]
        tables[name] = pa.concat_tables(
            [existing, pa.Table.from_pylist(records, existing.schema)]
        )
    for name, statement in {
        "raw_benchmark": ingestion_sql.INGEST_BENCHMARK_HISTORY,
        "raw_nightly": ingestion_sql.INGEST_NIGHTLY_BARS,
    }.items():
        tables[name] = run_sql(
            data_dir, f"FROM {name} UNION ALL BY NAME FROM ({statement})"
        )
    return tables


def test_full_refresh_publishes_twelve_tables_from_existing_and_new_raw_data(
    spark, data_dir
):
    expected = run_sql(
        data_dir,
        f"""
        WITH matrices AS ({SHRUNK_CORRELATION})
        SELECT table_name, 'curated' AS stage, n_rows FROM ({curation_sql.BUILD_STAR_SCHEMA})
        UNION ALL SELECT 'dim_user_profile', 'result', count(*) FROM ({DIM_USER_PROFILE})
        UNION ALL SELECT 'fact_tier_weights', 'result', count(*) FROM matrices
        UNION ALL SELECT 'fact_metrics', 'result', least(count(*), 6) FROM matrices
        UNION ALL SELECT 'fact_backtest', 'result', 6 * count(*) FROM ({PIVOT_RETURNS})
        WHERE complete AND price_date >= (SELECT min(rebal_date) FROM matrices)
        """,
        **enlarged_raw_tables(data_dir),
    )
    assert_same_rows(curation.full_refresh(spark, data_dir), expected)
