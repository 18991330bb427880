"""Run DuckDB SQL over sample tables, and compare results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tierfolio.sources.schemas import INPUT_TABLES


def run_sql(data_dir: str, statement: str, **table_overrides: pa.Table) -> pa.Table:
    """Run `statement` against the tables in `data_dir`, substituting any `table_overrides`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES.keys() - table_overrides.keys():
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not affect row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(actual_df: DataFrame, expected, absolute: float = 1e-9) -> None:
    """Assert that rows match an Arrow table, a Spark or pandas DataFrame, or a list of tuples."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    elif isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=absolute, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            raise AssertionError(
                f"{name} differs: {[(a, b) for a, b in pairs if a != b][:5]}"
            )
