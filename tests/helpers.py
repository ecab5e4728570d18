"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from burnish.sources.tables import SCHEMAS


def parametrize_queries(*queries):
    """Parametrize a test over `queries`, passing each as `query` and its output as the `result` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def read_rows(data_dir, table_name):
    """Read a table as a list of dicts, sorted by its first column."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def values(df, column=None):
    """Collect one column as a list, defaulting to the last column."""
    return [row[column or -1] for row in df.collect()]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(df, expected):
    """Assert that `df` has the expected rows in any order. Rows are tuples, or dicts where missing columns are null."""
    expected_rows = [
        tuple(map(row.get, df.columns)) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{df.columns}\n got {actual_row}\nwant {expected_row}"


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.dtypes == [
        (field.name, from_arrow_type(field.type, True).simpleString())
        for field in expected.schema
    ]
    assert_rows(df, expected.to_pylist())
