"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.plans.schemas import SOURCE_SCHEMAS

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
    "integer[]": "array<int>",
    "varchar[]": "array<string>",
}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(source_dir, f"{table}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, optionally selecting only ``columns``."""
    return _in_order((df.select(*columns) if columns else df).collect())


def list_data_files(directory: str) -> set[Path]:
    """List data files recursively, asserting that some exist. Rewritten files get new names."""
    files = set(Path(directory.removeprefix("file:")).rglob("part-*"))
    assert files, f"no data files in {directory}"
    return files


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that ``df`` matches the schema and rows of a DuckDB query; return the row count."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in duckdb_types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)


def _in_order(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 4) if isinstance(value, float) else value for value in row
        )
        return [(v is not None, repr(v) if isinstance(v, list) else v) for v in rounded]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
