"""Helpers for comparing results with each other and with the SQL definitions."""

import csv
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sponsorlens.definitions import definition
from sponsorlens.schema import INPUT_TABLES
from sponsorlens.sources.warehouse import Warehouse

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(source) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(
    source: str, statement: str, definition_name: str = "kpi_summary"
) -> list[tuple]:
    """Run a DuckDB statement with the named SQL definition available as a CTE, and return its rows."""
    with connect(source) as connection:
        return connection.sql(
            f"WITH {definition_name} AS ({definition(definition_name)}) FROM ({statement})"
        ).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding doubles so that summation order does not affect comparisons."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 8)
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def assert_matches_definition(
    result_df: DataFrame, definition_name: str, source: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL definition."""
    with connect(source) as connection:
        relation = connection.sql(definition(definition_name))
        types = [
            _SPARK_TYPE_NAMES.get(type_name, type_name)
            for type_name in (str(dtype).lower() for dtype in relation.types)
        ]
        expected_dtypes = list(zip(relation.columns, types))
        expected = to_multiset(relation.fetchall())
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} should be {expected_dtypes}"
    actual = to_multiset(result_df)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def read_csv_records(warehouse: Warehouse, name: str) -> list[list[str]]:
    """Read an exported dataset with Python's CSV reader, skipping header rows."""
    records = []
    for path in Path(warehouse.root, "csv", name).rglob("part-*"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += list(csv.reader(csv_file, strict=True))[1:]
    return records


def to_csv_fields(rows: Iterable[tuple]) -> list[list[str]]:
    """Convert rows to the string fields expected in a CSV export, with nulls as empty strings."""
    return [["" if value is None else str(value) for value in row] for row in rows]
