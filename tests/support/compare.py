"""Compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidemark.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(
    sql: str, data_dir: Path | str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on the tables in ``data_dir`` and return Spark-style dtypes and the rows."""
    with duckdb.connect(config={"memory_limit": "3GB"}) as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert actual[len(expected) :] == expected[len(actual) :]


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = ["" if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected
