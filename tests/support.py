"""Test helpers for locating test data, running reference SQL and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from rollbook.crosscheck import build_crosscheck_sql


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted ascending with nulls first."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def query(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_path.stem)
    return connection.sql(sql)


def crosscheck_rows(name: str, data_dir: str) -> list[dict]:
    return query(build_crosscheck_sql(name), data_dir).to_arrow_table().to_pylist()


def crosscheck_frame(name: str, data_dir: str) -> pd.DataFrame:
    return query(build_crosscheck_sql(name), data_dir).df()


def assert_same_rows(
    actual: Iterable[Mapping], expected: Iterable[Mapping], tolerance: float = 1e-7
) -> None:
    """Assert that the rows match in any order, with identical column order and floats within ``tolerance``."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }

    def non_float_key(row: Mapping) -> tuple:
        return _sort_key(
            [value for name, value in row.items() if name not in float_columns]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key),
        sorted(expected, key=non_float_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)
