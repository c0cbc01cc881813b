"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewell.plans.sql import expected_result_sql
from tests.builders import TABLE_SCHEMAS


def run_sql(dataset_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(dataset_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding differences cannot change the order."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )

    def sort_key(row: tuple) -> list:
        values = (row[index] for index in column_order)
        return [
            (0,) if value is None else (1,) if value != value else (2, value)
            for value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    query: Callable, dataset_dir: str | Path, result: pa.Table
) -> None:
    free_text_columns = [name for name in result.column_names if name == "decode_error"]
    assert_same_rows(
        result.drop_columns(free_text_columns),
        run_sql(dataset_dir, expected_result_sql(query)),
    )


def run_concurrently(
    workload: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run small Spark workloads concurrently, since each alone leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(workload, name) for name in names}
