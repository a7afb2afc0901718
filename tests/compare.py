"""Helpers for comparing Spark results with DuckDB query results and plain Python rows."""

import datetime
import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linkrank.sources.tables import SCHEMAS


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables of a crawl."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_part_files(folder: Path) -> list[str]:
    """Return the contents of each part file directly under ``folder``."""
    return [part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*"))]


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return midnight on Monday 2025-03-03 plus ``seconds``, as naive UTC to match ``collect_rows``."""
    return datetime.datetime(2025, 3, 3) + datetime.timedelta(seconds=seconds)


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        (True, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted
