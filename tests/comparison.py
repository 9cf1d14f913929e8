"""Helpers for running DuckDB reference queries and comparing their results with Spark's."""

from __future__ import annotations

import io
import math
from bisect import bisect_left, bisect_right
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Register each Parquet table in ``data_dir`` as a DuckDB view and return the query's rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_spark_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, keeping timestamps timezone-aware regardless of the local zone."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: list[dict], expected: list[dict], check_order: bool = False
) -> None:
    """Assert that row counts, columns and values match, within a tolerance for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not check_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def compute_roc_auc(rows: list[dict], label_column: str) -> float:
    """Compute ROC AUC over labeled rows: the probability that a positive outscores a negative."""
    negatives = sorted(row["score"] for row in rows if row[label_column] is False)
    positives = [row["score"] for row in rows if row[label_column]]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def without(rows: list[dict], *columns: str) -> list[dict]:
    """Return the rows with the given columns dropped."""
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> list[str]:
    return [_to_sortable_string(row[name]) for name in sorted(row)]


def _to_sortable_string(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.5e}"
    if isinstance(value, Decimal):
        return f"{value + 0:.4f}"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).isoformat()
    return repr(value)
