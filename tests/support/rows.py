"""Helpers for comparing results as multisets of rows."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.plans import collect_with_plan_check

_DUCKDB_TYPES = {
    "VARCHAR": pa.string(),
    "INTEGER": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us"),
}


def _row_sort_key(row):
    """Sort by non-float values first so that floating-point error does not change the row order between results."""
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        (0, value) if isinstance(value, float) else (1, 0.0) for value in row
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table, DuckDB relation or iterable to a sorted list of tuples."""
    result = (
        collect_with_plan_check(result) if isinstance(result, DataFrame) else result
    )
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    elif hasattr(result, "fetchall"):
        result = result.fetchall()
    return sorted(map(tuple, result), key=_row_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. If ``expected`` is a DuckDB relation, also check column names and types."""
    actual = (
        collect_with_plan_check(actual) if isinstance(actual, DataFrame) else actual
    )
    if hasattr(expected, "fetchall"):
        expected_types = [
            _DUCKDB_TYPES.get(str(type_name), str(type_name))
            for type_name in expected.types
        ]
        assert [(column.name, column.type) for column in actual.schema] == list(
            zip(expected.columns, expected_types)
        )
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if actual_row != expected_row
    ]
    mismatches = [
        pair
        for pair in mismatches
        if len(pair[0]) != len(pair[1]) or not all(map(_values_equal, *pair))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def evaluate_column_function(spark, func, schema, rows):
    """Apply a column function to each row of arguments and return the results in input order."""
    input_df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        value
        for (value,) in input_df.coalesce(1)
        .select(func(*map(F.col, input_df.columns)))
        .collect()
    ]
