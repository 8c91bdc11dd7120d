"""Profiling statistics for stored tables, used to sanity-check loads and exports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import starmap
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.sources.cells import literal_column


def profile_table(df: DataFrame, table_name: str, *extra_aggs: Column) -> DataFrame:
    """Return one row with the table name, its column, row and null cell counts, and any extra aggregates."""
    row_count = F.count("*")
    column_count = len(df.columns)
    non_null_count = reduce(
        add, (F.count(literal_column(column)) for column in df.columns)
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column_count).alias("column_count"),
        row_count.alias("row_count"),
        (row_count * column_count - non_null_count).alias("null_cells"),
        *extra_aggs,
    )


def _column_stats_agg(
    df: DataFrame, start_index: int, string_metric: Callable[[Column], Column]
) -> Column:
    """Build an aggregate expression with statistics for each column from ``start_index`` onwards."""

    def build_column_stats(name: str, type_name: str) -> Column:
        column = literal_column(name)
        value = string_metric(column) if type_name == "string" else column
        counts = F.count("*"), F.count_if(column.isNull())
        return F.struct(
            F.lit(name), F.lit(type_name), *counts, F.sum(value.cast("double"))
        )

    fields = "column_name string, inferred_type string, row_count long, missing_cells long, value_total double"
    return (
        F.array(*starmap(build_column_stats, df.dtypes[start_index:]))
        .cast(f"array<struct<{fields}>>")
        .alias("columns")
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column, with its type, null count and, for numeric columns, its sum."""
    stats_df = df.agg(_column_stats_agg(df, 0, lambda _: F.lit(None)))
    return stats_df.select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    ).drop("row_count")


def profile_columns_by_file(df: DataFrame, table_name: str) -> DataFrame:
    """Profile columns per source file (the first column), including row counts. Strings are summed by length."""
    stats_df = df.groupBy(df[0].alias("file_id")).agg(
        _column_stats_agg(df, 1, F.length)
    )
    return stats_df.select(
        F.lit(table_name).alias("table_name"), "file_id", F.inline("columns")
    )
