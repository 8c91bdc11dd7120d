"""Resolve columns by header, and merge files with different headers into one table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.operators.relational import MissingColumnsError, collect_bounded

# Takes a file's headers and returns the position of each column to read, keyed by column name.
ColumnBinder = Callable[[Sequence[str]], dict[str, int]]

SOURCE_FILE_COLUMN = "_source_file"
# Intermediate format for rows with arbitrary columns. Each file also emits a row with only ``columns`` set.
DYNAMIC_COLUMN_FIELDS = {
    "columns": pa.list_(pa.string()),
    "cells": pa.map_(pa.string(), pa.string()),
}

# The column limit of an Excel worksheet.
_MAX_COLUMNS = 16_384


def by_heading(wanted: Mapping[str, str], headings: Sequence[str]) -> dict[str, int]:
    """Map each column name in ``wanted`` to the position of the first exact match for its header."""
    if missing := [header for header in wanted.values() if header not in headings]:
        raise MissingColumnsError(f"missing headings: {', '.join(missing)}")
    return {name: headings.index(header) for name, header in wanted.items()}


def every_heading(headings: Sequence[str]) -> dict[str, int]:
    """Map every non-empty header to its position. Duplicate headers get the suffixes ``.1``, ``.2`` and so on."""
    positions: dict[str, int] = {}
    for position, header in enumerate(headings):
        if header:
            names = (f"{header}.{suffix}" if suffix else header for suffix in count())
            available = (
                name
                for name in names
                if name not in positions and (name == header or name not in headings)
            )
            positions[next(available)] = position
    return positions


def to_cell_map(table: pa.Table) -> pa.Table:
    """Convert a table of strings to a single map column, ``cells``, from column name to value."""
    n_rows, n_cols = table.shape
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    keys = pa.array(table.column_names).take(np.tile(np.arange(n_cols), n_rows))
    values = column_major.take(
        np.arange(n_rows * n_cols).reshape(n_cols, n_rows).T.ravel()
    )
    return pa.table(
        {
            "cells": pa.MapArray.from_arrays(
                np.arange(n_rows + 1, dtype=np.int32) * n_cols, keys, values
            )
        }
    )


def expand_cell_map(df: DataFrame, source_col: str) -> DataFrame:
    """Expand staged ``DYNAMIC_COLUMN_FIELDS`` rows into their source and all files' columns, in first-seen order."""
    order_df = df.select(source_col, F.posexplode("columns").alias("place", "name"))
    order_df = (
        order_df.groupBy("name")
        .agg(F.min(F.struct(source_col, "place")).alias("first"))
        .select("first", "name")
    )
    names = [
        name
        for _, name in sorted(
            collect_bounded(order_df, _MAX_COLUMNS, "The list of columns")
        )
    ]
    columns = (F.try_element_at("cells", F.lit(name)).alias(name) for name in names)
    return df.filter(F.isnotnull("cells")).select(
        F.col(source_col).alias(SOURCE_FILE_COLUMN), *columns
    )
