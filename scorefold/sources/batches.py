"""Convert between Arrow record batches and Python rows that each hold a file or a block of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

_ROWS_PER_BATCH = 64


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples, converting one at a time because rows are large."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(scalar.as_py() for scalar in row)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into small record batches. Columns missing from a row are set to null."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def pad_to_schema(
    table: pa.Table, schema: pa.Schema, **constants: object
) -> list[pa.RecordBatch]:
    """Convert a table to record batches with a wider schema, filling missing columns with ``constants`` or nulls."""
    columns = [
        (
            table[field.name]
            if field.name in table.column_names
            else pa.repeat(pa.scalar(constants.get(field.name), field.type), len(table))
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema).to_batches()
