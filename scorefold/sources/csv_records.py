"""The CSV parser shared by files and archives of any size.

A record ends at a line ending outside quotes, a quote opens a quoted field only at the start of the field, and blank
lines are skipped. These functions run inside tasks, on one block of text at a time.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv

# Target sizes of a block that is parsed at once, and of a single value in a staged table.
BLOCK_BYTES = 4 * 2**20
CELL_BYTES = 16 * 2**10

_MAX_FIELD_LENGTH = 2**31 - 1
# Matches text in which every quoted field is closed.
_CLOSED_FIELDS_PATTERN = re.compile(
    rb'(?:[^"]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+'
)


def ends_in_quotes(text: bytes) -> bool:
    """Return whether the text ends inside a quoted field, assuming it starts at a record boundary."""
    return not _CLOSED_FIELDS_PATTERN.fullmatch(text)


def find_last_record_end(text: bytes) -> int:
    """Return the offset just past the last unquoted line feed, or 0 if there is none."""
    closed_until = len(text)
    while line_end := text.rfind(b"\n", 0, closed_until) + 1:
        closed_until = _CLOSED_FIELDS_PATTERN.match(text, 0, line_end).end()
        if closed_until == line_end:
            break
    return line_end


def _parse_fields(record: str) -> list[str]:
    csv.field_size_limit(_MAX_FIELD_LENGTH)
    return next(csv.reader(io.StringIO(record, newline="")), [])


def split_header(chunks: Iterable[bytes]) -> tuple[list[str], Iterator[bytes]]:
    """Return the headers of chunked CSV text and an iterator over the remaining chunks. Blank input has no headers."""
    chunks, buffer = iter(chunks), b""
    for chunk in chunks:
        buffer = (buffer + chunk).removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
        if b"\n" in buffer:
            break
    header_line, _, rest = buffer.partition(b"\n")
    if b"\r" in header_line.rstrip(b"\r") or ends_in_quotes(header_line):
        raise ValueError("the headings are not one line that ends in LF or CRLF")
    return _parse_fields(header_line.decode(errors="replace")), chain([rest], chunks)


def iter_record_blocks(
    chunks: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Combine chunks into blocks of about ``block_bytes`` that each end at a record boundary."""
    buffer, flush_threshold = bytearray(), block_bytes
    for chunk in chunks:
        if len(buffer) >= flush_threshold:
            if record_end := find_last_record_end(buffer):
                yield bytes(buffer[:record_end])
                del buffer[:record_end]
            flush_threshold = max(block_bytes, 2 * len(buffer))
        buffer += chunk
    if buffer:
        yield bytes(buffer)


def parse_block(
    block: bytes, num_columns: int, positions: Mapping[str, int]
) -> pa.Table:
    """Parse the selected columns from complete records of ``num_columns`` fields, padding short records with nulls."""
    ragged_rows: dict[int, list[str]] = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 2] = _parse_fields(row.text)
        return "skip"

    block = block if block.isascii() else block.decode(errors="replace").encode()
    # Close any unterminated quoted field so that its trailing line break is not treated as a record terminator.
    csv_bytes = (
        ",".join(map(str, range(num_columns))).encode()
        + b"\n"
        + block
        + b'"' * ends_in_quotes(block)
    )
    column_types = {str(position): pa.string() for position in positions.values()}
    table = arrow_csv.read_csv(
        pa.BufferReader(csv_bytes),
        arrow_csv.ReadOptions(use_threads=False, block_size=len(csv_bytes) + 1),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            include_columns=list(column_types), column_types=column_types
        ),
    ).rename_columns(list(positions))
    if not ragged_rows:
        return table
    ragged_columns = [
        [row[i] if i < len(row) else None for row in ragged_rows.values()]
        for i in positions.values()
    ]
    ids = np.concatenate(
        [
            np.setdiff1d(np.arange(len(table) + len(ragged_rows)), list(ragged_rows)),
            list(ragged_rows),
        ]
    )
    return pa.concat_tables(
        [table, pa.table(ragged_columns, schema=table.schema)]
    ).take(np.argsort(ids))
