"""Read CSV extracts from many ZIP archives, decompressing and validating each archive once.

An archive that fits in one block is parsed and filtered by the task that decompresses it. Decompression is not
splittable, so for a larger archive that task only decompresses the text and splits it into chunks at record
boundaries. Spark then redistributes the chunks for parallel parsing.
"""

from __future__ import annotations

import codecs
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scorefold.operators.relational import MissingColumnsError, broadcast_if_small
from scorefold.sources.batches import rows_to_batches, iter_rows, pad_to_schema
from scorefold.sources.cells import cast_to_schema
from scorefold.sources.csv_records import (
    BLOCK_BYTES,
    CELL_BYTES,
    parse_block,
    iter_record_blocks,
    split_header,
)
from scorefold.sources.folders import stage
from scorefold.sources.headings import (
    DYNAMIC_COLUMN_FIELDS,
    ColumnBinder,
    to_cell_map,
    by_heading,
    every_heading,
    expand_cell_map,
)
from scorefold.sources.packed_files import (
    CORRUPT_ZIP_ERRORS,
    UnpackResult,
    iter_files,
    repartition_files,
)

REJECTED_ARCHIVES_SCHEMA = (
    StructType()
    .add("archive_id", "long")
    .add("file_name", "string")
    .add("reason", "string")
)

# Unpacking emits three kinds of rows: parsed records, unparsed text chunks, and per-archive status rows.
_RECORD, _PIECE, _VERDICT = range(3)
_UNPACK_RESULT_FIELDS = {
    "archive_id": pa.int64(),
    "row_kind": pa.int8(),
    "record_no": pa.int32(),
    "piece_no": pa.int64(),
    "piece_headings": pa.list_(pa.string()),
    "piece_text": pa.binary(),
    "file_name": pa.string(),
    "reason": pa.string(),
}


def _read_first_member(
    file: IO[bytes], chunk_bytes: int
) -> tuple[int, Iterator[bytes]]:
    """Return the first member's uncompressed size and a chunk iterator, which raises on corrupt data or invalid UTF-8."""
    archive = zipfile.ZipFile(file)
    if not archive.infolist():
        raise zipfile.BadZipFile("the archive has no member")

    def iter_chunks() -> Iterator[bytes]:
        member = archive.open(archive.infolist()[0])
        decoder = codecs.getincrementaldecoder("utf-8")()
        while chunk := member.read(chunk_bytes):
            decoder.decode(chunk)
            yield chunk
        decoder.decode(b"", final=True)

    return archive.infolist()[0].file_size, iter_chunks()


class _ArchiveUnpacker:
    """Executor-side unpacking logic. ``columns`` holds the record fields: named columns or ``DYNAMIC_COLUMN_FIELDS``."""

    def __init__(
        self,
        binder: ColumnBinder,
        columns: Mapping[str, pa.DataType],
        max_records: int | None,
        block_bytes: int,
    ):
        self.bind = binder
        self.takes_any_columns = columns == DYNAMIC_COLUMN_FIELDS
        self.schema = pa.schema({**_UNPACK_RESULT_FIELDS, **columns})
        self.max_records = max_records
        self.block_bytes = block_bytes
        self.piece_bytes = min(block_bytes, CELL_BYTES)

    def _records(self, archive_id: int, table: pa.Table) -> list[pa.RecordBatch]:
        table = to_cell_map(table) if self.takes_any_columns else table
        return pad_to_schema(
            table, self.schema, archive_id=archive_id, row_kind=_RECORD
        )

    def _leading(self, headers: list[str], chunks: Iterator[bytes]) -> pa.Table:
        """Parse and number the first ``max_records`` records. The remaining text is read only to validate it."""
        positions = self.bind(headers)
        table = parse_block(b"", len(headers), positions)
        for block in iter_record_blocks(chunks, self.block_bytes):
            if len(table) < self.max_records:
                table = pa.concat_tables(
                    [table, parse_block(block, len(headers), positions)]
                )[: self.max_records]
        return table.append_column(
            "record_no", pa.array(range(1, len(table) + 1), pa.int32())
        )

    def _contents(self, archive_id: int, file: IO[bytes]) -> Iterator[pa.RecordBatch]:
        size, chunks = _read_first_member(file, self.piece_bytes)
        headers, chunks = split_header(chunks)
        if not (positions := self.bind(headers)):
            return
        if self.max_records is not None:
            yield from self._records(archive_id, self._leading(headers, chunks))
        elif size <= self.block_bytes:
            yield from self._records(
                archive_id, parse_block(b"".join(chunks), len(headers), positions)
            )
        else:
            metadata = {
                "archive_id": archive_id,
                "row_kind": _PIECE,
                "piece_headings": headers,
            }
            rows = (
                metadata | {"piece_no": chunk_no, "piece_text": text}
                for chunk_no, text in enumerate(
                    iter_record_blocks(chunks, self.piece_bytes)
                )
            )
            yield from rows_to_batches(rows, self.schema)
        if self.takes_any_columns:
            status_row = {
                "archive_id": archive_id,
                "row_kind": _VERDICT,
                "columns": list(positions),
            }
            yield from rows_to_batches([status_row], self.schema)

    def inflate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decompress archives. Corruption in a large archive may be detected after some of its chunks were emitted."""
        for archive_id, file_name, file in iter_files(batches):
            try:
                yield from self._contents(archive_id, file)
            except CORRUPT_ZIP_ERRORS as error:
                reason = (
                    str(error)
                    if isinstance(error, MissingColumnsError)
                    else f"unreadable: {error}"
                )
                status_row = {
                    "archive_id": archive_id,
                    "row_kind": _VERDICT,
                    "file_name": file_name,
                    "reason": reason,
                }
                yield from rows_to_batches([status_row], self.schema)

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse the text chunks of large archives into records."""
        for (archive_id, headers), rows in groupby(
            iter_rows(batches), itemgetter(0, 1)
        ):
            for block in iter_record_blocks(map(itemgetter(2), rows), self.block_bytes):
                yield from self._records(
                    archive_id, parse_block(block, len(headers), self.bind(headers))
                )


def _unpack(
    archives_df: DataFrame,
    unpacker: _ArchiveUnpacker,
    transform: Callable[[DataFrame], DataFrame],
    keep: Callable[[DataFrame], DataFrame],
) -> UnpackResult:
    schema = from_arrow_schema(unpacker.schema)
    unpacked_df = keep(
        transform(
            repartition_files(archives_df, "archive_id").mapInArrow(
                unpacker.inflate, schema
            )
        )
    )
    rejected_df = unpacked_df.where(F.isnotnull("reason")).select(
        *REJECTED_ARCHIVES_SCHEMA.names
    )
    chunks_df = unpacked_df.where(F.col("row_kind") == _PIECE)
    if not chunks_df.isEmpty():
        chunks_df = chunks_df.join(
            broadcast_if_small(rejected_df.select("archive_id")),
            "archive_id",
            "left_anti",
        )
        block_no = F.floor(
            F.col("piece_no") * unpacker.piece_bytes / unpacker.block_bytes
        )
        chunks_df = chunks_df.repartition("archive_id", block_no).sortWithinPartitions(
            "archive_id", "piece_no"
        )
        chunks_df = chunks_df.select("archive_id", "piece_headings", "piece_text")
        unpacked_df = unpacked_df.unionByName(
            transform(chunks_df.mapInArrow(unpacker.parse, schema))
        )
    return UnpackResult(unpacked_df, rejected_df)


def read_zipped_csv(
    archives_df: DataFrame,
    schema: StructType,
    headers: Mapping[str, str],
    max_records: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    *,
    where: Column | None = None,
    keep: Callable[[DataFrame], DataFrame] = stage,
) -> UnpackResult:
    """Read the records in each valid archive's first member, with their ``archive_id``. Corrupt archives yield no records.

    Args:
        archives_df: One ZIP file per row, with its ``archive_id`` and ``file_name``.
        schema: The columns to read.
        headers: Mapping from column name to CSV header.
        max_records: For trial runs, the maximum number of records to read per archive. Adds a ``record_no`` column.
        block_bytes: Number of bytes of text to parse at a time.
        where: Filter predicate for records, applied in the task that parses them.
        keep: Function used to stage the unpacked output.
    """
    selected_headers = {name: headers[name] for name in schema.names}
    unpacker = _ArchiveUnpacker(
        partial(by_heading, selected_headers),
        dict.fromkeys(selected_headers, pa.string()),
        max_records,
        block_bytes,
    )
    is_record = F.col("row_kind") == _RECORD

    def cast_and_filter(df: DataFrame) -> DataFrame:
        typed_df = cast_to_schema(df, schema)
        return typed_df if where is None else typed_df.where(~is_record | where)

    unpacked_df, rejected_df = _unpack(archives_df, unpacker, cast_and_filter, keep)
    lineage_cols = (
        ["archive_id"] if max_records is None else ["archive_id", "record_no"]
    )
    return UnpackResult(
        unpacked_df.where(is_record).select(*lineage_cols, *schema.names), rejected_df
    )


def read_zipped_csv_all_columns(
    archives_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> UnpackResult:
    """Read records with their ``archive_id`` and the union of all valid archives' columns, as strings."""
    unpacker = _ArchiveUnpacker(every_heading, DYNAMIC_COLUMN_FIELDS, None, block_bytes)
    unpacked_df, rejected_df = _unpack(archives_df, unpacker, lambda df: df, stage)
    return UnpackResult(expand_cell_map(unpacked_df, "archive_id"), rejected_df)
