"""Read CSV files with a header row. Each file may have its own column order and any mix of LF and CRLF line endings.

Headers are read and validated by the tasks that parse each file, so no list of files or headers is ever collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scorefold.sources.batches import iter_rows, pad_to_schema
from scorefold.sources.cells import cast_to_schema, cast_to_inferred_types
from scorefold.sources.csv_records import (
    BLOCK_BYTES,
    parse_block,
    iter_record_blocks,
    split_header,
)
from scorefold.sources.csv_splits import build_record_aligned_chunks, decompress_chunks
from scorefold.sources.folders import stage
from scorefold.sources.headings import (
    DYNAMIC_COLUMN_FIELDS,
    SOURCE_FILE_COLUMN,
    ColumnBinder,
    to_cell_map,
    by_heading,
    every_heading,
    expand_cell_map,
)

_LARGE_FILE_BYTES = 32 * 2**20
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zstd?)\z"


def _parse_batches(
    batches: Iterator[pa.RecordBatch], binder: ColumnBinder
) -> Iterator[tuple[str, pa.Table]]:
    """Yield the file path and a table of the bound columns for each block. A header-only file yields an empty table."""
    for (path, headers, split), rows in groupby(
        iter_rows(batches), itemgetter(0, 1, 2)
    ):
        payloads = map(itemgetter(3), rows)
        try:
            if split is None:
                chunks = (
                    data[i : i + BLOCK_BYTES]
                    for data in payloads
                    for i in range(0, len(data), BLOCK_BYTES)
                )
                headers, chunks = split_header(chunks)
            else:
                chunks = decompress_chunks(payloads)
            positions = binder(headers) if headers else {}
        except ValueError as error:
            raise type(error)(f"{path}: {error}") from None
        if positions:
            blocks = iter_record_blocks(chunks)
            yield path, parse_block(next(blocks, b""), len(headers), positions)
            yield from (
                (path, parse_block(block, len(headers), positions)) for block in blocks
            )


class CsvFiles:
    """Reader for the CSV files under a path, each with a header row.

    A small file is read whole by one task, and a file above ``large_file_bytes`` is split across tasks. Both cases use
    the same parser, so the result never depends on file size.
    """

    def __init__(
        self, spark: SparkSession, path: str, large_file_bytes: int = _LARGE_FILE_BYTES
    ) -> None:
        meta, text = F.col("_metadata"), F.col("value")
        is_large = (meta["file_size"] > large_file_bytes) | meta["file_name"].rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        line = F.concat(text, F.lit("\n"))
        small_files_df = spark.read.text(
            path, wholetext=True, recursiveFileLookup=True
        ).where(~is_large)
        self._pieces = small_files_df.select(
            meta["file_path"].alias("path"),
            F.lit(None).cast("array<string>").alias("headings"),
            F.lit(None).cast("long").alias("split"),
            F.when(text.endswith("\n"), text)
            .otherwise(line)
            .cast("binary")
            .alias("text"),
        )
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).where(
            is_large
        )
        lines_df = lines_df.select(
            meta["file_path"], meta["file_block_start"], line.cast("binary")
        )
        if not lines_df.isEmpty():
            self._pieces = self._pieces.union(
                build_record_aligned_chunks(lines_df.toDF("path", "split", "line"))
            )

    def columns(self, names: Sequence[str], binder: ColumnBinder) -> DataFrame:
        """Return the named columns as strings. Evaluation fails with the file's path if a column cannot be bound."""

        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, table in _parse_batches(batches, binder):
                yield from table.select(names).to_batches()

        return self._pieces.mapInArrow(
            parse, from_arrow_schema(pa.schema(dict.fromkeys(names, pa.string())))
        )

    def by_heading(self, header_map: Mapping[str, str]) -> DataFrame:
        """Return one string column per entry in a mapping from column name to CSV header."""
        return self.columns(list(header_map), partial(by_heading, header_map))

    def all_columns(self, binder: ColumnBinder = every_heading) -> DataFrame:
        """Return each record's source file path and the union of all files' columns, as strings."""
        schema = pa.schema({"path": pa.string(), **DYNAMIC_COLUMN_FIELDS})

        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for path, table in _parse_batches(batches, binder):
                yield from pad_to_schema(
                    pa.table({"columns": [table.column_names]}), schema, path=path
                )
                yield from pad_to_schema(to_cell_map(table), schema, path=path)

        return expand_cell_map(
            stage(self._pieces.mapInArrow(parse, from_arrow_schema(schema))), "path"
        )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the schema's columns from CSV files by header, ignoring any other columns.

    Args:
        header_overrides: Mapping from column name to CSV header, for columns where the two differ.
    """
    header_map = {
        name: (header_overrides or {}).get(name, name) for name in schema.names
    }
    return cast_to_schema(CsvFiles(spark, path).by_heading(header_map), schema)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files without a schema, merging the columns of all files and inferring types from all values."""
    return cast_to_inferred_types(
        CsvFiles(spark, path).all_columns().drop(SOURCE_FILE_COLUMN)
    )
