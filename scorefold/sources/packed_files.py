"""Shared utilities for the archive and workbook readers.

Both take a DataFrame with one ZIP file per row. The content is in ``file_bytes`` or, if that is null, at ``file_path``.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.sources.batches import iter_rows

# Raised by the standard library for ZIP files that are truncated, corrupt, encrypted or use unsupported compression.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnpackResult(NamedTuple):
    """The rows read from valid files, and the id, name and ``reason`` of each rejected file."""

    rows: DataFrame
    rejected: DataFrame


def repartition_files(files_df: DataFrame, id_column: str) -> DataFrame:
    """Repartition files across all cores if the scan would use fewer, since compressed size understates the workload."""
    path = (
        F.col("file_path")
        if "file_path" in files_df.columns
        else F.lit(None).cast("string")
    )
    files_df = files_df.select(
        id_column, "file_name", "file_bytes", path.alias("file_path")
    )
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = len(
        files_df.select(F.spark_partition_id()).distinct().take(num_cores)
    )
    return (
        files_df.repartition(num_cores, id_column)
        if non_empty_partitions < num_cores
        else files_df
    )


def _open_path(path: str) -> IO[bytes]:
    file_system, location = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return file_system.open_input_file(location)


def iter_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, IO[bytes]]]:
    """Yield the id, name and open file object for each row produced by ``repartition_files``."""
    for file_id, file_name, content, path in iter_rows(batches):
        with (
            _open_path(path) if content is None and path else io.BytesIO(content)
        ) as file:
            yield file_id, file_name, file
