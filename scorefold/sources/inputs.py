"""Batch and streaming readers for the jobs' input folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scorefold.operators.relational import (
    MissingColumnsError,
    require_columns,
    select_by_position,
)
from scorefold.schemas import (
    EXTRACT_HEADERS,
    HEADER_ALIASES,
    INPUT_SCHEMAS,
    PUBLISHED_POSITIONS,
)
from scorefold.sources.cells import cast_to_schema, cast_if_lossless
from scorefold.sources.csv_files import CsvFiles, read_csv_with_schema
from scorefold.sources.folders import exists, join_path, stage
from scorefold.sources.headings import SOURCE_FILE_COLUMN, by_heading, every_heading

# Lookup tables with no required columns, because the report only passes them through.
_FREE_FORM_INPUTS = ("system_suppliers", "local_returns")
_BINARY_FILE_INPUTS = ("feed_archives", "register_workbooks")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Larger files are not loaded into a binary column. The task that unpacks such a file opens it by path instead.
_LARGEST_CELL = 2**30


def _to_delivery_schema(df: DataFrame, id_column: str) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the schema for delivered files."""
    fits_inline = F.col("length") <= _LARGEST_CELL
    return (
        df.filter(fits_inline)
        .unionByName(df.filter(~fits_inline).drop("content"), allowMissingColumns=True)
        .select(
            F.xxhash64("path").alias(id_column),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
            F.col("content").alias("file_bytes"),
            F.col("path").alias("file_path"),
        )
    )


def _resolve_lookup_columns(name: str, headings: Sequence[str]) -> dict[str, int]:
    """Return the position of each column to read from a lookup table. Known headers always match, ignoring case.

    Four lookups are pruned to their required columns. Their publishers change the headers, so these columns are
    selected by position if any of their headers is unrecognized. All other lookups keep every column.
    """
    required = INPUT_SCHEMAS[name].names
    aliases = {column: column for column in required} | HEADER_ALIASES.get(name, {})
    headings = [aliases.get(header.strip().lower(), header) for header in headings]
    published = dict(zip(required, PUBLISHED_POSITIONS.get(name, ())))
    if (
        published
        and not set(required) <= set(headings)
        and len(headings) > max(published.values())
    ):
        if misplaced := [
            column
            for column, i in published.items()
            if column in headings and headings[i] != column
        ]:
            raise MissingColumnsError(
                f"some headings are unknown, and these are out of place: {', '.join(misplaced)}"
            )
        return published
    positions = by_heading(
        {} if name in _FREE_FORM_INPUTS else dict(zip(required, required)), headings
    )
    return positions if published else every_heading(headings)


class Inputs:
    """Reads the input tables in a folder and validates that they have the required columns.

    A table is read from ``NAME.parquet``, falling back to ``NAME.csv``. Either may be a file or a folder of files.
    Archives and workbooks may also be supplied as raw files in a folder ``NAME``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _suffix(self, name: str) -> str:
        for suffix in (".parquet", "" if name in _BINARY_FILE_INPUTS else ".csv"):
            if exists(self.spark, join_path(self.folder, name + suffix)):
                return suffix
        raise FileNotFoundError(f"{self.folder} has no input {name}")

    def read(self, name: str) -> DataFrame:
        """Read an input table by name."""
        suffix = self._suffix(name)
        if name in _BINARY_FILE_INPUTS:
            return self.packed_files(name, INPUT_SCHEMAS[name].names[0])
        read_fn = self._from_parquet if suffix == ".parquet" else self._from_csv
        return read_fn(name, join_path(self.folder, name + suffix))

    def packed_files(self, name: str, id_column: str) -> DataFrame:
        """Read any archive or workbook input from a Parquet table with ``id_column``, or else a raw file or folder."""
        path = join_path(self.folder, name)
        if exists(self.spark, f"{path}.parquet"):
            required = [id_column, "file_name", "received_at", "file_bytes"]
            return require_columns(
                self.spark.read.parquet(f"{path}.parquet"), required, path
            )
        return _to_delivery_schema(
            self.spark.read.load(path, "binaryFile", recursiveFileLookup=True),
            id_column,
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the rows of a Parquet input or the files in a delivery folder."""
        suffix = self._suffix(name)
        if suffix == ".csv":
            raise ValueError(f"{name} can be streamed from Parquet, but not from CSV")
        # By default, Spark skips files that are more than a week older than the newest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if suffix == ".parquet":
            # A file stream accepts a single file only as a glob pattern, so wrap the name in braces.
            return reader.schema(INPUT_SCHEMAS[name]).parquet(
                join_path(self.folder, f"{{{name}.parquet}}")
            )
        files = reader.load(
            join_path(self.folder, name),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
        )
        return _to_delivery_schema(files, INPUT_SCHEMAS[name].names[0])

    def _from_parquet(self, name: str, path: str) -> DataFrame:
        df = self.spark.read.parquet(path)
        if name == "submission_feed":
            return require_columns(df, INPUT_SCHEMAS[name].names, path)
        try:
            positions = _resolve_lookup_columns(name, df.columns)
        except MissingColumnsError as error:
            raise MissingColumnsError(f"{path}: {error}") from None
        if name in PUBLISHED_POSITIONS:
            return select_by_position(df, list(positions.values()), list(positions))
        return df.toDF(*positions)

    def _from_csv(self, name: str, path: str) -> DataFrame:
        """Read a CSV input. Lookups are staged eagerly, so a bad file fails the job before any table is overwritten."""
        schema = INPUT_SCHEMAS[name]
        binder = partial(_resolve_lookup_columns, name)
        if name == "submission_feed":
            return read_csv_with_schema(self.spark, path, schema, EXTRACT_HEADERS)
        files = CsvFiles(self.spark, path)
        if name in PUBLISHED_POSITIONS:
            return stage(cast_to_schema(files.columns(schema.names, binder), schema))

        raw_df = files.all_columns(binder).drop(SOURCE_FILE_COLUMN)
        passthrough_types = {
            column: LongType()
            for column in raw_df.columns
            if column not in schema.names
        }
        if name in _FREE_FORM_INPUTS:
            declared_types = {
                field.name: field.dataType
                for field in schema
                if field.name in raw_df.columns
            }
            return cast_if_lossless(raw_df, passthrough_types | declared_types)
        require_columns(raw_df, schema.names, path)
        return cast_to_schema(cast_if_lossless(raw_df, passthrough_types), schema)
