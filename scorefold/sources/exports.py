"""CSV exports of the report: UTF-8, upper-case headers, CRLF line endings, doubled quotes and nulls as empty fields."""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scorefold.sources.cells import literal_column
from scorefold.sources.folders import get_file_sizes, rename, write_text
from scorefold.sources.warehouse import Warehouse

_LINE_END = "\r\n"
_FIELD_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_PARTITION = 2**33
# Renames run concurrently because object stores implement them as copies.
_MAX_CONCURRENT_RENAMES = 32


def _format_for_export(table: DataFrame) -> DataFrame:
    flags = {
        name: literal_column(name)
        for name, type_name in table.dtypes
        if type_name == "boolean"
    }
    formatted_df = table.withColumns(
        {
            name: F.when(flag, "TRUE").when(~flag, "FALSE")
            for name, flag in flags.items()
        }
    )
    return formatted_df.toDF(*(name.upper() for name in table.columns))


def _has_line_feed(table: DataFrame) -> Column:
    string_columns = [
        literal_column(name)
        for name, type_name in table.dtypes
        if type_name == "string"
    ]
    return F.concat_ws("", *string_columns).contains("\n")


def _write_with_csv_writer(table: DataFrame, path: str, records_per_file: int) -> None:
    writer = table.write.mode("overwrite").option("maxRecordsPerFile", records_per_file)
    writer.csv(path, header=True, lineSep=_LINE_END, **_FIELD_OPTIONS)


def _write_as_text(table: DataFrame, path: str, records_per_file: int) -> None:
    """Write CSV with the text writer, formatting each record and prepending the header to the first in each file."""
    spark, header = table.sparkSession, io.StringIO()
    csv.writer(header, lineterminator=_LINE_END).writerow(table.columns)
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION % records_per_file == 0
    )
    record = F.to_csv(F.struct(*map(literal_column, table.columns)), _FIELD_OPTIONS)
    lines_df = table.select(
        F.concat_ws("", F.when(is_first_in_file, header.getvalue()), record)
    )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", records_per_file).text(
        path, lineSep=_LINE_END
    )

    def finalize_file(file_path: str, size: int) -> None:
        if size == 0:
            write_text(spark, file_path, header.getvalue())
        rename(spark, file_path, file_path.removesuffix(".txt") + ".csv")

    file_sizes = get_file_sizes(spark, path, ".txt")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(finalize_file, file_sizes, file_sizes.values()))


def export_csv(
    warehouse: Warehouse,
    name: str,
    table: DataFrame,
    records_per_file: int = 1_000_000,
    line_feeds: bool | None = None,
) -> DataFrame:
    """Export a stored table to CSV, overwriting any previous export, and return the rows read back from the files.

    Each task writes its own files, each with a header row. Spark's CSV writer would convert a line feed inside a field
    to CRLF, so a table that contains one is written as text. Pass ``line_feeds`` if it is known, to avoid a scan.
    """
    if line_feeds is None:
        line_feeds = not table.filter(_has_line_feed(table)).isEmpty()
    write = _write_as_text if line_feeds else _write_with_csv_writer
    write(_format_for_export(table), warehouse.export_path(name), records_per_file)
    return read_export(warehouse, name, table.schema)


def store_and_export(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a stored table and its CSV export, and return the exported rows."""
    observation = Observation()
    table = warehouse.replace(
        name,
        rows.observe(observation, F.count_if(_has_line_feed(rows)).alias("line_feeds")),
    )
    return export_csv(
        warehouse, name, table, line_feeds=observation.get["line_feeds"] > 0
    )


def read_export(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read an export with the column names and types of its table. Empty strings are read as null."""
    # Setting lineSep explicitly preserves line breaks inside fields.
    reader = warehouse.spark.read.options(
        header=True, escape='"', lineSep=_LINE_END, multiLine=True
    )
    reader = reader.options(enforceSchema=False, mode="FAILFAST")
    export_schema = StructType(
        [StructField(field.name.upper(), field.dataType) for field in schema]
    )
    return reader.csv(warehouse.export_path(name), export_schema).toDF(*schema.names)
