"""Read sheets from many XLSX workbooks in parallel.

Each task reads one workbook at a time. The work per workbook is bounded, as XLSX limits a sheet to 2**20 rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import IO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from scorefold.functions.parsing import digits_to_int
from scorefold.operators.relational import MissingColumnsError
from scorefold.sources.folders import stage
from scorefold.sources.headings import (
    DYNAMIC_COLUMN_FIELDS,
    ColumnBinder,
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

# Maps column position to text for the non-empty cells of a row.
_Row = dict[int, str]


class SheetSpec(NamedTuple):
    """A sheet's name, the schema to read, and a mapping from each column to its header or zero-based position."""

    name: str
    schema: StructType
    columns: Mapping[str, str | int]


class _InvalidWorkbookError(Exception):
    """Raised when a readable file does not contain the requested workbook or sheet."""


def _open_workbook(file_name: str, file: IO[bytes]) -> zipfile.ZipFile:
    archive = zipfile.ZipFile(file)
    if file_name.endswith(".xlsx"):
        return archive
    for member in archive.infolist():
        if member.filename.endswith(".xlsx"):
            return zipfile.ZipFile(io.BytesIO(archive.read(member)))
    raise _InvalidWorkbookError("no workbook in the archive")


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the XML elements with the given tag from a workbook part. Each is cleared when the iterator advances."""
    with workbook.open(
        posixpath.normpath(posixpath.join("/xl", part)).lstrip("/")
    ) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    text = "".join(
        run.text or ""
        for run in [*element.findall("{*}t"), *element.findall("{*}r/{*}t")]
    )
    # XLSX escapes control characters as _xHHHH_, as well as any underscore that would look like the start of an escape.
    return re.sub(
        r"_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text
    )


def _parse_cell(cell: ElementTree.Element, shared_strings: Sequence[str]) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if (inline_string := cell.find("{*}is")) is not None:
        return _extract_text(inline_string)
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return (
        str(int(float(value)))
        if cell_type == "n" and not value.isdigit() and float(value).is_integer()
        else value
    )


def _parse_row(row: ElementTree.Element, shared_strings: Sequence[str]) -> _Row:
    """Parse a row element. A cell without a reference is placed in the column after the previous cell."""
    cells, col_number = {}, 0
    for cell in row.findall("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        col_number = (
            sum(
                (ord(letter) - ord("@")) * 26**power
                for power, letter in enumerate(letters[::-1])
            )
            or col_number + 1
        )
        if text := _parse_cell(cell, shared_strings):
            cells[col_number - 1] = text
    return cells


def _make_sheet_reader(workbook: zipfile.ZipFile) -> Callable[[str], Iterator[_Row]]:
    """Load the workbook metadata and shared strings, and return a function that reads a sheet's rows by sheet name."""
    sheets = {
        entry.get("name"): dict(entry.attrib)
        for entry in _iter_elements(workbook, "workbook.xml", "sheet")
    }
    part_paths, shared_strings = {}, []
    for rel in _iter_elements(workbook, "_rels/workbook.xml.rels", "Relationship"):
        part_paths[rel.attrib["Id"]] = rel.attrib["Target"]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(workbook, rel.attrib["Target"], "si")
            ]

    def read_sheet(sheet_name: str) -> Iterator[_Row]:
        if sheet_name not in sheets:
            raise _InvalidWorkbookError(f"missing sheet: {sheet_name}")
        rel_id = {
            name.rpartition("}")[2]: value for name, value in sheets[sheet_name].items()
        }["id"]
        return (
            _parse_row(row, shared_strings)
            for row in _iter_elements(workbook, part_paths[rel_id], "row")
        )

    return read_sheet


def _extract_bound_cells(rows: Iterator[_Row], binder: ColumnBinder) -> list[dict]:
    """Convert a sheet to ``DYNAMIC_COLUMN_FIELDS`` records, skipping rows whose bound cells are all empty."""
    header = next(rows, {})
    positions = binder(
        [header.get(position, "") for position in range(max(header, default=-1) + 1)]
    )
    records = (
        [
            (name, row[position])
            for name, position in positions.items()
            if position in row
        ]
        for row in rows
    )
    return [
        {"columns": list(positions)},
        *({"cells": cells} for cells in records if cells),
    ]


def _read_sheets(
    workbooks_df: DataFrame, binders: Mapping[str, ColumnBinder]
) -> dict[str, UnpackResult]:
    """Open each workbook once, and stage the ``DYNAMIC_COLUMN_FIELDS`` records of every requested sheet."""
    metadata_fields = {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "reason": pa.string(),
    }
    schema = pa.schema(
        {**metadata_fields, "sheet": pa.string(), **DYNAMIC_COLUMN_FIELDS}
    )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for workbook_id, file_name, file in iter_files(batches):
            read_sheet = None
            for sheet_name, binder in binders.items():
                try:
                    read_sheet = read_sheet or _make_sheet_reader(
                        _open_workbook(file_name, file)
                    )
                    rows = _extract_bound_cells(read_sheet(sheet_name), binder)
                except (_InvalidWorkbookError, MissingColumnsError) as error:
                    rows = [{"reason": str(error)}]
                except (
                    *CORRUPT_ZIP_ERRORS,
                    LookupError,
                    ElementTree.ParseError,
                ) as error:
                    rows = [{"reason": f"unreadable: {error}"}]
                source_metadata = {
                    "workbook_id": workbook_id,
                    "file_name": file_name,
                    "sheet": sheet_name,
                }
                yield pa.RecordBatch.from_pylist(
                    [row | source_metadata for row in rows], schema
                )

    staged_df = stage(
        repartition_files(workbooks_df, "workbook_id").mapInArrow(
            parse_workbooks, from_arrow_schema(schema)
        )
    )
    sheet_dfs = {name: staged_df.where(F.col("sheet") == name) for name in binders}
    return {
        name: UnpackResult(df, df.where(F.isnotnull("reason")).select(*metadata_fields))
        for name, df in sheet_dfs.items()
    }


def _resolve_column_positions(
    columns: Mapping[str, str | int], headings: Sequence[str]
) -> dict[str, int]:
    return {
        **columns,
        **by_heading(
            {
                name: source
                for name, source in columns.items()
                if isinstance(source, str)
            },
            headings,
        ),
    }


def _apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    typed_columns = []
    for field in schema:
        raw_value = F.try_element_at("cells", F.lit(field.name))
        typed_value = (
            digits_to_int(raw_value)
            if field.dataType == IntegerType()
            else raw_value.try_cast(field.dataType)
        )
        typed_columns.append(typed_value.alias(field.name))
    return df.where(F.isnotnull("cells")).select("workbook_id", *typed_columns)


def read_xlsx_sheets(workbooks_df: DataFrame, *specs: SheetSpec) -> list[UnpackResult]:
    """Read the given sheets, returning for each its rows with their ``workbook_id`` and the rejected files.

    The header row and rows whose requested cells are all empty are skipped. A file whose name does not end in ``.xlsx``
    is treated as a ZIP archive that contains the workbook.
    """
    results = _read_sheets(
        workbooks_df,
        {spec.name: partial(_resolve_column_positions, spec.columns) for spec in specs},
    )
    return [
        UnpackResult(
            _apply_schema(results[spec.name].rows, spec.schema),
            results[spec.name].rejected,
        )
        for spec in specs
    ]


def read_xlsx_all_columns(workbooks_df: DataFrame, sheet_name: str) -> UnpackResult:
    """Read a sheet as strings, returning ``workbook_id`` and the union of its columns across all workbooks."""
    rows_df, rejected_df = _read_sheets(workbooks_df, {sheet_name: every_heading})[
        sheet_name
    ]
    return UnpackResult(expand_cell_map(rows_df, "workbook_id"), rejected_df)
