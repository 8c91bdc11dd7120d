"""Builders for input tables, archives and workbooks. All names and figures are synthetic test data."""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scorefold.schemas import (
    EXTRACT_HEADERS,
    INPUT_SCHEMAS,
    MEMBERSHIP_SHEET,
    NETWORK_HEADERS,
    NETWORK_SHEET,
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

SIMPLE_MEASURE_MAP = [
    {"ind_code": code, "measure_type": label.upper(), "measure_label": label}
    for code in ("NCD003", "NCD123")
    for label in ("num", "den", "pca")
]


def make_feed_row(**overrides):
    """Build a valid raw feed row that matches ``SIMPLE_MEASURE_MAP``, with optional field overrides."""
    return {
        "quality_service": "SVC",
        "org_name": "Practice",
        "org_code": "P1",
        "ach_date": 20231031,
        "ind_code": "NCD123",
        "field_name": "den",
        "raw_value": "10",
        "default_values_used": "N",
        "submit_user_id": "user1",
        "submit_date": "2023-11-01",
        "submit_time": "09:00:00",
        "last_submission": "Y",
    } | overrides


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dicts or complete tuples. Missing columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def add_file(input_dir, table_name, rows):
    """Append one Parquet file to an input table and return its path."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), file_path)
    return file_path


def write_inputs(input_dir, **tables):
    """Write all input tables to a directory. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        add_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_extract_csv(rows, columns=tuple(EXTRACT_HEADERS), line_end="\r\n"):
    """Serialize raw feed rows as a CSV extract."""
    headers = [EXTRACT_HEADERS.get(name, name) for name in columns]
    records = [headers, *([row.get(name) for name in columns] for row in rows)]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def make_extract_zip(rows, **csv_options):
    return make_zip({"extract.csv": make_extract_csv(rows, **csv_options)})


def make_delivery_row(file_id, content, file_name=None, hour=0):
    """Build a row for the ``feed_archives`` or ``register_workbooks`` table."""
    return (
        file_id,
        file_name or f"file_{file_id}.zip",
        datetime(2023, 12, 1) + timedelta(hours=hour),
        content,
    )


def _make_cell_xml(address, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def make_sheet_xml(rows):
    """Build the XML row elements for a sheet with up to 26 columns."""
    elements = []
    for row_number, row in enumerate(rows, start=1):
        cells = "".join(
            _make_cell_xml(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        elements.append(f'<row r="{row_number}">{cells}</row>')
    return "".join(elements)


def make_workbook(sheets, shared_strings=""):
    """Build an XLSX workbook from each sheet's row XML and the shared string table items."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="s{i}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/pages/{i}.xml"/>'
        for i in range(len(sheets))
    )
    rels_xml += f'<Relationship Id="text" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="text.xml"/>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/text.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for i, rows_xml in enumerate(sheets.values()):
        parts[f"xl/pages/{i}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    return make_zip(parts)


def make_register_workbook(networks, spells):
    """Build a register workbook from tuples in the column order of ``care_networks`` and ``practice_spells``."""
    membership_rows = [
        (gp, name, "x", None, pcn, "x", None, None, start, end)
        for gp, name, pcn, start, end in spells
    ]
    return make_workbook(
        {
            MEMBERSHIP_SHEET: make_sheet_xml([["Code", "Name"] * 5, *membership_rows]),
            NETWORK_SHEET: make_sheet_xml([list(NETWORK_HEADERS.values()), *networks]),
        }
    )
