"""Load an input directory into DuckDB, decoding archives and workbooks with simple reference parsers."""

import csv
import io
import math
import re
import zipfile
from xml.dom import minidom

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scorefold import Scheme
from scorefold.definitions import build_definition_query, prepend_ctes
from scorefold.schemas import (
    EXTRACT_HEADERS,
    INPUT_SCHEMAS,
    MEMBERSHIP_SHEET,
    NETWORK_HEADERS,
    NETWORK_SHEET,
)
from tests.support.files import make_arrow_table

_POST_REFRESH_OVERRIDES = {"load_feed": "SELECT * FROM refreshed_feed"}


def _parse_amount(text):
    if text in ("Y", "N"):
        return float(text == "Y")
    try:
        number = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def open_extract_reader(content):
    """Return a CSV reader for the archive's first member, or an empty reader if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        text = archive.read(archive.namelist()[0]).decode("utf-8-sig")
    except (zipfile.BadZipFile, IndexError):
        text = ""
    return csv.DictReader(io.StringIO(text, newline=""))


def _read_extract_records(content):
    reader = open_extract_reader(content)
    return (
        list(reader)
        if set(EXTRACT_HEADERS.values()) <= set(reader.fieldnames or ())
        else []
    )


def _iter_delivered_rows(archives):
    periods = {str(period): period for period in Scheme().periods}
    loaded_codes = Scheme().loaded_codes
    for archive in archives:
        for record_no, record in enumerate(
            _read_extract_records(archive["file_bytes"]), start=1
        ):
            if record["ACH_DATE"] in periods and record["IND_CODE"] in loaded_codes:
                row = {name: record[header] for name, header in EXTRACT_HEADERS.items()}
                row = {
                    name: None if text in ("", "NULL", "n/a") else text
                    for name, text in row.items()
                }
                row |= {
                    "ach_date": periods[row["ach_date"]],
                    "raw_value": _parse_amount(row["raw_value"]),
                }
                yield {
                    "archive_id": archive["archive_id"],
                    "record_no": record_no,
                } | row


def _get_element_text(element, tag):
    return "".join(
        node.data
        for child in element.getElementsByTagName(tag)
        for node in child.childNodes
    )


def read_sheet_rows(file, sheet_name):
    """Return a sheet's rows as dicts mapping column letter to cell text."""
    try:
        workbook = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
    except zipfile.BadZipFile:
        return []
    if not file["file_name"].endswith(".xlsx"):
        workbook = zipfile.ZipFile(
            io.BytesIO(
                workbook.read(
                    next(part for part in workbook.namelist() if part.endswith(".xlsx"))
                )
            )
        )

    def find_elements(part, tag):
        return minidom.parseString(
            workbook.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    rels = [
        dict(rel.attributes.items())
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    sheets = find_elements("workbook.xml", "sheet")
    rel_ids = [
        sheet.getAttribute("r:id")
        for sheet in sheets
        if sheet.getAttribute("name") == sheet_name
    ]
    shared_strings = [
        item
        for rel in rels
        if "sharedStrings" in rel["Type"]
        for item in find_elements(rel["Target"], "si")
    ]

    def get_cell_text(cell):
        value = _get_element_text(cell, "v")
        return (
            _get_element_text(shared_strings[int(value)], "t")
            if cell.getAttribute("t") == "s"
            else value or _get_element_text(cell, "t")
        )

    rows = [
        row
        for rel in rels
        if rel["Id"] in rel_ids
        for row in find_elements(rel["Target"], "row")
    ]
    return [
        {
            cell.getAttribute("r")[0]: get_cell_text(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in rows
    ]


def _build_register_table(workbooks, table_name, sheet_name, get_column_letters):
    workbook_ids, rows = [], []
    for workbook in workbooks:
        header_row, *records = read_sheet_rows(workbook, sheet_name) or [{}]
        for record in records:
            cells = [
                record.get(letter) or None for letter in get_column_letters(header_row)
            ]
            if any(cells):
                workbook_ids.append(workbook["workbook_id"])
                dates = (
                    int(text) if re.fullmatch(r"\d+", text or "") else None
                    for text in cells[-2:]
                )
                rows.append((*cells[:-2], *dates))
    return make_arrow_table(table_name, rows).add_column(
        0, "workbook_id", pa.array(workbook_ids, pa.int64())
    )


def _get_network_column_letters(headings):
    letter_by_header = {header: letter for letter, header in headings.items()}
    return [letter_by_header[header] for header in NETWORK_HEADERS.values()]


def index_by_key(relation):
    """Return a dict mapping each row's first three columns to its remaining values."""
    return {row[:3]: row[3:] for row in relation.fetchall()}


def expected_payout_changes(old_fact, new_fact):
    """Return the old and new rates and payouts, and the payout difference, for keys in both performance fact tables."""
    old, new = (
        index_by_key(fact.select("ach_date, pcn_cd, ind_cd, p_ind_ach, payout"))
        for fact in (old_fact, new_fact)
    )
    return [
        (
            *key,
            old[key][0],
            new[key][0],
            old[key][1],
            new[key][1],
            (new[key][1] or 0.0) - (old[key][1] or 0.0),
        )
        for key in old.keys() & new.keys()
    ]


class Dataset:
    """A DuckDB database for computing expected results.

    Exposes the input tables plus ``delivered``, ``refreshed_feed``, ``network_sheet`` and ``membership_sheet``.
    """

    def __init__(self, input_dir):
        self.path = str(input_dir)
        self.tables = {
            name: pq.read_table(input_dir / f"{name}.parquet") for name in INPUT_SCHEMAS
        }
        self.database = duckdb.connect()
        workbooks = self.rows("register_workbooks")
        decoded_tables = {
            "decoded": pa.Table.from_pylist(
                list(_iter_delivered_rows(self.rows("feed_archives")))
            ),
            "network_sheet": _build_register_table(
                workbooks, "care_networks", NETWORK_SHEET, _get_network_column_letters
            ),
            "membership_sheet": _build_register_table(
                workbooks, "practice_spells", MEMBERSHIP_SHEET, lambda _: "ABEIJ"
            ),
        }
        for name, table in (self.tables | decoded_tables).items():
            self.database.from_arrow(table).create(name)
        self.sql(
            "SELECT * RENAME (raw_value AS amount) "
            "FROM (SELECT * REPLACE (record_no::INTEGER AS record_no, ach_date::INTEGER AS ach_date) FROM decoded)"
        ).create("delivered")
        self.sql(
            "SELECT * FROM load_feed WHERE ach_date <= 20230331 "
            "UNION ALL SELECT * EXCLUDE (archive_id, record_no) FROM delivered WHERE ach_date > 20230331"
        ).create("refreshed_feed")

    def rows(self, name):
        """Return an input table as a list of dicts."""
        return self.tables[name].to_pylist()

    def sql(self, query):
        """Run a query that can reference the library's SQL definitions as CTEs."""
        return self.database.sql(prepend_ctes(query))

    def expected(self, name, overrides=None):
        """Evaluate one of the library's SQL definitions."""
        return self.database.sql(build_definition_query(name, overrides))

    def after_refresh(self, name):
        """Evaluate a SQL definition against the refreshed feed."""
        return self.expected(name, _POST_REFRESH_OVERRIDES)

    def after_update(self, name):
        """Evaluate a SQL definition against the refreshed feed and the updated register."""
        register_overrides = {
            "care_networks": "SELECT * FROM network_sheet WHERE pcn_cd IS NOT NULL",
            "practice_spells": "SELECT * FROM membership_sheet WHERE pcn_cd IS NOT NULL AND gp_cd IS NOT NULL",
        }
        return self.expected(name, _POST_REFRESH_OVERRIDES | register_overrides)
