"""Tests for reading sheets from XLSX workbooks. The corrupt files used here are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorefold.plans.loading import import_named_tables
from scorefold.sources.workbooks import SheetSpec, read_xlsx_sheets
from tests.support.files import (
    add_file,
    make_delivery_row,
    make_input_df,
    make_sheet_xml,
    make_workbook,
    make_zip,
)
from tests.support.rows import assert_same_rows

SCHEMA = StructType().add("name", "string").add("day", "integer")
HEADER_BY_COLUMN = {"name": "Name", "day": "Day"}
SIMPLE_WORKBOOK = make_workbook(
    {
        "Cover": make_sheet_xml([["Name"], ["no"]]),
        "Data": make_sheet_xml([["Day", "x", "Name"], [1, 2, "a"]]),
    }
)


@pytest.fixture
def scan(spark):
    def scan_files(files, columns=None):
        rows = [
            make_delivery_row(workbook_id, content, name)
            for workbook_id, (name, content) in enumerate(files.items())
        ]
        sheet_spec = SheetSpec("Data", SCHEMA, columns or HEADER_BY_COLUMN)
        return read_xlsx_sheets(
            make_input_df(spark, "register_workbooks", rows), sheet_spec
        )[0]

    return scan_files


def test_reads_plain_and_zipped_workbooks(scan):
    parsed_df, rejected_df = scan(
        {
            "a.xlsx": SIMPLE_WORKBOOK,
            "b.zip": make_zip(
                {"note.txt": "", "b.xlsx": SIMPLE_WORKBOOK, "c.xlsx": b""}
            ),
        }
    )
    assert_same_rows(parsed_df, [(0, "a", 1), (1, "a", 1)])
    assert rejected_df.isEmpty()


def test_named_table_import_merges_schemas_across_workbooks(
    spark, tmp_path, settings, warehouse
):
    rows = [
        ["Name", "x", "Day", None, "x"],
        ["b", 2.5, "n/a", "no heading", " pad"],
        [],
        [None, None, None, "lost"],
    ]
    files = [b"", SIMPLE_WORKBOOK, make_workbook({"Data": make_sheet_xml(rows)})]
    add_file(
        tmp_path,
        "register_workbooks",
        [
            make_delivery_row(workbook_id, file, "a.xlsx")
            for workbook_id, file in enumerate(files)
        ],
    )
    tables = {"visits": {"workbooks": "register_workbooks", "sheet": "Data"}}
    profile_df = import_named_tables(spark, str(tmp_path), settings, tables=tables)

    stored_df = warehouse.read("visits")
    assert stored_df.dtypes[1:] == [
        ("Day", "bigint"),
        ("x", "double"),
        ("Name", "string"),
        ("x.1", "string"),
    ]
    assert_same_rows(stored_df, [(1, 1, 2.0, "a", None), (2, None, 2.5, "b", " pad")])
    expected = [
        ("visits", 1, "x.1", "string", 1, 1, None),
        ("visits", 2, "x.1", "string", 1, 0, 4.0),
    ]
    assert_same_rows(profile_df.filter("column_name = 'x.1'"), expected)


def test_parses_all_cell_types(scan):
    shared_strings_xml = "<si><t> shared </t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si>"
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c><v>2.0230401E7</v></c></row>'
        '<row><c t="s"><v>1</v></c><c t="b"><v>1</v></c></row>'
        '<row><c t="str"><f>A1</f><v>formula</v></c><c t="e"><v>#REF!</v></c></row>'
        '<row><c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b</t></r></is></c><c/></row>'
    )
    parsed_df, _ = scan(
        {
            "a.xlsx": make_workbook(
                {"Data": make_sheet_xml([["Name", "Day"]]) + rows_xml},
                shared_strings_xml,
            )
        }
    )
    expected = [
        (" shared ", 20230401),
        ("rich text", None),
        ("formula", None),
        ("a\rb", None),
    ]
    assert_same_rows(parsed_df.drop("workbook_id"), expected)


def test_dates_parse_only_from_integers_or_digit_strings(scan):
    expected_by_value = {
        20230401: 20230401,
        "20230402": 20230402,
        " 20230403": None,
        1.5: None,
        "soon": None,
        10**12: None,
    }
    sheet_xml = make_sheet_xml(
        [["Name", "Day"], *(["NULL", day] for day in expected_by_value)]
    )
    parsed_df, _ = scan({"a.xlsx": make_workbook({"Data": sheet_xml})})
    assert_same_rows(
        parsed_df, [(0, "NULL", day) for day in expected_by_value.values()]
    )


def test_missing_cells_do_not_shift_columns(scan):
    sparse_row_xml = '<row r="9"><c r="AB9"><v>7</v></c></row>'
    sheet_xml = (
        make_sheet_xml([["Same", "Same"], [None, "b"], [], ["unwanted", ""]])
        + sparse_row_xml
    )
    parsed_df, _ = scan(
        {"a.xlsx": make_workbook({"Data": sheet_xml})}, {"name": 1, "day": 27}
    )
    assert_same_rows(parsed_df, [(0, "b", None), (0, None, 7)])


def test_invalid_file_is_rejected_with_reason_and_yields_no_rows(scan):
    valid_xml = make_sheet_xml([["Name", "Day"], ["a", 1]])
    invalid_files = {
        "cut.xlsx": (SIMPLE_WORKBOOK[:-40], "unreadable"),
        "open_tag.xlsx": (make_workbook({"Data": valid_xml + "<row>"}), "unreadable"),
        "lost_text.xlsx": (
            make_workbook({"Data": valid_xml + '<row><c t="s"><v>3</v></c></row>'}),
            "unreadable",
        ),
        "no_parts.xlsx": (make_zip({}), "unreadable"),
        "note.zip": (make_zip({"note.txt": ""}), "no workbook in the archive"),
        "other.xlsx": (make_workbook({"Cover": valid_xml}), "missing sheet"),
        "narrow.xlsx": (
            make_workbook({"Data": make_sheet_xml([["Name"], ["a"]])}),
            "missing headings",
        ),
    }
    header_only_workbook = make_workbook({"Data": make_sheet_xml([["Name", "Day"]])})
    parsed_df, rejected_df = scan(
        {name: content for name, (content, _) in invalid_files.items()}
        | {"empty.xlsx": header_only_workbook}
    )
    assert parsed_df.isEmpty()
    reasons_df = rejected_df.select("file_name", F.substring_index("reason", ":", 1))
    assert_same_rows(
        reasons_df, [(name, reason) for name, (_, reason) in invalid_files.items()]
    )
