"""Test reading input directories that hold files in their raw source formats."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorefold.operators.relational import MissingColumnsError
from scorefold.plans import loading, performance, publishing
from scorefold.schemas import INPUT_SCHEMAS, PUBLISHED_POSITIONS
from scorefold.sources import inputs as input_module
from scorefold.sources.inputs import Inputs
from scorefold.streaming import jobs as streams
from tests.support.example import EXAMPLE_INPUTS
from tests.support.files import (
    make_arrow_table,
    make_extract_csv,
    make_extract_zip,
    make_feed_row,
    make_register_workbook,
    write_inputs,
    make_zip,
)
from tests.support.rows import assert_same_rows, to_sorted_rows


def _records(table_name):
    return [
        list(row.values())
        for row in make_arrow_table(table_name, EXAMPLE_INPUTS[table_name]).to_pylist()
    ]


def _write_csv(path, records):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(records)


@pytest.fixture
def as_delivered(tmp_path):
    """Write the example inputs as archives, a zipped workbook and CSV lookups, and return the directory path."""
    input_dir = tmp_path / "delivered"
    workbook = make_register_workbook(
        _records("care_networks"), _records("practice_spells")
    )
    files = {
        "feed_archives/extract.zip": make_extract_zip(
            EXAMPLE_INPUTS["submission_feed"]
        ),
        "register_workbooks/register.zip": make_zip({"register.xlsx": workbook}),
    }
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)

    for name in ("measure_map", "scheme_info"):
        records = [
            [column.upper() for column in INPUT_SCHEMAS[name].names],
            *_records(name),
        ]
        _write_csv(input_dir / f"{name}.csv", (reversed(record) for record in records))
    for name in ("patient_lists", "area_lookup"):
        positional_rows = [
            dict(zip(PUBLISHED_POSITIONS[name], record)) for record in _records(name)
        ]
        _write_csv(
            input_dir / f"{name}.csv",
            (
                [row.get(i, "other") for i in range(11)]
                for row in [{}, *positional_rows]
            ),
        )
    _write_csv(
        input_dir / "projection_rules.csv",
        [["IND_CD", "RULE", "M_FY", "C_GROWTH"], *_records("projection_rules")],
    )
    _write_csv(
        input_dir / "system_suppliers.csv", [["Practice code", "Licences"], ["PA", 3]]
    )
    return str(input_dir)


def test_monthly_update_runs_on_raw_files(
    spark, as_delivered, settings, warehouse, tmp_path
):
    expected = to_sorted_rows(
        performance.fact_performance(
            spark, write_inputs(tmp_path / "tables", **EXAMPLE_INPUTS)
        )
    )
    assert_same_rows(
        publishing.monthly_report_update(spark, as_delivered, settings), expected
    )
    assert_same_rows(warehouse.read("dim_system_suppliers"), [("PA", 3)])


def test_closed_years_use_raw_extract_and_fall_back_to_archives(spark, tmp_path):
    (tmp_path / "feed_archives").mkdir()
    for period in (20230331, 20230430):
        (tmp_path / "feed_archives" / f"{period}.zip").write_bytes(
            make_extract_zip([make_feed_row(ach_date=period)])
        )
    assert_same_rows(
        loading.refresh_current_year(spark, str(tmp_path)).select("ach_date"),
        [(20230331,), (20230430,)],
    )
    (tmp_path / "submission_feed.csv").write_bytes(
        make_extract_csv([make_feed_row(ach_date=20230228)]).encode()
    )
    assert_same_rows(
        loading.refresh_current_year(spark, str(tmp_path)).select("ach_date"),
        [(20230228,), (20230430,)],
    )


def test_archives_are_streamed_from_directory(spark, as_delivered):
    totals_df = streams.stream_archive_refresh(spark, as_delivered)
    assert_same_rows(
        totals_df.groupBy("org_code").sum("row_count"), [("PA", 8), ("PB", 6)]
    )


def test_parquet_lookup_with_unknown_column_names_is_resolved_by_position(
    spark, tmp_path
):
    columns = {f"field {i}": [str(i)] for i in range(11)}
    pq.write_table(pa.table(columns), tmp_path / "area_lookup.parquet")
    assert_same_rows(
        Inputs(spark, str(tmp_path)).read("area_lookup"), [tuple("235689")]
    )


def test_errors_name_missing_columns_and_tables(spark, tmp_path):
    incomplete_table = make_arrow_table("submission_feed", []).drop_columns(
        ["raw_value", "submit_time"]
    )
    pq.write_table(incomplete_table, tmp_path / "submission_feed.parquet")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="raw_value, submit_time"):
        inputs.read("submission_feed")
    with pytest.raises(FileNotFoundError, match="measure_map"):
        inputs.read("measure_map")


def test_column_names_take_precedence_over_positions(spark, tmp_path):
    table = make_arrow_table(
        "care_networks", [("N1", "North", "S", "Sub-area", 1, 2)]
    ).select([1, 0, 2, 3, 4, 5])
    pq.write_table(table, tmp_path / "care_networks.parquet")
    inputs = Inputs(spark, str(tmp_path))
    assert_same_rows(
        inputs.read("care_networks"), [("N1", "North", "S", "Sub-area", 1, 2)]
    )
    pq.write_table(
        table.rename_columns({"open_date": "Opened"}),
        tmp_path / "care_networks.parquet",
    )
    with pytest.raises(MissingColumnsError, match="out of place: pcn_cd, pcn_nm"):
        inputs.read("care_networks")


def test_parameter_file_columns_are_resolved_by_header_only(spark, tmp_path):
    path = tmp_path / "projection_rules.csv"
    inputs = Inputs(spark, str(tmp_path))
    _write_csv(
        path,
        [
            ["IND_CD", "M_FY", "RULE", "C_GROWTH", "Set by"],
            ["X", 5, "C_GROWTH", "1.50", "007"],
        ],
    )
    expected = {
        "ind_cd": "X",
        "m_fy": 5,
        "rule_cd": "C_GROWTH",
        "c_growth": 1.5,
        "Set by": "007",
    }
    assert inputs.read("projection_rules").first().asDict() == expected
    _write_csv(
        path, [["IND_CD", "Method", "M_FY", "C_GROWTH"], ["X", "C_GROWTH", 5, 1.5]]
    )
    with pytest.raises(
        Exception, match="projection_rules.csv: missing headings: rule_cd"
    ):
        inputs.read("projection_rules")


def test_passthrough_tables_preserve_all_columns_and_values(spark, tmp_path):
    supplier = ("PA", "Vendor", "Product", "2020-01-01", "two\nlines", "0123")
    _write_csv(
        tmp_path / "system_suppliers.csv",
        [[*INPUT_SCHEMAS["system_suppliers"].names, "Contract no."], supplier],
    )
    assert_same_rows(publishing.dim_system_suppliers(spark, str(tmp_path)), [supplier])
    extended_table = make_arrow_table(
        "measure_map", EXAMPLE_INPUTS["measure_map"][:1]
    ).append_column("checked_by", [["AB"]])
    pq.write_table(extended_table, tmp_path / "measure_map.parquet")
    assert (
        Inputs(spark, str(tmp_path))
        .read("measure_map")
        .toArrow()
        .equals(extended_table)
    )


def test_file_exceeding_binary_size_limit_is_read_by_path(
    spark, tmp_path, configure, monkeypatch
):
    (tmp_path / "feed_archives").mkdir()
    (tmp_path / "feed_archives" / "100% of it.zip").write_bytes(
        make_extract_zip([make_feed_row()])
    )
    monkeypatch.setattr(input_module, "_LARGEST_CELL", 10)
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    assert_same_rows(
        loading.import_feed_archives(spark, str(tmp_path)).select("amount"), [(10.0,)]
    )
