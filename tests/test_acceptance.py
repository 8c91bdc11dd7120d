"""Tests for aborting the monthly update on an invalid delivery. The corrupt files are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from scorefold import Scheme, cli
from scorefold.plans import loading, publishing
from scorefold.plans.acceptance import DeliveryError
from scorefold.plans.report import Report
from tests.support.example import EXAMPLE_INPUTS
from tests.support.files import (
    make_delivery_row,
    make_extract_zip,
    make_feed_row,
    make_register_workbook,
    write_inputs,
)
from tests.support.rows import assert_same_rows

ARCHIVE = make_extract_zip(EXAMPLE_INPUTS["submission_feed"][:8])
WORKBOOK = make_register_workbook(
    [("A", "Network", "S")], [("PA", "Practice", "A", 20200401, None)]
)


@pytest.fixture
def delivered(tmp_path_factory):
    def write_delivery(archive=ARCHIVE, workbook=WORKBOOK):
        files = {
            "feed_archives": [make_delivery_row(1, archive)],
            "register_workbooks": [make_delivery_row(1, workbook, "a.xlsx")],
        }
        return write_inputs(
            tmp_path_factory.mktemp("delivered"), **EXAMPLE_INPUTS | files
        )

    return write_delivery


def get_file_mtimes(settings):
    return {
        path: path.stat().st_mtime_ns for path in Path(settings.output_dir).rglob("*")
    }


def test_reports_validation_result_for_every_file(spark, dataset):
    results_df = publishing.delivery_gate(spark, dataset.path)
    expected = dataset.sql(
        """SELECT 'archive' AS file_kind, archive_id AS file_id, count(record_no) AS rows_given, true AS update_stopped,
                  (SELECT count(*) FROM load_feed) AS feed_rows_after
           FROM feed_archives LEFT JOIN delivered USING (archive_id) GROUP BY archive_id
           UNION ALL
           SELECT 'workbook', workbook_id, count(*) - 1, true, (SELECT count(*) FROM load_feed)
           FROM (SELECT workbook_id FROM register_workbooks UNION ALL SELECT workbook_id FROM network_sheet
                 UNION ALL SELECT workbook_id FROM membership_sheet) GROUP BY workbook_id"""
    )
    assert_same_rows(results_df.drop("accepted", "reason"), expected)
    assert results_df.filter(
        "accepted != isnull(reason) OR (NOT accepted AND rows_given > 0)"
    ).isEmpty()


def test_only_valid_delivery_modifies_output(
    spark, delivered, settings, warehouse, caplog
):
    expected = [
        ("archive", 1, True, None, 8, False, 8),
        ("workbook", 1, True, None, 2, False, 8),
    ]
    assert_same_rows(publishing.delivery_gate(spark, delivered(), settings), expected)
    assert warehouse.read("fact_performance").count() == 4
    mtimes_before = get_file_mtimes(settings)

    invalid_deliveries = {
        "unusable archives: 1; no feed row of the open year": delivered(
            archive=ARCHIVE[:-9]
        ),
        "no feed row of the open year": delivered(
            archive=make_extract_zip([make_feed_row(ach_date=20230331)])
        ),
        "unusable workbooks: 1; no network; no membership": delivered(
            workbook=WORKBOOK[:-9]
        ),
    }
    for error_message, input_dir in invalid_deliveries.items():
        with pytest.raises(DeliveryError, match=f"^{error_message}$"):
            publishing.monthly_report_update(
                spark, input_dir, settings, stop_on_bad_delivery=True
            )
    with pytest.raises(SystemExit, match="stopped by a bad delivery"):
        cli.main(
            [
                "run",
                "delivery_gate",
                "--input",
                input_dir,
                "--output",
                settings.output_dir,
            ]
        )
    assert get_file_mtimes(settings) == mtimes_before
    assert f"The monthly update was stopped: {error_message}" in caplog.text


def test_stored_measures_are_reused_until_the_feed_changes(
    spark, delivered, settings, caplog
):
    def get_measure_source_tables(**overrides):
        report = Report.open(
            spark, input_dir, replace(settings, use_stored=True, **overrides)
        )
        return {
            path.split("/tables/")[1].split("/")[0]
            for path in report.measures.inputFiles()
        }

    input_dir = delivered(workbook=WORKBOOK[:-9])
    publishing.monthly_report_update(spark, input_dir, settings)
    assert "Updating from a bad delivery: unusable workbooks: 1" in caplog.text
    assert get_measure_source_tables() == {"unit_measures"}
    assert get_measure_source_tables(scheme=Scheme(system_user="other")) == {
        "feed",
        "measure_map",
    }
    loading.load_feed(spark, input_dir, settings)
    assert get_measure_source_tables() == {"feed", "measure_map"}
