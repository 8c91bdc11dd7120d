"""Tests for the monthly update, ad hoc SQL over report tables, and the CLI."""

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from scorefold import cli
from scorefold.catalog import discover_jobs
from scorefold.operators.practices import ReconciliationError, assert_totals_balance
from scorefold.operators.relational import create_small_df
from scorefold.plans import adhoc, publishing, quality, scorecards
from scorefold.plans.report import Report
from scorefold.sources.exports import read_export
from tests.support.example import EXAMPLE_INPUTS
from tests.support.files import write_inputs
from tests.support.rows import assert_same_rows, to_sorted_rows

STATEMENT_BY_EXPORT = {
    "fact_performance": "fact_performance",
    "fact_gpdata": "fact_unit_data",
    "fact_data_quality": "fact_data_quality",
    "dim_dates": "dim_dates",
    "dim_organisation": "dim_organisation",
    "dim_gpmapping": "dim_unit_mapping",
    "dim_scheme_info": "dim_scheme_info",
    "dim_system_suppliers": "dim_system_suppliers",
}
STAGES = ["feed", "supporting_tables", "performance_report", "quality_report"]


@pytest.fixture
def example(tmp_path):
    return write_inputs(tmp_path / "example", **EXAMPLE_INPUTS)


def assert_exports_match_expected(warehouse, dataset):
    assert {
        path.name for path in Path(warehouse.output_dir, "exports").iterdir()
    } == set(STATEMENT_BY_EXPORT)
    for name, statement in STATEMENT_BY_EXPORT.items():
        assert_same_rows(
            read_export(warehouse, name, warehouse.read(name).schema),
            dataset.after_update(statement),
        )


def get_logged_stages(warehouse):
    return [
        row.stage
        for row in warehouse.read("update_log")
        .filter("seconds > 0")
        .orderBy("completed_at")
        .collect()
    ]


def test_monthly_update_publishes_eight_exports(
    spark, sample, settings, warehouse, caplog
):
    with caplog.at_level(logging.INFO, "scorefold"):
        fact_df = publishing.monthly_report_update(spark, sample.path, settings)
    assert_same_rows(fact_df, sample.after_update("fact_performance"))
    assert_exports_match_expected(warehouse, sample)
    for audit_table in ("audit_imputation", "audit_projection"):
        assert_same_rows(warehouse.read(audit_table), sample.after_update(audit_table))
    assert get_logged_stages(warehouse) == STAGES
    summary_df = scorecards.adjustment_summary(
        spark, sample.path, replace(settings, use_stored=True)
    )
    assert_same_rows(summary_df, sample.after_update("adjustment_summary"))
    assert all(f"Stage {stage} completed" in caplog.text for stage in STAGES)


def test_monthly_update_resumes_after_failure(
    spark, awkward, settings, warehouse, monkeypatch
):
    original_export = publishing.store_and_export

    def export_with_disk_full_error(target, name, df):
        if name == "fact_gpdata":
            raise OSError("disk full")
        return original_export(target, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(publishing, "store_and_export", export_with_disk_full_error)
        publishing.monthly_report_update(spark, awkward.path, settings)
    assert get_logged_stages(warehouse) == STAGES[:2]

    for first_stage in ("performance_report", "feed"):
        publishing.monthly_report_update(
            spark, awkward.path, settings, first_stage=first_stage
        )
        assert_exports_match_expected(warehouse, awkward)
    assert get_logged_stages(warehouse) == STAGES * 2


def test_preview_returns_ten_rows_from_quality_fact(spark, awkward):
    preview_rows = Counter(
        to_sorted_rows(quality.preview_quality_rows(spark, awkward.path))
    )
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(
        to_sorted_rows(awkward.expected("fact_data_quality"))
    )


def test_unbalanced_totals_raise_reconciliation_error(spark):
    schema = "submitted_den double, dropped_den double, repeated_den double, reported_den double"
    with pytest.raises(ReconciliationError, match="reported_den=9.5"):
        assert_totals_balance(
            create_small_df(
                spark, [(10.0, 2.0, 1.0, 9.0), (10.0, 2.0, 1.0, 9.5)], schema
            )
        )


def test_sql_can_query_every_report_table(spark, example, settings):
    table_builders = adhoc.get_table_builders(Report.open(spark, example, settings))
    query = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name.upper()}" for name in table_builders
    )
    counts = dict(
        to_sorted_rows(adhoc.sql_over_report_tables(spark, example, query=query))
    )
    assert (
        counts["feed"],
        counts["fact_performance"],
        counts["dim_dates"],
        len(counts),
    ) == (14, 16, 4, len(table_builders))


def test_sql_safe_avg_ignores_nulls_and_includes_zeros(spark):
    query = "SELECT safe_avg(1, NULL, 2, NULL), safe_avg(0, 0, 0, 2), safe_avg(NULL, NULL, NULL, NULL)"
    assert_same_rows(adhoc.sql_over_tables(spark, query, {}), [(1.5, 0.5, None)])


def test_sql_preserves_caller_temp_views(spark, example):
    spark.range(3).createOrReplaceTempView("feed")
    global_views = spark.sql("SHOW VIEWS IN global_temp").collect()
    assert (
        adhoc.sql_over_report_tables(spark, example, query="SELECT * FROM feed").count()
        == 14
    )
    assert (
        adhoc.run_sql_script(
            spark, example, script="CREATE TEMP TABLE feed AS SELECT 1 AS one"
        ).count()
        == 1
    )
    assert (
        spark.table("feed").count(),
        spark.sql("SHOW VIEWS IN global_temp").collect(),
    ) == (3, global_views)
    spark.catalog.dropTempView("feed")


def test_sql_script_runs_in_order_and_stops_on_failure(
    spark, example, settings, warehouse
):
    script = """
        -- A comment; it isn't a statement.
        create temporary table labels as select measure_label || ';' AS label from measure_map;;
        CREATE TABLE Tally AS SELECT count(*) AS n /* ; */ FROM labels WHERE label = 'num;'; -- The end.
    """
    assert_same_rows(
        adhoc.run_sql_script(spark, example, settings, script=script), [(2,)]
    )
    doubling_sql = "CREATE OR REPLACE TABLE tally AS SELECT 2 * n AS n FROM tally"
    failing_sql = "CREATE TABLE tally AS SELECT n / (n - n) AS n FROM tally"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        adhoc.run_sql_script(
            spark, example, settings, script=[doubling_sql, failing_sql, doubling_sql]
        )
    assert (warehouse.names(), to_sorted_rows(warehouse.read("tally"))) == (
        ["tally"],
        [(4,)],
    )


def test_cli_lists_every_job(capsys):
    cli.main(["list"])
    assert capsys.readouterr().out.splitlines()[::2] == list(discover_jobs())


def test_cli_runs_job_with_scheme_file_and_options(spark, example, warehouse, tmp_path):
    scheme_path = tmp_path / "rules.json"
    scheme_path.write_text('{"quality_periods": 3}', encoding="utf-8")
    io_args = ["--input", example, "--output", warehouse.output_dir]
    cli.main(
        [
            "run",
            "preview_quality_rows",
            *io_args,
            "--scheme",
            str(scheme_path),
            "--set",
            "count=99",
            "--export",
            "rows",
        ]
    )
    assert spark.read.csv(warehouse.export_path("rows"), header=True).count() == 4 * 3


def test_cli_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "dim_dates", "--input", "in", "--output", "out", "--set", "count=1"]
        )
    assert "dim_dates has no option count" in capsys.readouterr().err
