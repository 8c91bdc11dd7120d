"""Jobs that export the report's fact and dimension tables as CSV, and the monthly pipeline that builds them."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import dimensions
from scorefold.operators.panel import Grid
from scorefold.operators.profiles import profile_table
from scorefold.operators.quality import QUALITY_FLAG_COLUMNS
from scorefold.operators.relational import create_small_df, union_all
from scorefold.plans import loading
from scorefold.plans.acceptance import (
    DeliveryError,
    delivery_faults,
    validate_delivered_files,
)
from scorefold.plans.report import Report
from scorefold.schemas import REPORT_LOOKUPS
from scorefold.session import (
    bind_to_session,
    run_concurrently_by_name,
    run_concurrently,
    get_small_task_session,
)
from scorefold.sources.exports import read_export, store_and_export
from scorefold.sources.folders import stage
from scorefold.sources.warehouse import FeedTable

log = logging.getLogger(__name__)

_Tables = Mapping[str, DataFrame]


def publish_report(report: Report, tables: _Tables) -> dict[str, DataFrame]:
    """Store and export tables concurrently, and return the contents of each export."""

    def publish_table(name: str) -> DataFrame:
        return store_and_export(report.warehouse, name, tables[name])

    return run_concurrently_by_name(report.spark, publish_table, tables)


def _publish_network_tables(report: Report, grid: Grid) -> dict[str, DataFrame]:
    performance = report.performance(grid)
    dates = dimensions.dim_dates(performance.panel, report.scheme.fiscal_start_month)
    audits = {
        "audit_imputation": performance.audit_imputation,
        "audit_projection": performance.audit_projection,
    }
    exports, _ = run_concurrently(
        report.spark,
        lambda: publish_report(
            report, {"fact_performance": performance.fact, "dim_dates": dates}
        ),
        lambda: report.warehouse.replace_all(audits),
    )
    return exports


def _publish_practice_tables(report: Report) -> dict[str, DataFrame]:
    tables = {
        "fact_gpdata": report.fact_unit_data,
        "dim_organisation": dimensions.dim_organisation(report.organisation),
        "dim_gpmapping": dimensions.dim_unit_mapping(report.organisation),
        "dim_scheme_info": dimensions.dim_scheme_info(report.read("scheme_info")),
    }
    return publish_report(report, tables)


def publish_performance(report: Report) -> dict[str, DataFrame]:
    """Publish the two performance fact tables and four dimensions, and store the two audit tables.

    Tables that do not depend on the network panel are published without waiting for it.
    """
    network_exports, practice_exports = run_concurrently(
        report.spark,
        partial(_publish_network_tables, report, report.grid),
        partial(_publish_practice_tables, report),
    )
    return network_exports | practice_exports


def publish_quality(report: Report) -> dict[str, DataFrame]:
    """Publish the data-quality fact table and the supplier dimension."""
    tables = {
        "fact_data_quality": report.fact_data_quality,
        "dim_system_suppliers": report.read("system_suppliers"),
    }
    return publish_report(report, tables)


def _profile_exports(
    exports: _Tables, control_total: Callable[[DataFrame], Column]
) -> DataFrame:
    profiles = union_all(
        profile_table(df, name, control_total(df)) for name, df in exports.items()
    )
    return profiles.withColumnsRenamed(
        {"table_name": "export_name", "null_cells": "empty_cells"}
    )


def dim_system_suppliers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and export the supplier list unchanged, and return the rows read back from the export."""
    report = Report.open(spark, input_dir, settings)
    return publish_report(
        report, {"dim_system_suppliers": report.read("system_suppliers")}
    )["dim_system_suppliers"]


def publish_performance_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the six tables of the performance report, and return a profile of each export."""

    def sum_denominators(df: DataFrame) -> Column:
        return (
            F.sum("den") if "den" in df.columns else F.lit(None).cast("double")
        ).alias("den_total")

    report = Report.open(get_small_task_session(spark), input_dir, settings).summed()
    report.organisation = stage(report.organisation)
    return bind_to_session(
        spark, _profile_exports(publish_performance(report), sum_denominators)
    )


def publish_quality_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the two tables of the quality report, and return a profile of each export."""

    def count_flagged_rows(df: DataFrame) -> Column:
        has_flags = set(QUALITY_FLAG_COLUMNS) <= set(df.columns)
        return (
            F.count_if(F.greatest(*QUALITY_FLAG_COLUMNS))
            if has_flags
            else F.lit(None).cast("long")
        ).alias("flagged_rows")

    report = Report.open(
        get_small_task_session(spark), input_dir, settings
    ).summed_for_quality()
    return bind_to_session(
        spark, _profile_exports(publish_quality(report), count_flagged_rows)
    )


def _store_register(report: Report) -> None:
    networks, spells = report.register_edition
    tables = {
        "care_networks": networks.rows.drop("workbook_id").dropna(subset=["pcn_cd"]),
        "care_networks_rejected": networks.rejected,
        "practice_spells": spells.rows.drop("workbook_id").dropna(
            subset=["pcn_cd", "gp_cd"]
        ),
        "practice_spells_rejected": spells.rejected,
    }
    report.warehouse.replace_all(tables)


def _rebuild_supporting_tables(report: Report) -> None:
    """Store the lookups, the hierarchy and the practice measures, so that neither report has to read the feed."""
    lookups_to_copy = [
        name
        for name in REPORT_LOOKUPS
        if name not in ("care_networks", "practice_spells")
    ]
    warehouse_report = report.on_stored_feed().on_stored_lookups()
    run_concurrently(
        report.spark,
        partial(_store_register, report),
        partial(loading.store_lookups, report, lookups_to_copy),
        lambda: warehouse_report.as_of,
    )
    run_concurrently(
        report.spark,
        partial(warehouse_report.store_step, "measures"),
        partial(warehouse_report.store_step, "organisation"),
        lambda: warehouse_report.store(
            "unit_population", warehouse_report.unit_population
        ),
    )


# Each stage reads upstream results from their stored tables and overwrites its own outputs.
_STAGES: Mapping[str, Callable[[Report], object]] = {
    "feed": loading.refresh_feed,
    "supporting_tables": _rebuild_supporting_tables,
    "performance_report": lambda report: publish_performance(report.on_stored_tables()),
    "quality_report": lambda report: publish_quality(report.on_stored_tables()),
}


def _record_stage(report: Report, name: str, elapsed_seconds: float) -> None:
    log.info("Stage %s completed in %.1f seconds", name, elapsed_seconds)
    log_entry = create_small_df(
        report.spark, [(name, elapsed_seconds)], "stage string, seconds double"
    )
    report.warehouse.append(
        "update_log", log_entry.withColumn("completed_at", F.current_timestamp())
    )


def _validate_delivery(report: Report) -> str:
    """Return the delivery's validation errors, concurrently storing the raw extract if it is not yet stored."""
    return run_concurrently(
        report.spark,
        partial(delivery_faults, report),
        partial(loading.store_raw_extract, report),
    )[0]


def _run_stages(report: Report, stage_names: Iterable[str], start_time: float) -> None:
    for name in stage_names:
        # The feed stage does not hold rows in memory, so smaller tasks would only produce more output files.
        report = report if name == "feed" else report.in_small_tasks()
        _STAGES[name](report)
        _record_stage(report, name, time.monotonic() - start_time)
        start_time = time.monotonic()


def monthly_report_update(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_stage: str = "feed",
    stop_on_bad_delivery: bool = False,
) -> DataFrame:
    """Run the monthly update, from delivered archives and workbooks to eight exports, and return the main fact table.

    The stages are ``feed``, ``supporting_tables``, ``performance_report`` and ``quality_report``. Each stage's duration
    is logged and recorded in the ``update_log`` table. After a failure, rerun the job, or save time by passing the
    failed stage as ``first_stage`` to resume from it.

    An invalid file, or a delivery that leaves the open year or the register empty, is logged as a warning. With
    ``stop_on_bad_delivery`` it raises ``DeliveryError`` instead, before any table or export is overwritten.
    """
    stages = list(_STAGES)
    start_time = time.monotonic()
    if first_stage not in stages:
        raise ValueError(f"first_stage must be one of {', '.join(stages)}")
    stages = stages[stages.index(first_stage) :]
    report = Report.on_inputs(spark, input_dir, settings)
    if (first_stage == "feed" or stop_on_bad_delivery) and (
        errors := _validate_delivery(report)
    ):
        if stop_on_bad_delivery:
            raise DeliveryError(errors)
        log.warning("Updating from a bad delivery: %s", errors)
    _run_stages(report, stages, start_time)
    return read_export(
        report.warehouse,
        "fact_performance",
        report.warehouse.read("fact_performance").schema,
    )


def delivery_gate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the delivery, run the monthly update only if it passes, and return each file's validation result.

    A failed validation is logged as an error and flagged in ``update_stopped``. Existing tables and exports are left
    unchanged.
    """
    report = Report.on_inputs(spark, input_dir, settings)
    start_time = time.monotonic()
    if errors := _validate_delivery(report):
        log.error("The monthly update was stopped: %s", errors)
    else:
        _run_stages(report, _STAGES, start_time)
    feed_table = FeedTable(report.warehouse, report.scheme)
    feed_row_count = F.lit(
        feed_table.read().count() if feed_table.exists() else 0
    ).cast("long")
    return validate_delivered_files(report).withColumns(
        {"update_stopped": F.lit(bool(errors)), "feed_rows_after": feed_row_count}
    )
