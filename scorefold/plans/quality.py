"""Data-quality jobs that detect missing, zero or implausible submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import practices, quality
from scorefold.operators.relational import preview
from scorefold.plans.report import Report
from scorefold.sources.folders import stage


def fact_data_quality(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store expected versus received submissions for the latest periods, with flags for zero and missing counts."""
    report = Report.open(spark, input_dir, settings).summed_for_quality()
    return report.store("fact_data_quality", report.fact_data_quality)


def preview_quality_rows(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    count: int = 10,
) -> DataFrame:
    """Return up to ``count`` arbitrary rows of the data-quality fact table."""
    return preview(Report.open(spark, input_dir, settings).fact_data_quality, count)


def completeness_by_area(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the practices with zero and missing submissions per area in the latest periods."""
    report = Report.open(spark, input_dir, settings)
    return quality.compute_completeness_by_area(
        report.quality_grid, report.measures, report.organisation
    )


def supplier_quality(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count zero and missing denominators per record system supplier, to help detect outages."""
    report = Report.open(spark, input_dir, settings)
    suppliers = report.read("system_suppliers")
    return quality.compute_supplier_quality(
        report.quality_grid, report.measures, report.members, suppliers
    )


def quality_status_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the practices whose submissions stopped, resumed or dropped to zero in the latest period."""
    report = Report.open(spark, input_dir, settings)
    return quality.find_status_changes(
        report.recent_grid(2), report.measures, report.members
    )


def missing_submission_streaks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    min_length: int = 2,
) -> DataFrame:
    """Find streaks of consecutive periods in which a current practice has no denominator, and flag ongoing ones."""
    report = Report.open(spark, input_dir, settings)
    return quality.find_missing_streaks(
        report.grid, report.measures, report.members, min_length
    )


def orphan_submitters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find submitting practices that the report excludes because they have no current network, with the reason."""
    report = Report.open(spark, input_dir, settings)
    return practices.find_orphan_submitters(
        report.measures, report.read("practice_spells"), report.networks, report.as_of
    )


def reconcile_report_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile submitted and reported denominators, and fail on any unexplained difference."""
    report = Report.open(spark, input_dir, settings).summed()
    totals = practices.reconcile_totals(
        report.grid, report.measures, report.organisation, report.panel()
    )
    return practices.assert_totals_balance(stage(totals))


def falling_cumulative_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag decreases in year-to-date numerators, which suggest that either submission is wrong or double-counted."""
    report = Report.open(spark, input_dir, settings)
    return practices.find_decreasing_counts(
        report.measures, report.scheme.fiscal_start_month
    )


def unit_rate_outliers(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    limit: float = 3.5,
) -> DataFrame:
    """Flag practices whose rate is an outlier relative to the median of all practices in the same period."""
    return practices.find_rate_outliers(
        Report.open(spark, input_dir, settings).measures, limit
    )
