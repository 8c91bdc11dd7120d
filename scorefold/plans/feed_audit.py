"""Feed audit jobs: rejected rows, double counting, label usage and submitter activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import feed, intake, labels
from scorefold.operators.restatement import diff_payouts
from scorefold.plans.report import Report
from scorefold.session import run_concurrently


def feed_rejection_ledger(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise all raw rows by outcome, and write rejected rows with their reason to ``feed_quarantine``."""
    report = Report.open(spark, input_dir, settings)
    classified = intake.with_row_outcome(
        report.read("submission_feed"), report.read("measure_map"), report.scheme
    )
    report.store(
        "feed_quarantine",
        classified.filter(~F.col("outcome").isin(*intake.KEPT_OUTCOMES)),
    )
    return intake.summarise_outcomes(classified)


def double_counted_submissions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find values that are double counted because a superseded automatic submission is kept with its correction."""
    report = Report.open(spark, input_dir, settings)
    return intake.find_double_counted(report.feed, report.scheme.system_user)


def double_count_payout_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how rates and payouts would change if corrections replaced the automatic submissions they supersede."""
    report = Report.open(spark, input_dir, settings).summed()
    scheme, grid = report.scheme, report.listed_grid()
    deduplicated = intake.resolve_double_counting(report.feed, scheme.system_user)
    corrected = report.given(
        feed=report.feed,
        clean=feed.build_scored_measures(
            deduplicated, report.read("measure_map"), scheme
        ),
    )
    return diff_payouts(
        *run_concurrently(
            spark, lambda: report.payouts(grid), lambda: corrected.payouts(grid)
        )
    )


def submission_maturity(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    horizons: Sequence[int] = (3, 7, 14, 30, 60),
) -> DataFrame:
    """Measure the completeness of national figures ``horizons`` days after month end, to help decide when to publish."""
    report = Report.open(spark, input_dir, settings)
    accepted = feed.accepted_submissions(report.feed, report.scheme.system_user)
    return intake.compute_data_maturity(
        feed.build_scored_measures(accepted, report.read("measure_map"), report.scheme),
        horizons,
    )


def submission_timeliness(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the days from month end to each practice's first submission, per period and indicator."""
    return intake.compute_timeliness(Report.open(spark, input_dir, settings).feed)


def approx_distinct_submitters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct counts of submitting practices and accounts per period, per fiscal year and overall."""
    report = Report.open(spark, input_dir, settings)
    return intake.estimate_distinct_submitters(
        report.feed, report.scheme.fiscal_start_month
    )


def heavy_submitters(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    min_share: float = 0.02,
) -> DataFrame:
    """Find heavy hitters: practices and accounts that submit a disproportionate share of a period's rows."""
    return intake.find_heavy_hitters(
        Report.open(spark, input_dir, settings).feed, min_share
    )


def review_measure_map(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every mapped label with its type after manual fixes and its usage in the feed."""
    report = Report.open(spark, input_dir, settings)
    return labels.review_measure_map(report.feed, report.read("measure_map"))


def unmapped_labels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find labels missing from the measure map, each with its closest fuzzy match among the mapped labels."""
    report = Report.open(spark, input_dir, settings)
    return labels.find_unmapped_labels(report.feed, report.read("measure_map"))


def suggest_measure_types(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a type for unknown and unmapped labels, based on typed labels with similar text and values."""
    report = Report.open(spark, input_dir, settings)
    return labels.suggest_measure_types(report.feed, report.read("measure_map"))


def measure_fix_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how national totals would change if the manual fixes in the measure map were applied."""
    report = Report.open(spark, input_dir, settings)
    return labels.compute_measure_fix_impact(
        report.feed, report.read("measure_map"), report.scheme
    )
