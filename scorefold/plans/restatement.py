"""Jobs that compare a restated delivery with the previously reported feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import restatement
from scorefold.operators.intake import VALUE_KEY
from scorefold.plans.loading import checked_delivery
from scorefold.plans.report import Report
from scorefold.session import run_concurrently
from scorefold.sources.folders import stage
from scorefold.sources.incremental import KeyedTable

# Feed columns that affect the reported figures.
_RESTATEMENT_COLUMNS = (*VALUE_KEY, "amount", "submit_user_id", "last_submission")


def _filter_open_year(report: Report, feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("ach_date") > report.scheme.cutoff).select(
        *_RESTATEMENT_COLUMNS
    )


def _get_restated_rows(report: Report) -> DataFrame:
    return _filter_open_year(report, report.delivered.rows)


def restatement_diff(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the practice-level counts that a refresh from the delivered archives would add, remove or change."""
    report = Report.open(spark, input_dir, settings)
    old = report.given(feed=_filter_open_year(report, report.feed))
    new = report.given(feed=_get_restated_rows(report))
    return restatement.diff_measures(old.measures, new.measures)


def restatement_payout_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how a refresh from the delivered archives would change the open year's reported rates and payouts."""
    report = Report.open(spark, input_dir, settings)
    scheme = report.scheme

    def compute_payouts(scenario: Report) -> DataFrame:
        return scenario.payouts(scenario.listed_grid(scheme.open_year_periods))

    def compute_restated_payouts() -> DataFrame:
        closed_years_df = report.feed.filter(F.col("ach_date") <= scheme.cutoff).select(
            *_RESTATEMENT_COLUMNS
        )
        return compute_payouts(
            report.given(
                feed=closed_years_df.unionByName(stage(_get_restated_rows(report)))
            )
        )

    return restatement.diff_payouts(
        *run_concurrently(
            spark, partial(compute_payouts, report), compute_restated_payouts
        )
    )


def upsert_latest_submissions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the raw extract, then the delivered archives, into a table holding the latest version of each value.

    Only new or superseding versions are written, so the upsert is idempotent and independent of delivery order.
    """
    report = Report.on_inputs(spark, input_dir, settings)
    extract_df = restatement.get_latest_versions(report.feed, restatement.FEED_ORIGIN)
    table = KeyedTable(
        report.warehouse, "latest_submissions", extract_df.schema, VALUE_KEY
    )

    def upsert_versions(versions_df: DataFrame) -> None:
        table.upsert(restatement.filter_superseding_versions(versions_df, table.read()))

    def stage_archive_versions() -> DataFrame:
        return stage(
            restatement.get_latest_versions(
                checked_delivery(report), restatement.ARCHIVE_ORIGIN
            )
        )

    _, archive_df = run_concurrently(
        spark, partial(upsert_versions, extract_df), stage_archive_versions
    )
    upsert_versions(archive_df)
    return table.read()
