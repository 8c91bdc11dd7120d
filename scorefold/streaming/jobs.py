"""Streaming jobs that incrementally update a stored table from newly arrived files and return that table.

When rerun with the same output directory, a job resumes from its checkpoint without losing or duplicating rows. No
watermarks are used: practices submit corrections for months long past, and this late data must be included.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import feed, intake, panel, payout, quality, sessions
from scorefold.operators.relational import first_per_key, repartition_by_key
from scorefold.plans.loading import stored_feed
from scorefold.plans.report import Report
from scorefold.schemas import FEED_SCHEMA, GROUP_KEY, UNIT_KEY
from scorefold.session import run_concurrently
from scorefold.sources import deliveries
from scorefold.sources.archives import REJECTED_ARCHIVES_SCHEMA
from scorefold.sources.folders import temporary_stages
from scorefold.sources.incremental import TOMBSTONE_COLUMN, AppendTable, KeyedTable
from scorefold.sources.inputs import Inputs
from scorefold.sources.warehouse import FeedTable
from scorefold.streaming.runner import append_to_files, for_each_batch


def _open_report_and_stream(
    spark: SparkSession,
    input_dir: str,
    settings: Settings,
    name: str = "submission_feed",
) -> tuple[Report, DataFrame]:
    """Return the report for an input directory and the named input as a streaming DataFrame."""
    return Report.open(spark, input_dir, settings), Inputs(spark, input_dir).stream(
        name, settings.files_per_batch
    )


def _with_raw_feed(report: Report, raw_df: DataFrame) -> Report:
    return report.given(feed=feed.ingest_allowlisted(raw_df, report.scheme))


def _upsert_streaming_aggregate(
    report: Report,
    settings: Settings,
    name: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table."""
    table = KeyedTable(
        report.warehouse, name, aggregate_df.drop(TOMBSTONE_COLUMN).schema, keys
    )
    for_each_batch(
        report.warehouse, name, aggregate_df, table.upsert, settings.state_partitions
    )
    return table.read()


def stream_feed_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load new extract files into ``live_feed``. Spark's file sink commits each batch exactly once."""
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    table = FeedTable(report.warehouse, report.scheme, "live_feed")
    append_to_files(
        report.warehouse,
        "live_feed",
        table.laid_out(_with_raw_feed(report, raw_df).feed),
        table.PARTITIONS,
    )
    return table.read()


def stream_distinct_submissions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate feed rows into ``distinct_feed``, no matter how late a duplicate arrives.

    Each batch is deduplicated against the target table, because a state store would hold a second copy of the feed.
    """
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    table = AppendTable(report.warehouse, "distinct_feed", FEED_SCHEMA)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            intake.get_new_rows(batch_df, table.read(before=batch_id)),
            batch_id,
            ["ach_date"],
        )

    for_each_batch(
        report.warehouse,
        "distinct_feed",
        _with_raw_feed(report, raw_df).feed,
        append_new_rows,
    )
    return table.read()


def stream_unit_measures(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each practice's numerator, denominator and adjustment into ``live_unit_measures``."""
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    return _upsert_streaming_aggregate(
        report,
        settings,
        "live_unit_measures",
        _with_raw_feed(report, raw_df).measures,
        UNIT_KEY,
    )


def stream_quality_alerts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain ``open_alerts`` for incomplete or implausible counts, deleting alerts that later rows resolve."""
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    checked_df = _with_raw_feed(report, raw_df).measures.select(
        *UNIT_KEY, quality.alert_kind().alias("alert_kind"), "num", "den"
    )
    alerts_df = checked_df.withColumn(TOMBSTONE_COLUMN, F.isnull("alert_kind"))
    return _upsert_streaming_aggregate(
        report, settings, "open_alerts", alerts_df, UNIT_KEY
    )


def stream_daily_intake(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain ``daily_intake``, the number of rows submitted per day and channel (automatic or manual)."""
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    counts_df = intake.daily_intake(raw_df, report.scheme.system_user)
    return _upsert_streaming_aggregate(
        report, settings, "daily_intake", counts_df, ["submit_day", "channel"]
    )


def stream_group_points(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a ``scoreboard`` of network rates and points, using a membership snapshot from the stream's first run.

    Each batch is pre-aggregated per practice before the membership join, so that a very large submitter does not skew
    it. A stream cannot chain two such aggregations, so batches are merged into the stored totals, not a state store.
    """
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    warehouse = report.warehouse
    scheme_info_df = report.read("scheme_info")
    if not warehouse.exists("scoreboard_memberships"):
        report.store(
            "scoreboard_memberships", panel.build_memberships(report.organisation)
        )
    memberships_df = warehouse.read("scoreboard_memberships")
    grid = panel.Grid(report.scheme.periods, report.indicators)

    def aggregate_by_group(df: DataFrame) -> DataFrame:
        return panel.rollup_to_group(
            panel.enrich_submissions(grid, feed.unit_measures(df), memberships_df)
        )

    def score_groups(totals_df: DataFrame) -> DataFrame:
        return payout.with_score(totals_df, scheme_info_df).select(
            *GROUP_KEY, "num", "den", "p_ind_ach", "p_pts_ach"
        )

    clean_df = _with_raw_feed(report, raw_df).clean
    table = KeyedTable(
        warehouse,
        "scoreboard",
        score_groups(aggregate_by_group(clean_df)).schema,
        GROUP_KEY,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark) as stage:
            delta_df = stage(aggregate_by_group(batch_df))
            existing_df = table.read(before=batch_id).join(
                delta_df, list(GROUP_KEY), "left_semi"
            )
            table.upsert(
                score_groups(
                    panel.rollup_to_group(
                        delta_df.unionByName(existing_df, allowMissingColumns=True)
                    )
                ),
                batch_id,
            )

    for_each_batch(warehouse, "scoreboard", clean_df, upsert_batch)
    return table.read()


def stream_submission_sessions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionise submissions per account and practice into ``sessions``, with an inactivity gap of ``gap_minutes``.

    A late row can merge two stored sessions, which Spark's built-in session windows support only within a watermark.
    """
    report, raw_df = _open_report_and_stream(spark, input_dir, settings)
    gap = timedelta(minutes=gap_minutes)
    events_df = raw_df.select(*sessions.ACCOUNT_KEY, "submit_date", "submit_time")
    table = KeyedTable(
        report.warehouse,
        "sessions",
        sessions.build_partial_sessions(events_df, gap).schema,
        sessions.SESSION_KEY,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark) as stage:
            partial_sessions_df = stage(sessions.build_partial_sessions(batch_df, gap))
            table.upsert(
                sessions.compute_session_changes(
                    partial_sessions_df, table.read(before=batch_id), gap
                ),
                batch_id,
            )

    for_each_batch(report.warehouse, "sessions", events_df, merge_batch)
    return table.read()


def _unpack_new_archives(report: Report, archives: DataFrame) -> DataFrame:
    """Unpack and store newly arrived archives, and return the open year's rows from the latest version of each file."""
    warehouse = report.warehouse
    rows_table = AppendTable(
        warehouse, "arrived_rows", deliveries.DELIVERED_FEED_SCHEMA
    )
    archives_table = AppendTable(
        warehouse, "arrived_archives", archives.drop("file_bytes").schema
    )
    rejected_table = AppendTable(
        warehouse, "arrived_archives_rejected", REJECTED_ARCHIVES_SCHEMA
    )

    def unpack_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(report.spark) as stage:
            delivery = deliveries.read_delivered_feed(
                batch_df, report.scheme, keep=stage
            )
            rejected_table.append(delivery.rejected, batch_id)
            open_year_df = delivery.rows.filter(
                F.col("ach_date") > report.scheme.cutoff
            )
            non_empty_ids_df = (
                rows_table.append(open_year_df, batch_id)
                .select("archive_id")
                .distinct()
            )
        archives_table.append(
            batch_df.drop("file_bytes").join(
                non_empty_ids_df, "archive_id", "left_semi"
            ),
            batch_id,
        )

    for_each_batch(warehouse, "arrived_archives", archives, unpack_batch)
    latest_archives_df = first_per_key(
        archives_table.read(),
        ["file_name"],
        [F.desc("received_at"), F.desc("archive_id")],
    )
    return rows_table.read().join(latest_archives_df, "archive_id", "left_semi")


def stream_archive_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Restate the stored feed's open year from new archives, and return totals per period, practice and indicator.

    Each archive is unpacked only once. A file redelivered under the same name supersedes its earlier version.
    """
    report, archives = _open_report_and_stream(
        spark, input_dir, settings, "feed_archives"
    )
    table, restated_df = run_concurrently(
        spark,
        lambda: stored_feed(report),
        lambda: _unpack_new_archives(report, archives),
    )
    refreshed_df = table.refresh_after_cutoff(restated_df)
    keys = ["ach_date", "org_code", "ind_code"]
    grouped = repartition_by_key(
        refreshed_df.select(*keys, "amount"), keys, refreshed_df.count()
    ).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("amount_total")
    )
