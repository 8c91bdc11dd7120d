"""Sessionisation of submissions by practice and user account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorefold.functions.parsing import strict_moment

ACCOUNT_KEY = ["org_code", "submit_user_id"]
SESSION_KEY = [*ACCOUNT_KEY, "first_at"]


def build_partial_sessions(raw: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate rows into one partial session per account and time bucket of length ``gap``.

    Rows in the same bucket always belong to the same session. An account's number of partial sessions is bounded by
    the time range, however many rows it submits.
    """
    submitted_at = strict_moment(F.col("submit_date"), F.col("submit_time"))
    seconds = F.timestamp_diff(
        "SECOND", F.lit("0001-01-01").cast("timestamp_ntz"), "moment"
    )
    buckets = (
        raw.filter(F.isnotnull("submit_user_id"))
        .withColumn("moment", submitted_at)
        .groupBy(*ACCOUNT_KEY, F.floor(seconds / gap.total_seconds()).alias("slot"))
        .agg(
            F.min("moment").alias("first_at"),
            F.max("moment").alias("last_at"),
            F.count("*").alias("row_count"),
        )
    )
    return buckets.filter(F.isnotnull("first_at")).drop("slot")


def compute_session_changes(
    partial_sessions: DataFrame, stored: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that new partial sessions create, extend or merge.

    A stored session whose start time has changed is also returned, as a tombstone with ``withdrawn`` set.
    """
    existing = stored.join(partial_sessions, ACCOUNT_KEY, "left_semi").withColumn(
        "stored_start", F.col("first_at")
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        partial_sessions.unionByName(existing, allowMissingColumns=True)
        .withColumn("after_pause", F.col("first_at") > max_prior_end + gap)
        .withColumn("session_no", F.count_if("after_pause").over(account_window))
        .groupBy(*ACCOUNT_KEY, "session_no")
        .agg(
            F.min("first_at").alias("start"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.bool_or(F.isnull("stored_start")).alias("changed"),
            F.collect_list("stored_start").alias("stored_starts"),
        )
    )
    start_times = F.explode(F.array_union(F.array("start"), "stored_starts"))
    changes = sessions.filter("changed").withColumn("first_at", start_times)
    return changes.select(
        *partial_sessions.columns,
        (F.col("first_at") != F.col("start")).alias("withdrawn"),
    )
