"""Tests that streaming jobs produce the same table regardless of input order, batching and restarts."""

import os
import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from scorefold.streaming import jobs as streams
from tests.support.example import EXAMPLE_INPUTS
from tests.support.files import (
    SIMPLE_MEASURE_MAP,
    add_file,
    make_delivery_row,
    make_extract_zip,
    make_feed_row,
    write_inputs,
)
from tests.support.rows import assert_same_rows

STATEMENT_BY_STREAM = {
    streams.stream_feed_load: "load_feed",
    streams.stream_distinct_submissions: "distinct_submissions",
    streams.stream_unit_measures: "unit_measures",
    streams.stream_quality_alerts: "quality_alerts",
    streams.stream_daily_intake: "daily_intake",
    streams.stream_group_points: "group_points",
    streams.stream_submission_sessions: "submission_sessions",
}


def delete_last_checkpoint_commit(settings):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits = Path(settings.output_dir).glob("streams/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STATEMENT_BY_STREAM, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_input_and_replayed_batch(
    spark, awkward, settings, tmp_path, job
):
    rows = awkward.rows("submission_feed")
    random.Random(1).shuffle(rows)
    # Deliver the latest period first so the hierarchy has the same as-of date as it would for the full feed.
    rows.sort(key=lambda row: row["ach_date"] != 20231130)
    batches = [rows[offset::3] for offset in range(3)]
    input_dir = tmp_path / "input"
    settings = replace(settings, files_per_batch=1)
    write_inputs(
        input_dir,
        **{name: awkward.rows(name) for name in awkward.tables}
        | {"submission_feed": batches[0]},
    )
    add_file(input_dir, "submission_feed", batches[1])

    job(spark, str(input_dir), settings)
    delete_last_checkpoint_commit(settings)
    add_file(input_dir, "submission_feed", batches[2])
    assert_same_rows(
        job(spark, str(input_dir), settings), awkward.expected(STATEMENT_BY_STREAM[job])
    )


def test_file_with_old_modification_time_is_ingested(spark, settings, tmp_path):
    add_file(tmp_path, "submission_feed", [make_feed_row()])
    streams.stream_feed_load(spark, str(tmp_path), settings)
    os.utime(add_file(tmp_path, "submission_feed", [make_feed_row()]), (1e9, 1e9))
    assert streams.stream_feed_load(spark, str(tmp_path), settings).count() == 2


def test_alert_is_updated_then_retracted(spark, settings, tmp_path):
    input_dir = write_inputs(tmp_path, measure_map=SIMPLE_MEASURE_MAP)
    for label, value, expected_alerts in [
        ("num", "5", ["den_null"]),
        ("den", "4", ["num_above_den"]),
        ("den", "1", []),
    ]:
        add_file(
            tmp_path,
            "submission_feed",
            [make_feed_row(field_name=label, raw_value=value)],
        )
        assert [
            row.alert_kind
            for row in streams.stream_quality_alerts(
                spark, input_dir, settings
            ).collect()
        ] == expected_alerts


def test_late_row_merges_two_sessions(spark, settings, tmp_path):
    def ingest_and_get_sessions(*times):
        add_file(
            tmp_path,
            "submission_feed",
            [make_feed_row(submit_time=time) for time in times],
        )
        return streams.stream_submission_sessions(spark, str(tmp_path), settings).drop(
            "org_code", "submit_user_id"
        )

    def make_session(start_time, end_time, row_count):
        return (
            *(
                datetime.fromisoformat(f"2023-11-01 {time}")
                for time in (start_time, end_time)
            ),
            row_count,
        )

    initial_times = ["09:00:00", "10:00:00", "10:30:01"]
    assert_same_rows(
        ingest_and_get_sessions(*initial_times),
        [make_session(time, time, 1) for time in initial_times],
    )
    assert_same_rows(
        ingest_and_get_sessions("09:30:00"),
        [make_session("09:00", "10:00", 3), make_session("10:30:01", "10:30:01", 1)],
    )


def test_redelivered_archive_replaces_earlier_version(spark, settings, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        submission_feed=[
            make_feed_row(ach_date=20230331),
            make_feed_row(ach_date=20230430),
        ],
    )

    def ingest_and_get_periods(archive_id, file_name, hour, period):
        content = (
            make_extract_zip([make_feed_row(ach_date=period)])
            if period
            else b"made-up bytes that are no archive"
        )
        add_file(
            tmp_path,
            "feed_archives",
            [make_delivery_row(archive_id, content, file_name, hour)],
        )
        totals = streams.stream_archive_refresh(spark, input_dir, settings).collect()
        delete_last_checkpoint_commit(settings)
        return sorted(row.ach_date for row in totals for _ in range(row.row_count))

    assert ingest_and_get_periods(1, "a.zip", 1, 20230531) == [20230331, 20230531]
    assert ingest_and_get_periods(2, "a.zip", 3, 20230630) == [20230331, 20230630]
    assert ingest_and_get_periods(3, "a.zip", 2, 20230731) == [20230331, 20230630]
    assert ingest_and_get_periods(4, "a.zip", 4, None) == [20230331, 20230630]


def test_group_points_stream_uses_membership_snapshot_from_first_run(
    spark, settings, tmp_path
):
    input_dir = write_inputs(tmp_path, **EXAMPLE_INPUTS)
    streams.stream_group_points(spark, input_dir, settings)
    add_file(
        tmp_path,
        "practice_spells",
        [{"gp_cd": "PA", "pcn_cd": "C", "start_rel": 20200401}],
    )
    add_file(
        tmp_path,
        "submission_feed",
        [make_feed_row(org_code="PA", field_name="num", raw_value="42")],
    )
    october_df = streams.stream_group_points(spark, input_dir, settings).filter(
        "ach_date = 20231031"
    )
    assert_same_rows(
        october_df.select("pcn_cd", "p_ind_ach"), [("A", 0.8), ("B", 0.75)]
    )


def test_stream_preserves_session_conf_and_leaves_no_active_queries(spark, awkward):
    original_conf = dict(spark.conf.getAll)
    streams.stream_daily_intake(spark, awkward.path)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])


@pytest.mark.parametrize(("setting", "expected"), [(None, 64), (3, 3)])
def test_state_partition_count_is_independent_of_core_count(
    spark, tmp_path, settings, configure, setting, expected
):
    configure({"spark.sql.shuffle.partitions": "8"})
    spark.conf.unset("spark.sql.shuffle.partitions")
    input_dir = write_inputs(tmp_path / "input", **EXAMPLE_INPUTS)
    streams.stream_unit_measures(
        spark, input_dir, replace(settings, state_partitions=setting)
    )
    assert (
        len(list(Path(settings.output_dir).glob("streams/*/state/0/[0-9]*")))
        == expected
    )
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
