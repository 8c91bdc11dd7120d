"""What a task holds must not grow with the input, even in a session with Spark's default settings."""

from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from scorefold.operators import editions, forecast, intake, panel, relational
from scorefold.plans import feed_audit, history, loading, publishing
from scorefold.plans.report import Report
from scorefold.streaming import jobs as streams
from tests.support.example import EXAMPLE_INPUTS, PERIODS, make_submissions
from tests.support.files import (
    make_delivery_row,
    make_extract_zip,
    make_feed_row,
    write_inputs,
)
from tests.support.plans import get_plan_text
from tests.support.rows import assert_same_rows

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def two_rows_per_task(monkeypatch):
    monkeypatch.setattr(relational, "_ROWS_PER_TASK", 2, raising=False)


def test_editions_are_summed_and_lagged_in_tasks_of_bounded_size(
    spark, settings, tmp_path, two_rows_per_task
):
    report = Report.open(
        spark, write_inputs(tmp_path, **EXAMPLE_INPUTS), settings
    ).summed()
    grid, read = report.grid, report.read
    networks = editions.get_edition_networks(
        grid, read("care_networks"), read("area_lookup")
    )
    members = editions.get_edition_members(grid, networks, read("practice_spells"))
    panels = editions.build_edition_panels(
        grid, report.measures, networks, members, read("patient_lists"), 4
    )
    stored = report.store("panels", panels)
    assert stored.count() == 40
    assert panels.rdd.getNumPartitions() >= 20
    assert forecast.impute_editions(stored, report.scheme).rdd.getNumPartitions() >= 20


@pytest.fixture
def two_years(tmp_path):
    """An input folder with one period of a closed year, and four of the open one that are also delivered again."""
    feed = [
        *make_submissions("PA", [(90, 200)], [20230331]),
        *EXAMPLE_INPUTS["submission_feed"],
    ]
    archives = [
        make_delivery_row(1, make_extract_zip(EXAMPLE_INPUTS["submission_feed"]))
    ]
    return write_inputs(
        tmp_path,
        **EXAMPLE_INPUTS | {"submission_feed": feed, "feed_archives": archives},
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.append_extract,
        publishing.delivery_gate,
        loading.load_feed,
        publishing.monthly_report_update,
        loading.refresh_current_year,
        streams.stream_archive_refresh,
    ],
    ids=lambda job: job.__name__,
)
def test_feed_is_stored_without_a_sort(
    spark, settings, two_years, configure, monkeypatch, job
):
    configure(
        {MAX_CONCURRENT_WRITERS_KEY: "0", "spark.sql.parquet.compression.codec": "zstd"}
    )
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    seen, write = [], DataFrameWriter.parquet

    def note_and_write(writer, path):
        if "tables/feed" in path:
            conf = writer._df.sparkSession.conf
            holds_all_periods = int(conf.get(MAX_CONCURRENT_WRITERS_KEY)) > len(
                settings.scheme.periods
            )
            seen.append(
                (holds_all_periods, conf.get("spark.sql.parquet.compression.codec"))
            )
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    job(spark, two_years, settings)
    assert set(seen) == {(True, "zstd")}


def test_streamed_feed_is_stored_without_a_sort(
    spark, settings, two_years, configure, monkeypatch
):
    configure({MAX_CONCURRENT_WRITERS_KEY: "0"})
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    seen, wait = [], StreamingQuery.awaitTermination

    def wait_and_note(query):
        wait(query)
        seen.append(
            int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY))
            > len(settings.scheme.periods)
        )

    monkeypatch.setattr(StreamingQuery, "awaitTermination", wait_and_note)
    assert streams.stream_feed_load(spark, two_years, settings).count() == 16
    assert (seen, spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None)) == ([True], None)


def test_repeats_are_dropped_in_tasks_of_bounded_size(
    spark, settings, tmp_path, two_rows_per_task
):
    rows = [
        make_feed_row(org_code=f"P{number}", submit_time=None) for number in range(20)
    ]
    feed = Report.open(
        spark, write_inputs(tmp_path, submission_feed=rows * 2), settings
    ).feed
    unseen = intake.get_new_rows(feed, feed.filter("org_code = 'P0'"))
    assert unseen.columns == feed.columns
    assert_same_rows(
        unseen.select("org_code"), [(f"P{number}",) for number in range(1, 20)]
    )
    assert unseen.rdd.getNumPartitions() >= 21


def test_versions_are_counted_in_tasks_of_bounded_size(
    spark, tmp_path, two_rows_per_task
):
    versions = [
        {},
        {"submit_user_id": "cro-processor", "last_submission": None, "raw_value": "7"},
    ]
    rows = [
        make_feed_row(org_code=f"P{number}", **version)
        for number in range(20)
        for version in versions
    ]
    doubled = feed_audit.double_counted_submissions(
        spark, write_inputs(tmp_path, submission_feed=rows)
    )
    assert "Aggregate" not in get_plan_text(doubled).partition("Exchange")[2]
    assert_same_rows(doubled.drop(*intake.VALUE_KEY), [(1, 1, 10.0, 7.0)] * 20)
    assert doubled.rdd.getNumPartitions() >= 20


def test_refreshed_feed_is_totalled_in_tasks_of_bounded_size(
    spark, settings, tmp_path, two_rows_per_task
):
    codes = [f"P{number}" for number in range(20)]
    archives = [
        make_delivery_row(
            1,
            make_extract_zip(
                [make_feed_row(org_code=code, raw_value="3") for code in codes * 2]
            ),
        )
    ]
    closed = [
        make_feed_row(ach_date=20230331, org_code=code, raw_value="*")
        for code in ("P0", None)
    ]
    inputs = write_inputs(tmp_path, submission_feed=closed, feed_archives=archives)
    totals = streams.stream_archive_refresh(spark, inputs, settings)
    assert "Aggregate" not in get_plan_text(totals).partition("Exchange")[2]
    expected = [
        (20230331, "P0", 1, None),
        (20230331, None, 1, None),
        *((20231031, code, 2, 6.0) for code in codes),
    ]
    assert_same_rows(totals.drop("ind_code"), expected)
    assert totals.rdd.getNumPartitions() >= 21


def test_grid_is_expanded_in_tasks_of_bounded_size(spark, warehouse, two_rows_per_task):
    codes = [None, "P0", *(f"P{number}" for number in range(20))]
    practices = relational.create_small_df(
        spark, [(code,) for code in codes], "gp_cd string"
    ).coalesce(1)
    cells = panel.expand_to_grid(
        panel.Grid((20230930, 20231031), {"N1": "I1"}),
        warehouse.replace("practices", practices),
    )
    assert_same_rows(
        cells,
        [
            (code, period, "N1", "I1")
            for code in codes
            for period in (20230930, 20231031)
        ],
    )
    assert max(cells.rdd.glom().map(len).collect()) == 2


@pytest.fixture
def large_feed(tmp_path, configure):
    """An input folder with a feed of 40 MB, which the session would read and sum in a single task."""
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    # The practice codes are made up for the test, long and random so that they do not pack.
    closed = [
        make_feed_row(ach_date=20230331, org_code=Random(seed).randbytes(1_000).hex())
        for seed in range(20_000)
    ]
    archives = [
        make_delivery_row(1, make_extract_zip(EXAMPLE_INPUTS["submission_feed"]))
    ]
    return write_inputs(
        tmp_path,
        **EXAMPLE_INPUTS | {"submission_feed": closed, "feed_archives": archives},
    )


def test_raw_feed_is_summed_in_tasks_of_bounded_size(
    spark, settings, large_feed, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    report = Report.open(spark, large_feed, settings).summed()
    assert report.feed.rdd.getNumPartitions() >= 3
    assert len(report.measures.inputFiles()) >= 3
    assert report.measures.count() == 20_000
    assert report.feed.sparkSession is report.measures.sparkSession is spark


def test_monthly_update_sums_in_tasks_of_bounded_size(
    spark, settings, warehouse, large_feed
):
    options = spark.conf.getAll
    fact = publishing.monthly_report_update(spark, large_feed, settings)
    measures = warehouse.read("unit_measures")
    assert (measures.filter("ach_date = 20230331").count(), measures.count()) == (
        20_000,
        20_007,
    )
    assert len(measures.inputFiles()) >= 3
    assert (
        Report.open(spark, large_feed, settings)
        .on_stored_feed()
        .feed.rdd.getNumPartitions()
        >= 3
    )
    assert fact.sparkSession is spark and spark.conf.getAll == options


def test_deliveries_are_not_unpacked_again_for_small_tasks(spark, settings, two_years):
    report = Report.on_inputs(spark, two_years, settings)
    archives = report.delivered
    workbooks = report.register_edition
    bounded = report.in_small_tasks()
    assert bounded.delivered is archives and bounded.register_edition is workbooks


def test_rollover_sums_each_period_once(spark, settings, two_years, monkeypatch):
    periods, summed = [], Report.summed

    def sum_and_note(report):
        periods.extend(summed(report).grid.periods)
        return report

    monkeypatch.setattr(Report, "summed", sum_and_note)
    fact = history.year_end_rollover(spark, two_years, settings)
    assert (
        periods
        == sorted(row.ach_date for row in fact.filter("pcn_cd = 'A'").collect())
        == [20230331, *PERIODS]
    )
