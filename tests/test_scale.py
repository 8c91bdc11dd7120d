"""What has to hold for the jobs to work on large and lopsided data."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorefold.operators.register import join_spells_by_day_bucket
from scorefold.operators.relational import (
    broadcast_if_small,
    collect_bounded,
    left_join_skewed,
    join_skewed_lookup,
    top_n_per_key,
)
from scorefold.plans import loading, performance, publishing, quality
from scorefold.plans.report import Report
from scorefold.sources.inputs import Inputs
from tests.support.plans import assert_plan_scales, get_plan_text
from tests.support.rows import assert_same_rows


@pytest.fixture
def as_if_large(configure):
    """Treat no table as small enough to broadcast, and a few kilobytes as a partition worth splitting."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def lopsided(spark):
    """90,000 rows, of which a third have the key 0."""
    return spark.range(0, 90_000, 1, 12).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def get_largest_task_share(df):
    sizes = [
        len(ids)
        for _, ids in df.groupBy(F.spark_partition_id())
        .agg(F.collect_list("id"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_plan_check_notices_what_it_is_meant_to(spark):
    rows = spark.range(0, 10, 1, 2)
    row_by_row = F.udf(str, useArrow=False)("id")
    for plan in (
        rows.crossJoin(rows),
        rows.select(F.rank().over(Window.orderBy("id"))),
        rows.select(row_by_row),
    ):
        with pytest.raises(AssertionError):
            assert_plan_scales(plan)


def test_lookup_splits_a_hot_key_where_a_plain_join_does_not(as_if_large, lopsided):
    summary = lopsided.groupBy("key").count()
    assert get_largest_task_share(lopsided.join(summary, "key")) > 1 / 3
    assert (
        get_largest_task_share(join_skewed_lookup(lopsided, summary, ["key"], "inner"))
        < 1 / 5
    )


def test_parent_with_a_third_of_all_children_is_split(spark, as_if_large, lopsided):
    parents = spark.range(-5, 90_000).toDF("key")
    assert get_largest_task_share(parents.join(lopsided, "key", "left")) > 1 / 3
    joined = left_join_skewed(parents, lopsided, "key")
    assert get_largest_task_share(joined) < 1 / 5
    assert get_largest_task_share(joined.filter(F.isnotnull("id")).distinct()) < 1 / 5


def test_parameter_table_is_broadcast_only_up_to_its_bound(
    spark, as_if_large, lopsided
):
    for size, join in [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]:
        assert join in get_plan_text(
            lopsided.join(broadcast_if_small(spark.range(size).toDF("key"), 10), "key")
        )


def test_top_rows_are_cut_before_the_shuffle(lopsided):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_plan_text(top_n_per_key(lopsided, ["key"], ["id"], 10)),
    )


def test_fact_is_right_without_any_automatic_broadcast(spark, awkward, as_if_large):
    assert_same_rows(
        performance.fact_performance(spark, awkward.path),
        awkward.expected("fact_performance"),
    )


def test_recent_panel_reads_the_feed_once_and_only_what_it_needs(
    spark, sample, settings, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    loading.load_feed(spark, sample.path, settings)
    report = Report.open(spark, sample.path, settings).on_stored_feed()
    (scan,) = (
        line
        for line in get_plan_text(report.panel(report.recent_grid(2))).splitlines()
        if "tables/feed" in line
    )
    assert re.search(r"PartitionFilters: \[ach_date#\d+ IN \(20230930,20231031\)", scan)
    read = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert read == [
        "org_code",
        "ind_code",
        "field_name",
        "amount",
        "submit_user_id",
        "last_submission",
    ]


def test_table_that_should_be_small_is_not_cut_off_silently(spark):
    with pytest.raises(ValueError, match="numbers has more than 5 rows"):
        collect_bounded(spark.range(6), 5, "numbers")


@pytest.mark.parametrize(
    "job",
    [
        performance.fact_performance,
        quality.fact_data_quality,
        publishing.publish_performance_report,
    ],
    ids=lambda job: job.__name__,
)
def test_the_raw_feed_is_read_once(spark, awkward, monkeypatch, job):
    rows_read = spark.sparkContext.accumulator(0)
    read = Inputs.read

    def count(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(inputs, name):
        table = read(inputs, name)
        return (
            table.mapInArrow(count, table.schema)
            if name == "submission_feed"
            else table
        )

    monkeypatch.setattr(Inputs, "read", read_and_count)
    job(spark, awkward.path).collect()
    assert rows_read.value == len(awkward.tables["submission_feed"])


def test_the_quality_report_sums_closed_years_only_if_it_reaches_into_one(
    spark, awkward, settings
):
    report = Report.open(spark, awkward.path, settings).summed_for_quality()
    assert report.measures.filter(F.col("ach_date") <= report.scheme.cutoff).isEmpty()
    assert_same_rows(report.fact_data_quality, awkward.expected("fact_data_quality"))

    longer = replace(settings, scheme=replace(settings.scheme, quality_periods=13))
    assert (
        min(
            Report.open(spark, awkward.path, longer)
            .summed_for_quality()
            .quality_grid.periods
        )
        <= report.scheme.cutoff
    )


def test_work_on_the_disjoint_spells_of_one_practice_grows_in_proportion(spark):
    def pairs(count):
        spells = spark.range(count).select(
            F.lit("P"), 3 * F.col("id"), 3 * F.col("id") + 2
        )
        spells = spells.toDF("gp_cd", "start_rel", "end_rel")
        return join_spells_by_day_bucket(
            spells, spells.select("gp_cd", F.col("start_rel").alias("overlap_start"))
        ).count()

    assert pairs(20_000) < 2.1 * pairs(10_000) < 20 * 10_000
