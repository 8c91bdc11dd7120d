"""Tests for stored tables and staging storage, including recovery from failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorefold import Scheme
from scorefold.operators.feed import parse_amount
from scorefold.operators.relational import create_small_df
from scorefold.sources.folders import get_checkpoint_folder, stage
from scorefold.sources.incremental import AppendTable, KeyedTable
from scorefold.sources.warehouse import FeedTable
from tests.support.files import make_feed_row, make_input_df
from tests.support.rows import assert_same_rows

SCHEMA = StructType().add("key", "string").add("value", "integer")


def feed(spark, amount_by_period):
    rows = [
        make_feed_row(ach_date=period, raw_value=str(amount))
        for period, amount in amount_by_period.items()
    ]
    return parse_amount(make_input_df(spark, "submission_feed", rows))


def make_changes_df(spark, value_by_key):
    """Build one change row per key. A value of None marks the key for deletion."""
    return create_small_df(
        spark, list(value_by_key.items()), SCHEMA.toDDL()
    ).withColumn("withdrawn", F.isnull("value"))


def with_task_failure(df):
    """Stage the DataFrame and add a filter that fails when its tasks execute."""
    return stage(df).filter(
        F.assert_true(F.spark_partition_id() < 0, "stopped").isNull()
    )


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_refresh_overwrites_only_open_year_partitions(
    spark, warehouse, configure, overwrite_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": overwrite_mode})
    table = FeedTable(warehouse, Scheme())
    table.create(feed(spark, {20230331: 1, 20230430: 1, 20230531: 1}))
    closed_year_files = {
        file for file in table.read().inputFiles() if "20230331" in file
    }

    refreshed_df = table.refresh_after_cutoff(feed(spark, {20230331: 2, 20230430: 2}))
    assert_same_rows(
        refreshed_df.select("ach_date", "amount"), [(20230331, 1.0), (20230430, 2.0)]
    )
    assert closed_year_files < set(refreshed_df.inputFiles())
    assert_same_rows(
        table.refresh_after_cutoff(feed(spark, {})).select("ach_date"), [(20230331,)]
    )


def test_failed_refresh_can_be_retried(spark, warehouse):
    table = FeedTable(warehouse, Scheme())
    delivered_df = feed(spark, {20230430: 2})
    table.create(feed(spark, {20230331: 1, 20230531: 1}))
    with pytest.raises(Exception, match="stopped"):
        table.refresh_after_cutoff(with_task_failure(delivered_df))
    with pytest.raises(RuntimeError, match="has not finished"):
        table.read()
    assert table.exists()
    assert_same_rows(
        table.refresh_after_cutoff(delivered_df).select("ach_date"),
        [(20230331,), (20230430,)],
    )


def test_read_raises_after_failed_write(spark, warehouse):
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("numbers", with_task_failure(spark.range(3)))
    with pytest.raises(FileNotFoundError, match="no complete table numbers"):
        warehouse.read("numbers")


def test_table_does_not_exist_after_failed_initial_load(spark, warehouse):
    table = FeedTable(warehouse, Scheme())
    with pytest.raises(Exception, match="stopped"):
        table.create(with_task_failure(feed(spark, {20230331: 1})))
    assert not table.exists()


def test_failed_append_leaves_table_readable(spark, warehouse):
    table = FeedTable(warehouse, Scheme())
    feed_df = feed(spark, {20230331: 1})
    table.append(feed_df)
    Path(table.path, "_SUCCESS").unlink()
    with pytest.raises(Exception, match="stopped"):
        table.append(with_task_failure(feed_df))
    assert (table.exists(), table.read().count()) == (True, 1)


def test_refresh_does_not_restate_newly_closed_year(spark, warehouse):
    FeedTable(warehouse, Scheme()).create(feed(spark, {20240331: 1}))
    next_year_table = FeedTable(warehouse, Scheme(current_year=2024))
    refreshed_df = next_year_table.refresh_after_cutoff(
        feed(spark, {20240331: 2, 20240430: 2})
    )
    assert_same_rows(
        refreshed_df.select("ach_date", "amount"), [(20240331, 1.0), (20240430, 2.0)]
    )


def test_keyed_table_applies_upserts_across_snapshots(spark, warehouse):
    table, expected = KeyedTable(warehouse, "keyed", SCHEMA, ["key"], max_changes=2), {}
    assert table.read().isEmpty()
    for changes in [
        {"a": 1, None: 1, "x": None},
        {"a": 2, "b": 2},
        {"a": None, None: 3},
        {"b": None},
        {"a": 5},
    ]:
        table.upsert(make_changes_df(spark, changes))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=3",
        "changes=4",
    }


def test_keyed_table_ignores_failed_upsert_and_retries_are_idempotent(spark, warehouse):
    table = KeyedTable(warehouse, "keyed", SCHEMA, ["key"])
    table.upsert(make_changes_df(spark, {"a": 1}), 9)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_task_failure(make_changes_df(spark, {"a": 2})), 10)
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.upsert(table.read(before=10).withColumn("value", F.col("value") + 1), 10)
    assert_same_rows(table.read(), [("a", 2)])


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = AppendTable(warehouse, "log", SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(make_changes_df(spark, {"a": batch_id}), batch_id, ["value"])
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(table.read(before=1), [("a", 0)])


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/tmp", "*"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.table_path(name)


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
