"""Run streaming queries until all available data has been processed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from scorefold.session import SMALL_ROW_GROUP_OPTIONS, UNSORTED_WRITE_OPTIONS
from scorefold.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_PARTITIONS = 64
_stream_start_lock = threading.Lock()


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _build_stream_conf(
    spark: SparkSession, state_partitions: int | None
) -> dict[str, str]:
    """Return the config overrides to apply only during query startup, when the query copies the session config."""
    defaults = {
        # State never expires, so store it on disk rather than on the heap.
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # The checkpoint permanently fixes the partition count, so it must not depend on the current number of executors.
        _SHUFFLE_PARTITIONS_KEY: str(_STATE_PARTITIONS),
    }
    changes = _get_unset_defaults(spark, defaults)
    if state_partitions is not None:
        changes[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
    return changes


@contextmanager
def _override_conf(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changes:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def run_available_now(
    warehouse: Warehouse,
    name: str,
    writer: DataStreamWriter,
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the named stream's last checkpoint, then stop."""
    writer = writer.option("checkpointLocation", warehouse.progress_path(name)).trigger(
        availableNow=True
    )
    with _stream_start_lock, _override_conf(
        warehouse.spark, _build_stream_conf(warehouse.spark, state_partitions)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_files(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    partition_columns: Sequence[str],
) -> None:
    """Append all available rows of a stream to the named partitioned table, without sorting.

    The file sink reads the session config rather than the query's copy, so the overrides stay set until the query stops.
    """
    writer = stream_df.writeStream.format("parquet").options(
        path=warehouse.table_path(name), **SMALL_ROW_GROUP_OPTIONS
    )
    with ExitStack() as stack:
        with _stream_start_lock:
            stack.enter_context(
                _override_conf(
                    warehouse.spark,
                    _get_unset_defaults(warehouse.spark, UNSORTED_WRITE_OPTIONS),
                )
            )
        run_available_now(warehouse, name, writer.partitionBy(*partition_columns))


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Process all available data, passing each micro-batch's new or updated rows and its batch id to ``write_batch``.

    After a restart, the last batch may be replayed with the same rows and batch id.
    """
    run_available_now(
        warehouse,
        name,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        state_partitions,
    )
