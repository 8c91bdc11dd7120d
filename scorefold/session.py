"""Spark session configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Use concurrent writers for a task's period partitions (up to ten years' worth) to avoid sorting before the write.
UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# Keep Parquet row groups small, since each open writer buffers one in memory.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 2**20)}

_TASK_BYTES = 16 * 2**20
# Spark sizes tasks by compressed bytes, but feed rows take many times that space when aggregated or sorted.
_SMALL_TASK_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    "spark.sql.files.openCostInBytes": _TASK_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feed compresses to a few bytes per row, so one megabyte is enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    **UNSORTED_WRITE_OPTIONS,
    # Capturing the Python call site of every column expression doubles the time to build a report's query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A monthly update compiles several hundred stages, many of which share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the launcher's setting. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("scorefold").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _copy_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    new_session = spark.newSession()
    for key, value in options.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to another session in the same application. File scans keep the original session's split sizes."""
    if df.sparkSession is spark:
        return df
    view_name = f"scorefold_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


def get_small_task_session(spark: SparkSession, data_bytes: int = 0) -> SparkSession:
    """Return a session with small scan and shuffle partitions: ``spark`` if it already has them, otherwise a copy.

    Unlike a repartition, this preserves partial aggregation before the shuffle and lets AQE split skewed partitions.

    Args:
        data_bytes: Total size of the input files, if known. Shuffles get enough partitions for twice this size.
    """
    options = spark.conf.getAll
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: limit
        for key, limit in _SMALL_TASK_OPTIONS.items()
        if key not in options or parse_bytes(options[key]) > limit
    }
    partitions_key = (
        _INITIAL_PARTITIONS_KEY
        if _INITIAL_PARTITIONS_KEY in options
        else "spark.sql.shuffle.partitions"
    )
    if (min_partitions := math.ceil(2 * data_bytes / _TASK_BYTES)) > int(
        spark.conf.get(partitions_key)
    ):
        overrides[partitions_key] = min_partitions
    return (
        _copy_session(
            spark, options | {key: str(value) for key, value in overrides.items()}
        )
        if overrides
        else spark
    )


def with_default_conf(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Bind a DataFrame to a session that applies ``defaults`` for any config keys not already set.

    The defaults are set on a copy of the session, so actions running in other threads are unaffected.
    """
    spark = df.sparkSession
    return bind_to_session(_copy_session(spark, {**defaults, **spark.conf.getAll}), df)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs can use the cores that large ones leave idle.

    Returns the results in order. If an action fails, its error is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, action: Callable[[str], Any], names: Collection[str]
) -> dict[str, Any]:
    """Run an action concurrently for each name and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )


def memoize_by_name(func: Callable[[str], Any]) -> Callable[[str], Any]:
    """Memoize a function by its name argument. Thread-safe: concurrent calls with the same name share one result."""
    cached_func, locks = cache(func), {}

    def wrapper(name: str) -> Any:
        with locks.setdefault(name, threading.Lock()):
            return cached_func(name)

    return wrapper
