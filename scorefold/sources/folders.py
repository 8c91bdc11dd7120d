"""Helpers for the cluster's shared file system, and scratch space for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder. The folder may be a URI, which ``os.path`` and ``pathlib`` would mangle."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(
    context: SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_file_sizes(spark: SparkSession, folder: str, suffix: str) -> dict[str, int]:
    """Return the size in bytes of each file in the folder that has the given suffix, keyed by path."""
    file_system, pattern = _resolve_hadoop_path(
        spark.sparkContext, join_path(folder, f"*{suffix}")
    )
    return {
        status.getPath().toString(): status.getLen()
        for status in file_system.globStatus(pattern) or ()
    }


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``OSError`` on failure."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, source)
    if not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark.sparkContext, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def writer_with_success_marker(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer that uses static partition overwrite and writes ``_SUCCESS``, regardless of cluster defaults."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that have a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark.sparkContext, join_path(folder, "*", _SUCCESS_MARKER)
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def _remove_at_exit(context: SparkContext, new_folder: str) -> str:
    """Create a folder and register it for deletion on exit. Use only for new paths that this application owns."""
    file_system, hadoop_path = _resolve_hadoop_path(context, new_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return new_folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. It may be unset only in local mode, which falls back to a temporary folder."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(
        _remove_at_exit(context, f"file://{tempfile.mkdtemp(prefix='scorefold-')}")
    )
    return context.getCheckpointDir()


@cache
def _get_app_scratch_folder(context: SparkContext, parent: str) -> str:
    return _remove_at_exit(context, join_path(parent, f"scorefold-{uuid.uuid4().hex}"))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder. Its contents are deleted when the application exits."""
    return join_path(
        _get_app_scratch_folder(spark.sparkContext, get_checkpoint_folder(spark)),
        uuid.uuid4().hex,
    )


def _stage_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch space and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    """
    return _stage_at(df, new_scratch_path(df.sparkSession))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stage`` whose output is deleted when the context exits, for use in loop iterations."""
    folder = new_scratch_path(spark)
    try:
        yield lambda df: _stage_at(df, join_path(folder, uuid.uuid4().hex))
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
        file_system.delete(hadoop_path, True)
