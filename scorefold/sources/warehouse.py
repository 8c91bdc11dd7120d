"""Manage the jobs' output directory and the Parquet tables stored in it.

Writes go only to library-managed directories under ``tables``, ``exports`` and ``streams``. Nothing else in the
output directory is modified.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorefold.config import Scheme
from scorefold.functions.fiscal import fiscal_year
from scorefold.schemas import FEED_SCHEMA
from scorefold.session import (
    SMALL_ROW_GROUP_OPTIONS,
    UNSORTED_WRITE_OPTIONS,
    run_concurrently_by_name,
    with_default_conf,
)
from scorefold.sources.folders import (
    list_complete_subfolders,
    exists,
    get_file_sizes,
    is_complete,
    join_path,
    writer_with_success_marker,
    read_text,
    new_scratch_path,
    write_text,
)

# Marker file that contains the fiscal year being overwritten during a refresh, and is empty otherwise.
_REFRESH_MARKER = "_REFRESHING"
# Marker file that contains a revision token, which changes on every write to the table.
_REVISION_MARKER = "_REVISION"
# Suffix of the empty marker file written for each closed fiscal year of the feed.
_CLOSED_MARKER = ".CLOSED"


def _write_revision_marker(
    spark: SparkSession, path: str, revision: str | None = None
) -> None:
    write_text(spark, join_path(path, _REVISION_MARKER), revision or uuid.uuid4().hex)


def _write_partitions(
    df: DataFrame, mode: str, path: str, partition_columns: Sequence[str]
) -> None:
    """Write partitioned Parquet without sorting. By default, each task would first decode and sort all of its input."""
    unsorted_df = with_default_conf(df, UNSORTED_WRITE_OPTIONS)
    writer_with_success_marker(unsorted_df, mode).options(
        **SMALL_ROW_GROUP_OPTIONS
    ).partitionBy(*partition_columns).parquet(path)


class Warehouse:
    """Named tables under an output directory, or under a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark)

    def _path(self, subdir: str, name: str) -> str:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a valid table name")
        return join_path(self.output_dir, subdir, name)

    def table_path(self, name: str) -> str:
        """Return the directory of a table."""
        return self._path("tables", name)

    def export_path(self, name: str) -> str:
        """Return the directory of a CSV export."""
        return self._path("exports", name)

    def progress_path(self, name: str) -> str:
        """Return the checkpoint directory of a streaming job."""
        return self._path("streams", name)

    def exists(self, name: str) -> bool:
        """Return whether a table has been fully written."""
        return is_complete(self.spark, self.table_path(name))

    def names(self) -> list[str]:
        """List the names of all fully written tables."""
        return list_complete_subfolders(
            self.spark, join_path(self.output_dir, "tables")
        )

    def revision(self, name: str) -> str | None:
        """Return the table's revision token, which changes on every write, or None if the table does not exist."""
        return read_text(self.spark, join_path(self.table_path(name), _REVISION_MARKER))

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises ``FileNotFoundError`` if it is missing or its last write did not complete."""
        if not self.exists(name):
            raise FileNotFoundError(f"{self.output_dir} has no complete table {name}")
        return self.spark.read.parquet(self.table_path(name))

    def _write(
        self, name: str, df: DataFrame, mode: str, revision: str | None = None
    ) -> DataFrame:
        path = self.table_path(name)
        writer_with_success_marker(df, mode).parquet(path)
        _write_revision_marker(self.spark, path, revision)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(
        self, name: str, df: DataFrame, revision: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table, and return the stored table.

        Args:
            revision: For a derived table, a token that identifies all of its inputs.
        """
        return self._write(name, df, "overwrite", revision)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, and return the stored tables by name."""
        return run_concurrently_by_name(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the stored table."""
        return self._write(name, df, "append")


class FeedTable:
    """The stored feed, partitioned by fiscal year and period.

    Reads that filter on period benefit from partition pruning, and restating a year rewrites only that year.
    """

    PARTITIONS = ("fiscal_year", "ach_date")

    def __init__(
        self,
        warehouse: Warehouse,
        scheme: Scheme,
        name: str = "feed",
        schema: StructType = FEED_SCHEMA,
    ) -> None:
        self.spark = warehouse.spark
        self.path = warehouse.table_path(name)
        self.scheme = scheme
        self.schema = schema
        # Spark's _SUCCESS marker is unreliable here: some committers delete it during an append, permanently on failure.
        self._loaded_mark = join_path(self.path, "_LOADED")

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return exists(self.spark, self._loaded_mark)

    def read(self) -> DataFrame:
        """Read the table. Raises ``RuntimeError`` after an incomplete refresh, since the open year may be missing."""
        if any(get_file_sizes(self.spark, self.path, _REFRESH_MARKER).values()):
            raise RuntimeError(
                f"A refresh of {self.path} has not finished; run it again"
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Conform rows to the table schema, matching columns by name, and add the ``fiscal_year`` partition column."""
        conformed_df = df.select(*self.schema.names).to(self.schema)
        return conformed_df.withColumn(
            "fiscal_year",
            fiscal_year(F.col("ach_date"), self.scheme.fiscal_start_month),
        )

    def _load(self, df: DataFrame, mode: str) -> None:
        _write_partitions(self.laid_out(df), mode, self.path, self.PARTITIONS)
        _write_revision_marker(self.spark, self.path)
        if not self.exists():
            write_text(self.spark, self._loaded_mark, "")

    def create(self, df: DataFrame) -> None:
        """Run the initial load, overwriting any partial output from an interrupted attempt."""
        self._load(df, "overwrite")

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without deduplicating, creating the table if needed, and return the stored table."""
        _write_revision_marker(self.spark, self.path)
        self._load(df, "append")
        return self.read()

    def closed_year_ends(self) -> list[int]:
        """Return the last period of each closed fiscal year, oldest first."""
        markers = get_file_sizes(self.spark, self.path, _CLOSED_MARKER)
        return sorted(
            int(marker.removesuffix(_CLOSED_MARKER).rpartition("_")[2])
            for marker in markers
        )

    def close_year(self, year_end: int) -> None:
        """Record a year end as the cutoff for subsequent refreshes."""
        write_text(self.spark, join_path(self.path, f"_{year_end}{_CLOSED_MARKER}"), "")

    def refresh_after_cutoff(self, delivered_df: DataFrame) -> DataFrame:
        """Overwrite the open fiscal year with the delivered rows for that year, and return the stored table.

        Periods missing from the delivery are deleted, and delivered rows for other years are ignored. The result
        depends only on the closed years and the delivery, so an interrupted refresh can safely be rerun.
        """
        open_year = self.scheme.after_closing(self.closed_year_ends()).current_year
        restated_df = (
            self.laid_out(delivered_df)
            .filter(F.col("fiscal_year") == open_year)
            .drop("fiscal_year")
        )
        year_path = join_path(self.path, f"fiscal_year={open_year}")
        write_text(self.spark, join_path(self.path, _REFRESH_MARKER), str(open_year))
        _write_revision_marker(self.spark, self.path)
        _write_partitions(restated_df, "overwrite", year_path, ["ach_date"])
        write_text(self.spark, join_path(self.path, _REFRESH_MARKER), "")
        return self.read()
