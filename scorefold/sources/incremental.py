"""Versioned Parquet tables for incremental writes.

Each numbered write goes to its own folder and becomes visible only once it is complete. Earlier folders are immutable,
so a failure at any point leaves the previous state readable. Reusing a number overwrites that write, so a stream that
passes its batch ID can replay a batch idempotently. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorefold.operators.relational import (
    first_per_key,
    join_null_safe,
    create_small_df,
)
from scorefold.sources.folders import (
    list_complete_subfolders,
    join_path,
    writer_with_success_marker,
    temporary_stages,
)
from scorefold.sources.warehouse import Warehouse

TOMBSTONE_COLUMN = "withdrawn"
_SNAPSHOT, _CHANGES = "snapshot", "changes"


def _parse_write_number(folder: str) -> int:
    return int(folder.partition("=")[2])


class _VersionedTable:
    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self.spark = warehouse.spark
        self.path = warehouse.table_path(name)
        self.schema = schema

    def _folders(self, before: int | None) -> list[str]:
        folders = sorted(
            list_complete_subfolders(self.spark, self.path), key=_parse_write_number
        )
        return [
            folder
            for folder in folders
            if before is None or _parse_write_number(folder) < before
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        paths = (join_path(self.path, folder) for folder in folders)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class AppendTable(_VersionedTable):
    """An append-only table with exactly-once writes."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to write number ``before``."""
        return self._scan(self._folders(before), self.schema)

    def append(
        self, df: DataFrame, number: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them read back from storage."""
        folder = f"batch={number}"
        writer_with_success_marker(df, "overwrite").partitionBy(*partition_by).parquet(
            join_path(self.path, folder)
        )
        return self._scan([folder], self.schema)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, stored as a snapshot plus changes so upserts write only the changes.

    After ``max_changes`` change folders, the next upsert compacts them into a new snapshot. Older folders are ignored.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        super().__init__(warehouse, name, schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def _live_folders(self, before: int | None) -> list[str]:
        folders = self._folders(before)
        snapshot_indices = [
            index
            for index, folder in enumerate(folders)
            if folder.startswith(_SNAPSHOT)
        ]
        return folders[snapshot_indices[-1] :] if snapshot_indices else []

    def _remaining(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_null_safe(
            base, changes.select(*self.keys), self.keys, "left_anti"
        )
        return self._remaining(changes).unionByName(unchanged)

    def _combine(self, folders: Sequence[str]) -> DataFrame:
        base = self._scan(folders[:1], self.schema)
        deltas = folders[1:]
        if not deltas:
            return base
        changes = self._scan(
            deltas,
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_CHANGES, "long"),
        )
        return self._apply(
            base,
            (
                first_per_key(changes, self.keys, [F.desc(_CHANGES)])
                if len(deltas) > 1
                else changes
            ),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to write number ``before``."""
        return self._combine(self._live_folders(before))

    def exists(self) -> bool:
        """Return whether the table has any completed write."""
        return bool(self._folders(None))

    def _write(self, df: DataFrame, write_type: str, number: int | None) -> None:
        if number is None:
            number = max(map(_parse_write_number, self._folders(None)), default=-1) + 1
        writer_with_success_marker(df, "overwrite").parquet(
            join_path(self.path, f"{write_type}={number}")
        )

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Replace the table's contents with a new snapshot. ``df`` may be derived from the table itself."""
        self._write(df, _SNAPSHOT, number)

    def upsert(self, changes: DataFrame, number: int | None = None) -> None:
        """Upsert one row per key. A row whose optional ``withdrawn`` column is true deletes its key."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        folders = self._live_folders(number)
        if not folders:
            self.replace(self._remaining(changes), number)
        elif len(folders) > self.max_changes:
            with temporary_stages(self.spark) as stage:
                self.replace(
                    self._apply(self._combine(folders), stage(changes)), number
                )
        else:
            self._write(changes, _CHANGES, number)
