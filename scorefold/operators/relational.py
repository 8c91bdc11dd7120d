"""Generic DataFrame helpers: column selection, conditional updates and skew-tolerant joins."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Larger than any shuffle's partition count, so coalescing to this number merges no partitions.
_NOOP_COALESCE_PARTITIONS = 2**24
_ROWS_PER_TASK = 500_000


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> DataFrame:
    """Select columns by name, raising an error that lists any missing from ``source_name``."""
    names, available = list(names), {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in available]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
    return df.select(*names)


def select_by_position(
    df: DataFrame, positions: Sequence[int], names: Sequence[str]
) -> DataFrame:
    """Select columns by zero-based position and rename them, ignoring their original names."""
    num_columns = len(df.columns)
    if max(positions) >= num_columns:
        raise MissingColumnsError(
            f"{', '.join(names)} need {max(positions) + 1} columns, but there are {num_columns}"
        )
    name_by_position = dict(zip(positions, names, strict=True))
    return df.toDF(
        *(
            name_by_position.get(position, f"_unused_{position}")
            for position in range(num_columns)
        )
    ).select(*names)


def filter_values(df: DataFrame, allowed: Mapping[str, Collection]) -> DataFrame:
    """Keep rows where each given column has one of its allowed values. Nulls never match."""
    for name, values in allowed.items():
        df = df.filter(F.col(name).isin(*values))
    return df


def delete_not_in(df: DataFrame, name: str, keep: Collection) -> DataFrame:
    """Drop rows whose value is not in ``keep``. As with SQL ``DELETE ... WHERE ... NOT IN``, nulls are retained."""
    column = F.col(name)
    return df.filter(column.isin(*keep) | column.isNull())


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows that match a condition. All assignments are evaluated against the original row."""
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return df.withColumns(updates)


def with_scalar_column(df: DataFrame, name: str, scalar_df: DataFrame) -> DataFrame:
    """Add the single value of ``scalar_df`` as a column, using a scalar subquery instead of a join."""
    return df.withColumn(name, scalar_df.scalar())


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its name. A sum with no non-null values is null."""
    return [F.sum(name).alias(name) for name in names]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Runs an action, so ``df`` should be cheap to read."""
    return F.broadcast(df) if len(df.select().take(max_rows + 1)) <= max_rows else df


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce.

    Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Apply this to a side aggregated on the join keys, or to the join result.
    """
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def repartition_by_key(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``row_count`` to keep task size stable.

    Use this before an aggregation or window with few rows per key, where a task holds nearly all its input in memory.
    Spark would size partitions by compressed bytes, and these rows take many times that in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(row_count / _ROWS_PER_TASK), parallelism), *keys
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table of any size that has one row per key."""
    return rows.join(allow_skew_split(lookup), list(keys), how)


def left_join_skewed(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children when the children may be heavily skewed on the join key.

    AQE cannot split the right side of a left join, but it can split both sides of an inner join. This therefore runs
    an inner join and unions the result with the unmatched parents.
    """
    key_col = F.col(key)
    childless = join_skewed_lookup(
        parents.filter(key_col.isNotNull()),
        children.select(key).distinct(),
        [key],
        "left_anti",
    )
    unmatched = childless.unionByName(parents.filter(key_col.isNull()))
    return allow_skew_split(parents.join(children, key)).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe key equality. As with a join on column names, each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a one-based row number in ``place_no``.

    Spark limits each key to ``n`` rows before the shuffle, so a hot key does not overload a single task.
    """
    numbered = df.withColumn(
        "place_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(F.col("place_no") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order, 1).drop("place_no")


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.table(
        {
            name: [row[index] for row in rows]
            for index, name in enumerate(struct_type.names)
        }
    )
    return spark.createDataFrame(arrow_table, struct_type)


def collect_bounded(df: DataFrame, limit: int, source_name: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{source_name} has more than {limit} rows")
    return rows
