"""Exact ranks and medians for groups too large for a single task, such as all practices in a period."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import clamp
from scorefold.operators.benchmarks import join_benchmark
from scorefold.operators.relational import join_null_safe, create_small_df
from scorefold.sources.folders import stage

SLICE_COLUMN = "slice_no"


def partition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition rows evenly and add a partition ID that follows the sort order. Ties share a partition.

    Spark samples the data to pick the range boundaries, so the result is materialized to prevent resampling.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_global_row_number(
    partitioned_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global ``position`` to the output of ``partition_by_range``. Only partition sizes are collected."""
    partition_sizes = dict(
        sorted(partitioned_df.groupBy(SLICE_COLUMN).count().collect())
    )
    offset_rows = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    offsets_df = create_small_df(
        partitioned_df.sparkSession, offset_rows, f"{SLICE_COLUMN} int, position long"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    return partitioned_df.join(F.broadcast(offsets_df), SLICE_COLUMN).withColumn(
        "position", F.col("position") + local_row_number
    )


def with_running_total(
    df: DataFrame,
    partitioned_df: DataFrame,
    output_col: str,
    weight_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the cumulative weight within each group, including the current row and its ties.

    A window sums within each partition, and only one total per group and partition is carried over to later partitions.

    Args:
        df: The rows of ``partitioned_df``, optionally with extra columns.
        partitioned_df: The output of ``partition_by_range``, ordered consistently with ``order_by`` within each group.
    """
    keys = [*group_cols, SLICE_COLUMN]
    partition_totals_df = partitioned_df.groupBy(*keys).agg(
        F.sum(weight_col).alias("slice_total")
    )
    preceding_total = F.sum("slice_total").over(
        Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    ) - F.col("slice_total")
    local_totals_df = df.withColumn(
        output_col, F.sum(weight_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    joined_df = join_null_safe(
        local_totals_df,
        partition_totals_df.select(*keys, preceding_total.alias("carried")),
        keys,
        "inner",
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("carried")).drop(
        "carried"
    )


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact median of a non-null column, grouped by low-cardinality keys such as period and indicator.

    A quantile sketch finds bounds around the middle ranks, with a margin of three times its guaranteed error. Clamping
    values to these bounds preserves the median and leaves at most 8 / ``accuracy`` of each group to be sorted.
    """
    margin = 3 / accuracy
    bounds_agg = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], accuracy
    ).alias("enclosing")
    with_bounds_df = join_benchmark(
        df, df.groupBy(*keys).agg(bounds_agg), keys, "inner"
    )
    bounds = F.col("enclosing")
    value_counts_df = with_bounds_df.groupBy(
        *keys, clamp(F.col(value_col), bounds[0], bounds[1]).alias(value_col)
    ).count()

    group_window = Window.partitionBy(*keys)
    ranked_df = value_counts_df.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "half": F.sum("count").over(group_window) / 2,
        }
    )
    middle_values_df = ranked_df.filter(
        F.col("half").between(F.col("up_to") - F.col("count"), F.col("up_to"))
    )
    return middle_values_df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
