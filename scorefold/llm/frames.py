"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.sources.cells import literal_column

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STASHED_COLUMN_PATTERN = re.compile(r"input \d+ (.*)", re.DOTALL)


def stash_input_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, and prefix the input columns to avoid name collisions with them."""
    stashed_names = (
        f"input {position} {name}" for position, name in enumerate(df.columns)
    )
    return df.select("*", *temp_columns.values()).toDF(*stashed_names, *temp_columns)


def restore_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo ``stash_input_columns`` and append the result columns, which replace input columns of the same name."""
    matches = filter(None, map(_STASHED_COLUMN_PATTERN.fullmatch, df.columns))
    restored = (
        literal_column(match[0]).alias(match[1])
        for match in matches
        if match[1].lower() not in results
    )
    return df.select(
        *restored, *(column.alias(name) for name, column in results.items())
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimiser may inline a plain projection into the lambda of a higher-order array function, re-evaluating it for
    every element. Wrapping the columns in a generator expression prevents this.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def hash128_columns(value: Column) -> dict[str, Column]:
    """Return a 128-bit hash as two columns, for use as a grouping or join key in place of a large value."""
    return {"digest_high": F.xxhash64(value), "digest_low": F.xxhash64(F.lit(1), value)}


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return F.ltrim(text, F.lit(" \t\n\x0b\x0c\r")) != ""


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MiB unless already configured, as text takes far more memory once workers split it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
