"""Type casting and type inference for columns that were read as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from scorefold.functions.parsing import is_full_match, missing_to_null

# Numeric types from narrowest to widest, with the pattern each accepts. Anything else is inferred as a string.
_NUMERIC_TYPE_PATTERNS = {
    LongType(): r"-?[0-9]{1,18}",
    DoubleType(): r"-?[0-9]+(?:\.[0-9]+)?",
}


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types. Missing-value markers and uncastable values become null."""
    casts = {}
    for field in schema:
        value = missing_to_null(literal_column(field.name))
        casts[field.name] = (
            value if field.dataType == StringType() else value.try_cast(field.dataType)
        )
    return df.withColumns(casts)


def cast_if_lossless(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast each string column only if all its values round-trip unchanged. Otherwise leave it as a string."""

    def count_lossy_casts(name: str) -> Column:
        value = missing_to_null(literal_column(name))
        return F.count_if(~value.try_cast(types[name]).cast("string").eqNullSafe(value))

    schema = StructType()
    for name, lossy_count in zip(
        types, df.agg(*map(count_lossy_casts, types)).first() if types else ()
    ):
        schema.add(name, StringType() if lossy_count else types[name])
    return cast_to_schema(df, schema)


def cast_to_inferred_types(
    df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Cast the named columns (default: all) to the narrowest type that fits. All-null columns become ``double``."""
    types = [*_NUMERIC_TYPE_PATTERNS, StringType()]
    names = df.columns if names is None else names

    def infer_type_index(name: str) -> Column:
        value = missing_to_null(literal_column(name))
        type_index = F.when(value.isNull(), None)
        for index, pattern in enumerate(_NUMERIC_TYPE_PATTERNS.values()):
            type_index = type_index.when(is_full_match(value, pattern), index)
        return F.max(type_index.otherwise(len(_NUMERIC_TYPE_PATTERNS)))

    schema = StructType()
    for name, type_index in zip(
        names, df.agg(*map(infer_type_index, names)).first() if names else ()
    ):
        schema.add(name, DoubleType() if type_index is None else types[type_index])
    return cast_to_schema(df, schema)
