"""Strict parsers for submitted strings. Malformed input returns null instead of failing the job.

Spark's casts alone are too lenient: they accept ``12d`` and ``NaN`` as numbers and ``2023-1`` as a date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in source files.
NULL_TOKENS = ("", "NULL", "n/a")

_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_FORMATTED_NUMBER_PATTERN = r" *-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]+)?%? *"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def missing_to_null(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def yn_to_number(text: Column) -> Column:
    """Parse a submitted value as a double, accepting ``Y`` (1), ``N`` (0) or a finite decimal number."""
    number = (
        F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))
        .when(text == "Y", 1.0)
        .when(text == "N", 0.0)
    )
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def displayed_number(text: Column) -> Column:
    """Parse a spreadsheet-formatted number, allowing padding, thousands separators and a percent sign."""
    number = F.translate(text, " ,%", "").try_cast("double")
    return F.when(
        is_full_match(text, _FORMATTED_NUMBER_PATTERN),
        number / F.when(text.contains("%"), 100.0).otherwise(1.0),
    )


def digits_to_int(text: Column) -> Column:
    """Parse a digits-only string as an integer."""
    return F.when(is_full_match(text, "[0-9]+"), text.try_cast("int"))


def strict_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def strict_moment(date_text: Column, time_text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date and ``HH:mm:ss`` time as a ``timestamp_ntz``."""
    timestamp_text = F.concat(date_text, F.lit(" "), time_text)
    return F.when(
        is_full_match(timestamp_text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        timestamp_text.try_cast("timestamp_ntz"),
    )
