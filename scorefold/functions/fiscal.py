"""Calendar and fiscal attributes derived from integer ``yyyyMMdd`` date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels used in the date dimension.
_MONTH_LABELS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"


def _year_from_key(key: Column) -> Column:
    return (key / 10_000).cast("int")


def _month_from_key(key: Column) -> Column:
    return year_month_key(key) % 100


def year_month_key(period: Column) -> Column:
    """Return the ``yyyyMM`` key, e.g. 202310 for 20231031."""
    return (period / 100).cast("int")


def year_month_label(period: Column) -> Column:
    """Return the ``yyyy_MM`` label, e.g. ``2023_10`` for 20231031."""
    return F.when(
        period.isNotNull(),
        F.format_string("%04d_%02d", _year_from_key(period), _month_from_key(period)),
    )


def month_label(period: Column) -> Column:
    """Return the locale-independent month abbreviation, e.g. ``OCT`` for 20231031."""
    return F.get(F.lit(_MONTH_LABELS.split()), _month_from_key(period) - 1)


def fiscal_year(period: Column, start_month: int = 4) -> Column:
    """Return the calendar year in which the period's fiscal year starts, e.g. 2022 for 20230331."""
    return _year_from_key(period) - (_month_from_key(period) < start_month).cast("int")


def fiscal_year_label(period: Column, start_month: int = 4) -> Column:
    """Return the fiscal year label, e.g. ``22/23`` for 20230331."""
    start_year = fiscal_year(period, start_month)
    return F.concat(
        start_year.cast("string").substr(-2, 2),
        F.lit("/"),
        (start_year + 1).cast("string").substr(-2, 2),
    )


def fiscal_month(period: Column, start_month: int = 4) -> Column:
    """Return the fiscal month number, from 1 to 12."""
    return (_month_from_key(period) + (12 - start_month)) % 12 + 1


def months_to_year_end(period: Column, start_month: int = 4) -> Column:
    """Return the number of months remaining in the fiscal year after the period, from 11 down to 0."""
    return 12 - fiscal_month(period, start_month)


def next_day_key(key: Column) -> Column:
    """Return the date key of the next day, or null if ``key`` is not a valid eight-digit date."""
    parsed_date = F.when(
        key.between(10_000_101, 99_991_230),
        F.try_to_date(key.cast("string"), "yyyyMMdd"),
    )
    next_date = F.date_add(parsed_date, 1)
    return (
        F.year(next_date) * 10_000 + F.month(next_date) * 100 + F.dayofmonth(next_date)
    )


def days_since_period_end(period: Column, as_of_date: Column) -> Column:
    """Return the number of days from the end of the period to ``as_of_date``."""
    return F.datediff(
        as_of_date,
        F.make_date(_year_from_key(period), _month_from_key(period), period % 100),
    )
