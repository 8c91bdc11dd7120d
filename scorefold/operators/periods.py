"""Find the reporting periods in a table and map them to the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.functions import fiscal


def get_latest_period(df: DataFrame) -> int | None:
    """Return the maximum ``ach_date``, or None for an empty table."""
    return df.agg(F.max("ach_date")).first()[0]


def compute_period_offsets(df: DataFrame) -> DataFrame:
    """Number the distinct periods 0, -1, -2 and so on in ``m_past``, latest first. Missing months leave no gaps."""
    sorted_periods_df = df.agg(
        F.sort_array(F.collect_set("ach_date"), asc=False).alias("periods")
    )
    indexed_df = sorted_periods_df.select(
        F.posexplode("periods").alias("age", "ach_date")
    )
    return indexed_df.select("ach_date", F.negative("age").alias("m_past"))


def build_period_calendar(df: DataFrame, start_month: int = 4) -> DataFrame:
    """Return the fiscal year, period offset, fiscal month and months to year end for each period in a table."""
    period = F.col("ach_date")
    return compute_period_offsets(df).select(
        period,
        fiscal.fiscal_year_label(period, start_month).alias("fy"),
        "m_past",
        fiscal.fiscal_month(period, start_month).alias("m_fy"),
        fiscal.months_to_year_end(period, start_month).alias("m_to_ye"),
    )
