"""Dimension tables for the published report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.functions import fiscal
from scorefold.operators.periods import build_period_calendar


def dim_dates(panel: DataFrame, start_month: int = 4) -> DataFrame:
    """Build the date dimension from periods with a non-null denominator, matching the performance fact table."""
    period = F.col("ach_date")
    return build_period_calendar(panel.filter(F.isnotnull("den")), start_month).select(
        period,
        "fy",
        fiscal.year_month_key(period).alias("ym"),
        fiscal.year_month_label(period).alias("y_m"),
        "m_past",
        "m_fy",
        fiscal.month_label(period).alias("m_nm"),
    )


def dim_organisation(organisation: DataFrame) -> DataFrame:
    """Build the hierarchy at network grain. A network whose sub-area has multiple parents gets one row per parent."""
    return organisation.drop("gp_cd", "gp_nm").distinct()


def dim_unit_mapping(organisation: DataFrame) -> DataFrame:
    """Build the deduplicated hierarchy at practice grain."""
    return organisation.distinct()


def dim_scheme_info(scheme_info: DataFrame) -> DataFrame:
    """Build the indicator dimension, renaming columns to match the fact tables."""
    renamed_df = scheme_info.withColumnsRenamed(
        {"pcg_cd": "ind_cd", "ind_lt": "lt", "ind_ut": "ut"}
    )
    descriptive_columns = ("ind_cd", "ncd_cd", "ind_area", "ind_desc", "ind_type")
    return renamed_df.select(
        *descriptive_columns, "lt", "ut", "pts", "pt_val", "budget_2324"
    )
