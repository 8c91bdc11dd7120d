"""Data quality checks that compare expected and received submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorefold.operators.panel import Grid, densify
from scorefold.operators.relational import left_join_skewed, allow_skew_split
from scorefold.schemas import MEASURES

QUALITY_FLAG_COLUMNS = ("num_zero", "num_null", "den_zero", "den_null")
UNKNOWN_SUPPLIER = "unknown"


def with_quality_flags(
    df: DataFrame, measure_cols: Sequence[str] = ("num", "den")
) -> DataFrame:
    """Add a ``_zero`` and a ``_null`` flag per measure. Flags are never null, and a null value does not count as zero."""
    flags = {}
    for name in measure_cols:
        flags[f"{name}_zero"] = F.col(name).eqNullSafe(0)
        flags[f"{name}_null"] = F.isnull(name)
    return df.withColumns(flags)


def alert_kind() -> Column:
    """Return the first check that a row's numerator and denominator fail, or null if all checks pass."""
    num, den = F.col("num"), F.col("den")
    return (
        F.when(den.isNull(), "den_null")
        .when(den == 0, "den_zero")
        .when(num.isNull(), "num_null")
        .when(num > den, "num_above_den")
    )


def fact_data_quality(
    grid: Grid, measures: DataFrame, organisation: DataFrame
) -> DataFrame:
    """Return the submitted measures per hierarchy row, period and indicator, with zero and null flags."""
    member_cols = ("pcn_cd", "pcn_nm", "gp_cd", "gp_nm")
    expected_df = densify(
        grid, organisation.select(*member_cols), allow_skew_split(measures)
    )
    m_past = grid.offset(F.col("ach_date")).alias("m_past")
    return with_quality_flags(
        expected_df.select(*member_cols, "ind_cd", m_past, "ach_date", *MEASURES)
    )


def get_current_practices(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the member practices, deduplicated by practice code and any extra columns."""
    return members.filter(F.isnotnull("gp_cd")).select("gp_cd", *extra_cols).distinct()


def build_expected_submissions(
    grid: Grid, practices: DataFrame, measures: DataFrame
) -> DataFrame:
    """Build a dense panel with quality flags for the given practices, limited to indicators with a report code."""
    return with_quality_flags(
        densify(grid, practices, measures).filter(F.isnotnull("ind_cd"))
    )


def _flag_count_aggs(*flags: str) -> list[Column]:
    return [
        F.count("*").alias("practices"),
        *(F.count_if(flag).alias(f"{flag}_count") for flag in flags),
    ]


def compute_completeness_by_area(
    grid: Grid, measures: DataFrame, organisation: DataFrame
) -> DataFrame:
    """Count zero and missing submissions per period, area and indicator. A practice counts once in each of its areas."""
    expected_df = build_expected_submissions(
        grid, get_current_practices(organisation, "icb_cd"), measures
    )
    is_complete = ~(F.col("num_null") | F.col("den_null"))
    return expected_df.groupBy("ach_date", "icb_cd", "ind_cd").agg(
        *_flag_count_aggs(*QUALITY_FLAG_COLUMNS),
        F.avg(is_complete.cast("int")).alias("complete_share"),
    )


def compute_supplier_quality(
    grid: Grid, measures: DataFrame, members: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Count zero and missing denominators per period, supplier and indicator. Names are trimmed and lowercased."""
    normalized_df = suppliers.select(
        "gp_cd", F.lower(F.trim("supplier_nm")).alias("supplier_key")
    )
    normalized_df = normalized_df.filter(F.col("supplier_key") != "").distinct()
    practice_suppliers_df = left_join_skewed(
        get_current_practices(members), normalized_df, "gp_cd"
    )
    expected_df = build_expected_submissions(
        grid,
        practice_suppliers_df.fillna({"supplier_key": UNKNOWN_SUPPLIER}),
        allow_skew_split(measures),
    )
    return expected_df.groupBy("ach_date", "supplier_key", "ind_cd").agg(
        *_flag_count_aggs("den_null", "den_zero"),
        F.avg(F.col("den_null").cast("int")).alias("missing_share"),
    )


def _denominator_status(den: Column) -> Column:
    return F.when(den.isNull(), "missing").when(den == 0, "zero").otherwise("reported")


def find_status_changes(
    grid: Grid, measures: DataFrame, members: DataFrame
) -> DataFrame:
    """Find practices and indicators whose denominator status (missing, zero or reported) changed in the latest period."""
    expected_df = build_expected_submissions(
        grid.last_n_periods(2), get_current_practices(members), measures
    )
    is_latest = F.col("ach_date") == grid.latest
    den = F.col("den")
    period_filters = {"before": ~is_latest, "now": is_latest}
    pivoted_df = expected_df.groupBy("gp_cd", "ind_cd").agg(
        *(
            F.max(F.when(condition, den)).alias(f"den_{suffix}")
            for suffix, condition in period_filters.items()
        ),
        F.bool_or(period_filters["before"]).alias("has_earlier_period"),
    )
    status_df = pivoted_df.filter("has_earlier_period").withColumns(
        {
            f"status_{suffix}": _denominator_status(F.col(f"den_{suffix}"))
            for suffix in period_filters
        }
    )
    changed_df = status_df.filter(F.col("status_before") != F.col("status_now"))
    return changed_df.select(
        "gp_cd", "ind_cd", "status_before", "status_now", "den_before", "den_now"
    )


def find_missing_streaks(
    grid: Grid, measures: DataFrame, members: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find consecutive observed periods in which a current practice submitted no denominator for an indicator."""
    missing_df = build_expected_submissions(
        grid, get_current_practices(members), measures
    ).filter("den_null")
    # Gaps and islands: the period offset minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("gp_cd", "ind_cd").orderBy("ach_date")
    )
    streaks_df = (
        missing_df.withColumn("streak", grid.offset(F.col("ach_date")) - row_number)
        .groupBy("gp_cd", "ind_cd", "streak")
        .agg(
            F.min("ach_date").alias("first_period"),
            F.max("ach_date").alias("last_period"),
            F.count("*").alias("period_count"),
        )
    )
    long_streaks_df = streaks_df.filter(F.col("period_count") >= min_length).drop(
        "streak"
    )
    return long_streaks_df.withColumn("ongoing", F.col("last_period") == grid.latest)
