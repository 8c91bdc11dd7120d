"""Convert achievement rates to points, and points to payouts.

Every period is priced using a full year's points. Amounts are additive across networks and indicators, but must never
be summed across periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import positive_ratio
from scorefold.functions.fiscal import fiscal_year_label
from scorefold.functions.scoring import points_band, threshold_points
from scorefold.operators.benchmarks import join_benchmark, compute_benchmark_prevalence
from scorefold.operators.panel import with_rate
from scorefold.operators.relational import (
    broadcast_if_small,
    join_skewed_lookup,
    sum_columns,
)
from scorefold.schemas import GROUP_KEY, MEASURES

ADJUSTMENT_COLUMNS = (
    "pcn_list",
    "nat_avg_list",
    "pcn_prev",
    "nat_avg_prev",
    "list_adj",
    "prev_adj",
)

FACT_COLUMNS = (
    *GROUP_KEY,
    *MEASURES,
    *("p_ind_ach", "p_ind_ach_proj", "num_proj", "den_proj"),
    *("fy", "lt", "ut", "p_pts_ach", "p_pts_ach_proj"),
    *ADJUSTMENT_COLUMNS,
    *("payout", "budget", "payout_proj", "p_ind_pts_bin"),
)


def with_member_population(members: DataFrame, patient_lists: DataFrame) -> DataFrame:
    """Add ``pats``, the total patient list size of each member practice."""
    practice_totals_df = patient_lists.groupBy("gp_cd").agg(*sum_columns("pats"))
    return join_skewed_lookup(
        members.filter(F.isnotnull("gp_cd")), practice_totals_df, ["gp_cd"]
    )


def group_population(members: DataFrame, patient_lists: DataFrame) -> DataFrame:
    """Compute each network's population, where known, as ``pcn_list``. A practice counts once per membership spell."""
    known_population_df = with_member_population(members, patient_lists).filter(
        F.isnotnull("pats")
    )
    return known_population_df.groupBy("pcn_cd").agg(F.sum("pats").alias("pcn_list"))


def compute_mean_group_population(populations: DataFrame) -> DataFrame:
    """Return a single row with the mean of the known network populations, including non-submitting networks."""
    return populations.agg(F.avg("pcn_list").alias("nat_avg_list"))


def join_group_size(panel: DataFrame, populations: DataFrame) -> DataFrame:
    """Add the network's population."""
    return panel.join(populations, "pcn_cd", "left")


def with_group_prevalence(df: DataFrame) -> DataFrame:
    """Add ``pcn_prev``, the eligible cases per capita, falling back to the national prevalence if it is unknown."""
    return df.withColumn(
        "pcn_prev",
        positive_ratio(F.col("den"), F.col("pcn_list"), F.col("nat_avg_prev")),
    )


def with_size_adjustment(df: DataFrame) -> DataFrame:
    """Add ``list_adj``, the population relative to the national mean, or 0 if the population is missing."""
    return df.withColumn(
        "list_adj", positive_ratio(F.col("pcn_list"), F.col("nat_avg_list"), 0.0)
    )


def with_prevalence_adjustment(df: DataFrame) -> DataFrame:
    """Add ``prev_adj``, the ratio of network prevalence to national prevalence."""
    return df.withColumn(
        "prev_adj", positive_ratio(F.col("pcn_prev"), F.col("nat_avg_prev"), 0.0)
    )


def with_payout_adjustments(
    df: DataFrame, panel_with_population: DataFrame
) -> DataFrame:
    """Add the payout adjustment factors. Period and indicator pairs with no submissions are dropped."""
    benchmarked_df = join_benchmark(
        df, compute_benchmark_prevalence(panel_with_population), how="inner"
    )
    return with_prevalence_adjustment(
        with_size_adjustment(with_group_prevalence(benchmarked_df))
    )


def join_parameters(
    df: DataFrame, scheme_params: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the indicator's thresholds ``lt`` and ``ut``, its points ``pts`` and the value per point ``pt_val``.

    Args:
        extra_keys: Additional join keys by which the parameters vary, such as the fiscal year.
    """
    lookup_df = broadcast_if_small(
        scheme_params.select(*extra_keys, "pcg_cd", "ind_lt", "ind_ut", "pts", "pt_val")
    )
    return df.join(
        lookup_df.toDF(*extra_keys, "ind_cd", "lt", "ut", "pts", "pt_val"),
        [*extra_keys, "ind_cd"],
        "left",
    )


def points_share(rate_col: str) -> Column:
    """Return the share of points that a rate earns under the row's thresholds."""
    return threshold_points(F.col(rate_col), F.col("lt"), F.col("ut"))


def payout_amount(share: Column) -> Column:
    """Return the network's adjusted payout for a given share of the indicator's points."""
    return (
        share * F.col("pts") * F.col("list_adj") * F.col("prev_adj") * F.col("pt_val")
    )


def with_score(
    panel: DataFrame, scheme_params: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the indicator's parameters, the achievement rate and ``p_pts_ach``, the share of points earned."""
    return join_parameters(with_rate(panel), scheme_params, extra_keys).withColumn(
        "p_pts_ach", points_share("p_ind_ach")
    )


def with_payout(scored_df: DataFrame) -> DataFrame:
    """Add ``payout``, the amount the network has earned, or null if there is no submission."""
    return scored_df.withColumn("payout", payout_amount(F.col("p_pts_ach")))


def compute_payouts(
    df: DataFrame,
    panel_with_population: DataFrame,
    scheme_params: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute adjustment factors, scores and payouts for ``df``, a subset of ``panel_with_population``."""
    return with_payout(
        with_score(
            with_payout_adjustments(df, panel_with_population),
            scheme_params,
            extra_keys,
        )
    )


def with_budget(scored_df: DataFrame, share: float = 0.9) -> DataFrame:
    """Add ``budget``, the amount allocated to the network whether or not it submitted."""
    return scored_df.withColumn("budget", payout_amount(F.lit(share)))


def with_projected_payout(scored_df: DataFrame) -> DataFrame:
    """Add the points share and payout for the projected rate. Non-submitting networks get values through imputation."""
    projected_df = scored_df.withColumn(
        "p_pts_ach_proj", points_share("p_ind_ach_proj")
    )
    return projected_df.withColumn(
        "payout_proj", payout_amount(F.col("p_pts_ach_proj"))
    )


def fact_performance(payouts_df: DataFrame, start_month: int = 4) -> DataFrame:
    """Add the fiscal year and points band labels, and select the published fact table columns."""
    labels = {
        "fy": fiscal_year_label(F.col("ach_date"), start_month),
        "p_ind_pts_bin": points_band(F.col("p_pts_ach")),
    }
    return payouts_df.withColumns(labels).select(*FACT_COLUMNS)
