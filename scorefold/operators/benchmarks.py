"""National benchmarks, aggregated across all networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import null_safe_divide
from scorefold.operators.relational import sum_columns
from scorefold.schemas import MEASURES, NATIONAL_KEY


def join_benchmark(
    df: DataFrame,
    benchmark: DataFrame,
    keys: Sequence[str] = NATIONAL_KEY,
    how: str = "left",
) -> DataFrame:
    """Join a benchmark with one row per period and indicator back to the detail rows.

    Only the periods and codes listed in the scheme are loaded, so the benchmark's size is bounded and it is safe to
    broadcast. A window partitioned by period and indicator would instead shuffle all detail rows into a few tasks.
    """
    return df.join(F.broadcast(benchmark), list(keys), how)


def compute_benchmark_rate(
    panel: DataFrame, extra_group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the pooled rate of submitting networks per period and indicator, as an uncapped ratio of sums."""
    submitted_num = F.when(F.isnotnull("den"), F.col("num"))
    return panel.groupBy(*extra_group_keys, *NATIONAL_KEY).agg(
        F.count("den").alias("submitting"),
        null_safe_divide(F.sum(submitted_num), F.sum("den")).alias("national_rate"),
    )


def compute_benchmark_prevalence(sized_panel: DataFrame) -> DataFrame:
    """Compute the national average list size and prevalence for each period and indicator with any submission.

    ``nat_avg_list`` is the mean population of all networks, since a dense panel has one row per network in every group.
    ``nat_avg_prev`` is the eligible cases per capita in submitting networks. A network with a null population
    contributes only its cases.
    """
    submitters_population = F.sum(F.when(F.isnotnull("den"), F.col("pcn_list")))
    national_df = sized_panel.groupBy(*NATIONAL_KEY).agg(
        F.avg("pcn_list").alias("nat_avg_list"),
        null_safe_divide(F.sum("den"), submitters_population).alias("nat_avg_prev"),
        F.bool_or("submit_status").alias("submitted"),
    )
    return national_df.filter("submitted").drop("submitted")


def adjustment_summary(panel: DataFrame) -> DataFrame:
    """Compute national achievement before and after adjustments, and the share of cases they exclude."""
    unadjusted_den = F.col("den") + F.col("pca")
    return (
        panel.groupBy(*NATIONAL_KEY)
        .agg(*sum_columns(*MEASURES))
        .withColumns(
            {
                "ach": null_safe_divide("num", "den"),
                "ach_prepca": null_safe_divide("num", unadjusted_den),
                "p_pca": null_safe_divide("pca", unadjusted_den),
            }
        )
    )
