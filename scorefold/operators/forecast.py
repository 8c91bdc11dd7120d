"""Project each network's year-end rate from its recent rates.

A projection starts from an origin period. ``m0`` is the network's rate in that period, ``m1`` its rate in the previous
observed period, and so on; ``nm0``, ``nm1``, etc. are the national rates for the same periods.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorefold.config import Scheme
from scorefold.functions.arithmetic import cap, row_mean
from scorefold.functions.fiscal import fiscal_month, months_to_year_end
from scorefold.operators.benchmarks import join_benchmark, compute_benchmark_rate
from scorefold.operators.panel import with_rate
from scorefold.operators.relational import (
    broadcast_if_small,
    filter_values,
    repartition_by_key,
)

# Codes used in the rule table to select a projection method.
GROWTH_FACTOR_RULE = "C_GROWTH"
WEIGHTED_TREND_RULE = "W_GROWTH"


def lag_names(template: str, lag_count: int) -> list[str]:
    """Return ``lag_count`` lag column names, most recent first, from a template such as ``m{}``."""
    return [template.format(lag) for lag in range(lag_count)]


def _lag_columns(
    column: str, window: WindowSpec, names: Sequence[str]
) -> dict[str, Column]:
    return {name: F.lag(column, lag).over(window) for lag, name in enumerate(names)}


def with_rate_lags(
    panel: DataFrame, lag_count: int = 4, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add lagged rate columns. The panel is dense, so the previous row is the previous observed period."""
    window = Window.partitionBy(*partition_cols, "pcn_cd", "ind_cd").orderBy("ach_date")
    return with_rate(panel).withColumns(
        _lag_columns("p_ind_ach", window, lag_names("m{}", lag_count))
    )


def benchmark_lags(
    panel: DataFrame, lag_count: int = 4, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return lagged national rates per period and indicator, where any network submitted within the lag window."""
    window = Window.partitionBy(*partition_cols, "ind_cd").orderBy("ach_date")
    names = lag_names("nm{}", lag_count)
    recent_submissions = F.sum("submitting").over(window.rowsBetween(1 - lag_count, 0))
    rates = compute_benchmark_rate(panel, partition_cols)
    lags = rates.withColumns(
        {**_lag_columns("national_rate", window, names), "recent": recent_submissions}
    )
    return lags.filter(F.col("recent") > 0).select(
        *partition_cols, "ach_date", "ind_cd", *names
    )


def impute_from_own_history(lags: DataFrame, lag_count: int = 4) -> DataFrame:
    """Add ``*_patched`` lag columns, filling nulls with the mean of the network's non-null lagged rates."""
    names = lag_names("m{}", lag_count)
    with_mean = lags.withColumn("own_mean", row_mean(*map(F.col, names)))
    return with_mean.withColumns(
        {f"{name}_patched": F.coalesce(name, "own_mean") for name in names}
    ).drop("own_mean")


def impute_from_benchmark(
    imputed: DataFrame, benchmarks: DataFrame, lag_count: int = 4
) -> DataFrame:
    """Fill the remaining nulls with national rates. These occur only for networks with no recent rate."""
    fill_exprs = {
        f"m{lag}_patched": F.coalesce(f"m{lag}_patched", f"nm{lag}")
        for lag in range(lag_count)
    }
    return join_benchmark(imputed, benchmarks).withColumns(fill_exprs)


def _impute_lags(lags: DataFrame, benchmarks: DataFrame, scheme: Scheme) -> DataFrame:
    lag_count = scheme.lag_count
    period = F.col("ach_date")
    start_month = scheme.fiscal_start_month
    month_cols = {
        "m_fy": fiscal_month(period, start_month),
        "m_to_ye": months_to_year_end(period, start_month),
    }
    return impute_from_benchmark(
        impute_from_own_history(lags.withColumns(month_cols), lag_count),
        benchmarks,
        lag_count,
    )


def impute_rates(
    panel: DataFrame, origins: Collection[int | None], scheme: Scheme
) -> DataFrame:
    """Return the panel rows for the origin periods with their original, national and imputed rates.

    No data after an origin affects its rows, so one call can serve the current projection or a full backtest.
    """
    lags = filter_values(with_rate_lags(panel, scheme.lag_count), {"ach_date": origins})
    return _impute_lags(lags, benchmark_lags(panel, scheme.lag_count), scheme)


def impute_editions(panels: DataFrame, scheme: Scheme) -> DataFrame:
    """Like ``impute_rates``, for one materialised panel per ``edition``. Each edition is its own origin period."""
    is_origin = F.col("ach_date") == F.col("edition")
    repartitioned = repartition_by_key(panels, ["pcn_cd", "ind_cd"], panels.count())
    network_lags = with_rate_lags(repartitioned, scheme.lag_count, ["edition"])
    national_lags = benchmark_lags(panels, scheme.lag_count, ["edition"])
    return _impute_lags(
        network_lags.filter(is_origin).drop("edition"),
        national_lags.filter(is_origin).drop("edition"),
        scheme,
    )


def _with_projection(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a projection both uncapped and capped at 1. No lower bound is applied."""
    return df.withColumn(f"{name}_uncapped", value).withColumn(
        name, cap(F.col(f"{name}_uncapped"))
    )


def project_weighted_trend(
    imputed: DataFrame, weights: Sequence[float] = (3, 2, 1)
) -> DataFrame:
    """Add ``p_ind_ach_w``: the latest rate extrapolated to year end using the weighted mean of its recent changes."""
    rates = [F.col(name) for name in lag_names("m{}_patched", len(weights) + 1)]
    weighted_deltas = (
        (newer - older) * weight
        for weight, newer, older in zip(weights, rates, rates[1:])
    )
    slope = reduce(add, weighted_deltas) / sum(weights)
    return _with_projection(imputed, "p_ind_ach_w", slope * F.col("m_to_ye") + rates[0])


def project_growth_factor(imputed: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules on indicator and fiscal month, and add ``p_ind_ach_c``: the latest rate times the growth factor."""
    rules = broadcast_if_small(rules.select("ind_cd", "m_fy", "rule_cd", "c_growth"))
    with_rules = imputed.join(rules, ["ind_cd", "m_fy"], "left")
    return _with_projection(
        with_rules, "p_ind_ach_c", F.col("m0_patched") * F.col("c_growth")
    )


def select_projection(projected: DataFrame) -> DataFrame:
    """Add ``p_ind_ach_proj``: the projection selected by the rule, or null if the rule is missing or unknown."""
    rule = F.col("rule_cd")
    by_factor = F.col("p_ind_ach_c_uncapped")
    by_trend = F.col("p_ind_ach_w_uncapped")
    selected = F.when(rule == GROWTH_FACTOR_RULE, by_factor).when(
        rule == WEIGHTED_TREND_RULE, by_trend
    )
    return _with_projection(projected, "p_ind_ach_proj", selected)


def project_rates(imputed: DataFrame, rules: DataFrame, scheme: Scheme) -> DataFrame:
    """Add the weighted-trend and growth-factor projections, and the one selected by the rule."""
    return select_projection(
        project_growth_factor(
            project_weighted_trend(imputed, scheme.trend_weights), rules
        )
    )


def with_projected_counts(projected: DataFrame) -> DataFrame:
    """Add projected year-end counts. The denominator is held constant and the numerator uses the uncapped rate."""
    rate = F.col("p_ind_ach_proj_uncapped")
    den = F.col("den")
    return projected.withColumns(
        {"num_proj": den * rate, "den_proj": F.when(rate.isNotNull(), den)}
    )


def group_achievement(
    panel: DataFrame, projected: DataFrame, latest_period: int | None
) -> DataFrame:
    """Return the panel with rates for all periods and the projection for the latest period.

    ``projected`` retains the panel's columns, so it is unioned in as the latest period, which avoids a join.
    """
    history = with_rate(panel.filter(F.col("ach_date") < latest_period))
    current = with_projected_counts(projected).select(
        *history.columns, "p_ind_ach_proj", "num_proj", "den_proj"
    )
    return current.unionByName(history, allowMissingColumns=True)


def audit_imputation(imputed: DataFrame, lag_count: int = 4) -> DataFrame:
    """Select the audit columns that show how missing rates were imputed."""
    original_cols, national_cols, imputed_cols = (
        lag_names(template, lag_count) for template in ("m{}", "nm{}", "m{}_patched")
    )
    base_cols = ("pcn_cd", "ind_cd", "ach_date", "m_fy", "p_ind_ach")
    return imputed.select(
        *base_cols, *original_cols, "m_to_ye", *national_cols, *imputed_cols
    )


def audit_projection(projected: DataFrame, lag_count: int = 4) -> DataFrame:
    """Select the audit columns that show how the year-end rate was projected. Lag columns hold the imputed rates."""
    return projected.select(
        *("ach_date", "pcn_cd", "ind_cd", "m_fy", "p_ind_ach"),
        *(F.col(f"{name}_patched").alias(name) for name in lag_names("m{}", lag_count)),
        *("m_to_ye", "p_ind_ach_w", "p_ind_ach_w_uncapped"),
        *("c_growth", "p_ind_ach_c", "p_ind_ach_c_uncapped"),
        *("rule_cd", "p_ind_ach_proj", "p_ind_ach_proj_uncapped"),
    )
