"""Models trained on the panels. Spark aggregates the data into a few sums or counts, which are used for fitting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import cap, clamp, null_safe_divide
from scorefold.operators.benchmarks import join_benchmark
from scorefold.operators.panel import Grid, with_rate
from scorefold.operators.relational import create_small_df
from scorefold.schemas import GROUP_KEY, NATIONAL_KEY
from scorefold.sources.folders import stage

_SERIES_KEY = ("pcn_cd", "ind_cd")
_MISS_FEATURES = (
    "past_miss_share",
    "practice_miss_share",
    "missed_last",
    "missed_last_two",
)


def forecast_year_end_by_regression(
    panel: DataFrame,
    latest_period: int | None,
    prior_year_period: int | None,
    prior_year_end: int,
) -> DataFrame:
    """Forecast year-end rates with a linear regression of last year's final rates on its rates in the same month."""
    periods = {
        "current_rate": latest_period,
        "x": prior_year_period,
        "y": prior_year_end,
    }
    rate = F.col("p_ind_ach")
    period = F.col("ach_date")
    rate_aggs = (
        F.max(F.when(period == key, rate)).alias(name) for name, key in periods.items()
    )
    series_df = stage(with_rate(panel).groupBy(*_SERIES_KEY).agg(*rate_aggs))

    slope = F.when(F.min("x") == F.max("x"), 0.0).otherwise(
        null_safe_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    )
    coefficients_df = (
        series_df.dropna(subset=["x", "y"])
        .groupBy("ind_cd")
        .agg(
            F.count("*").alias("pairs"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            slope.alias("slope"),
        )
    )
    return join_benchmark(
        series_df.filter(F.isnotnull("current_rate")), coefficients_df, ["ind_cd"]
    ).select(
        *_SERIES_KEY,
        "current_rate",
        F.zeroifnull("pairs").alias("training_pairs"),
        "intercept",
        "slope",
        cap(F.col("intercept") + F.col("slope") * F.col("current_rate")).alias(
            "forecast_rate"
        ),
    )


def _solve_period_effects(
    period_stats: Sequence[Row], periods: Sequence[int]
) -> tuple[float, np.ndarray]:
    """Solve for one indicator's overall mean and period effects from its per-period aggregates.

    Given the period effects, a network's optimal effect is the sum of its residuals divided by (rate count + 1).
    Substituting this into the period equations gives a linear system with one unknown per period.
    """
    counts, totals, shrunk_totals = np.zeros((3, len(periods)))
    cooccurrence = np.zeros((len(periods), len(periods)))
    for row in period_stats:
        idx = periods.index(row.ach_date)
        counts[idx], totals[idx], shrunk_totals[idx], cooccurrence[idx] = (
            row.rates,
            row.total,
            row.shrunk_total,
            row.together,
        )
    mean = totals.sum() / counts.sum()
    residuals = totals - shrunk_totals - mean * (counts - cooccurrence.sum(axis=1))
    return mean, np.linalg.solve(np.diag(counts + 1) - cooccurrence, residuals)


def _fit_period_effects(rates_df: DataFrame, periods: Sequence[int]) -> DataFrame:
    weight = F.col("weight")
    cooccurrence_aggs = (
        F.sum(
            F.when(F.array_contains("rated_periods", other_period), weight).otherwise(0)
        )
        for other_period in periods
    )
    period_stats_df = rates_df.groupBy(*NATIONAL_KEY).agg(
        F.count("*").alias("rates"),
        F.sum("p_ind_ach").alias("total"),
        F.sum(F.col("own_total") * weight).alias("shrunk_total"),
        F.array(*cooccurrence_aggs).alias("together"),
    )
    stats_by_indicator = defaultdict(list)
    for row in period_stats_df.collect():
        stats_by_indicator[row.ind_cd].append(row)

    effect_rows = []
    for indicator, period_stats in stats_by_indicator.items():
        mean, period_effects = _solve_period_effects(period_stats, periods)
        effect_rows += [
            (period, indicator, mean, effect)
            for period, effect in zip(periods, period_effects)
        ]
    return create_small_df(
        rates_df.sparkSession,
        effect_rows,
        "ach_date int, ind_cd string, overall_mean double, effect double",
    )


def estimate_missing_rates(grid: Grid, panel: DataFrame) -> DataFrame:
    """Impute each missing rate in a materialized panel as the indicator mean plus network and period effects.

    The effects are the exact least-squares solution with a ridge penalty of 1, computed in two passes over the panel.
    """
    series_window = Window.partitionBy(*_SERIES_KEY)
    rate = F.col("p_ind_ach")
    rated_periods = F.collect_list(F.when(rate.isNotNull(), F.col("ach_date"))).over(
        series_window
    )
    rates_df = with_rate(panel).withColumns(
        {"rated_periods": rated_periods, "own_total": F.sum(rate).over(series_window)}
    )
    rates_df = rates_df.withColumn("weight", 1 / (F.size("rated_periods") + 1))
    period_effects_df = _fit_period_effects(
        rates_df.filter(rate.isNotNull()), grid.periods
    )

    expected_rate = F.col("overall_mean") + F.col("effect")
    network_effect = F.zeroifnull(
        F.sum(rate - expected_rate).over(series_window)
    ) * F.col("weight")
    estimates_df = join_benchmark(rates_df, period_effects_df, how="inner").withColumn(
        "estimate", expected_rate + network_effect
    )
    return estimates_df.filter(rate.isNull()).select(
        *GROUP_KEY,
        F.size("rated_periods").cast("long").alias("observed_periods"),
        "overall_mean",
        clamp(F.col("estimate"), 0.0, 1.0).alias("estimated_rate"),
    )


def _with_miss_history(practice_panel: DataFrame) -> DataFrame:
    """Label each practice panel row as missed or not, and add features computed from earlier periods only."""
    series_window = Window.partitionBy("gp_cd", "ind_cd").orderBy("ach_date")
    practice_window = Window.partitionBy("gp_cd").orderBy("ach_date")
    is_missed = F.isnull("den")
    miss_flag = is_missed.cast("double")
    return practice_panel.repartition("gp_cd").select(
        "ach_date",
        "gp_cd",
        "ind_cd",
        is_missed.alias("missed"),
        F.avg(miss_flag)
        .over(series_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("past_miss_share"),
        F.avg(miss_flag)
        .over(practice_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("practice_miss_share"),
        F.lag(miss_flag).over(series_window).alias("missed_last"),
        F.min(miss_flag)
        .over(series_window.rowsBetween(-2, -1))
        .alias("missed_last_two"),
    )


def _fit_miss_model(history_df: DataFrame) -> Column:
    """Fit a logistic regression on historical rows and return the predicted probability as a column expression.

    Features are rounded to two decimals, so the rows aggregate into a bounded number of weighted examples. One
    pseudo-observation per class acts as a prior, which keeps the fit defined if a class is absent from the history.
    """
    rounded_features = F.array(*(F.round(name, 2) for name in _MISS_FEATURES)).alias(
        "features"
    )
    observed_df = (
        history_df.dropna()
        .groupBy(F.col("missed").cast("long").alias("label"), rounded_features)
        .count()
    )
    prior_df = history_df.sparkSession.range(0, 2, 1, 1).select(
        "id", F.lit([0.5] * len(_MISS_FEATURES)), F.lit(1)
    )
    training_df = stage(observed_df.union(prior_df)).withColumn(
        "features", array_to_vector(F.col("features"))
    )

    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(training_df)
    # Round the coefficients for reproducible predictions, since their last digits depend on task completion order.
    intercept, *coefficients = np.round(
        [model.intercept, *model.coefficients], 6
    ).tolist()
    log_odds = reduce(
        add,
        (F.col(name) * coef for name, coef in zip(_MISS_FEATURES, coefficients)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_missed_submissions(
    practice_panel: DataFrame, latest_period: int | None
) -> DataFrame:
    """Predict the latest period's miss probability per practice and indicator, training on earlier periods."""
    history_df = stage(_with_miss_history(practice_panel))
    probability = _fit_miss_model(history_df.filter(F.col("ach_date") < latest_period))
    latest_df = history_df.filter(F.col("ach_date") == latest_period).fillna(
        0.0, _MISS_FEATURES
    )
    return latest_df.select(
        "gp_cd",
        "ind_cd",
        "missed",
        "past_miss_share",
        probability.alias("miss_probability"),
    )
