"""Data quality checks on practice-level counts, and their reconciliation with reported totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import cap, null_safe_divide
from scorefold.functions.fiscal import fiscal_year
from scorefold.functions.scoring import achievement_rate
from scorefold.operators.benchmarks import join_benchmark
from scorefold.operators.hierarchy import count_listings, spell_covers
from scorefold.operators.order_statistics import compute_exact_median
from scorefold.operators.panel import Grid, filter_to_grid
from scorefold.operators.payout import join_parameters, points_share
from scorefold.operators.relational import sum_columns
from scorefold.operators.restatement import COUNT_TOLERANCE
from scorefold.schemas import GROUP_KEY, NATIONAL_KEY, UNIT_KEY
from scorefold.sources.folders import stage

# Makes scores based on the median absolute deviation comparable to standard z-scores (Iglewicz and Hoaglin, 1993).
_MODIFIED_Z_SCALE = 0.6745
_COHORT_KEY = ("ach_date", "ncd_cd")
_PRACTICE_BUCKETS = 1_024


class ReconciliationError(RuntimeError):
    """Raised when reported totals do not reconcile with submitted totals."""


def reconcile_totals(
    grid: Grid, measures: DataFrame, organisation: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compare submitted and reported denominators, with the differences due to unlisted and duplicated practices."""
    with_listings_df = filter_to_grid(grid, measures).join(
        count_listings(organisation), "gp_cd", "left"
    )
    den = F.col("den")
    listing_count = F.col("listings")
    components = {
        "submitted_den": den,
        "dropped_den": F.when(listing_count.isNull(), den),
        "repeated_den": den * (listing_count - 1),
    }
    submitted_df = with_listings_df.groupBy(*NATIONAL_KEY).agg(
        *(F.sum(expr).alias(name) for name, expr in components.items())
    )
    reported_df = panel.groupBy(*NATIONAL_KEY).agg(F.sum(den).alias("reported_den"))
    total_cols = [*components, "reported_den"]
    return (
        join_benchmark(reported_df, submitted_df)
        .select(*NATIONAL_KEY, *total_cols)
        .fillna(0.0, total_cols)
    )


def assert_totals_balance(totals_df: DataFrame) -> DataFrame:
    """Return the totals if every row balances within floating-point tolerance, else raise ``ReconciliationError``."""
    reported_den = F.col("reported_den")
    discrepancy = F.abs(
        F.col("submitted_den")
        - F.col("dropped_den")
        + F.col("repeated_den")
        - reported_den
    )
    tolerance = (
        COUNT_TOLERANCE
        + F.greatest(F.abs("submitted_den"), F.abs(reported_den)) * 1e-12
    )
    if unbalanced := totals_df.filter(discrepancy > tolerance).take(3):
        raise ReconciliationError(
            f"Reported denominators do not balance, for example: {unbalanced}"
        )
    return totals_df


def find_orphan_submitters(
    measures: DataFrame, spells: DataFrame, open_networks: DataFrame, as_of: int | None
) -> DataFrame:
    """Find submitting practices with no current network, along with the reason, row count and period range."""
    submitters_df = measures.groupBy("gp_cd").agg(
        F.count("*").alias("cell_count"),
        F.min("ach_date").alias("first_period"),
        F.max("ach_date").alias("last_period"),
    )
    is_active = spell_covers(as_of)
    membership_counts_df = (
        spells.join(
            open_networks.select("pcn_cd", F.lit(True).alias("is_open")),
            "pcn_cd",
            "left",
        )
        .groupBy("gp_cd")
        .agg(
            F.count_if(is_active).alias("active"),
            F.count_if(is_active & F.col("is_open")).alias("current"),
        )
    )
    reason = (
        F.when(F.isnull("active"), "unknown_practice")
        .when(F.col("active") == 0, "no_active_spell")
        .when(F.col("current") == 0, "network_not_open")
    )
    orphans_df = (
        submitters_df.join(membership_counts_df, "gp_cd", "left")
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )
    return orphans_df.select(
        "gp_cd", "reason", "cell_count", "first_period", "last_period"
    )


def find_decreasing_counts(measures: DataFrame, start_month: int = 4) -> DataFrame:
    """Find cumulative numerators that are lower than the previous value in the same fiscal year."""
    year = fiscal_year(F.col("ach_date"), start_month)
    series_window = Window.partitionBy("gp_cd", "ncd_cd", "fiscal_year").orderBy(
        "ach_date"
    )
    counts_df = measures.filter(F.isnotnull("num")).withColumn("fiscal_year", year)
    lagged_df = counts_df.select(
        *UNIT_KEY,
        "num",
        F.lag("ach_date").over(series_window).alias("prior_date"),
        F.lag("num").over(series_window).alias("prior_num"),
    )
    return lagged_df.withColumn("num_drop", F.col("prior_num") - F.col("num")).filter(
        F.col("num_drop") > COUNT_TOLERANCE
    )


def compute_unit_rates(measures: DataFrame) -> DataFrame:
    """Compute the uncapped ``unit_rate`` for each practice measure with a numerator and a positive denominator."""
    valid_df = measures.filter(F.isnotnull("num") & (F.col("den") > 0))
    return valid_df.select(*UNIT_KEY, null_safe_divide("num", "den").alias("unit_rate"))


def compute_rate_quantiles(
    measures: DataFrame, percentiles: Sequence[int], accuracy: int = 1_000
) -> DataFrame:
    """Estimate quantiles of capped practice rates per period and indicator, with rank error at most 1 / ``accuracy``."""
    estimates = F.percentile_approx(
        cap(F.col("unit_rate")),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    cohorts_df = (
        compute_unit_rates(measures)
        .groupBy(*_COHORT_KEY)
        .agg(F.count("*").alias("practices"), estimates.alias("estimates"))
    )
    quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "rate_estimate")
    return cohorts_df.select("*", quantiles).select(
        *_COHORT_KEY, "pct", "practices", "rate_estimate"
    )


def find_rate_outliers(measures: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find practice rates whose absolute modified z-score within their period and indicator exceeds ``threshold``."""

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return join_benchmark(
            df,
            stage(compute_exact_median(df, _COHORT_KEY, value_col, output_col)),
            _COHORT_KEY,
        )

    deviation = F.col("unit_rate") - F.col("median_rate")
    with_median_df = with_median(
        stage(compute_unit_rates(measures)), "unit_rate", "median_rate"
    )
    with_mad_df = with_median(
        with_median_df.withColumn("deviation", F.abs(deviation)),
        "deviation",
        "median_deviation",
    )
    z_score = null_safe_divide(deviation * _MODIFIED_Z_SCALE, "median_deviation").alias(
        "score"
    )
    return with_mad_df.select(
        *UNIT_KEY, "unit_rate", "median_rate", "median_deviation", z_score
    ).filter(F.abs("score") > threshold)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _leave_one_out_sum(value_col: str, keys: Sequence[str], order_col: str) -> Column:
    """Sum a column over all other rows in the group, returning null if they have no non-null values."""
    windows = (
        Window.partitionBy(*keys).orderBy(direction(order_col))
        for direction in (F.asc, F.desc)
    )
    return _null_safe_add(
        *(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for window in windows
        )
    )


def compute_unit_influence(
    contributions: DataFrame, scheme_info: DataFrame
) -> DataFrame:
    """Compute each network's rate and points share with and without each submitting practice, for a single period.

    The other practices are summed directly, because subtracting a huge mistyped count from the total would cause
    catastrophic cancellation. Practices are hashed into buckets first, so no window partition holds a whole network.
    """
    count_cols = ("num", "den")
    bucket_keys = [*GROUP_KEY, "bucket"]
    practices_df = contributions.groupBy(*GROUP_KEY, "gp_cd").agg(
        *sum_columns(*count_cols)
    )
    practices_df = stage(
        practices_df.withColumn(
            "bucket", F.pmod(F.xxhash64("gp_cd"), F.lit(_PRACTICE_BUCKETS))
        )
    )
    bucket_totals_df = (
        practices_df.groupBy(*bucket_keys)
        .agg(*sum_columns(*count_cols))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(Window.partitionBy(*GROUP_KEY)).alias(f"{name}_total")
                for name in count_cols
            ),
            *(
                _leave_one_out_sum(name, GROUP_KEY, "bucket").alias(f"{name}_elsewhere")
                for name in count_cols
            ),
        )
    )
    practices_df = practices_df.withColumns(
        {
            f"{name}_beside": _leave_one_out_sum(name, bucket_keys, "gp_cd")
            for name in count_cols
        }
    )
    leave_one_out_totals = (
        _null_safe_add(F.col(f"{name}_beside"), F.col(f"{name}_elsewhere"))
        for name in count_cols
    )
    rates = {
        "rate_with": achievement_rate(F.col("num_total"), F.col("den_total")),
        "rate_without": achievement_rate(*leave_one_out_totals),
    }
    rates_df = (
        practices_df.filter(F.isnotnull("den"))
        .join(bucket_totals_df, bucket_keys)
        .withColumns(rates)
    )
    shares = (
        points_share(rate_col).alias(rate_col.replace("rate", "share"))
        for rate_col in rates
    )
    return join_parameters(rates_df, scheme_info).select(
        "pcn_cd", "gp_cd", "ind_cd", *rates, *shares
    )
