"""Feed ingestion metrics: submitters, submission timing and the processing outcome of each row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.config import Scheme
from scorefold.functions.arithmetic import null_safe_divide
from scorefold.functions.fiscal import days_since_period_end, fiscal_year_label
from scorefold.functions.parsing import strict_date, yn_to_number
from scorefold.operators.feed import (
    SCORED_TYPES,
    is_accepted,
    is_automatic,
    is_latest_version,
    pivot_measures,
)
from scorefold.operators.labels import LABEL_KEY
from scorefold.operators.relational import broadcast_if_small, repartition_by_key
from scorefold.sources.folders import stage

KEPT_OUTCOMES = ("kept", "kept_without_value")
VALUE_KEY = ("ach_date", "org_code", "ind_code", "field_name")
_SUBMISSION_KEY = ("ach_date", "org_code", "ind_code", "submit_date", "submit_time")

# 2**14 HyperLogLog registers give a standard error below 1 percent.
_DISTINCT_SKETCH_BITS = 14
_DAY_BUCKETS = 1_024


def with_row_outcome(
    raw: DataFrame, measure_map: DataFrame, scheme: Scheme
) -> DataFrame:
    """Add ``outcome`` to each raw row: the first reason loading or cleaning drops it, or one of ``KEPT_OUTCOMES``."""
    labels = broadcast_if_small(measure_map).withColumnRenamed(
        "measure_label", "field_name"
    )
    labels = labels.groupBy(*LABEL_KEY).agg(
        F.bool_or(F.col("measure_type").isin(*SCORED_TYPES)).alias("is_scored")
    )

    code = F.col("ind_code")
    period = F.col("ach_date")
    is_scored = F.col("is_scored")
    outcome = (
        F.when(code.isNull() | ~code.isin(*scheme.loaded_codes), "code_not_listed")
        .when(period.isNull() | ~period.isin(*scheme.periods), "period_not_listed")
        .when(~is_accepted(scheme.system_user), "not_accepted")
        .when(is_scored.isNull(), "label_unmapped")
        .when(~is_scored, "type_not_scored")
        .when(F.col("field_name").isin(*scheme.excluded_labels), "label_excluded")
        .when(
            ~code.isin(*scheme.scored_codes) & (period > scheme.renamed_until),
            "code_retired",
        )
        .when(yn_to_number(F.col("raw_value")).isNull(), "kept_without_value")
        .otherwise("kept")
    )
    return raw.join(labels, LABEL_KEY, "left").select(
        *raw.columns, outcome.alias("outcome")
    )


def summarise_outcomes(with_outcomes: DataFrame) -> DataFrame:
    """Count rows and distinct practices per raw period, raw code and outcome."""
    return with_outcomes.groupBy("ach_date", "ind_code", "outcome").agg(
        F.count("*").alias("row_count"), F.count_distinct("org_code").alias("practices")
    )


def get_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, using null-safe equality.

    Duplicates share a period and submit date, so only existing rows that match an incoming row on these are compared.
    Dates are free text, so they are hashed into buckets to bound the size of the broadcast.
    Duplicates are too rare for partial aggregation before the shuffle to be worthwhile.
    """
    day_bucket = F.pmod(F.hash("submit_date"), _DAY_BUCKETS).alias("day_bucket")
    incoming_buckets = F.broadcast(incoming.select("ach_date", day_bucket).distinct())
    candidates = (
        existing.select("*", day_bucket)
        .join(incoming_buckets, incoming_buckets.columns, "left_semi")
        .select(*incoming.columns)
    )
    combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
        candidates.withColumn("is_new", F.lit(False))
    )
    grouped = repartition_by_key(combined, _SUBMISSION_KEY, combined.count()).groupBy(
        *incoming.columns
    )
    return (
        grouped.agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _aggregate_accepted_versions(feed: DataFrame, system_user: str) -> DataFrame:
    """Count rows and sum amounts per value key, split into latest-version and unflagged automatic (leftover) rows."""
    version_filters = {"current": is_latest_version(), "leftover": ~is_latest_version()}
    accepted = feed.filter(is_accepted(system_user) & F.isnotnull("field_name"))
    versions = repartition_by_key(
        accepted.select(*VALUE_KEY, "last_submission", "amount"),
        VALUE_KEY,
        feed.count(),
    )
    return versions.groupBy(*VALUE_KEY).agg(
        *(
            F.count_if(condition).alias(f"{kind}_rows")
            for kind, condition in version_filters.items()
        ),
        *(
            F.sum(F.when(condition, F.col("amount"))).alias(f"{kind}_amount")
            for kind, condition in version_filters.items()
        ),
    )


def find_double_counted(feed: DataFrame, system_user: str) -> DataFrame:
    """Find values with both a latest-version row and a leftover automatic row. The report counts both."""
    return _aggregate_accepted_versions(feed, system_user).filter(
        F.least("current_rows", "leftover_rows") > 0
    )


def resolve_double_counting(feed: DataFrame, system_user: str) -> DataFrame:
    """Return each accepted value's ``amount``, using leftover automatic rows only if there is no latest version."""
    amount = F.when(F.col("current_rows") > 0, F.col("current_amount")).otherwise(
        F.col("leftover_amount")
    )
    return _aggregate_accepted_versions(feed, system_user).select(
        *VALUE_KEY, amount.alias("amount")
    )


def compute_timeliness(feed: DataFrame) -> DataFrame:
    """Summarise the days from period end to each practice's first submission, per period and indicator.

    Percentiles are exact. Spark keeps one counter per distinct delay, and the date range bounds their number.
    """
    delay = days_since_period_end(
        F.col("ach_date"), F.min(strict_date(F.col("submit_date")))
    )
    delays = (
        feed.groupBy("ach_date", "org_code", "ind_code")
        .agg(delay.alias("delay"))
        .filter(F.isnotnull("delay"))
    )
    percentiles = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY delay)")
        .cast("int")
        .alias(name)
        for name, quantile in {"median_days": 0.5, "p90_days": 0.9}.items()
    )
    return delays.groupBy("ach_date", "ind_code").agg(
        F.count("*").alias("practices"),
        F.avg("delay").alias("mean_days"),
        *percentiles,
        F.max("delay").alias("max_days"),
    )


def compute_data_maturity(scored: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compare the national figures available at each horizon (days after period end) with the final figures.

    Rows with an unparseable submit date count only towards the final figures. The latest submit date is treated as
    the feed's cutoff. Horizons beyond the cutoff have null figures, and a period's final figures are ``provisional``
    until the longest horizon has elapsed.
    """
    daily_totals = pivot_measures(
        scored, ["ach_date", "ind_code", "submit_date"], ["NUM", "DEN"]
    )
    daily_totals = stage(
        daily_totals.withColumn("day", strict_date(F.col("submit_date")))
    )
    period = F.col("ach_date")
    horizon = F.col("within_days")
    age_days = days_since_period_end(
        period, F.lit(daily_totals.agg(F.max("day")).first()[0]).cast("date")
    )
    within_horizon = days_since_period_end(period, F.col("day")) <= horizon
    horizon_elapsed = horizon <= age_days
    num_known, den_known = (
        F.sum(F.when(within_horizon, F.col(name))) for name in ("num", "den")
    )
    return (
        daily_totals.withColumn("within_days", F.explode(F.lit(list(horizons))))
        .groupBy("ach_date", F.col("ind_code").alias("ncd_cd"), "within_days")
        .agg(
            F.when(horizon_elapsed, den_known).alias("den_known"),
            F.when(
                horizon_elapsed, null_safe_divide(F.zeroifnull(den_known), F.sum("den"))
            ).alias("den_share"),
            F.when(horizon_elapsed, null_safe_divide(num_known, den_known)).alias(
                "early_rate"
            ),
            null_safe_divide(F.sum("num"), F.sum("den")).alias("final_rate"),
            F.coalesce(age_days < max(horizons), F.lit(True)).alias("provisional"),
        )
    )


def daily_intake(raw: DataFrame, system_user: str) -> DataFrame:
    """Count raw rows, superseded rows and unparseable values per submit date and channel."""
    day = strict_date(F.col("submit_date")).alias("submit_day")
    channel = (
        F.when(is_automatic(system_user), "system").otherwise("manual").alias("channel")
    )
    return raw.groupBy(day, channel).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("last_submission") == "N").alias("superseded_rows"),
        (F.count("*") - F.count(yn_to_number(F.col("raw_value")))).alias(
            "unreadable_rows"
        ),
    )


def estimate_distinct_submitters(feed: DataFrame, start_month: int = 4) -> DataFrame:
    """Estimate distinct practices and user accounts per period, per fiscal year and overall.

    HyperLogLog sketches are built once per period and merged for the longer time spans.
    """
    submitter_cols = {
        "practices_estimate": "org_code",
        "users_estimate": "submit_user_id",
    }
    period_sketches = feed.groupBy("ach_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(column, _DISTINCT_SKETCH_BITS).alias(name)
            for name, column in submitter_cols.items()
        ),
    )
    period = F.col("ach_date")
    spans = F.array(
        period.cast("string"), fiscal_year_label(period, start_month), F.lit("all")
    )
    return (
        period_sketches.withColumn("span_nm", F.explode(spans))
        .groupBy("span_nm")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in submitter_cols
            ),
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the practices and user accounts that submitted at least ``min_share`` of a period's rows.

    The result is approximate, but includes no submitter below half of ``min_share``. Only frequent-item sketches are
    shuffled, and they are sized to keep the error below a tenth of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    submitter_cols = {"practice": "org_code", "user": "submit_user_id"}
    sketches = feed.groupBy("ach_date").agg(
        F.count("*").alias("period_rows"),
        *(
            F.expr(f"approx_top_k({name}, {top_k}, {max_items_tracked})").alias(kind)
            for kind, name in submitter_cols.items()
        ),
    )
    unpivoted = sketches.unpivot(
        ["ach_date", "period_rows"], list(submitter_cols), "sender_kind", "leaders"
    )
    top_submitters = unpivoted.select(
        "*", F.inline("leaders").alias("sender_cd", "rows_estimate")
    )
    heavy_hitters = top_submitters.filter(
        F.col("rows_estimate") >= F.col("period_rows") * (0.75 * min_share)
    )
    non_null_hitters = heavy_hitters.filter(F.isnotnull("sender_cd"))
    return non_null_hitters.select(
        "ach_date", "sender_kind", "sender_cd", "period_rows", "rows_estimate"
    )
