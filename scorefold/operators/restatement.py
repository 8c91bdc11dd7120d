"""Change detection and version resolution for restated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import differs
from scorefold.functions.parsing import strict_moment
from scorefold.operators.intake import VALUE_KEY
from scorefold.operators.relational import first_per_key, join_null_safe
from scorefold.schemas import GROUP_KEY, MEASURES, UNIT_KEY

# Source of a value. If two versions were submitted in the same second, the restated (archive) one takes precedence.
FEED_ORIGIN, ARCHIVE_ORIGIN = "feed", "archive"

# Smaller differences between sums are floating-point error caused by summation order.
COUNT_TOLERANCE = 1e-6


def diff_measures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the practice measures that were added, removed or changed, with their old and new values."""

    def tag_side(measures: DataFrame, side: str) -> DataFrame:
        renamed = measures.withColumnsRenamed(
            {measure: f"{measure}_{side}" for measure in MEASURES}
        )
        return renamed.withColumn(f"in_{side}", F.lit(True))

    change_flags = (
        differs(F.col(f"{name}_old"), F.col(f"{name}_new"), COUNT_TOLERANCE)
        for name in MEASURES
    )
    kind = (
        F.when(F.isnull("in_old"), "added")
        .when(F.isnull("in_new"), "removed")
        .when(F.greatest(*change_flags), "changed")
    )
    value_cols = [
        f"{measure}_{side}" for side in ("old", "new") for measure in MEASURES
    ]
    joined = tag_side(old, "old").join(tag_side(new, "new"), list(UNIT_KEY), "full")
    return joined.select(*UNIT_KEY, kind.alias("change_kind"), *value_cols).filter(
        F.isnotnull("change_kind")
    )


def diff_payouts(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Compare rates and payouts for keys present in both fact tables. Null payouts count as 0 in ``payout_change``."""
    old, new = (
        fact.select(
            *GROUP_KEY,
            F.col("p_ind_ach").alias(f"rate_{side}"),
            F.col("payout").alias(f"payout_{side}"),
        )
        for side, fact in (("old", old_fact), ("new", new_fact))
    )
    change = (F.zeroifnull("payout_new") - F.zeroifnull("payout_old")).alias(
        "payout_change"
    )
    return old.join(new, list(GROUP_KEY)).select(
        *GROUP_KEY, "rate_old", "rate_new", "payout_old", "payout_new", change
    )


def _version_order_columns() -> list[Column]:
    """Return the columns that order the versions of a value. Higher values take precedence, and nulls sort lowest."""
    return [F.col("submitted_at"), F.col("origin") == ARCHIVE_ORIGIN, F.col("amount")]


def get_latest_versions(feed: DataFrame, origin: str) -> DataFrame:
    """Return the latest version of each labelled value in a delivery, regardless of acceptance status."""
    submitted_at = strict_moment(F.col("submit_date"), F.col("submit_time")).alias(
        "submitted_at"
    )
    labelled = feed.filter(F.isnotnull("field_name"))
    versions = labelled.select(
        *VALUE_KEY, "amount", submitted_at, F.lit(origin).alias("origin")
    )
    return first_per_key(
        versions, VALUE_KEY, [column.desc() for column in _version_order_columns()]
    )


def filter_superseding_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the incoming versions that have a new key or supersede the stored version."""
    precedence = F.struct(*_version_order_columns())
    stored_precedence = F.col("to_beat")
    # Force a sort-merge join: the stored table compresses so well that Spark would broadcast millions of rows.
    stored_versions = stored.select(*VALUE_KEY, precedence.alias("to_beat")).hint(
        "merge"
    )
    joined = join_null_safe(incoming, stored_versions, VALUE_KEY, "left")
    return joined.filter(
        stored_precedence.isNull() | (precedence > stored_precedence)
    ).drop("to_beat")
