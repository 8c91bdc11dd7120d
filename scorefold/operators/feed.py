"""Transform raw extract rows into one numerator, denominator and adjustment per period, practice and indicator.

All steps support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.config import Scheme
from scorefold.functions.parsing import yn_to_number
from scorefold.operators.relational import (
    broadcast_if_small,
    delete_not_in,
    filter_values,
    update_where,
)
from scorefold.schemas import MEASURES, UNIT_KEY

SCORED_TYPES = tuple(measure.upper() for measure in MEASURES)


def parse_amount(raw: DataFrame) -> DataFrame:
    """Replace the string column ``raw_value`` with a numeric ``amount``, keeping rows that fail to parse."""
    return raw.withColumn(
        "raw_value", yn_to_number(F.col("raw_value"))
    ).withColumnRenamed("raw_value", "amount")


def is_allowlisted(scheme: Scheme) -> Column:
    """Return whether a raw row's code and period are both in the scheme's allowlists."""
    return F.col("ind_code").isin(*scheme.loaded_codes) & F.col("ach_date").isin(
        *scheme.periods
    )


def ingest_allowlisted(raw: DataFrame, scheme: Scheme) -> DataFrame:
    """Build the feed by filtering raw rows to the scheme's codes and periods and parsing their values."""
    return parse_amount(raw.filter(is_allowlisted(scheme)))


def ingest_single_period(raw: DataFrame, period: int | None = None) -> DataFrame:
    """Parse the raw rows of one period, or of all periods if it is ``None``. Indicator codes are not filtered."""
    return parse_amount(
        raw if period is None else filter_values(raw, {"ach_date": [period]})
    )


def is_latest_version() -> Column:
    """Return whether a feed row is flagged as the latest version of its submission."""
    return F.col("last_submission").eqNullSafe("Y")


def is_automatic(system_user: str) -> Column:
    """Return whether a feed row was submitted by the automatic extraction."""
    return F.col("submit_user_id").eqNullSafe(system_user)


def is_accepted(system_user: str) -> Column:
    """Return whether a feed row is accepted. Automatic rows always are, as they often lack the latest-version flag."""
    return is_latest_version() | is_automatic(system_user)


def accepted_submissions(feed: DataFrame, system_user: str) -> DataFrame:
    """Filter to accepted rows without deduplicating: an automatic row and its manual correction are both kept."""
    return feed.filter(is_accepted(system_user))


def exclude_labels(measure_map: DataFrame, labels: Collection[str]) -> DataFrame:
    """Remove the given labels from the measure map, so that rows submitted under them match no measure type."""
    label = F.col("measure_label")
    return measure_map.filter(label.isNull() | ~label.isin(*labels))


def classify_measures(
    feed: DataFrame, measure_map: DataFrame, types: Collection[str] = SCORED_TYPES
) -> DataFrame:
    """Add ``measure_type`` by inner-joining on code and label, giving one row per matching map row in ``types``."""
    filtered_map = filter_values(measure_map, {"measure_type": types})
    labels = filtered_map.select(
        "ind_code", F.col("measure_label").alias("field_name"), "measure_type"
    )
    return feed.join(broadcast_if_small(labels), ["ind_code", "field_name"])


def remap_codes(df: DataFrame, mapping: Mapping[str, str], until: int) -> DataFrame:
    """Rename indicator codes in the periods up to and including ``until``."""
    code = remapped_code = F.col("ind_code")
    for old, new in mapping.items():
        remapped_code = F.when(code == old, new).otherwise(remapped_code)
    return update_where(df, F.col("ach_date") <= until, {"ind_code": remapped_code})


def build_scored_measures(
    accepted: DataFrame, measure_map: DataFrame, scheme: Scheme
) -> DataFrame:
    """Classify accepted rows and remap them to the current codes. Labels are looked up by the submitted code.

    Rows that use a code after its retirement are dropped.
    """
    classified = classify_measures(
        accepted, exclude_labels(measure_map, scheme.excluded_labels)
    )
    remapped = remap_codes(classified, scheme.renamed_codes, scheme.renamed_until)
    return delete_not_in(remapped, "ind_code", scheme.scored_codes)


def clean_submissions(
    feed: DataFrame, measure_map: DataFrame, scheme: Scheme
) -> DataFrame:
    """Return the feed's accepted values, classified by measure type and remapped to the current codes."""
    scored = build_scored_measures(
        accepted_submissions(feed, scheme.system_user), measure_map, scheme
    )
    return scored.select("ach_date", "org_code", "ind_code", "measure_type", "amount")


def pivot_measures(
    long_df: DataFrame, keys: Sequence[str], types: Sequence[str] = SCORED_TYPES
) -> DataFrame:
    """Pivot to one column of summed amounts per measure type. A type with no amounts is null, not 0."""
    measure_type = F.col("measure_type")
    amount = F.col("amount")
    return long_df.groupBy(*keys).agg(
        *(
            F.sum(F.when(measure_type == name, amount)).alias(name.lower())
            for name in types
        )
    )


def unit_measures(cleaned: DataFrame) -> DataFrame:
    """Aggregate to one row per period, practice and source code.

    Partial aggregation runs before the shuffle, so high-volume submitters cause no skew downstream.
    """
    return pivot_measures(
        cleaned.withColumnsRenamed({"org_code": "gp_cd", "ind_code": "ncd_cd"}),
        UNIT_KEY,
    )
