"""Point-in-time network membership, area hierarchy and registered populations.

Join keys are not assumed to be unique. A duplicate membership spell, or a sub-area with two parents, fans out into
duplicate rows, and the report counts each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.operators.relational import (
    broadcast_if_small,
    left_join_skewed,
    with_scalar_column,
)

_NETWORK_COLUMNS = ("subicb_cd", "subicb_nm", "pcn_cd", "pcn_nm")
_PRACTICE_COLUMNS = ("gp_cd", "gp_nm")
_PARENT_COLUMNS = ("reg_cd", "reg_nm", "icb_cd", "icb_nm")


def _is_open_through(end_column: str, day: Column | int | None) -> Column:
    end = F.col(end_column)
    return end.isNull() | (end >= day)


def spell_covers(day: Column | int | None) -> Column:
    """Return whether a spell covers ``day``. Bounds are inclusive; a null end is open, a null start never matches."""
    return (F.col("start_rel") <= day) & _is_open_through("end_rel", day)


def is_open(day: Column | int | None) -> Column:
    """Whether a network has not closed before a day. One that has yet to open counts as open."""
    return _is_open_through("close_date", day)


def filter_open_networks(networks: DataFrame, as_of: int | None) -> DataFrame:
    """Filter to the networks that are open on the ``as_of`` date."""
    return networks.filter(is_open(as_of))


def filter_active_spells(spells: DataFrame, as_of: int | None) -> DataFrame:
    """Filter to the spells that are active on the ``as_of`` date."""
    return spells.filter(spell_covers(as_of))


def join_members(networks: DataFrame, spells: DataFrame) -> DataFrame:
    """Left-join networks to their spells. A network without members keeps one row with a null practice."""
    members = left_join_skewed(
        networks.select(*_NETWORK_COLUMNS),
        spells.select("pcn_cd", *_PRACTICE_COLUMNS),
        "pcn_cd",
    )
    return members.select(*_NETWORK_COLUMNS, *_PRACTICE_COLUMNS)


def get_distinct_areas(areas: DataFrame) -> DataFrame:
    """Return the distinct combinations of sub-area code, name and parents in the area lookup."""
    return areas.select("subicb_cd", "subicb_nm", *_PARENT_COLUMNS).distinct()


def join_hierarchy(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the area and region of each row's sub-area, giving one row per distinct match in the area lookup."""
    return df.join(
        broadcast_if_small(get_distinct_areas(areas).drop("subicb_nm")),
        "subicb_cd",
        "left",
    )


def join_population(members: DataFrame, patient_lists: DataFrame) -> DataFrame:
    """Left-join members to all their patient list rows, regardless of sex, age band or extract date."""
    return left_join_skewed(
        members,
        patient_lists.select("gp_cd", F.col("pats").alias("list_size")),
        "gp_cd",
    )


def get_latest_spell_start(spells: DataFrame) -> DataFrame:
    """Return the latest start date of any spell, including ended and future ones, as a single-row DataFrame."""
    return spells.agg(F.max("start_rel").alias("last_update"))


def organisation(members: DataFrame, areas: DataFrame, spells: DataFrame) -> DataFrame:
    """Build the region-to-practice hierarchy, with the latest start date across all spells as ``last_update``."""
    with_last_update = with_scalar_column(
        join_hierarchy(members, areas), "last_update", get_latest_spell_start(spells)
    )
    return with_last_update.select(
        "last_update", *_PARENT_COLUMNS, *_NETWORK_COLUMNS, *_PRACTICE_COLUMNS
    )


def unit_population(members: DataFrame, patient_lists: DataFrame) -> DataFrame:
    """Return each member's registered population, with the latest extract date as ``last_update``."""
    latest_extract_date = patient_lists.agg(F.max("extract_date"))
    with_last_update = with_scalar_column(
        join_population(members, patient_lists), "last_update", latest_extract_date
    )
    return with_last_update.select(
        "last_update", *_NETWORK_COLUMNS, *_PRACTICE_COLUMNS, "list_size"
    )


def count_listings(hierarchy: DataFrame, *keys: str) -> DataFrame:
    """Count hierarchy rows per practice and ``keys``. The report counts a practice's measures once per row."""
    return (
        hierarchy.filter(F.isnotnull("gp_cd"))
        .groupBy("gp_cd", *keys)
        .agg(F.count("*").alias("listings"))
    )
