"""Data quality checks for lookup table errors that affect the report without failing any job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.operators.hierarchy import (
    filter_active_spells,
    get_distinct_areas,
    is_open,
    count_listings,
)
from scorefold.operators.relational import broadcast_if_small, sum_columns, union_all


def _explode_findings(
    df: DataFrame, code_column: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one finding per input row and check whose failure condition is true."""
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, finding) for finding, condition in checks.items()))
    )
    return df.select(
        F.explode(failed_checks).alias("finding"),
        F.col(code_column).alias("subject_cd"),
    )


def _check_networks(
    networks: DataFrame, spells: DataFrame, areas: DataFrame, as_of: int | None
) -> DataFrame:
    match_flag = F.lit(True)
    with_members = (
        filter_active_spells(spells, as_of)
        .select("pcn_cd", match_flag.alias("has_members"))
        .distinct()
    )
    known_sub_areas = broadcast_if_small(
        areas.select("subicb_cd", match_flag.alias("is_located")).distinct()
    )
    network_flags = (
        networks.select("pcn_cd", "subicb_cd", is_open(as_of).alias("is_open"))
        .join(known_sub_areas, "subicb_cd", "left")
        .join(with_members, "pcn_cd", "full")
    )
    is_network_open = F.col("is_open")
    has_members = F.isnotnull("has_members")
    checks = {
        "open_network_without_members": is_network_open & ~has_members,
        "open_network_without_area": is_network_open & F.isnull("is_located"),
        "closed_network_with_members": ~is_network_open & has_members,
        "unknown_network_with_members": is_network_open.isNull(),
    }
    return _explode_findings(network_flags, "pcn_cd", checks)


def _check_spells(spells: DataFrame) -> DataFrame:
    start = F.col("start_rel")
    checks = {
        "spell_without_start": start.isNull(),
        "spell_ends_before_start": F.col("end_rel") < start,
    }
    return _explode_findings(spells, "gp_cd", checks)


def _check_members(members: DataFrame, patient_lists: DataFrame) -> DataFrame:
    grouped_by_band = patient_lists.groupBy("gp_cd", "extract_date", "sex", "age_band")
    list_stats = (
        grouped_by_band.agg(*sum_columns("pats"), F.count("*").alias("copies"))
        .groupBy("gp_cd")
        .agg(
            F.sum("pats").alias("population"),
            (F.min("extract_date") != F.max("extract_date")).alias("mixed_extracts"),
            F.max("copies").alias("copies"),
        )
    )
    checks = {
        "member_listed_repeatedly": F.col("listings") > 1,
        "member_without_population": F.zeroifnull("population") <= 0,
        "population_from_several_extracts": F.col("mixed_extracts"),
        "population_listed_repeatedly": F.col("copies") > 1,
    }
    return _explode_findings(
        count_listings(members).join(list_stats, "gp_cd", "left"), "gp_cd", checks
    )


def check_lookup_integrity(
    networks: DataFrame,
    spells: DataFrame,
    members: DataFrame,
    patient_lists: DataFrame,
    areas: DataFrame,
    as_of: int | None,
) -> DataFrame:
    """Return each distinct ``finding`` with the code of the affected network, practice or sub-area."""
    sub_area_counts = get_distinct_areas(areas).groupBy("subicb_cd").count()
    findings = [
        _check_networks(networks, spells, areas, as_of),
        _check_spells(spells),
        _check_members(members, patient_lists),
        _explode_findings(
            sub_area_counts,
            "subicb_cd",
            {"sub_area_described_repeatedly": F.col("count") > 1},
        ),
    ]
    return union_all(findings).distinct()
