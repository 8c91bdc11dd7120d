"""Build the point-in-time panel for every past period in a single pass.

An *edition* is a snapshot of the report, identified by its as-of period. There are few periods, so each row is
exploded into the editions it belongs to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.operators.hierarchy import join_hierarchy, is_open, spell_covers
from scorefold.operators.panel import Grid, filter_to_grid, with_submit_status
from scorefold.operators.payout import with_member_population
from scorefold.operators.relational import (
    join_skewed_lookup,
    repartition_by_key,
    sum_columns,
)
from scorefold.schemas import GROUP_KEY, MEASURES

_EDITION_NETWORK_KEY = ["edition", "pcn_cd"]


def _explode_editions(grid: Grid, predicate: Callable[[Column], Column]) -> Column:
    return F.explode(F.filter(grid.period_array(), predicate)).alias("edition")


def get_edition_networks(
    grid: Grid, networks: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the networks open in each edition, with their row count after the hierarchy join as ``places``."""
    hierarchy_counts = (
        join_hierarchy(networks, areas)
        .groupBy("pcn_cd", "close_date")
        .agg(F.count("*").alias("places"))
    )
    return hierarchy_counts.select("pcn_cd", "places", _explode_editions(grid, is_open))


def get_edition_members(
    grid: Grid, networks: DataFrame, spells: DataFrame
) -> DataFrame:
    """Return the practices of each network from ``get_edition_networks``, with their count of active ``spells``."""
    active_spells = spells.select(
        "pcn_cd", "gp_cd", _explode_editions(grid, spell_covers)
    )
    return join_skewed_lookup(
        active_spells.groupBy(*_EDITION_NETWORK_KEY, "gp_cd").agg(
            F.count("*").alias("spells")
        ),
        networks,
        _EDITION_NETWORK_KEY,
        "inner",
    )


def _compute_contributions(
    grid: Grid, measures: DataFrame, members: DataFrame, num_periods: int
) -> DataFrame:
    """Compute each practice's contribution to its networks in every edition that covers the period.

    Rows are exploded by edition only after the join.
    """
    listings = (F.col("spells") * F.col("places")).alias("listings")
    memberships = members.groupBy("gp_cd", "pcn_cd").agg(
        F.collect_list(F.struct("edition", listings)).alias("listed")
    )
    periods = grid.period_array()
    period = F.col("ach_date")
    last_position = F.least(
        F.array_position(periods, period).cast("int") + (num_periods - 1),
        F.size(periods),
    )
    contributions = filter_to_grid(grid, measures).withColumn(
        "last_edition", F.get(periods, last_position - 1)
    )
    contributions = contributions.join(memberships.hint("merge"), "gp_cd").select(
        "*", F.inline("listed")
    )
    contributions = contributions.filter(
        F.col("edition").between(period, F.col("last_edition"))
    )
    return contributions.select(
        "edition",
        *GROUP_KEY,
        *((F.col(name) * F.col("listings")).alias(name) for name in MEASURES),
    )


def build_edition_panels(
    grid: Grid,
    measures: DataFrame,
    networks: DataFrame,
    members: DataFrame,
    patient_lists: DataFrame,
    num_periods: int,
) -> DataFrame:
    """Build a dense panel of each edition's last ``num_periods`` periods, using its own membership and populations.

    ``measures`` and ``networks`` are counted to size the partitions, so pass materialised DataFrames.
    """
    populations = with_member_population(members, patient_lists).groupBy(
        *_EDITION_NETWORK_KEY
    )
    populations = populations.agg(
        F.sum(F.col("pats") * F.col("spells")).alias("pcn_list")
    )

    recent_periods = F.slice(
        F.reverse(
            F.filter(grid.period_array(), lambda period: period <= F.col("edition"))
        ),
        1,
        num_periods,
    )
    spine = networks.join(populations.hint("merge"), _EDITION_NETWORK_KEY, "left")
    spine = spine.select(
        *_EDITION_NETWORK_KEY, "pcn_list", F.explode(recent_periods).alias("ach_date")
    )
    spine = spine.withColumn("ind_cd", F.explode(F.map_values(grid.indicator_map())))

    combined = _compute_contributions(grid, measures, members, num_periods).unionByName(
        spine, allowMissingColumns=True
    )
    row_count = num_periods * (
        measures.count() + networks.count() * len(grid.indicators)
    )
    panels = repartition_by_key(combined, GROUP_KEY, row_count).groupBy(
        "edition", *GROUP_KEY
    )
    return with_submit_status(
        panels.agg(*sum_columns(*MEASURES), F.max("pcn_list").alias("pcn_list"))
    )
