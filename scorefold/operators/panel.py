"""Dense panels by period, practice or network, and indicator, with an explicit row for each missing submission."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.functions.scoring import achievement_rate, submit_status
from scorefold.operators.hierarchy import count_listings
from scorefold.operators.relational import (
    collect_bounded,
    filter_values,
    repartition_by_key,
    sum_columns,
)
from scorefold.schemas import GROUP_KEY, MEASURES, UNIT_KEY

_MAX_INDICATORS = 1_000
_COPIES_PER_ROW = 1_000


@dataclass(frozen=True)
class Grid:
    """The two low-cardinality dimensions of a panel, inlined as literals so filters are pushed down to file scans.

    Attributes:
        periods: Period keys, oldest first.
        indicators: Mapping from source code to report code.
    """

    periods: tuple[int, ...]
    indicators: Mapping[str, str | None]

    @property
    def latest(self) -> int | None:
        """The latest period, or None if there are no periods."""
        return max(self.periods, default=None)

    @property
    def report_codes(self) -> list[str]:
        """The distinct report codes, sorted."""
        return sorted({code for code in self.indicators.values() if code is not None})

    def last_n_periods(self, n: int) -> Grid:
        """Return a grid limited to the latest ``n`` periods, which need not be consecutive months."""
        return replace(self, periods=self.periods[-n:])

    def period_array(self) -> Column:
        """Return the periods as an array literal."""
        return F.lit(list(self.periods)).cast("array<int>")

    def indicator_map(self) -> Column:
        """Return the indicators as a map literal from source code to report code."""
        keys_and_values = self.indicators.keys(), self.indicators.values()
        return F.map_from_arrays(
            *(F.lit(list(codes)).cast("array<string>") for codes in keys_and_values)
        )

    def offset(self, period: Column) -> Column:
        """Return the period's offset in the grid: 0 for the latest, -1 for the previous one, and so on."""
        return (F.array_position(self.period_array(), period) - len(self.periods)).cast(
            "int"
        )


def get_scheme_indicators(scheme_info: DataFrame) -> dict[str, str]:
    """Return the mapping from source code to report code in the scheme's parameter table."""
    return dict(
        sorted(
            collect_bounded(
                scheme_info.select("ncd_cd", "pcg_cd"), _MAX_INDICATORS, "scheme_info"
            )
        )
    )


def collect_observed_codes(
    measures: DataFrame, periods: Sequence[int]
) -> dict[int, list[str]]:
    """Collect the source codes with measures in each period. The result is small, as cleaning keeps only scheme codes."""
    period_codes_df = (
        filter_values(measures, {"ach_date": periods})
        .select("ach_date", "ncd_cd")
        .distinct()
    )
    rows = collect_bounded(
        period_codes_df,
        len(periods) * _MAX_INDICATORS,
        "The list of observed periods and codes",
    )
    return {
        period: [row.ncd_cd for row in rows if row.ach_date == period]
        for period in periods
    }


def expand_to_grid(grid: Grid, entities: DataFrame) -> DataFrame:
    """Explode each row into one row per period and indicator in the grid, without a join.

    The input is counted and evenly repartitioned first, as a table that fits in one task may be far larger once exploded.
    """
    repartitioned_df = repartition_by_key(
        entities, [], entities.count() * len(grid.periods) * len(grid.indicators)
    )
    by_period_df = repartitioned_df.select(
        "*", F.explode(grid.period_array()).alias("ach_date")
    )
    return by_period_df.select(
        "*", F.explode(grid.indicator_map()).alias("ncd_cd", "ind_cd")
    )


def filter_to_grid(grid: Grid, measures: DataFrame) -> DataFrame:
    """Filter practice measures to the grid's periods and indicators, and add the report code as ``ind_cd``."""
    filtered_df = filter_values(
        measures, {"ach_date": grid.periods, "ncd_cd": grid.indicators}
    )
    return filtered_df.withColumn(
        "ind_cd", F.try_element_at(grid.indicator_map(), "ncd_cd")
    )


def densify(grid: Grid, practices: DataFrame, measures: DataFrame) -> DataFrame:
    """Return one row per ``practices`` row, period and indicator, with null measures where nothing was submitted."""
    return expand_to_grid(grid, practices).join(
        filter_values(measures, {"ach_date": grid.periods}), list(UNIT_KEY), "left"
    )


def with_submit_status(panel: DataFrame) -> DataFrame:
    """Add ``submit_status``, based on whether the row has a denominator. A network needs only one submitting practice."""
    return panel.withColumn("submit_status", submit_status(F.col("den")))


def with_rate(panel: DataFrame) -> DataFrame:
    """Add the achievement rate as ``p_ind_ach``."""
    return panel.withColumn("p_ind_ach", achievement_rate(F.col("num"), F.col("den")))


def fact_unit_data(
    grid: Grid, measures: DataFrame, organisation: DataFrame
) -> DataFrame:
    """Build the practice panel, with one row per practice listing for a submission and a single row for a missing one.

    Each practice's listings are counted and split into batches, which bounds how many copies one row explodes into.
    """
    listing_counts_df = organisation.groupBy("gp_cd").agg(
        F.greatest(F.count("gp_cd"), F.lit(1)).alias("listings")
    )
    batches_df = listing_counts_df.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(1), "listings", F.lit(_COPIES_PER_ROW))),
    )
    dense_df = densify(grid, batches_df, measures.withColumn("received", F.lit(True)))

    is_received = F.col("received")
    first_copy = F.col("first_copy")
    last_copy = F.when(
        is_received, F.least("listings", first_copy + (_COPIES_PER_ROW - 1))
    ).otherwise(1)
    exploded_df = dense_df.filter(is_received | (first_copy == 1)).withColumn(
        "copy", F.explode(F.sequence(first_copy, last_copy))
    )
    return with_submit_status(
        exploded_df.select("ach_date", "gp_cd", "ind_cd", *MEASURES)
    )


def enrich_submissions(
    grid: Grid, measures: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Join practice measures to their networks and multiply them by the practice's listing count in each network."""
    joined_df = filter_to_grid(grid, measures).join(memberships, "gp_cd")
    listing_count = F.col("listings")
    return joined_df.select(
        *GROUP_KEY,
        "gp_cd",
        *((F.col(name) * listing_count).alias(name) for name in MEASURES),
    )


def build_memberships(organisation: DataFrame) -> DataFrame:
    """Return one row per practice and network it belongs to, with the number of ``listings``."""
    return count_listings(organisation, "pcn_cd")


def rollup_to_group(contributions: DataFrame) -> DataFrame:
    """Sum the three measures per period, network and indicator."""
    return contributions.groupBy(*GROUP_KEY).agg(*sum_columns(*MEASURES))


def build_group_panel(
    grid: Grid, contributions: DataFrame, networks: DataFrame
) -> DataFrame:
    """Build the network panel. Placeholder rows are unioned with the contributions before aggregating to avoid a join."""
    placeholder_df = expand_to_grid(grid, networks.select("pcn_cd")).select(*GROUP_KEY)
    return with_submit_status(
        rollup_to_group(
            contributions.unionByName(placeholder_df, allowMissingColumns=True)
        )
    )
