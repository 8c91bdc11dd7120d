"""Membership register history: snapshot merges and diffs, overlaps, mergers and network families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.functions.fiscal import next_day_key
from scorefold.operators.graphs import connected_components, resolve_chains
from scorefold.operators.hierarchy import spell_covers
from scorefold.operators.relational import (
    first_per_key,
    join_null_safe,
    join_skewed_lookup,
    sum_columns,
    top_n_per_key,
)
from scorefold.schemas import MEASURES
from scorefold.sources.folders import stage

SPELL_KEY = ("gp_cd", "pcn_cd", "start_rel")
_SPELL_VALUE_COLUMNS = ("gp_nm", "end_rel")
_BUCKET_SIZES = [16**power for power in range(9)]
_OPEN_END_DAY = 2**31 - 1


def deduplicate_spells(spells: DataFrame) -> DataFrame:
    """Deduplicate spells by key, keeping the latest end date and breaking ties by practice name, descending."""
    order = [F.desc_nulls_first("end_rel"), F.desc_nulls_last("gp_nm")]
    return first_per_key(
        spells.select(*SPELL_KEY, *_SPELL_VALUE_COLUMNS), SPELL_KEY, order
    )


def merge_spells(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming spells into the stored ones and add ``change_kind``. Both inputs must have one row per spell."""

    def pack_values(spells: DataFrame, name: str) -> DataFrame:
        return spells.select(*SPELL_KEY, F.struct(*_SPELL_VALUE_COLUMNS).alias(name))

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
    )
    values = (F.coalesce(new, old)[name].alias(name) for name in _SPELL_VALUE_COLUMNS)
    joined = join_null_safe(
        pack_values(stored, "old"), pack_values(incoming, "new"), SPELL_KEY, "full"
    )
    return joined.select(
        *SPELL_KEY, *values, change_kind.otherwise("updated").alias("change_kind")
    )


def diff_networks(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per network change between two register snapshots, with the old and new values as strings.

    Each snapshot is first deduplicated by network, keeping the row with the latest close date.
    """
    kind_by_column = {
        "pcn_nm": "renamed",
        "subicb_cd": "moved",
        "close_date": "close_date_changed",
    }

    def deduplicate_and_pack(networks: DataFrame, side: str) -> DataFrame:
        order = [
            F.desc_nulls_first("close_date"),
            F.desc("pcn_nm"),
            F.desc("subicb_cd"),
        ]
        values = F.struct(
            *(F.col(name).cast("string").alias(name) for name in kind_by_column)
        )
        return first_per_key(
            networks.dropna(subset=["pcn_cd"]), ["pcn_cd"], order
        ).select("pcn_cd", values.alias(side))

    old, new = F.col("old"), F.col("new")

    def build_change(kind: str, name: str, condition: Column) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(kind), old[name].alias("old_value"), new[name].alias("new_value")
            ),
        )

    in_both = old.isNotNull() & new.isNotNull()
    changes = F.array(
        build_change("added", "pcn_nm", old.isNull()),
        build_change("dropped", "pcn_nm", new.isNull()),
        *(
            build_change(kind, name, in_both & ~old[name].eqNullSafe(new[name]))
            for name, kind in kind_by_column.items()
        ),
    )
    joined = deduplicate_and_pack(current, "old").join(
        deduplicate_and_pack(incoming, "new"), "pcn_cd", "full"
    )
    return joined.select(
        "pcn_cd",
        F.inline(F.array_compact(changes)).alias(
            "change_kind", "old_value", "new_value"
        ),
    )


def join_spells_by_day_bucket(spells: DataFrame, days: DataFrame) -> DataFrame:
    """Join each spell to its practice's ``overlap_start`` days in the one or two buckets that the spell spans."""
    start = F.col("start_rel").cast("long")
    end = F.coalesce("end_rel", F.lit(_OPEN_END_DAY))
    sizes = F.lit(_BUCKET_SIZES)
    size = F.col("bucket_size")
    spells = spells.withColumn(
        "bucket_size", F.array_min(F.filter(sizes, lambda x: x > end - start))
    )
    spells = spells.withColumn(
        "bucket", F.explode(F.sequence(F.floor(start / size), F.floor(end / size)))
    )
    days = days.withColumn("bucket_size", F.explode(sizes)).withColumn(
        "bucket", F.floor(F.col("overlap_start") / size)
    )
    return spells.join(days, ["gp_cd", "bucket_size", "bucket"]).drop(
        "bucket_size", "bucket"
    )


def find_membership_overlaps(spells: DataFrame) -> DataFrame:
    """Return the date ranges in which a practice belongs to two networks at once.

    Two spells overlap if and only if one contains the other's start day. Each spell is first range-joined to its
    practice's distinct start days, using time buckets about as long as the spell itself. This limits the candidates to
    days in or near the spell, and two spells are only joined if they actually overlap.
    """
    valid = (
        spells.filter(spell_covers(F.col("start_rel")))
        .select("gp_cd", "pcn_cd", "start_rel", "end_rel")
        .distinct()
    )
    other_spells = valid.toDF("gp_cd", "other_cd", "overlap_start", "other_end")
    start_days = other_spells.select("gp_cd", "overlap_start").distinct()
    active_spells = join_spells_by_day_bucket(valid, start_days).filter(
        spell_covers(F.col("overlap_start"))
    )
    pairs = active_spells.join(other_spells, ["gp_cd", "overlap_start"]).filter(
        F.col("pcn_cd") != F.col("other_cd")
    )
    return pairs.select(
        "gp_cd",
        F.least("pcn_cd", "other_cd").alias("pcn_a"),
        F.greatest("pcn_cd", "other_cd").alias("pcn_b"),
        "overlap_start",
        F.least("end_rel", "other_end").alias("overlap_end"),
    ).distinct()


def build_historic_panel(
    measures: DataFrame, spells: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Aggregate practice measures by point-in-time network membership, counting each practice once per network."""
    covered_periods = F.flatten(
        F.collect_set(F.filter(F.lit(list(periods)), spell_covers))
    )
    members = spells.groupBy("gp_cd", "pcn_cd").agg(
        F.array_distinct(covered_periods).alias("periods")
    )
    matched = measures.join(members, "gp_cd").filter(
        F.array_contains("periods", F.col("ach_date"))
    )
    return matched.groupBy("ach_date", "pcn_cd", "ncd_cd").agg(
        F.count("*").alias("practices"), *sum_columns(*MEASURES)
    )


def find_network_families(networks: DataFrame, spells: DataFrame) -> DataFrame:
    """Group networks that have ever shared a practice, directly or transitively, under their lowest network code.

    Each practice adds edges only from its networks to the one with the lowest code (``home_cd``), which gives the same
    connected components as an edge for every pair. The practice is also counted under ``home_cd``, so once per family.
    """
    roots = spells.groupBy("gp_cd").agg(F.min("pcn_cd").alias("home_cd"))
    components = connected_components(
        join_skewed_lookup(spells, roots, ["gp_cd"], "inner").select(
            "pcn_cd", "home_cd"
        )
    )

    combined = networks.select("pcn_cd").unionByName(spells.select("pcn_cd"))
    for df in (components.toDF("pcn_cd", "component"), roots.toDF("gp_cd", "pcn_cd")):
        combined = combined.unionByName(df, allowMissingColumns=True)
    family_code = F.coalesce(F.min("component"), "pcn_cd").alias("family_cd")
    labelled = stage(
        combined.groupBy("pcn_cd").agg(family_code, F.count("gp_cd").alias("practices"))
    )

    family_sizes = labelled.groupBy("family_cd").agg(
        F.count("*").alias("family_networks"),
        F.sum("practices").alias("family_practices"),
    )
    return join_skewed_lookup(labelled, family_sizes, ["family_cd"]).select(
        "pcn_cd", *family_sizes.columns
    )


def _find_direct_successors(leavers: DataFrame, joiners: DataFrame) -> DataFrame:
    """For each closed network, find the network that the largest number of its practices joined the next day.

    A practice that leaves and joins many networks at once would cause a join explosion, so each closed network handles
    its highest fan-out practice separately. On its own, that practice can only make the lowest code it joined the
    successor. For candidates from the other practices, it is enough to look up whether it joined them too.
    """
    join_keys = ["gp_cd", "day"]
    fanout_counts = join_skewed_lookup(
        leavers, joiners.groupBy(*join_keys).count(), join_keys, "inner"
    )
    top_fanout = stage(
        first_per_key(fanout_counts, ["pcn_cd"], [F.desc("count"), "gp_cd"]).drop(
            "count"
        )
    )

    other_moves = leavers.join(top_fanout, ["pcn_cd", "gp_cd"], "left_anti").join(
        joiners, join_keys
    )
    # Take the two lowest codes, because the lowest may be the closed network itself.
    fallbacks = top_fanout.join(
        top_n_per_key(joiners, join_keys, ["successor_cd"], 2), join_keys
    ).select("pcn_cd", "successor_cd")
    candidates = (
        other_moves.unionByName(fallbacks, allowMissingColumns=True)
        .filter(F.col("pcn_cd") != F.col("successor_cd"))
        .groupBy("pcn_cd", "successor_cd")
        .agg(F.count("gp_cd").alias("moved"))
    )
    flagged_joiners = joiners.withColumn("busiest_moved", F.lit(1))
    move_counts = candidates.join(top_fanout, "pcn_cd").join(
        flagged_joiners, [*join_keys, "successor_cd"], "left"
    )
    total_moved_desc = (F.col("moved") + F.zeroifnull("busiest_moved")).desc()
    return first_per_key(
        move_counts, ["pcn_cd"], [total_moved_desc, "successor_cd"]
    ).select("pcn_cd", "successor_cd")


def find_network_successors(networks: DataFrame, spells: DataFrame) -> DataFrame:
    """For each network with a close date, return its direct successor and the final network in its merger chain."""
    closed = networks.filter(F.isnotnull("close_date")).select(
        "pcn_cd", next_day_key(F.col("close_date")).alias("day")
    )
    leavers = spells.select("pcn_cd", "gp_cd").distinct().join(closed, "pcn_cd")
    joiners = (
        spells.select("gp_cd", "start_rel", "pcn_cd")
        .toDF("gp_cd", "day", "successor_cd")
        .distinct()
    )
    successors = stage(_find_direct_successors(leavers, joiners))
    chains = resolve_chains(successors.toDF("node", "target")).withColumnRenamed(
        "node", "pcn_cd"
    )

    is_terminal = F.isnull("successor_cd")
    return (
        closed.join(successors, "pcn_cd", "left")
        .join(chains, "pcn_cd", "left")
        .select(
            "pcn_cd",
            "successor_cd",
            F.when(is_terminal, F.col("pcn_cd"))
            .otherwise(F.col("end"))
            .alias("final_cd"),
            F.when(is_terminal, 0)
            .otherwise(F.col("hops"))
            .cast("int")
            .alias("hop_count"),
        )
    )
