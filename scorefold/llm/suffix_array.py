"""Build a suffix array and longest common prefix (LCP) array over many sequences, using joins and window functions.

The input has one row per symbol: ``start`` (its position), ``stop`` (the exclusive end position of its sequence) and
``symbol`` (a long). Positions are unique and consecutive within a sequence. Suffixes do not cross sequence boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorefold.operators.order_statistics import (
    SLICE_COLUMN,
    partition_by_range,
    with_global_row_number,
)
from scorefold.operators.relational import join_skewed_lookup, union_all
from scorefold.sources.folders import stage, temporary_stages

_SORT_KEY = ("ranks", "start")


def _sort_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Return all suffixes, range-partitioned in sort order, with the ``ranks`` of their first 1, 2, 4, ... symbols.

    Each iteration pairs a suffix's rank with that of the suffix ``prefix_length`` positions later and ranks the distinct
    pairs, so duplicate pairs are sorted only once. Fully ranked suffixes get no further ranks, and fully ranked
    sequences leave the loop, so a few long sequences do not force the others to be reprocessed.
    """
    max_length = symbols.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 0
    sequence_window = Window.partitionBy("stop").orderBy("start")
    next_ranks = F.col("onward")
    active_df = symbols.select("start", "stop", F.array("symbol").alias("ranks"))
    finished_dfs = []
    prefix_length = 1
    with temporary_stages(symbols.sparkSession) as stage_temporary:
        while prefix_length < max_length:
            is_long = (
                F.col("stop") - F.first("start").over(sequence_window) > prefix_length
            )
            paired_df = stage_temporary(
                active_df.withColumns(
                    {
                        "onward": F.lead("ranks", prefix_length).over(sequence_window),
                        "is_long": is_long,
                    }
                )
            )
            extendable_df = paired_df.filter(next_ranks.isNotNull()).withColumn(
                "rank", F.element_at("ranks", -1)
            )
            rank_pairs_df = (
                extendable_df.select("rank", "onward")
                .distinct()
                .orderBy("rank", "onward")
            )
            rank_pairs_df = stage_temporary(
                rank_pairs_df.withColumn("doubled", F.monotonically_increasing_id())
            )
            extended_df = join_skewed_lookup(
                extendable_df, rank_pairs_df, ["rank", "onward"], "inner"
            )
            extended_df = extended_df.select(
                "start",
                "stop",
                F.array_append("ranks", F.col("doubled")).alias("ranks"),
            )

            finished_dfs.append(
                paired_df.filter(~F.col("is_long")).select(extended_df.columns)
            )
            active_df = extended_df.unionByName(
                paired_df.filter(F.col("is_long") & next_ranks.isNull()).select(
                    extended_df.columns
                )
            )
            prefix_length *= 2
        return partition_by_range(union_all([*finished_dfs, active_df]), *_SORT_KEY)


def _pair_adjacent_suffixes(suffixes_df: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor, ``other``. Their ranks bound the LCP to within a factor of two."""
    length = F.col("stop") - F.col("start")
    previous_df = suffixes_df.select(F.col("place") + 1, "start", length, "ranks")
    pairs_df = suffixes_df.join(
        previous_df.toDF("place", "other", "other_length", "other_ranks"),
        "place",
        "left",
    )
    rank_matches = F.zip_with(
        "ranks", "other_ranks", lambda rank, other_rank: rank == other_rank
    )
    mismatch_bound = F.pow(
        2, F.zeroifnull(F.array_size(F.filter(rank_matches, lambda is_match: is_match)))
    ).cast("long")
    min_length = F.least(length, "other_length")
    min_lcp = F.least(F.shiftright(mismatch_bound, 1), min_length)
    max_lcp = F.least(mismatch_bound - 1, min_length)
    return pairs_df.select(
        SLICE_COLUMN,
        "place",
        "start",
        "stop",
        "other",
        min_lcp.alias("at_least"),
        max_lcp.alias("at_most"),
    )


def _find_first_mismatches(pairs_df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the offset of the first ``mismatch`` for each pair that has one between its LCP bounds."""
    offsets = F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset")
    probes_df = pairs_df.filter(F.col("at_least") < F.col("at_most")).select(
        "start", "other", offsets
    )
    positions = F.array(*(F.col(side) + F.col("offset") for side in ("start", "other")))
    probes_df = probes_df.select(
        "start", "offset", F.explode(positions).alias("position")
    )
    joined_df = join_skewed_lookup(
        probes_df,
        symbols.select(F.col("start").alias("position"), "symbol"),
        ["position"],
        "inner",
    )
    compared_df = joined_df.groupBy("start", "offset").agg(
        (F.min("symbol") != F.max("symbol")).alias("differ")
    )
    return (
        compared_df.filter("differ")
        .groupBy("start")
        .agg(F.min("offset").alias("mismatch"))
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``start``, its 1-based sort position ``place``, and its ``lcp`` with the preceding suffix.

    Ties are broken by ``start``. ``slice_no`` identifies consecutive ranges of ``place``, as in ``partition_by_range``.

    When consecutive suffixes of a sequence have predecessors that are also consecutive, both matches end at the same
    symbol. Only the last pair of such a chain is compared symbol by symbol, which takes O(n log n) steps in total
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    suffixes_df = stage(
        with_global_row_number(
            _sort_by_prefix_doubling(symbols), _SORT_KEY
        ).withColumnRenamed("position", "place")
    )
    reverse_window = Window.partitionBy("stop").orderBy(F.desc("start"))
    is_chained = (F.col("at_least") > 0) & F.lag("other").over(
        reverse_window
    ).eqNullSafe(F.col("other") + 1)
    pairs_df = stage(
        _pair_adjacent_suffixes(suffixes_df).withColumn("ends_chain", ~is_chained)
    )

    pairs_df = pairs_df.join(
        _find_first_mismatches(pairs_df.filter("ends_chain"), symbols), "start", "left"
    )
    match_end = F.when(
        F.col("ends_chain"), F.col("start") + F.coalesce("mismatch", "at_most")
    )
    lcp = F.last(match_end, ignorenulls=True).over(reverse_window) - F.col("start")
    return pairs_df.select(SLICE_COLUMN, "place", "start", lcp.alias("lcp"))
