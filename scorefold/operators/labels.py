"""Measure map maintenance: report label usage, find unmapped labels and suggest their measure types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.config import Scheme
from scorefold.operators.feed import accepted_submissions, build_scored_measures
from scorefold.operators.relational import broadcast_if_small, first_per_key
from scorefold.sources.folders import stage

UNKNOWN_TYPE = "UKN"
LABEL_KEY = ["ind_code", "field_name"]

# Weight of text similarity in the similarity score of two labels. Value similarity takes the remaining weight.
_TEXT_SIMILARITY_WEIGHT = 0.75
_MAX_BROADCAST_EXAMPLES = 1_000


def _effective_type() -> Column:
    return F.coalesce("fix_type", "measure_type")


def _with_field_name(measure_map: DataFrame) -> DataFrame:
    return measure_map.withColumn("field_name", F.col("measure_label"))


def _get_mapped_labels(measure_map: DataFrame) -> DataFrame:
    return broadcast_if_small(_with_field_name(measure_map).select(*LABEL_KEY))


def summarise_label_usage(feed: DataFrame) -> DataFrame:
    """Return the row count, distinct practice count, and first and last period per source code and label."""
    return feed.groupBy(*LABEL_KEY).agg(
        F.count("*").alias("feed_rows"),
        F.count_distinct("org_code").alias("practices"),
        F.min("ach_date").alias("first_period"),
        F.max("ach_date").alias("last_period"),
    )


def review_measure_map(feed: DataFrame, measure_map: DataFrame) -> DataFrame:
    """Return each distinct map row with its type after manual fixes and its feed usage. Unused labels are kept."""
    usage = summarise_label_usage(
        feed.join(_get_mapped_labels(measure_map), LABEL_KEY, "left_semi")
    )
    with_usage = (
        _with_field_name(measure_map)
        .distinct()
        .join(usage, LABEL_KEY, "left")
        .fillna(0, ["feed_rows", "practices"])
    )
    usage_cols = usage.drop(*LABEL_KEY).columns
    return with_usage.select(
        *measure_map.columns, _effective_type().alias("effective_type"), *usage_cols
    )


def find_unmapped_labels(feed: DataFrame, measure_map: DataFrame) -> DataFrame:
    """Find labels that are unmapped for their code, each with the nearest mapped label by Levenshtein distance."""
    unmapped = feed.filter(F.isnotnull("field_name")).join(
        _get_mapped_labels(measure_map), LABEL_KEY, "left_anti"
    )
    usage = summarise_label_usage(unmapped).select(
        *LABEL_KEY, F.col("feed_rows").alias("row_count"), "practices"
    )
    mapped_labels = measure_map.select(
        "ind_code", F.col("measure_label").alias("nearest_label")
    )
    distance = F.levenshtein("field_name", "nearest_label")
    candidates = usage.join(
        broadcast_if_small(mapped_labels), "ind_code", "left"
    ).withColumn("edit_distance", distance)
    return first_per_key(candidates, LABEL_KEY, ["edit_distance", "nearest_label"])


def compute_measure_fix_impact(
    feed: DataFrame, measure_map: DataFrame, scheme: Scheme
) -> DataFrame:
    """Compute national row counts and amounts per measure type, before and after the manual fixes.

    The feed is scanned once: it is pre-aggregated per label, and only the totals are classified with each map version.
    """
    mapped = accepted_submissions(feed, scheme.system_user).join(
        _get_mapped_labels(measure_map), LABEL_KEY, "left_semi"
    )
    label_totals = stage(
        mapped.groupBy("ach_date", *LABEL_KEY).agg(
            F.count("*").alias("rows"), F.sum("amount").alias("amount")
        )
    )
    maps = {
        "before": measure_map,
        "after": measure_map.withColumn("measure_type", _effective_type()),
    }
    before, after = (
        build_scored_measures(label_totals, maps[side], scheme).withColumn(
            "side", F.lit(side)
        )
        for side in maps
    )

    def sum_for_side(column: str, side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    return (
        before.unionByName(after)
        .groupBy("ach_date", F.col("ind_code").alias("ncd_cd"), "measure_type")
        .agg(
            *(
                F.zeroifnull(sum_for_side("rows", side)).alias(f"rows_{side}")
                for side in maps
            ),
            *(sum_for_side("amount", side).alias(f"amount_{side}") for side in maps),
        )
    )


def _trigrams(label: Column) -> Column:
    """Return the distinct character trigrams of a label, ignoring case and punctuation."""
    normalised = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(label), F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return F.array_distinct(F.regexp_extract_all(normalised, F.lit("(?=(...))."), 1))


def _build_label_features(feed: DataFrame, measure_map: DataFrame) -> DataFrame:
    """Return every label in the feed or the map with its known type (if any), trigrams and value statistics."""
    amount = F.col("amount")
    value_stats = (
        feed.filter(F.isnotnull("field_name"))
        .groupBy(*LABEL_KEY)
        .agg(
            F.count("*").alias("feed_rows"),
            F.avg(F.log1p(F.abs(amount))).alias("magnitude"),
            F.avg(amount.isin(0, 1).cast("int")).alias("flag_share"),
        )
    )
    known_type = F.min(
        F.when(F.col("measure_type") != UNKNOWN_TYPE, _effective_type())
    ).alias("known_type")
    mapped = (
        _with_field_name(measure_map)
        .groupBy(*LABEL_KEY)
        .agg(known_type, F.lit("unknown").alias("label_status"))
    )
    labels = value_stats.join(mapped, LABEL_KEY, "full").fillna(
        {"feed_rows": 0, "label_status": "unmapped"}
    )
    return labels.withColumn("trigrams", _trigrams(F.col("field_name")))


def suggest_measure_types(feed: DataFrame, measure_map: DataFrame) -> DataFrame:
    """Suggest a measure type for each unknown or unmapped label from the most similar classified label.

    The similarity score (``likeness``) ranges from 0 to 1. Text is compared across all indicators by trigram cosine
    similarity. Values are compared only within an indicator, since magnitudes are not comparable between indicators.
    Classified labels come only from the map, so the work per label does not grow with the feed.
    """
    features = stage(_build_label_features(feed, measure_map))
    unclassified = features.filter(F.isnull("known_type"))
    examples = broadcast_if_small(
        features.filter(F.isnotnull("known_type")), _MAX_BROADCAST_EXAMPLES
    ).select(
        F.struct("field_name", "ind_code", "known_type").alias("example"),
        "ind_code",
        *(
            F.col(name).alias(f"example_{name}")
            for name in ("trigrams", "magnitude", "flag_share")
        ),
    )

    label_trigrams = unclassified.select(
        *LABEL_KEY,
        F.size("trigrams").alias("size"),
        F.explode("trigrams").alias("trigram"),
    )
    example_trigrams = examples.select(
        "example",
        F.size("example_trigrams").alias("example_size"),
        F.explode("example_trigrams").alias("trigram"),
    )
    text_scores = label_trigrams.join(example_trigrams, "trigram").select(
        *LABEL_KEY,
        "example",
        (_TEXT_SIMILARITY_WEIGHT / F.sqrt("size") / F.sqrt("example_size")).alias(
            "likeness"
        ),
    )
    abs_diffs = [
        F.abs(F.col(name) - F.col(f"example_{name}"))
        for name in ("magnitude", "flag_share")
    ]
    value_scores = unclassified.join(examples, "ind_code").select(
        *LABEL_KEY,
        "example",
        ((1 - _TEXT_SIMILARITY_WEIGHT) * F.exp(-abs_diffs[0] - abs_diffs[1])).alias(
            "likeness"
        ),
    )

    partial_scores = text_scores.unionByName(value_scores).filter(
        F.isnotnull("likeness")
    )
    total_scores = partial_scores.groupBy(*LABEL_KEY, "example").agg(
        F.round(F.sum("likeness"), 6).alias("likeness")
    )
    best_matches = first_per_key(
        total_scores, LABEL_KEY, [F.desc("likeness"), "example"]
    )
    return unclassified.join(best_matches, LABEL_KEY, "left").select(
        *LABEL_KEY,
        "label_status",
        "feed_rows",
        F.col("example.known_type").alias("suggested_type"),
        F.col("example.field_name").alias("similar_label"),
        "likeness",
    )
