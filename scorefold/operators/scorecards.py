"""Summaries and rankings of network performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import null_safe_divide
from scorefold.functions.fiscal import fiscal_year, year_month_key
from scorefold.functions.parsing import displayed_number
from scorefold.functions.scoring import NO_RATE_BAND, TOP_BAND, points_band
from scorefold.operators.benchmarks import join_benchmark
from scorefold.operators.order_statistics import (
    SLICE_COLUMN,
    partition_by_range,
    with_running_total,
)
from scorefold.operators.panel import with_rate
from scorefold.operators.payout import with_member_population, payout_amount, with_score
from scorefold.operators.relational import (
    join_null_safe,
    join_skewed_lookup,
    sum_columns,
    top_n_per_key,
)
from scorefold.schemas import GROUP_KEY, NATIONAL_KEY
from scorefold.sources.folders import stage

_HIERARCHY_LEVELS = {"subicb_cd": "sub_area", "icb_cd": "area", "reg_cd": "region"}
_MONEY_COLUMNS = ("payout", "budget", "payout_proj")


def build_hierarchy_scorecard(
    payouts: DataFrame, network_hierarchy: DataFrame
) -> DataFrame:
    """Roll up counts, pooled rates and amounts to sub-area, area, region and nation. A network counts once per node."""
    levels = network_hierarchy.withColumnsRenamed(_HIERARCHY_LEVELS).withColumn(
        "national", F.lit(None).cast("string")
    )
    nodes = levels.unpivot(
        "pcn_cd", [*_HIERARCHY_LEVELS.values(), "national"], "level_nm", "node_cd"
    ).distinct()
    return (
        payouts.join(nodes, "pcn_cd")
        .groupBy(*NATIONAL_KEY, "level_nm", "node_cd")
        .agg(
            F.count("*").alias("networks"),
            F.count("den").alias("submitting"),
            *sum_columns("num", "den"),
            null_safe_divide(F.sum("num"), F.sum("den")).alias("pooled_rate"),
            *sum_columns(*_MONEY_COLUMNS),
        )
    )


def build_earnings_statement(payouts: DataFrame, networks: DataFrame) -> DataFrame:
    """Sum points, payouts and budget across all indicators, per network and period."""
    points = F.col("pts")
    totals = payouts.groupBy("pcn_cd", "ach_date").agg(
        F.count("den").alias("indicators_submitted"),
        F.sum(F.col("p_pts_ach") * points).alias("points_earned"),
        F.sum(F.col("p_pts_ach_proj") * points).alias("points_projected"),
        *sum_columns("payout", "payout_proj", "budget"),
    )
    return networks.select("pcn_cd", "pcn_nm").join(totals, "pcn_cd")


def allocate_practice_shares(
    payouts: DataFrame, members: DataFrame, patient_lists: DataFrame
) -> DataFrame:
    """Allocate each network's payouts for a single period to its practices, in proportion to their populations."""
    network_totals = payouts.groupBy("pcn_cd", "ach_date", "pcn_list").agg(
        *sum_columns("payout", "payout_proj")
    )
    list_sizes = (
        with_member_population(members, patient_lists)
        .groupBy("pcn_cd", "gp_cd")
        .agg(F.sum("pats").alias("list_size"))
    )
    share = F.zeroifnull(null_safe_divide("list_size", "pcn_list"))
    return join_skewed_lookup(list_sizes, network_totals, ["pcn_cd"], "inner").select(
        *("ach_date", "pcn_cd", "gp_cd", "list_size"),
        share.alias("list_share"),
        *((F.col(name) * share).alias(name) for name in ("payout", "payout_proj")),
    )


def decompose_payout_change(payouts: DataFrame, start_month: int = 4) -> DataFrame:
    """Decompose each payout's change since the previous period of its fiscal year into three additive components.

    If either period has no submission, the whole change is attributed to ``from_submission``. Otherwise the change in
    points is valued at the prior prevalence, and the change in prevalence at the current points.
    """
    window = Window.partitionBy(
        "pcn_cd", "ind_cd", fiscal_year(F.col("ach_date"), start_month)
    ).orderBy("ach_date")
    state = F.struct(
        "ach_date", "payout", "p_pts_ach", payout_amount(F.lit(1.0)).alias("full_value")
    )
    current, prior = F.col("now"), F.col("prior")
    with_prior = (
        payouts.withColumn("now", state)
        .withColumn("prior", F.lag(current).over(window))
        .filter(prior.isNotNull())
    )

    change = F.zeroifnull(current["payout"]) - F.zeroifnull(prior["payout"])
    has_gap = current["payout"].isNull() | prior["payout"].isNull()
    from_points = (current["p_pts_ach"] - prior["p_pts_ach"]) * prior["full_value"]
    from_prevalence = (current["full_value"] - prior["full_value"]) * current[
        "p_pts_ach"
    ]
    return with_prior.select(
        *GROUP_KEY,
        prior["ach_date"].alias("prior_date"),
        change.alias("payout_change"),
        F.when(has_gap, change).otherwise(0.0).alias("from_submission"),
        F.when(has_gap, 0.0).otherwise(from_points).alias("from_points"),
        F.when(has_gap, 0.0).otherwise(from_prevalence).alias("from_prevalence"),
    )


def build_budget_outlook(payouts: DataFrame, scheme_info: DataFrame) -> DataFrame:
    """Compare payouts per indicator and period with the scheme budget, and report the part based on imputed rates."""
    imputed_payout = F.sum(F.when(F.isnull("p_ind_ach"), F.col("payout_proj"))).alias(
        "imputed_payout_proj"
    )
    totals = payouts.groupBy("ind_cd", "ach_date").agg(
        *sum_columns(*_MONEY_COLUMNS), imputed_payout
    )
    budgets = scheme_info.select("pcg_cd", displayed_number(F.col("budget_2324"))).toDF(
        "ind_cd", "scheme_budget"
    )
    joined = totals.join(budgets, "ind_cd", "left")
    return joined.withColumn(
        "budget_use", null_safe_divide("payout_proj", "scheme_budget")
    )


def compute_band_distribution(panel: DataFrame, scheme_info: DataFrame) -> DataFrame:
    """Count networks per points band, including empty bands, for each period and indicator with any submission."""
    banded = with_score(panel, scheme_info).withColumn(
        "band", points_band(F.col("p_pts_ach"))
    )
    band = F.col("band")
    band_counts = F.array(
        *(F.count_if(band == number) for number in range(NO_RATE_BAND, TOP_BAND + 1))
    )
    aggregated = banded.groupBy(*NATIONAL_KEY).agg(
        F.count("*").alias("total"),
        F.bool_or("submit_status").alias("submitted"),
        band_counts.alias("per_band"),
    )
    bands = aggregated.filter("submitted").select(
        "*", F.posexplode("per_band").alias("position", "networks")
    )
    return bands.select(
        *NATIONAL_KEY,
        (F.col("position") + NO_RATE_BAND).alias("p_ind_pts_bin"),
        "networks",
        null_safe_divide("networks", "total").alias("network_share"),
    )


def build_league_table(panel: DataFrame, networks: DataFrame) -> DataFrame:
    """Rank networks with a non-null rate nationally and within their sub-area. Ties follow SQL ``RANK`` semantics.

    Networks with equal rates are pre-aggregated, so the many networks at the cap of 1 are ranked as a single row.
    """
    local_keys = [*NATIONAL_KEY, "subicb_cd"]
    tie_keys = [*local_keys, "p_ind_ach"]
    rate_desc = [F.desc("p_ind_ach")]
    rates = with_rate(panel).filter(F.isnotnull("p_ind_ach"))
    rates = stage(
        rates.join(networks.select("pcn_cd", "subicb_cd"), "pcn_cd").select(
            "pcn_cd", *tie_keys
        )
    )

    tie_counts = partition_by_range(
        rates.groupBy(*tie_keys).agg(F.count("*").alias("tied")),
        *NATIONAL_KEY,
        *rate_desc,
    )
    tie_window = (
        Window.partitionBy(*NATIONAL_KEY, SLICE_COLUMN)
        .orderBy(*rate_desc)
        .rangeBetween(0, 0)
    )
    ranks = tie_counts.withColumn("tied_nationally", F.sum("tied").over(tie_window))
    ranks = with_running_total(
        ranks, tie_counts, "as_good", "tied", NATIONAL_KEY, rate_desc
    )
    ranks = with_running_total(
        ranks, tie_counts, "as_good_locally", "tied", local_keys, rate_desc
    )
    ranks = join_benchmark(
        ranks, tie_counts.groupBy(*NATIONAL_KEY).agg(F.sum("tied").alias("ranked"))
    )

    cumulative_count = F.col("as_good")
    total_count = F.col("ranked")
    return join_null_safe(rates, ranks, tie_keys, "inner").select(
        *NATIONAL_KEY,
        "pcn_cd",
        "subicb_cd",
        "p_ind_ach",
        (cumulative_count - F.col("tied_nationally") + 1).alias("national_rank"),
        (F.col("as_good_locally") - F.col("tied") + 1).alias("local_rank"),
        ((total_count - cumulative_count) / total_count).alias("share_below"),
    )


def rank_unearned_opportunities(
    payouts: DataFrame, network_hierarchy: DataFrame, n: int = 10
) -> DataFrame:
    """Return each area's top ``n`` network indicators by unearned payout in one period, with their case shortfall."""
    points_share = F.col("p_pts_ach")
    den = F.col("den")
    can_earn_more = (
        (den > 0)
        & (F.col("list_adj") > 0)
        & (F.col("prev_adj") > 0)
        & (points_share < 1)
    )
    candidates = payouts.filter(can_earn_more).withColumns(
        {
            "unearned": payout_amount(1 - points_share),
            "cases_short": F.col("ut") * den - F.col("num"),
        }
    )
    with_area = candidates.join(
        network_hierarchy.select("pcn_cd", "icb_cd").distinct(), "pcn_cd"
    )
    top_n = top_n_per_key(
        with_area, ["icb_cd"], [F.round("unearned", 2).desc(), "pcn_cd", "ind_cd"], n
    )
    return top_n.select(
        "icb_cd", "place_no", "pcn_cd", "ind_cd", "unearned", "cases_short"
    )


def compare_year_on_year(panel: DataFrame, cutoff: int) -> DataFrame:
    """Compare each rate and denominator after ``cutoff`` with the same calendar month of the previous year."""
    prior_year_window = (
        Window.partitionBy("pcn_cd", "ind_cd")
        .orderBy("year_month")
        .rangeBetween(-100, -100)
    )
    rates = with_rate(panel).withColumn("year_month", year_month_key(F.col("ach_date")))
    with_prior = rates.select(
        *GROUP_KEY,
        "den",
        "p_ind_ach",
        F.max("den").over(prior_year_window).alias("prior_den"),
        F.max("p_ind_ach").over(prior_year_window).alias("prior_ach"),
    )
    return with_prior.filter(F.col("ach_date") > cutoff).withColumns(
        {
            "ach_change": F.col("p_ind_ach") - F.col("prior_ach"),
            "den_ratio": null_safe_divide("den", "prior_den"),
        }
    )
