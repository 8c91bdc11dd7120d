"""Jobs that summarise, rank and compare network performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import benchmarks, practices, scorecards
from scorefold.plans.report import Report
from scorefold.sources.folders import stage


def adjustment_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise national achievement before and after adjustments, and the share of cases they exclude."""
    return benchmarks.adjustment_summary(
        Report.open(spark, input_dir, settings).panel()
    )


def hierarchy_scorecard(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up counts, rates and monetary amounts from networks to sub-area, area, region and national level."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.build_hierarchy_scorecard(
        report.performance().priced, report.located_networks
    )


def group_earnings_statement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each network's earnings to date and projected earnings across all indicators."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.build_earnings_statement(
        report.latest_performance(), report.networks
    )


def practice_payout_shares(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each network's actual and projected earnings to its practices in proportion to population."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.allocate_practice_shares(
        report.latest_performance(), report.members, report.read("patient_lists")
    )


def payout_movement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each period-over-period payout change into missing-submission, points and prevalence effects."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.decompose_payout_change(
        report.payouts(), report.scheme.fiscal_start_month
    )


def budget_outlook(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each indicator's projected spend with its budget, and show how much is based on imputed rates."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.build_budget_outlook(
        report.latest_performance(), report.read("scheme_info")
    )


def points_band_distribution(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the networks in each points band, per period and indicator."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.compute_band_distribution(
        report.panel(report.listed_grid()), report.read("scheme_info")
    )


def group_league_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank networks by achievement rate in each period, nationally and within their sub-area."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.build_league_table(
        report.panel(report.listed_grid()), report.networks
    )


def top_unearned_opportunities(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    count: int = 10,
) -> DataFrame:
    """List each area's top network indicators by unearned payout, with their shortfall in cases."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.rank_unearned_opportunities(
        report.latest_performance(), report.located_networks, count
    )


def year_on_year_change(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each network's rate and denominator in the open year with the same month of the previous year."""
    report = Report.open(spark, input_dir, settings)
    return scorecards.compare_year_on_year(report.panel(), report.scheme.cutoff)


def unit_influence(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each practice's impact on its network's rate and points in the latest period."""
    report = Report.open(spark, input_dir, settings)
    contributions_df = stage(report.contributions(report.recent_grid(1)))
    return practices.compute_unit_influence(
        contributions_df, report.read("scheme_info")
    )
