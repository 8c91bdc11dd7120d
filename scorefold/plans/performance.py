"""Jobs for each step from cleaned submissions to the performance fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import benchmarks, dimensions, payout, periods
from scorefold.operators.relational import with_scalar_column
from scorefold.plans.report import Forecast, Report
from scorefold.schemas import GROUP_KEY
from scorefold.sources.folders import stage


def clean_submissions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the valid values with their measure type, mapping last year's indicator codes to the current ones."""
    return Report.open(spark, input_dir, settings).clean


def unit_measures(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate cleaned values to one numerator, denominator and adjustment per period, practice and indicator."""
    return Report.open(spark, input_dir, settings).measures


def fact_unit_data(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the practice fact table, in which every current practice has a row for every period and indicator."""
    report = Report.open(spark, input_dir, settings).summed()
    return report.store("fact_gpdata", report.fact_unit_data)


def group_panel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the counts of every open network for every period and indicator, based on current membership."""
    report = Report.open(spark, input_dir, settings).summed()
    return report.store("group_panel", report.panel())


def period_calendar(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the fiscal calendar of the periods that have cleaned submissions."""
    report = Report.open(spark, input_dir, settings)
    return report.store(
        "period_calendar",
        periods.build_period_calendar(report.clean, report.scheme.fiscal_start_month),
    )


def benchmark_rate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the national rate and the number of contributing networks per period and indicator."""
    return benchmarks.compute_benchmark_rate(
        Report.open(spark, input_dir, settings).panel()
    )


def benchmark_lags(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each indicator's national rates for the latest periods, used to impute missing network rates."""
    report = Report.open(spark, input_dir, settings)
    return report.store(
        "benchmark_lags",
        Forecast(report, report.panel(report.forecast_grid)).benchmark_lags,
    )


def audit_imputation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the imputation audit for each network's latest rates: original, national and imputed values."""
    report = Report.open(spark, input_dir, settings)
    return report.store("audit_imputation", report.recent_forecast().audit_imputation)


def audit_projection(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each network's weighted-trend and growth-factor year-end projections, and the one the rule selects."""
    report = Report.open(spark, input_dir, settings)
    return report.store("audit_projection", report.recent_forecast().audit_projection)


def group_achievement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each network's rate per period, with the projected year-end rate and counts for the latest period."""
    report = Report.open(spark, input_dir, settings).summed()
    return report.store(
        "group_achievement", Forecast(report, stage(report.panel())).group_achievement
    )


def group_population(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the population of each open network (null if unknown), along with the national mean."""
    report = Report.open(spark, input_dir, settings)
    populations = stage(
        report.networks.select("pcn_cd").join(report.group_population, "pcn_cd", "left")
    )
    return with_scalar_column(
        populations, "nat_avg_list", payout.compute_mean_group_population(populations)
    )


def benchmark_prevalence(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the national prevalence (eligible cases per capita) for each period and indicator."""
    return benchmarks.compute_benchmark_prevalence(
        Report.open(spark, input_dir, settings).sized_panel()
    ).drop("nat_avg_list")


def payout_adjustments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the population and prevalence adjustment factors that scale each network's payout."""
    sized_panel = stage(Report.open(spark, input_dir, settings).summed().sized_panel())
    return payout.with_payout_adjustments(sized_panel, sized_panel).select(
        *GROUP_KEY, *payout.ADJUSTMENT_COLUMNS
    )


def fact_performance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the main fact table: rates, points, payout, budget and projected payout per period, network and indicator."""
    report = Report.open(spark, input_dir, settings)
    return report.store("fact_performance", report.performance().fact)


def dim_dates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the date dimension for the periods in the performance fact table, and return it newest first."""
    report = Report.open(spark, input_dir, settings)
    dates = dimensions.dim_dates(
        report.contributions(report.listed_grid()), report.scheme.fiscal_start_month
    )
    return report.store("dim_dates", dates).orderBy(F.desc("ach_date"))


def dim_organisation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the organisation dimension: the region-to-network hierarchy."""
    report = Report.open(spark, input_dir, settings)
    return report.store(
        "dim_organisation", dimensions.dim_organisation(report.organisation)
    )


def dim_unit_mapping(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the practice mapping dimension: the region-to-practice hierarchy."""
    report = Report.open(spark, input_dir, settings)
    return report.store(
        "dim_gpmapping", dimensions.dim_unit_mapping(report.organisation)
    )


def dim_scheme_info(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the indicator dimension: descriptions, thresholds, points and budgets."""
    report = Report.open(spark, input_dir, settings)
    return report.store(
        "dim_scheme_info", dimensions.dim_scheme_info(report.read("scheme_info"))
    )
