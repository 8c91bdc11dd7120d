"""Jobs that train models on historical submissions. None of them affects payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import models, peers
from scorefold.operators.panel import densify
from scorefold.operators.quality import get_current_practices
from scorefold.plans.report import Report
from scorefold.sources.folders import stage


def learn_year_end_rate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each network's year-end rate by regressing last year's final rates on its rates for the same month."""
    report = Report.open(spark, input_dir, settings)
    latest = report.recent_grid(1).latest
    year_end = report.scheme.cutoff
    prior_year_period = None if latest is None else report.scheme.year_before(latest)
    panel = report.panel(report.listed_grid([latest, prior_year_period, year_end]))
    return models.forecast_year_end_by_regression(
        panel, latest, prior_year_period, year_end
    )


def learn_missing_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate missing network rates from network and period effects, which capture seasonality, unlike a mean."""
    report = Report.open(spark, input_dir, settings)
    return models.estimate_missing_rates(report.grid, stage(report.panel()))


def predict_missed_submission(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model of missed submissions and score the latest period, so that at-risk practices can be reminded."""
    report = Report.open(spark, input_dir, settings)
    dense_measures = densify(
        report.grid, get_current_practices(report.members), report.measures
    )
    return models.predict_missed_submissions(dense_measures, report.grid.latest)


def cluster_peer_groups(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    count: int = 4,
) -> DataFrame:
    """Cluster networks into peer groups by their rates at the end of last year, for like-for-like comparison."""
    report = Report.open(spark, input_dir, settings)
    year_end_grid = report.listed_grid([report.scheme.cutoff])
    return peers.peer_groups(
        report.panel(year_end_grid), year_end_grid.report_codes, count
    )
