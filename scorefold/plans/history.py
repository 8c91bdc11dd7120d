"""Jobs that preserve history: point-in-time reports for each period and snapshots of closed fiscal years."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.functions.fiscal import fiscal_year_label
from scorefold.operators import editions, forecast, payout
from scorefold.operators.relational import union_all
from scorefold.plans import loading
from scorefold.plans.report import Performance, Report
from scorefold.session import run_concurrently
from scorefold.sources.folders import stage


def backfill_report_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill ``report_history`` with each period's point-in-time performance, using the membership of that period.

    The table is the history of earned and projected payouts. Later periods never change the rows of earlier ones.
    """
    report = Report.open(spark, input_dir, settings).summed()
    scheme = report.scheme
    grid = report.grid
    read = report.read
    networks = stage(
        editions.get_edition_networks(grid, read("care_networks"), read("area_lookup"))
    )
    members = stage(
        editions.get_edition_members(grid, networks, read("practice_spells"))
    )
    panels = editions.build_edition_panels(
        grid,
        report.measures,
        networks,
        members,
        read("patient_lists"),
        scheme.lag_count,
    )
    panels = stage(panels)

    projected = forecast.project_rates(
        forecast.impute_editions(panels, scheme), read("projection_rules"), scheme
    )
    latest = panels.filter(F.col("ach_date") == F.col("edition"))
    earned = payout.compute_payouts(
        forecast.with_projected_counts(projected), latest, read("scheme_info")
    )
    payouts = payout.with_projected_payout(
        payout.with_budget(earned, scheme.budget_share)
    )
    return report.store(
        "report_history", payout.fact_performance(payouts, scheme.fiscal_start_month)
    )


def _closed_table_name(year_end: int, name: str) -> str:
    return f"closed_{year_end}_{name}"


def _snapshot_year(report: Report, after: int, year_end: int) -> None:
    """Snapshot the periods in ``(after, year_end]``, along with the inputs that their payouts depend on."""
    period = F.col("ach_date")
    start_month = report.scheme.fiscal_start_month
    closing_report = report.given(
        feed=report.on_stored_feed().feed.filter(period <= year_end)
    )
    year_starts = (
        start for start in report.scheme.periods[::12] if after < start <= year_end
    )
    year_labels = (
        fiscal_year_label(F.lit(start), start_month) for start in year_starts
    )
    terms = report.store(
        _closed_table_name(year_end, "terms"),
        report.read("scheme_years").filter(F.col("fy").isin(*year_labels)),
    )
    copy_feed = partial(
        report.store,
        _closed_table_name(year_end, "feed"),
        closing_report.feed.filter(period > after),
    )
    performance, _ = run_concurrently(
        report.spark, closing_report.performance, copy_feed
    )
    tables = {
        "fact_performance": performance.fact_on_yearly_terms(terms).filter(
            period > after
        ),
        "organisation": closing_report.organisation,
        "unit_population": closing_report.unit_population,
    }
    report.warehouse.replace_all(
        {_closed_table_name(year_end, name): df for name, df in tables.items()}
    )


def _close_year(report: Report, year_end: int) -> list[int]:
    """Snapshot and close a fiscal year if it is still open, and return all closed year ends."""
    feed_table = loading.stored_feed(report)
    last_closed = max(feed_table.closed_year_ends(), default=0)
    if year_end > last_closed:
        _snapshot_year(report, last_closed, year_end)
        feed_table.close_year(year_end)
    return feed_table.closed_year_ends()


def _build_performance_after(report: Report, year_end: int) -> Performance:
    """Build performance for the periods after ``year_end``. Earlier periods are read only if the trend needs them."""
    later_report = report.given(
        feed=report.feed.filter(F.col("ach_date") > year_end)
    ).summed()
    if len(later_report.grid.periods) < report.scheme.lag_count:
        return report.performance()
    return later_report.performance(
        later_report.listed_grid(
            [period for period in report.scheme.periods if period > year_end]
        )
    )


def year_end_rollover(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    year_end: int | None = None,
) -> DataFrame:
    """Close a fiscal year, load the delivered archives as the next year, and return the performance of all years.

    The closed year is snapshotted to the ``closed_YEAREND_*`` tables, with its own hierarchy, populations and terms
    from ``scheme_years``. The year end is recorded as the cutoff for later refreshes only once the snapshot is written,
    so an interrupted run can safely be retried and a closed year is never recomputed.

    Args:
        year_end: The last period of the year to close. Defaults to the scheme's cutoff.
    """
    year_end = year_end or settings.scheme.cutoff
    base_report = Report.on_inputs(spark, input_dir, settings)
    report = Report(
        base_report.read,
        base_report.warehouse,
        base_report.scheme.after_closing([year_end]),
    )
    year_ends, _ = run_concurrently(
        spark, partial(_close_year, report, year_end), lambda: report.delivered
    )

    refreshed_report = report.given(feed=loading.refresh_feed(report))
    fact = _build_performance_after(
        refreshed_report, year_ends[-1]
    ).fact_on_yearly_terms(report.read("scheme_years"))
    open_year = report.store(
        "open_year_performance", fact.filter(F.col("ach_date") > year_ends[-1])
    )
    closed_years = union_all(
        report.warehouse.read(_closed_table_name(end, "fact_performance"))
        for end in year_ends
    )
    return closed_years.withColumn("year_status", F.lit("closed")).union(
        open_year.withColumn("year_status", F.lit("open"))
    )
