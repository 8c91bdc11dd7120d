"""Derive the report's tables from a single snapshot of the inputs. This is the entry point for every job."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorefold.config import Scheme, Settings
from scorefold.functions.fiscal import fiscal_year_label
from scorefold.operators import feed, forecast, hierarchy, panel, payout, quality
from scorefold.operators.panel import Grid
from scorefold.operators.periods import get_latest_period
from scorefold.operators.relational import filter_values
from scorefold.schemas import GROUP_KEY, REPORT_LOOKUPS
from scorefold.session import (
    bind_to_session,
    memoize_by_name,
    run_concurrently,
    get_small_task_session,
)
from scorefold.sources import deliveries
from scorefold.sources.folders import get_folder_size, stage
from scorefold.sources.inputs import Inputs
from scorefold.sources.packed_files import UnpackResult
from scorefold.sources.warehouse import FeedTable, Warehouse
from scorefold.sources.workbooks import read_xlsx_sheets

_T = TypeVar("_T")

# Steps persisted by the monthly update, as step name -> (table name, upstream warehouse tables).
_STORED_STEPS = {
    "measures": ("unit_measures", ("feed", "measure_map")),
    "organisation": (
        "organisation",
        ("feed", "care_networks", "practice_spells", "area_lookup"),
    ),
}


class Report:
    """Pipeline steps shared by the jobs. Each step is built lazily on first access and then memoized.

    Only the as-of date and the observed periods and indicators are collected to the driver. The scheme bounds their size.

    Args:
        read: Returns an input table by name. Each table is opened once, so all steps see the same files.
        warehouse: The warehouse that tables are written to.
        scheme: The scheme rules to apply.
        overrides: DataFrames that replace the steps of the same name, such as a stored ``feed`` or ``measures``.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        warehouse: Warehouse,
        scheme: Scheme,
        **overrides: DataFrame,
    ) -> None:
        self.read = memoize_by_name(read)
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.scheme = scheme
        self._codes_by_period: dict[int, list[str]] = {}
        self._is_summed = "measures" in overrides
        for name, df in overrides.items():
            if not isinstance(getattr(Report, name, None), cached_property):
                raise TypeError(f"{name} is not a step of the report")
            setattr(self, name, df)

    @classmethod
    def on_inputs(
        cls, spark: SparkSession, input_dir: str, settings: Settings
    ) -> Report:
        """Create a report over an input directory, for the load jobs. Previously closed years remain closed."""
        warehouse = Warehouse(spark, settings.output_dir)
        scheme = settings.scheme
        closed_year_ends = FeedTable(warehouse, scheme).closed_year_ends()
        return cls(
            Inputs(spark, input_dir).read,
            warehouse,
            scheme.after_closing(closed_year_ends),
        )

    @classmethod
    def open(cls, spark: SparkSession, input_dir: str, settings: Settings) -> Report:
        """Create a report over an input directory, or over the stored feed and lookups if ``settings.use_stored`` is set.

        The feed is read in small splits because each task holds the partial aggregates for its whole split.
        """
        report = cls.on_inputs(spark, input_dir, settings)

        def read(name: str) -> DataFrame:
            if name != "submission_feed":
                return report.read(name)
            return bind_to_session(
                spark, Inputs(get_small_task_session(spark), input_dir).read(name)
            )

        return (
            report.on_stored_tables() if settings.use_stored else report._reading(read)
        )

    def given(self, **overrides: DataFrame) -> Report:
        """Return a report over the same lookups, with the given steps overridden."""
        return self._reading(self.read, **overrides)

    def _reading(
        self, read: Callable[[str], DataFrame], **overrides: DataFrame
    ) -> Report:
        report = Report(read, self.warehouse, self.scheme, **overrides)
        if "as_of" in vars(self) and overrides.get("feed") is self.feed:
            report.as_of = self.as_of
        return report

    def in_small_tasks(self) -> Report:
        """Return a report over the same inputs, using a warehouse session whose task size does not grow with the feed.

        Deliveries that are already unpacked are reused.
        """
        spark = get_small_task_session(
            self.spark,
            get_folder_size(self.spark, FeedTable(self.warehouse, self.scheme).path),
        )
        unpacked = {
            step: getattr(self, step)
            for step in ("delivered", "register_edition")
            if step in vars(self)
        }
        return Report(
            self.read,
            Warehouse(spark, self.warehouse.output_dir),
            self.scheme,
            **unpacked,
        )

    def on_stored_feed(self) -> Report:
        """Return a report over the same lookups that reads the feed from the warehouse in small splits."""
        stored_feed_df = FeedTable(self.in_small_tasks().warehouse, self.scheme).read()
        return self.given(feed=bind_to_session(self.spark, stored_feed_df))

    def on_stored_lookups(self, **overrides: DataFrame) -> Report:
        """Return a report over the same feed that reads the lookups from the warehouse."""

        def read(name: str) -> DataFrame:
            return (
                self.warehouse.read(name) if name in REPORT_LOOKUPS else self.read(name)
            )

        return self._reading(read, feed=self.feed, **overrides)

    def on_stored_tables(self) -> Report:
        """Return a report over the stored feed and lookups, reusing any persisted steps that are still up to date."""
        up_to_date_steps = {
            step: self.warehouse.read(table_name)
            for step, (table_name, _) in _STORED_STEPS.items()
            if self.warehouse.revision(table_name) == self._revision_of(step)
        }
        return self.on_stored_feed().on_stored_lookups(**up_to_date_steps)

    def _revision_of(self, step: str) -> str:
        dependencies = [
            self.scheme,
            *map(self.warehouse.revision, _STORED_STEPS[step][1]),
        ]
        return hashlib.sha256(repr(dependencies).encode()).hexdigest()

    def store_step(self, step: str) -> DataFrame:
        """Persist a step derived from warehouse tables, so later jobs can reuse it until an upstream table changes."""
        return self.warehouse.replace(
            _STORED_STEPS[step][0], getattr(self, step), self._revision_of(step)
        )

    def summed(self) -> Report:
        """Aggregate the feed in a single pass and return this report, whose steps then no longer rescan the feed.

        The practice measures are staged. The same pass collects the as-of date (before cleaning) and the observed periods.
        """
        if not self._is_summed:
            raw_metrics = Observation()
            clean_metrics = Observation()
            feed_df = bind_to_session(self.in_small_tasks().spark, self.feed)
            measures_df = self.given(
                feed=feed_df.observe(raw_metrics, F.max("ach_date").alias("as_of"))
            ).measures
            pairs_agg = F.collect_set(F.struct("ach_date", "ncd_cd")).alias("pairs")
            self.measures, self._is_summed = (
                bind_to_session(
                    self.spark, stage(measures_df.observe(clean_metrics, pairs_agg))
                ),
                True,
            )
            observed_pairs = clean_metrics.get["pairs"]
            for period in self.scheme.periods:
                self._codes_by_period[period] = [
                    code for ach_date, code in observed_pairs if ach_date == period
                ]
            # If the cleaned result is empty, Spark may have skipped the feed scan, so the raw metrics are unreliable.
            if observed_pairs:
                self.as_of = raw_metrics.get["as_of"]
        return self

    def summed_for_quality(self) -> Report:
        """Return an aggregated report covering the data quality periods. Closed years are scanned only if needed."""
        if not self._is_summed:
            open_year_report = self.given(
                feed=filter_values(
                    self.feed, {"ach_date": self.scheme.open_year_periods}
                )
            ).summed()
            if len(open_year_report.grid.periods) >= self.scheme.quality_periods:
                return open_year_report
        return self.summed()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table and return it as read back from storage."""
        return self.warehouse.replace(name, df)

    @cached_property
    def delivered(self) -> UnpackResult:
        """Feed rows extracted from the delivered archives, along with the rejected archives."""
        return deliveries.read_delivered_feed(self.read("feed_archives"), self.scheme)

    @cached_property
    def register_edition(self) -> list[UnpackResult]:
        """The network and membership sheets of the delivered workbooks, each with the files missing that sheet."""
        return read_xlsx_sheets(
            self.read("register_workbooks"),
            deliveries.NETWORK_SHEET,
            deliveries.MEMBERSHIP_SHEET,
        )

    @cached_property
    def feed(self) -> DataFrame:
        """Submission rows filtered to the scheme's codes and periods."""
        return feed.ingest_allowlisted(self.read("submission_feed"), self.scheme)

    @cached_property
    def clean(self) -> DataFrame:
        """The accepted, typed and recoded submission values."""
        return feed.clean_submissions(self.feed, self.read("measure_map"), self.scheme)

    @cached_property
    def measures(self) -> DataFrame:
        """Numerator, denominator and adjustment per period, practice and source code."""
        return feed.unit_measures(self.clean)

    @cached_property
    def as_of(self) -> int | None:
        """The hierarchy snapshot date: the latest period in the feed, even if it contains only drafts."""
        return get_latest_period(self.feed)

    @cached_property
    def networks(self) -> DataFrame:
        """Networks that are open on the as-of date."""
        return hierarchy.filter_open_networks(self.read("care_networks"), self.as_of)

    @cached_property
    def located_networks(self) -> DataFrame:
        """Open networks joined to their areas and regions."""
        return hierarchy.join_hierarchy(self.networks, self.read("area_lookup"))

    @cached_property
    def members(self) -> DataFrame:
        """Open networks joined to their active membership spells."""
        return hierarchy.join_members(
            self.networks,
            hierarchy.filter_active_spells(self.read("practice_spells"), self.as_of),
        )

    @cached_property
    def organisation(self) -> DataFrame:
        """The current hierarchy from region down to practice."""
        return hierarchy.organisation(
            self.members, self.read("area_lookup"), self.read("practice_spells")
        )

    @cached_property
    def unit_population(self) -> DataFrame:
        """Patient lists of the current member practices."""
        return hierarchy.unit_population(self.members, self.read("patient_lists"))

    @cached_property
    def group_population(self) -> DataFrame:
        """The population of each open network, where known."""
        return payout.group_population(self.members, self.read("patient_lists"))

    @cached_property
    def indicators(self) -> dict[str, str]:
        """Mapping from each of the scheme's source codes to its report code."""
        return panel.get_scheme_indicators(self.read("scheme_info"))

    def _prepare_panel(self, action: Callable[[], _T]) -> _T:
        """Run ``action`` and return its result, concurrently loading the indicators and hierarchy that every panel needs."""
        result, _, _ = run_concurrently(
            self.spark, action, lambda: self.indicators, lambda: self.organisation
        )
        return result

    def listed_grid(self, periods: Collection[int | None] | None = None) -> Grid:
        """Return a grid of the scheme's indicators and its periods up to the as-of date, optionally limited to ``periods``.

        Periods are included whether or not they have submissions. This avoids a scan for observed periods, and is
        sufficient wherever empty periods are dropped downstream.
        """
        self._prepare_panel(lambda: self.measures)
        selected_periods = (
            period
            for period in self.scheme.periods
            if periods is None or period in periods
        )
        return Grid(
            tuple(period for period in selected_periods if period <= (self.as_of or 0)),
            self.indicators,
        )

    def observed_grid(self, periods: Iterable[int | None]) -> Grid:
        """Return a grid of the scheme's indicators and those of the given periods that have clean values.

        Finding them requires scanning a few code columns of the feed. The scan covers only the given periods, and
        lets later scans prune the periods they do not need.
        """
        requested = sorted(set(periods) & set(self.scheme.periods))
        if uncached := [
            period for period in requested if period not in self._codes_by_period
        ]:
            self._codes_by_period |= self._prepare_panel(
                lambda: panel.collect_observed_codes(self.measures, uncached)
            )
        return Grid(
            tuple(period for period in requested if self._codes_by_period[period]),
            self.indicators,
        )

    @property
    def grid(self) -> Grid:
        """The grid of all observed periods and the scheme's indicators."""
        return self.observed_grid(self.scheme.periods)

    def recent_grid(self, num_periods: int) -> Grid:
        """Return a grid of the latest observed periods. Closed years are scanned only if the open year has too few."""
        open_year_grid = self.observed_grid(self.scheme.open_year_periods)
        return (
            open_year_grid if len(open_year_grid.periods) >= num_periods else self.grid
        ).last_n_periods(num_periods)

    @property
    def forecast_grid(self) -> Grid:
        """The grid of periods used for the year-end projection."""
        return self.recent_grid(self.scheme.lag_count)

    @property
    def quality_grid(self) -> Grid:
        """The grid of data quality periods and the indicators with at least one submission in them."""
        periods = self.recent_grid(self.scheme.quality_periods).periods
        codes = sorted(
            {code for period in periods for code in self._codes_by_period[period]}
        )
        return Grid(periods, {code: self.indicators.get(code) for code in codes})

    @property
    def fact_unit_data(self) -> DataFrame:
        """The practice-level panel."""
        return panel.fact_unit_data(self.grid, self.measures, self.organisation)

    @property
    def fact_data_quality(self) -> DataFrame:
        """Expected versus received submissions in the latest periods."""
        return quality.fact_data_quality(
            self.quality_grid, self.measures, self.organisation
        )

    def contributions(self, grid: Grid) -> DataFrame:
        """Return each practice's contribution to each network it belongs to."""
        return panel.enrich_submissions(
            grid, self.measures, panel.build_memberships(self.organisation)
        )

    def panel(self, grid: Grid | None = None) -> DataFrame:
        """Build the network-level panel. If a grid is given, only its periods are read from the feed."""
        grid = grid or self.grid
        return panel.build_group_panel(grid, self.contributions(grid), self.networks)

    def sized_panel(self, grid: Grid | None = None) -> DataFrame:
        """Build the network panel for ``grid`` (``listed_grid()`` by default) and join each network's population."""
        return payout.join_group_size(
            self.panel(grid or self.listed_grid()), self.group_population
        )

    def recent_forecast(self) -> Forecast:
        """Build the year-end projection, reading only the periods it needs."""
        return Forecast(self, stage(self.panel(self.forecast_grid)))

    def payouts(self, grid: Grid | None = None) -> DataFrame:
        """Return the panel with points and payouts, for callers that do not need projections."""
        panel_df = stage((self if grid else self.summed()).sized_panel(grid))
        return payout.compute_payouts(panel_df, panel_df, self.read("scheme_info"))

    def performance(self, grid: Grid | None = None) -> Performance:
        """Build the panel with projections and payouts, for all periods or for the recent periods in ``grid``."""
        panel_df = (self if grid else self.summed()).sized_panel(grid)
        staged_df, _ = run_concurrently(
            self.spark, lambda: stage(panel_df), lambda: self.forecast_grid
        )
        return Performance(self, staged_df)

    def latest_performance(self) -> DataFrame:
        """Return the payout rows for the latest period with a network submission.

        That period is almost always recent, so older periods are read only as a fallback.
        """
        performance = self.performance(self.forecast_grid)
        if performance.last_submitted is None:
            performance = self.performance()
        return performance.priced.filter(
            F.col("ach_date") == performance.last_submitted
        )


class Forecast:
    """Steps that derive projected rates from a network panel. The panel is read several times, so materialize it first."""

    def __init__(self, report: Report, panel_df: DataFrame) -> None:
        self.report = report
        self.panel = panel_df

    @cached_property
    def imputed(self) -> DataFrame:
        """Rows for the latest period, with each network's missing recent rates imputed."""
        grid = self.report.forecast_grid
        scheme = self.report.scheme
        return forecast.impute_rates(
            filter_values(self.panel, {"ach_date": grid.periods}), [grid.latest], scheme
        )

    @cached_property
    def projected(self) -> DataFrame:
        """Rows for the latest period, with year-end projections."""
        return forecast.project_rates(
            self.imputed, self.report.read("projection_rules"), self.report.scheme
        )

    @cached_property
    def achievement(self) -> DataFrame:
        """The panel with actual and projected rates."""
        return forecast.group_achievement(
            self.panel, self.projected, self.report.forecast_grid.latest
        )

    @property
    def group_achievement(self) -> DataFrame:
        """The published columns of the achievement table."""
        actual_cols = ("submit_status", "num", "den", "p_ind_ach")
        projected_cols = ("p_ind_ach_proj", "num_proj", "den_proj")
        return self.achievement.select(*GROUP_KEY, *actual_cols, *projected_cols)

    @property
    def benchmark_lags(self) -> DataFrame:
        """Each indicator's national rates for the latest periods."""
        grid = self.report.forecast_grid
        lag_count = self.report.scheme.lag_count
        lags_df = forecast.benchmark_lags(
            filter_values(self.panel, {"ach_date": grid.periods}), lag_count
        )
        return lags_df.filter(F.col("ach_date") == grid.latest).drop("ach_date")

    @property
    def audit_imputation(self) -> DataFrame:
        """Audit table showing how missing rates were imputed."""
        return forecast.audit_imputation(self.imputed, self.report.scheme.lag_count)

    @property
    def audit_projection(self) -> DataFrame:
        """Audit table showing how year-end rates were projected."""
        return forecast.audit_projection(self.projected, self.report.scheme.lag_count)


class Performance(Forecast):
    """Extends ``Forecast`` with payout steps. Requires a materialized panel that includes network populations."""

    @cached_property
    def last_submitted(self) -> int | None:
        """The latest period in the panel with a network submission."""
        return get_latest_period(self.panel.filter("submit_status"))

    @property
    def priced(self) -> DataFrame:
        """The panel with points, payouts, budgets and projections."""
        return self._budgeted(
            payout.compute_payouts(
                self.achievement, self.panel, self.report.read("scheme_info")
            )
        )

    def _budgeted(self, payouts_df: DataFrame) -> DataFrame:
        return payout.with_projected_payout(
            payout.with_budget(payouts_df, self.report.scheme.budget_share)
        )

    @property
    def fact(self) -> DataFrame:
        """The performance fact table."""
        return payout.fact_performance(
            self.priced, self.report.scheme.fiscal_start_month
        )

    def fact_on_yearly_terms(self, terms_df: DataFrame) -> DataFrame:
        """Build the performance fact table using each row's fiscal-year terms. Rows with no matching terms are unpriced."""
        start_month = self.report.scheme.fiscal_start_month
        with_fy_df = self.achievement.withColumn(
            "fy", fiscal_year_label(F.col("ach_date"), start_month)
        )
        return payout.fact_performance(
            self._budgeted(
                payout.compute_payouts(with_fy_df, self.panel, terms_df, ["fy"])
            ),
            start_month,
        )
