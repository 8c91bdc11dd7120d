"""Configuration for scheme business rules and job runtime settings."""

from __future__ import annotations

import calendar
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Scheme:
    """Business rules for a scheme that are not stored in its lookup tables.

    Attributes:
        scored_codes: Source codes of the reported indicators.
        renamed_codes: Mapping from each retired code to the scored code that replaces it.
        renamed_until: Last period in which the retired codes were valid. Later rows with these codes are dropped.
        first_year: Calendar year in which the first reported fiscal year starts.
        current_year: Calendar year in which the open fiscal year starts. Earlier years are closed.
        fiscal_start_month: Calendar month in which a fiscal year starts.
        leap_day_periods: Whether February of a leap year is keyed on the 29th. By default only the 28th is loaded.
        system_user: Service account of the automated extract. Its rows count even if not flagged as the latest version.
        excluded_labels: Labels that are submitted alongside the correct one and would cause double counting.
        trend_weights: Weights applied to the period-over-period changes in the trend, most recent first.
        budget_share: Fraction of an indicator's points that a network is budgeted to earn.
        quality_periods: Number of recent periods covered by the quality report.
    """

    scored_codes: Sequence[str] = ("NCD003", "NCD004", "NCD026", "NCD120", "NCD123")
    renamed_codes: Mapping[str, str] = field(
        default_factory=lambda: {"NCD005": "NCD120", "NCD112": "NCD123"}
    )
    renamed_until: int = 20230331
    first_year: int = 2022
    current_year: int = 2023
    fiscal_start_month: int = 4
    leap_day_periods: bool = False
    system_user: str = "cro-processor"
    excluded_labels: Sequence[str] = ("Inscope bookings",)
    trend_weights: Sequence[float] = (3, 2, 1)
    budget_share: float = 0.9
    quality_periods: int = 2

    def __post_init__(self) -> None:
        if self.first_year > self.current_year:
            raise ValueError("first_year must not be after current_year")
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("fiscal_start_month must be from 1 to 12")
        if sum(self.trend_weights) <= 0:
            raise ValueError("trend_weights must add up to more than 0")
        if self.quality_periods < 1:
            raise ValueError("quality_periods must be at least 1")

    @classmethod
    def from_json(cls, json_str: str) -> Scheme:
        """Parse a JSON object keyed by attribute name. Omitted attributes keep their defaults."""
        return cls(**json.loads(json_str))

    def _month_end(self, year: int, month: int) -> int:
        day = (
            28
            if month == 2 and not self.leap_day_periods
            else calendar.monthrange(year, month)[1]
        )
        return year * 10_000 + month * 100 + day

    def periods_of(self, year: int) -> tuple[int, ...]:
        """Return the twelve periods of a fiscal year as month-end ``yyyyMMdd`` keys."""
        start_index = self.fiscal_start_month - 1
        return tuple(
            self._month_end(year + index // 12, index % 12 + 1)
            for index in range(start_index, start_index + 12)
        )

    def year_before(self, period: int) -> int:
        """Return the period for the same calendar month of the previous year."""
        return self._month_end(period // 10_000 - 1, period // 100 % 100)

    def after_closing(self, year_ends: Iterable[int]) -> Scheme:
        """Return a copy of the scheme with the fiscal years ending in ``year_ends`` closed and the next year open."""
        open_year = self.current_year
        for year_end in year_ends:
            year = year_end // 10_000 - (self.fiscal_start_month > 1)
            if year < self.first_year or self.periods_of(year)[-1] != year_end:
                raise ValueError(f"{year_end} does not end a fiscal year of the scheme")
            open_year = max(open_year, year + 1)
        return replace(self, current_year=open_year)

    @property
    def periods(self) -> tuple[int, ...]:
        """All periods eligible for loading, in ascending order."""
        years = range(self.first_year, self.current_year + 1)
        return tuple(period for year in years for period in self.periods_of(year))

    @property
    def open_year_periods(self) -> tuple[int, ...]:
        """The periods of the open fiscal year."""
        return self.periods_of(self.current_year)

    @property
    def last_year_periods(self) -> tuple[int, ...]:
        """The periods of the latest closed fiscal year."""
        return self.periods_of(self.current_year - 1)

    @property
    def cutoff(self) -> int:
        """The last period of the latest closed fiscal year. Only later periods can be restated."""
        return self.last_year_periods[-1]

    @property
    def loaded_codes(self) -> tuple[str, ...]:
        """All source codes eligible for loading."""
        return tuple(sorted({*self.scored_codes, *self.renamed_codes}))

    @property
    def lag_count(self) -> int:
        """Number of periods in a projection's lookback window."""
        return len(self.trend_weights) + 1


@dataclass(frozen=True)
class Settings:
    """Runtime settings for a job, including its output location and business rules.

    Attributes:
        output_dir: Directory for stored tables, exports and streaming checkpoints. If unset, a job uses a new temporary
            directory that lasts for the lifetime of the Spark application.
        scheme: Business rules to apply.
        files_per_batch: Maximum number of files per streaming micro-batch. Defaults to all available files.
        use_stored: Whether to report on the feed and lookup tables that the monthly update stored in ``output_dir``
            instead of those in the input directory. Jobs that load these tables always read the input directory.
        state_partitions: Number of state store partitions for a streaming job. It cannot change after the first run, so
            size it for future growth. Defaults to ``spark.sql.shuffle.partitions`` if that is set, and otherwise 64.
    """

    output_dir: str | None = None
    scheme: Scheme = field(default_factory=Scheme)
    files_per_batch: int | None = None
    use_stored: bool = False
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.use_stored and not self.output_dir:
            raise ValueError("use_stored needs an output_dir")


DEFAULT_SETTINGS = Settings()
