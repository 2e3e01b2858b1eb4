"""Date ranges used by a run, all derived from a single run date."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence

# Jobs never read the wall clock, so reruns are reproducible.
DEFAULT_RUN_DATE = date(2024, 11, 15)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def holds(self, column: str = "date") -> Column:
        """Return a range filter on ``column``, using plain comparisons for predicate pushdown."""
        predicate = lit(True)
        if self.first is not None:
            predicate &= col(column) >= lit(self.first)
        if self.last is not None:
            predicate &= col(column) <= lit(self.last)
        return predicate

    def days(self) -> Column:
        """Return an array column of every date in the period. Both ends must be bounded."""
        if self.first is None or self.last is None:
            raise ValueError(f"{self} has an open end")
        return sequence(lit(self.first), lit(self.last))


ALL_DAYS = Period()


@dataclass(frozen=True)
class RunCalendar:
    """Data availability and model training windows as of the start of ``run_date``."""

    run_date: date = DEFAULT_RUN_DATE
    lag_days: int = 3
    grace_days: int = 7
    forecast_history_days: int = 120
    training_days: int = 60

    def days_ago(self, days: int) -> date:
        return self.run_date - timedelta(days=days)

    @property
    def lagged(self) -> Period:
        """The days for which audience data is available but revenue has not arrived."""
        return Period(self.days_ago(self.lag_days), self.days_ago(1))

    @property
    def settled(self) -> Period:
        """All days whose revenue should have arrived."""
        return Period(last=self.days_ago(self.lag_days + 1))

    @property
    def unsettled(self) -> Period:
        """The lagged days and all later ones."""
        return Period(first=self.lagged.first)

    @property
    def upcoming(self) -> Period:
        """The run date and all later days, which appear only in the update feeds."""
        return Period(first=self.run_date)

    @property
    def grace(self) -> Period:
        """The grace period, in which missing revenue is treated as late for every publisher."""
        return Period(first=self.days_ago(self.grace_days))

    @property
    def forecast_history(self) -> Period:
        """The lookback window in which a publisher must have revenue to get a TVV model."""
        return self.latest_settled(self.forecast_history_days)

    @property
    def training(self) -> Period:
        """The days that the revenue model is trained and tested on."""
        return self.latest_settled(self.training_days)

    def latest_settled(self, days: int) -> Period:
        """Return the last ``days`` days whose revenue should have arrived."""
        return Period(self.days_ago(self.lag_days + days), self.settled.last)

    def earlier(self, days: int) -> RunCalendar:
        return replace(self, run_date=self.days_ago(days))

    def later(self, days: int) -> RunCalendar:
        return self.earlier(-days)

    def held_back(self) -> RunCalendar:
        """Return the backtest calendar: the latest earlier run whose lagged days have settled."""
        return self.earlier(self.lag_days)


DEFAULT_CALENDAR = RunCalendar()
