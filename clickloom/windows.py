"""Half-open date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from clickloom.functions.times import days_between, midnight


@dataclass(frozen=True, order=True)
class DateWindow:
    """A date range from `start` (inclusive) to `end` (exclusive).

    Midnight at the start of `end` is the reference time for all age, decay and recency calculations in the window.
    The `holds`, `age` and `calendar_age` methods return Spark SQL expressions over a timestamp without time zone.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a window must start before it ends, got {self.start} to {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> DateWindow:
        """Create a window from two ISO date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def ending(cls, end: date, days: int) -> DateWindow:
        """Create a window covering the `days` days before `end`."""
        return cls(end - timedelta(days), end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def label(self) -> str:
        """The partition label under which this window's data is stored."""
        return f"{self.start}_{self.end}"

    def shifted(self, days: int) -> DateWindow:
        """Return this window shifted forward by `days` days."""
        return DateWindow(self.start + timedelta(days), self.end + timedelta(days))

    def series(self, num_windows: int, step_days: int) -> list[DateWindow]:
        """Return `num_windows` sliding windows of this length, `step_days` apart and ending with this one."""
        return [self.shifted(step * step_days) for step in range(1 - num_windows, 1)]

    def following(self, days: int) -> DateWindow:
        """Return the window of `days` days immediately after this one."""
        return DateWindow(self.end, self.end + timedelta(days))

    def through(self, other: DateWindow) -> DateWindow:
        """Return the shortest window that covers both this one and `other`."""
        return DateWindow(min(self.start, other.start), max(self.end, other.end))

    def holds(self, time_expr: str = "action_time") -> str:
        """Return a predicate that tests whether `time_expr` is in the window and supports Parquet filter pushdown."""
        return f"{time_expr} >= {midnight(self.start)} AND {time_expr} < {midnight(self.end)}"

    def age(self, time_expr: str = "action_time") -> str:
        """Return an expression for the fractional days from `time_expr` to the window's end."""
        return days_between(time_expr, midnight(self.end))

    def calendar_age(self, time_expr: str = "action_time") -> str:
        """Return an expression for the calendar days from `time_expr` to the window's end; the last day has age 1."""
        return f"datediff(DATE '{self.end}', {time_expr})"
