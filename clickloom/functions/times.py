"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone and daylight saving time."""

from datetime import date

MICROSECONDS_PER_DAY = 86_400_000_000


def midnight(day: date) -> str:
    """Return a TIMESTAMP_NTZ literal for the start of `day`."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def days_between(start: str, end: str) -> str:
    """Return an expression for the elapsed time in fractional days of 86,400 seconds.

    Uses subtraction because `timestampdiff` depends on the session time zone.
    """
    return f"((({end}) - ({start})) div INTERVAL '0.000001' SECOND / {MICROSECONDS_PER_DAY}D)"


def time_slot(timestamp: str, minutes: int) -> str:
    """Return an expression for the sequential index of the `minutes`-minute bucket containing `timestamp`."""
    return f"((({timestamp}) - {midnight(date.min)}) div INTERVAL '{minutes}' MINUTE)"


def decay_weight(days: str, daily_decay: float) -> str:
    """Return an expression for the exponential decay factor after `days` fractional days."""
    return f"pow({daily_decay!r}D, {days})"
