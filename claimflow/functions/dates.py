"""Date and time expressions: day-first text, report periods, day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.keys import trim_ws

# Date used where a missing date must still compare and sort.
EPOCH_DATE = dt.date(1970, 1, 1)
EPOCH_TS = dt.datetime(1970, 1, 1)

# Earliest entry time the queue system treats as real.
WINDOW_START = dt.datetime(2000, 1, 1)

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: Column | str) -> Column:
    """``d/M/yyyy`` text to a date; NULL when empty, malformed or impossible.

    One- or two-digit day and month and a four-digit year are accepted around
    optional white space; ``31/02/2024`` gives NULL.
    """
    t = trim_ws(_col(text))
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy"))


def parse_day_first_or_epoch(text: Column | str) -> Column:
    """:func:`parse_day_first`, with 1970-01-01 for missing or bad text."""
    return F.coalesce(parse_day_first(text), F.lit(EPOCH_DATE))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``date(start)`` to ``date(end)`` (midnights crossed)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def day_text(ts: Column | str) -> Column:
    """``dd/MM/yyyy`` text of a timestamp or date."""
    return F.date_format(_col(ts), "dd/MM/yyyy")


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` text (24-hour, zero padded) of a timestamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


def wall_clock(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``) holding ``value``'s wall-clock time.

    ``F.lit`` of a Python datetime builds a zoned timestamp whose meaning depends
    on the process and session time zones; built from its text, the literal
    means the same instant-free wall-clock time in every session.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("wall-clock times carry no zone")
    else:
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def today_of(as_of: dt.datetime) -> dt.datetime:
    """Midnight of the run day."""
    return dt.datetime.combine(as_of.date(), dt.time())


def tomorrow_of(as_of: dt.datetime) -> dt.datetime:
    """Midnight after the run day."""
    return today_of(as_of) + dt.timedelta(days=1)


def latest_sunday(day: dt.date) -> dt.date:
    """The latest Sunday on or before ``day`` (the day itself on a Sunday)."""
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def report_period(kind: str, as_of: dt.datetime,
                  start: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Bounds ``(start, end)`` of a report; the end is exclusive.

    * ``weekly``: from ``start`` to the latest Sunday on or before the run day.
    * ``daily``: from the first of the run day's month to the run day.
    * ``monthly``: the calendar month that contains ``start``.
    """
    today = as_of.date()
    if kind == "weekly":
        if start is None:
            raise ValueError("a weekly period needs a start")
        return start, dt.datetime.combine(latest_sunday(today), dt.time())
    if kind == "daily":
        first = today.replace(day=1)
        return dt.datetime.combine(first, dt.time()), dt.datetime.combine(today, dt.time())
    if kind == "monthly":
        if start is None:
            raise ValueError("a monthly period needs a month")
        return month_bounds(start.year, start.month)
    raise ValueError(f"unknown period kind {kind!r}")


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a month and of the next one."""
    first = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def run_midnight(as_of: dt.datetime | Column, days: int = 0) -> Column:
    """Midnight of the run day, or of the day ``days`` after it."""
    if isinstance(as_of, Column):
        return F.date_add(F.to_date(as_of), days).cast("timestamp_ntz")
    return wall_clock(today_of(as_of) + dt.timedelta(days=days))


def in_entry_window(entered_at: Column | str, as_of: dt.datetime | Column) -> Column:
    """Entry time from 2000-01-01 to tomorrow 00:00, both inclusive."""
    return _col(entered_at).between(wall_clock(WINDOW_START), run_midnight(as_of, 1))


def within_lookback(entered_at: Column | str, days: int | None, as_of: dt.datetime | Column) -> Column:
    """Entry time on or after ``today - days`` at 00:00; always true without days."""
    if days is None:
        return F.lit(True)
    return _col(entered_at) >= run_midnight(as_of, -days)
