"""Elapsed time and calendar age on zone-less timestamps.

Spark has several functions that look right and give other answers:
``datediff`` counts midnights (23:00 to 01:00 is one day) and
``timestampdiff`` consults the session time zone even for ``timestamp_ntz``.
These helpers work on the exact day-time interval between two wall-clock
times instead, so results never depend on session settings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed days from ``earlier`` to ``later``, cut toward zero (23 h 59 min is 0, -8 h is 0)."""
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("bigint")


def elapsed_hours(later: Column | str, earlier: Column | str) -> Column:
    """Exact elapsed time from ``earlier`` to ``later`` in hours, as a double (negative if earlier is later)."""
    seconds = (_col(later) - _col(earlier)).cast("interval second").cast("decimal(38,6)")
    return seconds.cast("double") / F.lit(3600.0)


def calendar_age_key(as_of: Column, birth: Column | str) -> Column:
    """Age on ``as_of`` as ``months * 30 + days``, comparable with ``360 * years``.

    Calendar age is years, months and days; intervals of mixed units compare
    with 30-day months and 360-day years. A day is borrowed from the birth
    month when the day of ``as_of`` is earlier than the day of birth, so
    someone is "18" from the day before the 18th birthday when the birth month
    has 31 days, and someone born on 29 February keeps their own birthday.
    """
    b = _col(birth)
    borrow = F.when(F.dayofmonth(as_of) < F.dayofmonth(b), 1).otherwise(0)
    months = (F.year(as_of) - F.year(b)) * 12 + (F.month(as_of) - F.month(b)) - borrow
    days = F.dayofmonth(as_of) - F.dayofmonth(b) + borrow * F.dayofmonth(F.last_day(b))
    return months * 30 + days


def age_under(as_of: Column, birth: Column | str, years: int) -> Column:
    """True when calendar age on ``as_of`` is below ``years``; NULL for a NULL birth date."""
    return calendar_age_key(as_of, birth) < F.lit(360 * years)


def date_or_today(as_of: str | date | None) -> Column:
    """``as_of`` as a date literal, or the current date when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def timestamp_or_now(as_of) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal, or the current local time when not given."""
    if as_of is None:
        return F.localtimestamp()
    text = as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def month_text(ts: Column | str) -> Column:
    """Calendar month of a timestamp or date as ``YYYY-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date.

    A cheaper grouping key than the month text (a 4-byte date instead of a
    formatted string per row); reports group by it and format the few
    aggregated rows with :func:`month_text`.
    """
    return F.trunc(_col(ts), "month")
