"""Report parameters: the admission period and the readmission gap.

Both bounds of a period are inclusive and compared against ``admitted_at`` as
local wall-clock time (``timestamp_ntz``), so no session time zone enters the
comparison. The default period ends at midnight at the *start* of 31 December;
a caller who wants the whole last day ends the period at ``23:59:59.999999``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | datetime | date) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight of that day."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def _as_datetime(value: str | datetime | date) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """Inclusive range of admission times."""

    start: str | datetime | date = "2024-01-01 00:00:00"
    end: str | datetime | date = "2024-12-31 00:00:00"

    def contains(self, ts: Column | str) -> Column:
        """True when ``ts`` lies in the period; NULL times are outside."""
        col = F.col(ts) if isinstance(ts, str) else ts
        return col.between(ts_literal(self.start), ts_literal(self.end))

    def days(self) -> int:
        """Number of calendar days the period touches (an upper bound for per-day groupings)."""
        start, end = _as_datetime(self.start), _as_datetime(self.end)
        return max((end.date() - start.date()).days + 1, 0)

    def months(self) -> list[str]:
        """``YYYY-MM`` of every calendar month the period touches, in order."""
        start, end = _as_datetime(self.start), _as_datetime(self.end)
        out, y, m = [], start.year, start.month
        while (y, m) <= (end.year, end.month):
            out.append(f"{y:04d}-{m:02d}")
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


@dataclass(frozen=True)
class Gap:
    """Inclusive range of whole days between a discharge and the next entry."""

    lo: int = 1
    hi: int = 15

    def contains(self, days: Column) -> Column:
        return days.between(self.lo, self.hi)


DEFAULT_PERIOD = Period()
DEFAULT_GAP = Gap()


def period_end_of_day(day: str | date) -> datetime:
    """The last representable instant of ``day``, to end a period inclusively."""
    d = date.fromisoformat(day) if isinstance(day, str) else day
    return datetime(d.year, d.month, d.day) + timedelta(days=1) - timedelta(microseconds=1)
