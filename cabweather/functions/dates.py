"""The rolling window of months that every extract covers.

A run on ``as_of`` covers the 14 calendar months before ``as_of``'s month:
from the first day of the month 14 months earlier to the last day of the
previous month.  The window is computed once from the run parameter and
never from the clock, so every stage of a run sees the same months.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2023, 10, 15)
DEFAULT_MONTHS = 14


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class MonthWindow:
    """Inclusive date bounds of a rolling window."""

    start: dt.date
    end: dt.date

    @property
    def start_year(self) -> int:
        return self.start.year

    @property
    def end_year(self) -> int:
        return self.end.year

    @property
    def years(self) -> list[int]:
        """Calendar years the window touches: its yearly shards."""
        return list(range(self.start.year, self.end.year + 1))

    @property
    def start_text(self) -> str:
        return self.start.isoformat()

    @property
    def end_text(self) -> str:
        return self.end.isoformat()

    @property
    def months(self) -> list[str]:
        """``yyyy-MM`` keys of the months inside the window."""
        out, day = [], self.start
        while day <= self.end:
            out.append(f"{day.year:04d}-{day.month:02d}")
            day = _add_months(day, 1)
        return out

    def start_ts(self) -> Column:
        """Window start at 00:00:00 as a timestamp_ntz literal."""
        return F.lit(f"{self.start_text} 00:00:00").cast("timestamp_ntz")

    def end_ts(self) -> Column:
        """Window end at 00:00:00: later times on the last day are outside."""
        return F.lit(f"{self.end_text} 00:00:00").cast("timestamp_ntz")

    def after_end_ts(self) -> Column:
        """Midnight of the day after the window end."""
        return F.lit(f"{(self.end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(
            "timestamp_ntz")


def month_window(as_of: dt.date | str = DEFAULT_AS_OF,
                 months: int = DEFAULT_MONTHS) -> MonthWindow:
    """Window for a run date, e.g. 2023-10-15 gives 2022-08-01 to 2023-09-30."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first_of_month = dt.date(as_of.year, as_of.month, 1)
    return MonthWindow(_add_months(first_of_month, -months),
                       first_of_month - dt.timedelta(days=1))


def rolling_window_columns(as_of: Column | str, months: int = DEFAULT_MONTHS) -> dict[str, Column]:
    """The same window as columns, for a column of run dates."""
    day = F.col(as_of) if isinstance(as_of, str) else as_of
    first = F.trunc(day, "MM")
    start = F.add_months(first, -months)
    end = F.date_sub(first, 1)
    return {
        "window_start": start,
        "window_end": end,
        "start_year": F.year(start).cast("int"),
        "end_year": F.year(end).cast("int"),
    }
