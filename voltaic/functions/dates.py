"""Date helpers for monthly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year="year", month="month") -> Column:
    """First day of the month; an invalid month raises under ANSI mode."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit("1970-01-01")).cast("long")
    seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return (days * 86_400_000_000 + seconds.cast("long") * 1_000_000
            + F.date_format(c, "SSSSSS").cast("long"))


def year_month_parts(date_text) -> tuple[Column, Column]:
    """Year and month from the first two '-'-separated parts of a date text.

    ``2026-05``, ``2026-5-1`` and ``2026-05-01T00:00:00Z`` all give 2026 and 5.
    A part that is missing or not an integer gives null; callers decide
    whether that fails the job or routes the record to quarantine.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    parts = F.split(d, "-")
    return F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
