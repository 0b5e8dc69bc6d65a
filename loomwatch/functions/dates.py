"""Date and time expressions.

All complaint times are naive (``timestamp_ntz``): they carry no time zone,
so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomwatch.functions.text import strip_spaces

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """A clock value given as text (``2026-06-30 12:00:00``) or datetime."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def to_ntz(value: str | _dt.datetime | Column) -> Column:
    """A naive timestamp literal from text such as ``2026-06-30 12:00:00``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def parse_day(text: Column | str, *formats: str) -> Column:
    """Parse stripped text with the first format that reads it, else null.

    Unreadable values, including impossible dates such as 30 February, give
    null instead of failing the job.
    """
    s = strip_spaces(_col(text))
    parsed = [F.try_to_timestamp(s, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def parse_register_date(text: Column | str) -> Column:
    """Register date: month/day/year (leading zeros optional), else ISO.

    Blank text, placeholders such as ``N/A`` or ``TBD`` and impossible dates
    read as null.
    """
    return parse_day(text, "M/d/yyyy", "yyyy-M-d")


def days_between(start: Column | str, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative if later)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), end)
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("bigint")


def day_label(ts: Column | str) -> Column:
    """A date for display, such as ``09 May 2026`` (English month names)."""
    return F.date_format(_col(ts), "dd MMM yyyy")
