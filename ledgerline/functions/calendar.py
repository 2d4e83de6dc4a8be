"""UTC calendar parts of timestamps, independent of the session time zone.

They are computed from seconds since the epoch, so a job gives the same
days, hours and months wherever its session's time zone points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _seconds(ts: str | Column) -> Column:
    return F.unix_seconds(_col(ts))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """UTC day of week, 1 = Monday ... 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.floor(_seconds(ts) / 86400) + 3, F.lit(7)) + 1).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
