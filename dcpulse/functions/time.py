"""UTC time buckets and date-range helpers.

Buckets are computed from epoch microseconds, so an hour or a day always
starts at a UTC boundary whatever the session time zone is, and the
expressions stay simple arithmetic inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
_UNITS = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: Column | str, unit: str = "hour") -> Column:
    """Start of the UTC hour or day holding ``ts``; NULL stays NULL."""
    size = F.lit(_UNITS[unit])
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, size))


def utc_hour(ts: Column | str) -> Column:
    return time_bucket(ts, "hour")


def utc_day(ts: Column | str) -> Column:
    return time_bucket(ts, "day")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_utc(day: dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``."""
    days = (day - dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(days * MICROS_PER_DAY))


def between_midnights(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """``start 00:00 <= ts <= end 00:00`` in UTC, both ends inclusive.

    On the end day only its midnight counts; a NULL ``ts`` is never kept.
    """
    return _col(ts).between(midnight_utc(start), midnight_utc(end))


def wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, without a zone (``TIMESTAMP_NTZ``).

    Casting to ``TIMESTAMP_NTZ`` gives the session zone's wall clock, which is
    then moved from the session zone to UTC.
    """
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def iso_text(ts: Column | str) -> Column:
    """An instant as the power meters write it: zone-less ISO-8601 UTC text with microseconds."""
    return F.date_format(wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
