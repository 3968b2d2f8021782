"""Calendar fields of event time, computed from epoch microseconds.

The arithmetic does not depend on the session time zone: a zone other than UTC is applied
with ``from_utc_timestamp``, which shifts the instant by that zone's offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def local_micros(ts: Column, tz: str = "UTC") -> Column:
    """Wall-clock microseconds since the epoch in ``tz``."""
    shifted = ts if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC") else F.from_utc_timestamp(ts, tz)
    return F.unix_micros(shifted)


def day_number(ts: Column, tz: str = "UTC") -> Column:
    """Days since 1970-01-01 of ``ts`` in ``tz``."""
    return F.floor(local_micros(ts, tz) / F.lit(_DAY_US)).cast("int")


def utc_day(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` in ``tz`` (UTC by default)."""
    return F.date_from_unix_date(day_number(ts, tz))


def hour_of_day(ts: Column, tz: str = "UTC") -> Column:
    """Hour 0-23 of ``ts`` in ``tz``."""
    return F.pmod(F.floor(local_micros(ts, tz) / F.lit(_HOUR_US)), F.lit(24)).cast("int")


def weekday_index(ts: Column, tz: str = "UTC") -> Column:
    """0 = Monday ... 6 = Sunday (1970-01-01 was a Thursday, index 3)."""
    return F.pmod(day_number(ts, tz) + F.lit(3), F.lit(7)).cast("int")


def is_weekend(ts: Column, tz: str = "UTC") -> Column:
    """1 on Saturday or Sunday, else 0."""
    return (weekday_index(ts, tz) >= 5).cast("int")


def is_business_hours(ts: Column, tz: str = "UTC", first_hour: int = 8, last_hour: int = 16) -> Column:
    """1 on Monday to Friday between ``first_hour`` and ``last_hour`` inclusive, else 0."""
    hour = hour_of_day(ts, tz)
    return ((weekday_index(ts, tz) < 5) & (hour >= first_hour) & (hour <= last_hour)).cast("int")
