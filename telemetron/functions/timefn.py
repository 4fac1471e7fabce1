"""Time functions: epoch text to timestamps, calendar buckets, HTTP dates.

All of them assume the session time zone is UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Granularities that a rollup accepts, finest first.  The first six are the
# standard set that a default rollup run computes.
UNITS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")
STANDARD_UNITS = ("second", "minute", "hour", "day", "month", "year")

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC,
# the range a timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def check_units(units) -> tuple[str, ...]:
    """Validate granularity names, raising before any work is planned."""
    units = tuple(units)
    unknown = [u for u in units if u not in UNITS]
    if unknown:
        raise ValueError(f"unknown granularity {unknown}; expected some of {list(UNITS)}")
    if len(set(units)) != len(units):
        raise ValueError(f"granularity listed twice in {list(units)}")
    return units


def epoch_ms_to_timestamp(text: Column) -> Column:
    """Epoch milliseconds given as text (or a JSON number's text) to a timestamp.

    Only an optionally signed integer inside the representable years 1..9999
    converts; anything else ('abc', '', '1.7E12', overflow) gives null
    instead of failing the query.
    """
    ms = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def bucket_start(ts: Column, unit: str, zone: str | None = None) -> Column:
    """Start of the calendar ``unit`` holding ``ts``.

    With ``zone`` the bucket follows that zone's wall clock (daylight saving
    included) and the result is the instant of the local bucket start.
    Weeks start on Monday, quarters in January, April, July and October.
    """
    if zone is None or zone == "UTC":
        return F.date_trunc(unit, ts)
    local = F.from_utc_timestamp(ts, zone)
    return F.to_utc_timestamp(F.date_trunc(unit, local), zone)


def http_date(ts: Column) -> Column:
    """RFC 7231 date in GMT, e.g. 'Thu, 25 Dec 2025 00:00:00 GMT'."""
    return F.date_format(ts, "EEE, dd MMM yyyy HH:mm:ss 'GMT'")
