"""Time windows over event tables.

A rolling window of ``days`` covers ``[as_of - days, as_of)``.  Dates are UTC
calendar dates computed from epoch microseconds, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc(ts: datetime) -> datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def utc_date_of(ts: datetime) -> date:
    return utc(ts).date()


def day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def ts_lit(ts: datetime) -> Column:
    return F.lit(utc(ts))


def rolling(ts: Column, as_of: datetime, days: float) -> Column:
    """``as_of - days <= ts < as_of``."""
    return (ts >= ts_lit(utc(as_of) - timedelta(days=days))) & (ts < ts_lit(as_of))


def before(ts: Column, as_of: datetime) -> Column:
    return ts < ts_lit(as_of)


def on_day(ts: Column, d: date) -> Column:
    """Half-open range of one UTC calendar day."""
    start = day_start(d)
    return (ts >= ts_lit(start)) & (ts < ts_lit(start + timedelta(days=1)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def truncate_to_minute(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))
