"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * MICROS))


def alive(write_ts: Column, at_ts: Column, ttl_seconds: int) -> Column:
    """True while ``at_ts < write_ts + ttl``: a write lives for ``ttl`` seconds."""
    return F.unix_micros(at_ts) < F.unix_micros(write_ts) + F.lit(int(ttl_seconds) * MICROS)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * MICROS)).cast("int"))


def window_start(ts: Column, width_seconds: int) -> Column:
    """Start of the ``[k*d, (k+1)*d)`` interval, counted from the epoch, holding ``ts``."""
    d = int(width_seconds) * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(d)).cast("long") * F.lit(d))


def instant(value) -> Column:
    """A timestamp literal from an ISO text (``Z`` or an offset) or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (delta.days * 86400 + delta.seconds) * MICROS + delta.microseconds
    return F.timestamp_micros(F.lit(us))
