"""Cutoffs and day arithmetic shared by every point-in-time operator.

A cutoff is a ``TIMESTAMP_NTZ``; a date used as a cutoff means its midnight.
Day counts are the floor of elapsed time in 24-hour units, so 23:00 to midnight
is 0 days (unlike ``datediff``) and negative spans round down (unlike
``timestampdiff(DAY)``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

DEFAULT_CUTOFF = "2025-12-31"


def parse_cutoff(value: str | dt.date | dt.datetime | None,
                 default: str = DEFAULT_CUTOFF) -> dt.datetime:
    """A cutoff as a naive datetime; a date or ``YYYY-MM-DD`` text means midnight."""
    if value is None:
        value = default
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text).replace(tzinfo=None)


def cutoff_literal(value: str | dt.date | dt.datetime | None) -> Column:
    """A cutoff as a ``TIMESTAMP_NTZ`` literal column."""
    return F.lit(parse_cutoff(value).isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(col: Column | str) -> Column:
    """Midnight of the day of a date or timestamp, as ``TIMESTAMP_NTZ``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def minus_days(ts: Column, days: int) -> Column:
    return ts - F.expr(f"INTERVAL {int(days)} DAYS")


def plus_days(ts: Column, days: int) -> Column:
    return ts + F.expr(f"INTERVAL {int(days)} DAYS")


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    q0 = F.floor(numerator / F.lit(float(divisor))).cast("long")
    d = F.lit(divisor).cast("long")
    return (F.when(q0 * d > numerator, q0 - 1)
            .when((q0 + 1) * d <= numerator, q0 + 1)
            .otherwise(q0))


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def days_between(start: Column, end: Column) -> Column:
    """floor((end − start) / 24 h) as BIGINT; NULL when either side is NULL."""
    return floor_div(micros_between(start, end), DAY_MICROS)
