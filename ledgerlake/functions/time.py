"""Timestamp helpers for timestamps without zone (the session runs in UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MICROS = 1_000_000


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp (read as UTC)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def minutes(n: float) -> int:
    return int(n * 60 * MICROS)


def hours(n: float) -> int:
    return int(n * 3600 * MICROS)
