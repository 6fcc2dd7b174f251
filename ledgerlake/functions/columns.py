"""Reusable Column expressions (all JVM-side built-ins)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F


def file_day(source_file: str | Column = "source_file") -> Column:
    """The date YYYYMMDD written in a feed file name, as a date."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.regexp_extract(c, r"(\d{8})", 1), "yyyyMMdd")


def load_time(source_file: str | Column = "source_file") -> Column:
    """A file's load time: midnight of the date in its name."""
    return F.to_timestamp_ntz(file_day(source_file))


def trans_day(col: str = "trans_date") -> Column:
    return F.to_date(F.col(col))


def fio(last: str = "last_name", first: str = "first_name", middle: str = "patronymic") -> Column:
    """Full name: surname, given name and patronymic joined by single spaces; null if a part is null."""
    return F.concat(F.col(last), F.lit(" "), F.col(first), F.lit(" "), F.col(middle))


def norm_city(col: str = "terminal_city") -> Column:
    """City compared without case or surrounding spaces."""
    return F.lower(F.trim(F.col(col)))


def day_start(day: Column) -> Column:
    """Midnight of a date as a timestamp without zone."""
    return F.to_timestamp_ntz(day)


def any_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs; nulls compare equal to nulls."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def null_safe_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def expiry_band(expiry: str | Column, low, cut, high) -> Column:
    """Which part of the accounts or clients a date puts them in: up to the end of the period, after it, or outside both bounds."""
    e = F.col(expiry) if isinstance(expiry, str) else expiry
    return (F.when((e >= F.lit(low)) & (e < F.lit(cut)), "before_cut")
            .when((e >= F.lit(cut)) & (e <= F.lit(high)), "from_cut").otherwise("default"))
