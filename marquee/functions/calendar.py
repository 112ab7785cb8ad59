"""Calendar expressions over the fact's ``date_key`` and over dates.

The fact stores its sale day as ``date_key`` = days since 2013-12-31. Year
filters are turned into a literal ``date_key`` range, which Spark pushes into
the Parquet scan (row-group pruning) and, on the warehouse, prunes the
``sale_year`` partitions, instead of joining a calendar table per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import DATE_KEY_EPOCH

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_date(date_key: Column | str = "date_key") -> Column:
    """The calendar day of a ``date_key`` (1 is 2014-01-01)."""
    return F.date_add(F.lit(DATE_KEY_EPOCH), _col(date_key).cast("int"))


def sale_year(date_key: Column | str = "date_key") -> Column:
    """Calendar year of a ``date_key``'s day."""
    return F.year(sale_date(date_key))


def date_key_of(day: _dt.date) -> int:
    """The ``date_key`` of a calendar day."""
    return (day - DATE_KEY_EPOCH).days


def date_key_range(first_year: int, last_year: int) -> tuple[int, int]:
    """Inclusive ``date_key`` bounds of the calendar years first..last."""
    return (
        date_key_of(_dt.date(first_year, 1, 1)),
        date_key_of(_dt.date(last_year, 12, 31)),
    )


def in_years(first_year: int, last_year: int | None = None,
             date_key: Column | str = "date_key") -> Column:
    """Predicate: the sale day lies in calendar years first..last, both included.

    Written as a literal range on ``date_key`` so it reaches the scan as a
    pushed filter.
    """
    lo, hi = date_key_range(first_year, first_year if last_year is None else last_year)
    return _col(date_key).between(F.lit(lo), F.lit(hi))


def date_id(d: Column | str) -> Column:
    """The day as the integer YYYYMMDD."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def iso_year_week(d: Column | str) -> Column:
    """ISO week-based year * 100 + ISO week, e.g. 2018-12-31 -> 201901."""
    d = _col(d)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the day."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def month_name(d: Column | str) -> Column:
    """English full month name, January to December."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Three-letter English weekday name, Mon to Sun."""
    return F.date_format(_col(d), "EEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(d)) >= 5


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
