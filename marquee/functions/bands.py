"""Derived attributes of the dimensions: ages, bands, periods and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.calendar import date_id


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(born: Column | str, at: Column | str) -> Column:
    """Completed calendar years between two days.

    (YYYYMMDD(at) - YYYYMMDD(born)) / 10000 truncated toward zero, so a
    29 February birthday is reached on 1 March. Null when either day is null.
    """
    diff = date_id(at) - date_id(born)
    return (diff / F.lit(10000)).cast("int")


def approx_age_years(born: Column | str, as_of: Column | str) -> Column:
    """Age as elapsed days floor-divided by 365 (the load-time age)."""
    return F.floor(F.datediff(_col(as_of), _col(born)) / F.lit(365)).cast("int")


def age_group(age: Column | str) -> Column:
    """Age band with inclusive upper bounds: 0-20, 21-30, 31-40, 41-50, 51+."""
    age = _col(age)
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age <= 20, "0-20")
        .when(age <= 30, "21-30")
        .when(age <= 40, "31-40")
        .when(age <= 50, "41-50")
        .otherwise("51+")
    )


def hall_size(capacity: Column | str) -> Column:
    """'Small' below 140 seats, 'Mid' below 240, otherwise 'Large'; null stays null."""
    cap = _col(capacity)
    return (
        F.when(cap.isNull(), F.lit(None).cast("string"))
        .when(cap < 140, "Small")
        .when(cap < 240, "Mid")
        .otherwise("Large")
    )


def day_period(hour: Column | str) -> Column:
    """'Morning' for hours 6-11, 'Afternoon' for 12-17, 'Night' otherwise."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.between(6, 11), "Morning")
        .when(h.between(12, 17), "Afternoon")
        .otherwise("Night")
    )


def time_of_day(hour: Column | str, minute: Column | str) -> Column:
    """Clock time 'HH:MM:00'."""
    return F.format_string("%02d:%02d:00", _col(hour), _col(minute))


def promotion_discount(kind: Column | str, pct: Column | str) -> Column:
    """0.00 for the promotion type 'None' (whatever is stored), else the stored value."""
    return (
        F.when(_col(kind) == F.lit("None"), F.lit(0).cast("decimal(5,2)"))
        .otherwise(_col(pct).cast("decimal(5,2)"))
    )


def promotion_description(kind: Column | str) -> Column:
    """The promotion type followed by ' promotion', case kept."""
    return F.concat(_col(kind), F.lit(" promotion"))
