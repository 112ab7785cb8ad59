"""Column functions: calendar, bands and canonical spellings on edge values."""

from __future__ import annotations

import datetime as dt

from marquee.functions import bands, calendar


def test_iso_weeks_and_week_starts(spark):
    days = [dt.date(2014, 1, 1), dt.date(2016, 1, 3), dt.date(2018, 12, 31),
            dt.date(2020, 12, 31), dt.date(2021, 1, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        calendar.iso_year_week("d").alias("yw"), calendar.week_start("d").alias("ws"),
        calendar.day_name("d").alias("dn"), calendar.is_weekend("d").alias("we"))
    rows = df.collect()
    assert [r.yw for r in rows] == [201401, 201553, 201901, 202053, 202053]
    assert [r.ws for r in rows] == [dt.date(2013, 12, 30), dt.date(2015, 12, 28),
                                    dt.date(2018, 12, 31), dt.date(2020, 12, 28),
                                    dt.date(2020, 12, 28)]
    assert [r.dn for r in rows] == ["Wed", "Sun", "Mon", "Thu", "Sun"]
    assert [r.we for r in rows] == [False, True, False, False, True]


def test_sale_day_and_utc_date(spark):
    df = spark.createDataFrame([(1, dt.datetime(2014, 1, 1, 23, 59, 59))],
                               "k bigint, ts timestamp")
    r = df.select(calendar.sale_date("k").alias("d"), calendar.utc_date("ts").alias("u")).first()
    assert r.d == dt.date(2014, 1, 1) and r.u == dt.date(2014, 1, 1)
    assert calendar.date_key_range(2014, 2014) == (1, 365)


def test_bands_on_boundaries(spark):
    df = spark.createDataFrame([(a,) for a in [20, 21, 40, 41, 50, 51, -3, None]], "a int")
    assert [r[0] for r in df.select(bands.age_group("a")).collect()] == [
        "0-20", "21-30", "31-40", "41-50", "41-50", "51+", "0-20", None]
    caps = spark.createDataFrame([(c,) for c in [139, 140, 239, 240, None]], "c int")
    assert [r[0] for r in caps.select(bands.hall_size("c")).collect()] == [
        "Small", "Mid", "Mid", "Large", None]
    hours = spark.createDataFrame([(h,) for h in [5, 6, 11, 12, 17, 18]], "h int")
    assert [r[0] for r in hours.select(bands.day_period("h")).collect()] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Night"]


def test_two_ages_differ(spark):
    df = spark.createDataFrame([(dt.date(1978, 6, 15), dt.date(2018, 6, 10))], "b date, a date")
    r = df.select(bands.age_years("b", "a").alias("exact"),
                  bands.approx_age_years("b", "a").alias("approx")).first()
    assert (r.exact, r.approx) == (39, 40)
