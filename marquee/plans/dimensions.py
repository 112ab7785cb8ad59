"""Calendar and dimension builds: raw rows in, warehouse dimensions out.

Each build is a single projection over its input, so it runs as one map-only
stage at any size; the calendar is exploded from one row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.bands import (
    age_group, age_years, approx_age_years, day_period, hall_size, promotion_description,
    promotion_discount,
)
from marquee.functions.calendar import (
    date_id, day_name, is_weekend, iso_year_week, month_name, sale_date, week_start,
)
from marquee.functions.text import single_line
from marquee.operators.keys import dense_keys
from marquee.schema import CALENDAR_END, CALENDAR_START
from marquee.sources.star import Star

DEFAULT_AS_OF = _dt.date(2026, 12, 31)


def calendar_rows(days: DataFrame, start: _dt.date) -> DataFrame:
    """The eleven calendar attributes of a column ``full_date`` of days, keyed
    by ``date_key`` = days since ``start`` + 1."""
    d = F.col("full_date")
    return days.select(
        (F.datediff(d, F.lit(start)) + 1).cast("bigint").alias("date_key"),
        date_id(d).cast("int").alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("week_of_year"),
        week_start(d).alias("week_start_date"),
        iso_year_week(d).alias("year_week"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def calendar_dimension(spark: SparkSession, fact: DataFrame | None = None,
                       start: _dt.date = CALENDAR_START,
                       end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end, both included, with surrogate key and
    calendar attributes (ISO weeks included).

    With a fact, the end moves later if needed so every fact ``date_key``
    has its day. The day list is exploded from one aggregate row, so the
    calendar never passes through the driver.
    """
    if fact is None:
        last = F.lit(end)
        seed = spark.range(1)
    else:
        seed = fact.agg(F.max("date_key").alias("__max_key"))
        reach = F.date_add(F.lit(start), (F.coalesce(F.col("__max_key"), F.lit(0)) - 1).cast("int"))
        last = F.greatest(F.lit(end), reach)
    days = seed.select(F.explode(F.sequence(F.lit(start), last)).alias("full_date"))
    return calendar_rows(days, start)


def customer_dimension_build(customer: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers with one-line addresses and the age band as of ``as_of``.

    The band uses elapsed days / 365 (load-time age); a null birth date gives
    a null band. Repeated natural keys are kept.
    """
    return customer.select(
        "customer_key", "customer_id", "name", "dob",
        single_line("address").alias("address"),
        "gender",
        age_group(approx_age_years("dob", F.lit(as_of))).alias("age_group"),
    )


def cinema_dimension_build(cinema: DataFrame) -> DataFrame:
    """Cinemas with a hall size band from the seat capacity."""
    return cinema.select(
        "cinema_key", "cinema_id", "cinema_name", "city", "state", "hall_capacity",
        hall_size("hall_capacity").alias("hall_size"), "address")


def promotion_dimension_build(promotion: DataFrame) -> DataFrame:
    """Promotions with a description and a discount of 0.00 for the type 'None'."""
    return promotion.select(
        "promotion_key", "promotion_id", "promotion_type",
        promotion_description("promotion_type").alias("description"),
        promotion_discount("promotion_type", "discount").alias("discount"))


def showing_dimension_build(showing: DataFrame) -> DataFrame:
    """Show slots with the part of day of their hour."""
    return showing.select("showing_key", "showing_id", "show_date", "show_time", "hour",
                          day_period("hour").alias("period"))


def age_at_purchase(star: Star) -> DataFrame:
    """Every sale of a known customer with the customer's completed age in
    years on the sale day (null when the birth date is null)."""
    day = sale_date("date_key")
    sales = star.fact.select("transaction_id", "loaded_at", "customer_key", "date_key")
    joined = sales.join(star.customer.select("customer_key", "dob"), "customer_key")
    return joined.select("transaction_id", "loaded_at", "customer_key",
                         day.alias("sale_date"),
                         age_years("dob", day).alias("age_years"))


def assign_surrogate_keys(star: Star) -> DataFrame:
    """A dense key 1..m for every distinct customer natural key, repeatably."""
    return dense_keys(star.customer, "customer_id", "new_key")


def table_counts(star: Star, calendar: DataFrame | None = None) -> DataFrame:
    """One audit row with the row count of each of the seven star tables.

    Without a calendar table the date count is that of the default calendar.
    Each count is a global aggregate (one row even when empty); the seven
    rows are folded into one row by a final aggregate, not a cross join.
    """
    spark = star.fact.sparkSession
    if calendar is None:
        calendar = calendar_dimension(spark)
    parts = [("date_rows", calendar), ("customer_rows", star.customer),
             ("movie_rows", star.movie), ("cinema_rows", star.cinema),
             ("promo_rows", star.promotion), ("showing_rows", star.showing),
             ("fact_rows", star.fact)]
    counted = None
    for name, df in parts:
        one = df.select(F.lit(1).alias("__one")).agg(F.count("__one").alias("n")).select(
            F.lit(name).alias("t"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[
        F.coalesce(F.sum(F.when(F.col("t") == name, F.col("n"))), F.lit(0)).cast("bigint")
        .alias(name) for name, _ in parts])


CALENDAR_DIMENSION_SQL = """
WITH d AS (
  SELECT unnest(generate_series(DATE '2014-01-01',
           greatest(DATE '2026-12-31',
                    DATE '2014-01-01' + CAST((SELECT max(date_key) FROM transaction_ft) - 1 AS INTEGER)),
           INTERVAL 1 DAY))::DATE AS full_date)
SELECT CAST(full_date - DATE '2014-01-01' + 1 AS BIGINT) AS date_key,
       CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id,
       full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(year(full_date) AS INTEGER) AS year,
       CAST(week(full_date) AS INTEGER) AS week_of_year,
       date_trunc('week', full_date)::DATE AS week_start_date,
       CAST(yearweek(full_date) AS INTEGER) AS year_week,
       strftime(full_date, '%a') AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend
FROM d
"""

CUSTOMER_DIMENSION_BUILD_SQL = """
SELECT customer_key, customer_id, name, dob, replace(address, chr(10), ', ') AS address, gender,
  CASE WHEN dob IS NULL THEN NULL
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 20 THEN '0-20'
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 30 THEN '21-30'
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 40 THEN '31-40'
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 50 THEN '41-50'
       ELSE '51+' END AS age_group
FROM customer_dt
"""

CINEMA_DIMENSION_BUILD_SQL = """
SELECT cinema_key, cinema_id, cinema_name, city, state, hall_capacity,
  CASE WHEN hall_capacity IS NULL THEN NULL WHEN hall_capacity < 140 THEN 'Small'
       WHEN hall_capacity < 240 THEN 'Mid' ELSE 'Large' END AS hall_size,
  address
FROM cinema_dt
"""

PROMOTION_DIMENSION_BUILD_SQL = """
SELECT promotion_key, promotion_id, promotion_type, promotion_type || ' promotion' AS description,
  CASE WHEN promotion_type = 'None' THEN CAST(0 AS DECIMAL(5,2)) ELSE discount END AS discount
FROM promotion_dt
"""

SHOWING_DIMENSION_BUILD_SQL = """
SELECT showing_key, showing_id, show_date, show_time, hour,
  CASE WHEN hour BETWEEN 6 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 17 THEN 'Afternoon'
       ELSE 'Night' END AS period
FROM showing_dt
"""

AGE_AT_PURCHASE_SQL = """
SELECT f.transaction_id, f.loaded_at, f.customer_key,
       DATE '2013-12-31' + CAST(f.date_key AS INTEGER) AS sale_date,
       CAST(trunc(((year(s) * 10000 + month(s) * 100 + day(s))
                  - (year(c.dob) * 10000 + month(c.dob) * 100 + day(c.dob))) / 10000) AS INTEGER)
         AS age_years
FROM transaction_ft f JOIN customer_dt c ON c.customer_key = f.customer_key,
     LATERAL (SELECT DATE '2013-12-31' + CAST(f.date_key AS INTEGER) AS s)
"""

TABLE_COUNTS_SQL = """
SELECT CAST(4748 AS BIGINT) AS date_rows,
  (SELECT count(*) FROM customer_dt) AS customer_rows,
  (SELECT count(*) FROM movie_dt) AS movie_rows,
  (SELECT count(*) FROM cinema_dt) AS cinema_rows,
  (SELECT count(*) FROM promotion_dt) AS promo_rows,
  (SELECT count(*) FROM showing_dt) AS showing_rows,
  (SELECT count(*) FROM transaction_ft) AS fact_rows
"""
