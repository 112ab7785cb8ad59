"""Sales analytics over the star: breakdowns, growth, series and cubes.

Plans pre-aggregate the fact on the dimension key (and the period) before
joining a dimension, so joins and shuffles carry at most one row per key and
period per task, however large or skewed the fact is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.bands import age_group, age_years, day_period, hall_size
from marquee.functions.calendar import is_weekend, sale_date, sale_year
from marquee.operators.ranking import rank_overall, rank_within, top_n_per_group
from marquee.operators.series import exponential_smoothing, moving_average, weekly_totals
from marquee.schema import MONEY_SUM
from marquee.sources.star import Star

_DAY = "(DATE '2013-12-31' + CAST(f.date_key AS INTEGER))"


def _totals(count: bool = True, tickets: bool = True, sales: bool = True) -> list:
    out = []
    if count:
        out.append(F.count(F.lit(1)).alias("__n"))
    if tickets:
        out.append(F.sum("tickets_sold").alias("__t"))
    if sales:
        out.append(F.sum("total_price").alias("__s"))
    return out


def _final(count: bool = True, tickets: bool = True, sales: bool = True,
           names: tuple[str, str, str] = ("txn_count", "tickets", "total_sales")) -> list:
    out = []
    if count:
        out.append(F.sum("__n").cast("bigint").alias(names[0]))
    if tickets:
        out.append(F.sum("__t").cast("bigint").alias(names[1]))
    if sales:
        out.append(F.sum("__s").cast(MONEY_SUM).alias(names[2]))
    return out


def sales_by_age_band_at_purchase(star: Star) -> DataFrame:
    """Transactions, tickets and sales per calendar year and the customer's age
    band on the purchase day (completed years; negative ages fall in 0-20)."""
    day = sale_date("date_key")
    # The band depends only on (customer, day): reduce the fact to that grain
    # before the customer join, so a heavy customer never skews it.
    sales = star.fact.groupBy("customer_key", "date_key").agg(*_totals())
    joined = sales.join(star.customer.select("customer_key", "dob")
                        .where(F.col("dob").isNotNull()), "customer_key")
    return joined.groupBy(
        F.year(day).alias("sale_year"), age_group(age_years("dob", day)).alias("age_band")
    ).agg(*_final())


SALES_BY_AGE_BAND_AT_PURCHASE_SQL = f"""
WITH a AS (
  SELECT year({_DAY}) AS sale_year,
    trunc(((year({_DAY}) * 10000 + month({_DAY}) * 100 + day({_DAY}))
      - (year(c.dob) * 10000 + month(c.dob) * 100 + day(c.dob))) / 10000) AS age,
    f.tickets_sold, f.total_price
  FROM transaction_ft f JOIN customer_dt c ON c.customer_key = f.customer_key
  WHERE c.dob IS NOT NULL)
SELECT CAST(sale_year AS INTEGER) AS sale_year,
  CASE WHEN age <= 20 THEN '0-20' WHEN age <= 30 THEN '21-30' WHEN age <= 40 THEN '31-40'
       WHEN age <= 50 THEN '41-50' ELSE '51+' END AS age_band,
  CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(tickets_sold) AS BIGINT) AS tickets,
  CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales
FROM a GROUP BY 1, 2
"""


def city_weekly_sales(star: Star) -> DataFrame:
    """Transactions, tickets and sales per cinema city and ISO week, all years."""
    pre = weekly_totals(star.fact, ["cinema_key"], name="__s", counts=True)
    pre = pre.withColumnRenamed("txn_count", "__n").withColumnRenamed("tickets", "__t")
    joined = pre.join(star.cinema.select("cinema_key", "city"), "cinema_key")
    return joined.groupBy("city", "year_week").agg(
        F.min("week_start_date").alias("week_start_date"), *_final(
            names=("txn_count", "tickets", "week_sales")))


_CITY_WEEKS_SQL = f"""
  SELECT c.city, CAST(yearweek({_DAY}) AS INTEGER) AS year_week,
         min(date_trunc('week', {_DAY}))::DATE AS week_start_date,
         CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(f.tickets_sold) AS BIGINT) AS tickets,
         CAST(sum(f.total_price) AS DECIMAL(22,2)) AS week_sales
  FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key
  GROUP BY 1, 2"""

CITY_WEEKLY_SALES_SQL = _CITY_WEEKS_SQL


def city_weekly_moving_avg(star: Star, weeks: int = 4) -> DataFrame:
    """Each city's weekly sales with the trailing mean over up to ``weeks``
    week rows of that city (missing weeks skipped)."""
    weekly = city_weekly_sales(star).select("city", "year_week", "week_sales")
    return moving_average(weekly, "year_week", "week_sales", weeks, keys=["city"], name="ma")


CITY_WEEKLY_MOVING_AVG_SQL = f"""
WITH w AS ({_CITY_WEEKS_SQL})
SELECT city, year_week, week_sales,
  CAST(sum(week_sales) OVER (PARTITION BY city ORDER BY year_week
                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DOUBLE)
  / count(week_sales) OVER (PARTITION BY city ORDER BY year_week
                            ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma
FROM w
"""


def weekly_sales_exponential_smoothing(star: Star, alpha: float = 0.3) -> DataFrame:
    """Each city's weekly sales with exponential smoothing in week order."""
    weekly = city_weekly_sales(star).select("city", "year_week", "week_sales")
    out = exponential_smoothing(weekly, ["city"], "year_week", "week_sales", alpha)
    return out.select("city", "year_week", "week_sales", "smoothed")


def monthly_sales_by_genre(star: Star) -> DataFrame:
    """Transactions, tickets and sales per calendar month and movie genre."""
    day = sale_date("date_key")
    pre = star.fact.groupBy("movie_key", F.year(day).alias("sale_year"),
                            F.month(day).alias("sale_month")).agg(*_totals())
    joined = pre.join(star.movie.select("movie_key", "genre"), "movie_key")
    return joined.groupBy("sale_year", "sale_month", "genre").agg(*_final())


MONTHLY_SALES_BY_GENRE_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS sale_year, CAST(month({_DAY}) AS INTEGER) AS sale_month,
       m.genre, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(f.tickets_sold) AS BIGINT) AS tickets,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_sales
FROM transaction_ft f JOIN movie_dt m ON m.movie_key = f.movie_key
GROUP BY 1, 2, 3
"""


def top_directors_by_year(star: Star, n: int = 5) -> DataFrame:
    """Per calendar year, the directors holding the n highest distinct sales
    totals; ties kept, null totals first."""
    pre = star.fact.groupBy("movie_key", sale_year().alias("sale_year")).agg(
        F.sum("total_price").alias("__s"))
    joined = pre.join(star.movie.select("movie_key", "director"), "movie_key")
    totals = joined.groupBy("sale_year", "director").agg(
        F.sum("__s").cast(MONEY_SUM).alias("total_sales"))
    return top_n_per_group(totals, ["sale_year"], "total_sales", n, "director_rank")


TOP_DIRECTORS_BY_YEAR_SQL = f"""
WITH s AS (
  SELECT CAST(year({_DAY}) AS INTEGER) AS sale_year, m.director,
         CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_sales
  FROM transaction_ft f JOIN movie_dt m ON m.movie_key = f.movie_key GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY sale_year ORDER BY total_sales DESC NULLS FIRST)
                     AS BIGINT) AS director_rank FROM s)
SELECT * FROM r WHERE director_rank <= 5
"""


def promotion_type_effect(star: Star) -> DataFrame:
    """Volume and price per ticket per promotion type, and for sales without a
    promotion (the null type). Keys without a promotion row drop out."""
    pre = star.fact.groupBy("promotion_key").agg(*_totals())
    promoted = pre.where(F.col("promotion_key").isNotNull()).join(
        star.promotion.select("promotion_key", "promotion_type"), "promotion_key")
    plain = pre.where(F.col("promotion_key").isNull()).withColumn(
        "promotion_type", F.lit(None).cast("string"))
    both = promoted.unionByName(plain)
    out = both.groupBy("promotion_type").agg(*_final())
    return out.withColumn(
        "price_per_ticket",
        F.when(F.col("tickets") != 0,
               F.col("total_sales").cast("double") / F.col("tickets").cast("double")))


PROMOTION_TYPE_EFFECT_SQL = """
WITH j AS (
  SELECT p.promotion_type, f.tickets_sold, f.total_price FROM transaction_ft f
  JOIN promotion_dt p ON p.promotion_key = f.promotion_key
  UNION ALL
  SELECT NULL, tickets_sold, total_price FROM transaction_ft WHERE promotion_key IS NULL),
g AS (SELECT promotion_type, CAST(count(*) AS BIGINT) AS txn_count,
             CAST(sum(tickets_sold) AS BIGINT) AS tickets,
             CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales FROM j GROUP BY 1)
SELECT *, CASE WHEN tickets <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(tickets AS DOUBLE) END
  AS price_per_ticket FROM g
"""


def online_share_by_city_year(star: Star) -> DataFrame:
    """Share of transactions bought online per cinema city and calendar year."""
    pre = star.fact.groupBy("cinema_key", sale_year().alias("sale_year")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.col("is_online").cast("int")).alias("__o"))
    joined = pre.join(star.cinema.select("cinema_key", "city"), "cinema_key")
    out = joined.groupBy("city", "sale_year").agg(
        F.sum("__n").cast("bigint").alias("txn_count"),
        F.coalesce(F.sum("__o"), F.lit(0)).cast("bigint").alias("online_count"))
    return out.withColumn("online_share",
                          F.col("online_count").cast("double") / F.col("txn_count"))


ONLINE_SHARE_BY_CITY_YEAR_SQL = f"""
SELECT c.city, CAST(year({_DAY}) AS INTEGER) AS sale_year, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE f.is_online) AS BIGINT) AS online_count,
       CAST(count(*) FILTER (WHERE f.is_online) AS DOUBLE) / count(*) AS online_share
FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key GROUP BY 1, 2
"""


def paymethod_mix_by_channel(star: Star) -> DataFrame:
    """Payment methods as recorded, with their share inside each channel."""
    counts = star.fact.groupBy("is_online", "paymethod").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"))
    return counts.withColumn(
        "share", F.col("txn_count") / F.sum("txn_count").over(Window.partitionBy("is_online")))


PAYMETHOD_MIX_BY_CHANNEL_SQL = """
SELECT is_online, paymethod, CAST(count(*) AS BIGINT) AS txn_count,
       count(*) / sum(count(*)) OVER (PARTITION BY is_online) AS share
FROM transaction_ft GROUP BY 1, 2
"""


def sales_by_day_period(star: Star) -> DataFrame:
    """Sales by part of day of the show slot and weekend versus weekday."""
    pre = star.fact.groupBy("showing_key", is_weekend(sale_date("date_key")).alias("is_weekend")
                            ).agg(*_totals(), F.sum(F.col("is_online").cast("int")).alias("__o"))
    joined = pre.join(star.showing.select("showing_key", day_period("hour").alias("period")),
                      "showing_key")
    out = joined.groupBy("period", "is_weekend").agg(
        *_final(), F.coalesce(F.sum("__o"), F.lit(0)).alias("__online"))
    return out.withColumn("online_share", F.col("__online").cast("double") / F.col("txn_count")
                          ).drop("__online")


SALES_BY_DAY_PERIOD_SQL = f"""
SELECT CASE WHEN s.hour BETWEEN 6 AND 11 THEN 'Morning' WHEN s.hour BETWEEN 12 AND 17
            THEN 'Afternoon' ELSE 'Night' END AS period,
       isodow({_DAY}) >= 6 AS is_weekend,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(f.tickets_sold) AS BIGINT) AS tickets,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(*) FILTER (WHERE f.is_online) AS DOUBLE) / count(*) AS online_share
FROM transaction_ft f JOIN showing_dt s ON s.showing_key = f.showing_key GROUP BY 1, 2
"""


def cinema_yoy_growth(star: Star) -> DataFrame:
    """Each cinema's yearly sales next to its previous calendar year's, with
    the growth rate (null without a previous year or when it was zero)."""
    yearly = (star.fact.groupBy("cinema_key", sale_year().alias("sale_year"))
              .agg(F.sum("total_price").cast(MONEY_SUM).alias("total_sales"))
              .join(star.cinema.select("cinema_key", "cinema_name"), "cinema_key"))
    prev = yearly.select("cinema_key", (F.col("sale_year") + 1).alias("sale_year"),
                         F.col("total_sales").alias("prev_year_sales"))
    out = yearly.join(prev, ["cinema_key", "sale_year"], "left")
    growth = F.when(F.col("prev_year_sales") != 0,
                    F.col("total_sales").cast("double") / F.col("prev_year_sales").cast("double")
                    - F.lit(1.0))
    return out.select("cinema_key", "sale_year", "cinema_name", "total_sales",
                      "prev_year_sales", growth.alias("growth"))


CINEMA_YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT f.cinema_key, CAST(year({_DAY}) AS INTEGER) AS sale_year, c.cinema_name,
         CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_sales
  FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key GROUP BY 1, 2, 3)
SELECT y.cinema_key, y.sale_year, y.cinema_name, y.total_sales, p.total_sales AS prev_year_sales,
       CASE WHEN p.total_sales <> 0
            THEN CAST(y.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) - 1.0 END AS growth
FROM y LEFT JOIN y p ON p.cinema_key = y.cinema_key AND p.sale_year = y.sale_year - 1
"""


def movie_sales_after_release(star: Star) -> DataFrame:
    """Per movie: sales before release, in its first 28 days and afterwards
    (0.00 where no amount falls in the range)."""
    pre = star.fact.groupBy("movie_key", "date_key").agg(F.sum("total_price").alias("__s"))
    joined = pre.join(star.movie.select("movie_key", "title", "release_date"), "movie_key")
    offset = F.datediff(sale_date("date_key"), F.col("release_date"))

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("__s"))), F.lit(0)).cast(MONEY_SUM)

    return joined.groupBy("movie_key", "title").agg(
        part(offset < 0).alias("pre_release_sales"),
        part(offset.between(0, 27)).alias("opening_sales"),
        part(offset >= 28).alias("later_sales"))


MOVIE_SALES_AFTER_RELEASE_SQL = f"""
WITH j AS (SELECT f.movie_key, m.title, {_DAY} - m.release_date AS off, f.total_price
           FROM transaction_ft f JOIN movie_dt m ON m.movie_key = f.movie_key)
SELECT movie_key, title,
  CAST(coalesce(sum(total_price) FILTER (WHERE off < 0), 0) AS DECIMAL(22,2)) AS pre_release_sales,
  CAST(coalesce(sum(total_price) FILTER (WHERE off BETWEEN 0 AND 27), 0) AS DECIMAL(22,2))
    AS opening_sales,
  CAST(coalesce(sum(total_price) FILTER (WHERE off >= 28), 0) AS DECIMAL(22,2)) AS later_sales
FROM j GROUP BY 1, 2
"""


def hall_size_ticket_totals(star: Star) -> DataFrame:
    """Tickets and transactions per hall size band and calendar year."""
    pre = star.fact.groupBy("cinema_key", sale_year().alias("sale_year")).agg(
        *_totals(sales=False))
    joined = pre.join(star.cinema.select("cinema_key", hall_size("hall_capacity")
                                         .alias("hall_size")), "cinema_key")
    return joined.groupBy("hall_size", "sale_year").agg(*_final(sales=False))


HALL_SIZE_TICKET_TOTALS_SQL = f"""
SELECT CASE WHEN c.hall_capacity IS NULL THEN NULL WHEN c.hall_capacity < 140 THEN 'Small'
            WHEN c.hall_capacity < 240 THEN 'Mid' ELSE 'Large' END AS hall_size,
       CAST(year({_DAY}) AS INTEGER) AS sale_year,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(f.tickets_sold) AS BIGINT) AS tickets
FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key GROUP BY 1, 2
"""


def genre_rank_by_city(star: Star) -> DataFrame:
    """Genres ranked inside each cinema city by tickets sold, all years; ties
    leave gaps and a null total ranks first."""
    pre = (star.fact.select("cinema_key", "movie_key", "tickets_sold")
           .join(star.cinema.select("cinema_key", "city"), "cinema_key")
           .groupBy("city", "movie_key").agg(F.sum("tickets_sold").alias("__t")))
    totals = pre.join(star.movie.select("movie_key", "genre"), "movie_key").groupBy("city", "genre").agg(F.sum("__t").cast("bigint").alias("tickets"))
    return rank_within(totals, ["city"], "tickets", "genre_rank")


GENRE_RANK_BY_CITY_SQL = """
WITH s AS (
  SELECT c.city, m.genre, CAST(sum(f.tickets_sold) AS BIGINT) AS tickets
  FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key
  JOIN movie_dt m ON m.movie_key = f.movie_key GROUP BY 1, 2)
SELECT city, genre, tickets,
  CAST(rank() OVER (PARTITION BY city ORDER BY tickets DESC NULLS FIRST) AS BIGINT) AS genre_rank
FROM s
"""


def weekly_sales_year_over_year(star: Star) -> DataFrame:
    """Each ISO week's sales next to the same week number of the previous ISO
    year, with the relative change."""
    weekly = weekly_totals(star.fact).select(
        "year_week", F.col("week_sales").cast(MONEY_SUM).alias("week_sales"))
    prev = weekly.select((F.col("year_week") + 100).alias("year_week"),
                         F.col("week_sales").alias("prev_year_sales"))
    out = weekly.join(prev, "year_week", "left")
    change = F.when(F.col("prev_year_sales") != 0,
                    F.col("week_sales").cast("double") / F.col("prev_year_sales").cast("double")
                    - F.lit(1.0))
    return out.select("year_week", "week_sales", "prev_year_sales", change.alias("change"))


WEEKLY_SALES_YEAR_OVER_YEAR_SQL = f"""
WITH w AS (SELECT CAST(yearweek({_DAY}) AS INTEGER) AS year_week,
                  CAST(sum(f.total_price) AS DECIMAL(22,2)) AS week_sales
           FROM transaction_ft f GROUP BY 1)
SELECT w.year_week, w.week_sales, p.week_sales AS prev_year_sales,
       CASE WHEN p.week_sales <> 0
            THEN CAST(w.week_sales AS DOUBLE) / CAST(p.week_sales AS DOUBLE) - 1.0 END AS change
FROM w LEFT JOIN w p ON p.year_week = w.year_week - 100
"""


def sales_cube_city_genre_year(star: Star) -> DataFrame:
    """Sales totals over every subset of {city, genre, sale_year}, subtotals
    and the grand total included (null means 'all').

    The cube's eight-fold expansion runs on the totals per (city, genre,
    year), never on raw fact rows.
    """
    joined = (star.fact.join(star.cinema.select("cinema_key", "city"), "cinema_key")
              .join(star.movie.select("movie_key", "genre"), "movie_key"))
    pre = joined.groupBy("city", "genre", sale_year().alias("sale_year")).agg(*_totals())
    return pre.cube("city", "genre", "sale_year").agg(*_final())


SALES_CUBE_CITY_GENRE_YEAR_SQL = f"""
WITH j AS (
  SELECT c.city, m.genre, CAST(year({_DAY}) AS INTEGER) AS sale_year, f.tickets_sold, f.total_price
  FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key
  JOIN movie_dt m ON m.movie_key = f.movie_key)
SELECT city, genre, sale_year,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(tickets_sold) AS BIGINT) AS tickets,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales
FROM j GROUP BY CUBE (city, genre, sale_year)
"""


WEEKLY_SALES_EXPONENTIAL_SMOOTHING_SQL = f"""
WITH RECURSIVE w AS (
  SELECT city, year_week, week_sales,
         row_number() OVER (PARTITION BY city ORDER BY year_week) AS rn
  FROM ({_CITY_WEEKS_SQL})),
s AS (
  SELECT city, rn, year_week, week_sales, CAST(week_sales AS DOUBLE) AS smoothed
  FROM w WHERE rn = 1
  UNION ALL
  SELECT w.city, w.rn, w.year_week, w.week_sales,
    CASE WHEN w.week_sales IS NULL THEN s.smoothed
         WHEN s.smoothed IS NULL THEN CAST(w.week_sales AS DOUBLE)
         ELSE 0.3 * CAST(w.week_sales AS DOUBLE) + 0.7 * s.smoothed END
  FROM s JOIN w ON w.city = s.city AND w.rn = s.rn + 1)
SELECT city, year_week, week_sales, smoothed FROM s
"""


def cast_member_sales_rank(star: Star) -> DataFrame:
    """People in the movies' casts, ranked by the sales of the movies they appear in.

    Sales are summed per movie before the casts are listed, so a large cast
    never multiplies sale rows. The ranking works on ranges of totals.
    """
    per_movie = star.fact.groupBy("movie_key").agg(
        F.sum("tickets_sold").alias("tickets"), F.sum("total_price").alias("total_sales"))
    names = F.array_distinct(F.transform(F.split("movie_cast", ","), lambda name: F.trim(name)))
    members = star.movie.select("movie_key", F.explode(names).alias("cast_member")).where("cast_member <> ''")
    totals = per_movie.join(members, "movie_key").groupBy("cast_member").agg(
        F.count_distinct("movie_key").alias("movie_count"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("total_sales").cast(MONEY_SUM).alias("total_sales"))
    return rank_overall(totals, "total_sales", "sales_rank")


CAST_MEMBER_SALES_RANK_SQL = """
WITH c AS (SELECT DISTINCT movie_key, trim(name, ' ') AS cast_member
           FROM (SELECT movie_key, unnest(string_split(movie_cast, ',')) AS name FROM movie_dt)
           WHERE trim(name, ' ') <> ''),
t AS (SELECT cast_member, count(DISTINCT movie_key) AS movie_count,
             CAST(sum(tickets_sold) AS BIGINT) AS tickets, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales
      FROM transaction_ft JOIN c USING (movie_key) GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS BIGINT) AS sales_rank FROM t
"""
