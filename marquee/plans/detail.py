"""Tables with one row per sale: net of refunds, and joined with all dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import iso_year_week, sale_date
from marquee.operators.dedupe import first_arrival
from marquee.operators.joins import star_join
from marquee.plans import dimensions
from marquee.schema import MONEY_SUM
from marquee.sources.star import Star


def _plus(a: str, b: str) -> Column:
    """Sum of two columns that ignores nulls; null when both are null."""
    return F.coalesce(F.col(a) + F.col(b), a, b)


def net_sales_after_refunds(star: Star) -> DataFrame:
    """One row per sale, with its linked refunds netted against it.

    A refund is netted when its link names a known sale that is not itself a
    linked refund; all other refunds stay as rows of their own, so the net sales
    still add up to the total of all sales. A sale counts once, by first arrival.
    """
    keys = ["transaction_id", "date_key", "customer_key", "movie_key", "cinema_key"]
    sales = first_arrival(star.fact.select(*keys, "loaded_at", "tickets_sold", "total_price"))
    refunds = star.refund_links.select("refund_transaction_id").where("refund_transaction_id is not null")
    # Links are few beside sales, so only they are checked against the stored ids.
    links = (star.refund_links.where("original_transaction_id is not null")
             .join(refunds.toDF("original_transaction_id"), "original_transaction_id", "left_anti"))
    known = (star.fact.select(F.col("transaction_id").alias("original_transaction_id"))
             .join(links, "original_transaction_id", "left_semi").distinct())
    links = links.join(known, "original_transaction_id").select(
        F.col("refund_transaction_id").alias("transaction_id"), "original_transaction_id").distinct()
    reversed_ = (sales.join(links, "transaction_id").groupBy("original_transaction_id").agg(
        F.count(F.lit(1)).alias("refund_count"), F.sum("tickets_sold").alias("__tickets"),
        F.sum("total_price").alias("__sales"))
        .withColumnRenamed("original_transaction_id", "transaction_id"))
    kept = sales.join(links, "transaction_id", "left_anti").join(reversed_, "transaction_id", "left")
    return kept.select(
        *keys, F.coalesce("refund_count", F.lit(0)).cast("bigint").alias("refund_count"),
        _plus("tickets_sold", "__tickets").cast("bigint").alias("net_tickets"),
        _plus("total_price", "__sales").cast(MONEY_SUM).alias("net_sales"))


def wide_sales_table(star: Star, as_of: _dt.date = dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Every sale (first arrival) with the attributes of its five dimensions.

    A key that is null or has no dimension row leaves that dimension's columns
    null; no sale is lost.
    """
    sale = ["paymethod", "is_online", "browser", "tickets_sold", "total_price"]
    day = sale_date("date_key")
    sales = first_arrival(star.fact.select(
        "transaction_id", "loaded_at", "date_key", "customer_key", "movie_key", "cinema_key",
        "promotion_key", "showing_key", *sale))
    # Customers and movies grow with the sales, so these joins may shuffle them. They come
    # first, while the rows are still narrow.
    out = star_join(sales, [
        (dimensions.customer_dimension_build(star.customer, as_of), "customer_key",
         ["customer_id", "gender", "age_group"]),
        (star.movie, "movie_key", ["title", "genre", "director"]),
        (dimensions.cinema_dimension_build(star.cinema), "cinema_key",
         ["cinema_name", "city", "state", "hall_size"]),
        (dimensions.promotion_dimension_build(star.promotion), "promotion_key", ["promotion_type"]),
        (dimensions.showing_dimension_build(star.showing), "showing_key", ["period"]),
    ], how="left")
    return out.select(
        "transaction_id", day.alias("sale_date"), iso_year_week(day).cast("int").alias("year_week"),
        "customer_id", "gender", "age_group", "title", "genre", "director", "cinema_name", "city",
        "state", "hall_size", "promotion_type", "period", *sale)


NET_SALES_AFTER_REFUNDS_SQL = """
WITH s AS (SELECT * FROM transaction_ft
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1),
l AS (SELECT DISTINCT refund_transaction_id AS id, original_transaction_id AS original
      FROM refund_links
      WHERE original_transaction_id IN (SELECT transaction_id FROM s)
        AND original_transaction_id NOT IN (SELECT refund_transaction_id FROM refund_links))
SELECT o.transaction_id, o.date_key, o.customer_key, o.movie_key, o.cinema_key,
       CAST(count(r.transaction_id) AS BIGINT) AS refund_count,
       CAST(CASE WHEN o.tickets_sold IS NULL THEN sum(r.tickets_sold)
                 ELSE o.tickets_sold + coalesce(sum(r.tickets_sold), 0) END AS BIGINT) AS net_tickets,
       CAST(CASE WHEN o.total_price IS NULL THEN sum(r.total_price)
                 ELSE o.total_price + coalesce(sum(r.total_price), 0) END AS DECIMAL(22,2)) AS net_sales
FROM s o LEFT JOIN l ON l.original = o.transaction_id LEFT JOIN s r ON r.transaction_id = l.id
WHERE o.transaction_id NOT IN (SELECT id FROM l)
GROUP BY o.transaction_id, o.date_key, o.customer_key, o.movie_key, o.cinema_key,
         o.tickets_sold, o.total_price
"""

WIDE_SALES_TABLE_SQL = f"""
WITH s AS (SELECT *, DATE '2013-12-31' + CAST(date_key AS INTEGER) AS sale_date FROM transaction_ft
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1)
SELECT s.transaction_id, s.sale_date, CAST(yearweek(s.sale_date) AS INTEGER) AS year_week,
       c.customer_id, c.gender, c.age_group, m.title, m.genre, m.director, h.cinema_name, h.city,
       h.state, h.hall_size, p.promotion_type, w.period, s.paymethod, s.is_online, s.browser,
       s.tickets_sold, s.total_price
FROM s
LEFT JOIN ({dimensions.CUSTOMER_DIMENSION_BUILD_SQL}) c ON c.customer_key = s.customer_key
LEFT JOIN movie_dt m ON m.movie_key = s.movie_key
LEFT JOIN ({dimensions.CINEMA_DIMENSION_BUILD_SQL}) h ON h.cinema_key = s.cinema_key
LEFT JOIN promotion_dt p ON p.promotion_key = s.promotion_key
LEFT JOIN ({dimensions.SHOWING_DIMENSION_BUILD_SQL}) w ON w.showing_key = s.showing_key
"""
