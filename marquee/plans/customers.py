"""Customer analytics: spend, repeat buying, cohorts and top spenders.

A customer is a natural key (customer_id): rows loaded under two surrogate
keys of one customer count as one customer. The fact is reduced on
customer_key first, then mapped to customer_id through a join with the
customer dimension (a shuffle join at scale, whose skewed keys adaptive
execution splits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import sale_date, sale_year
from marquee.operators.dedupe import first_arrival
from marquee.operators.ranking import top_n_per_group
from marquee.schema import MONEY_SUM
from marquee.sources.star import Star

_DAY = "(DATE '2013-12-31' + CAST(f.date_key AS INTEGER))"


def _ids(star: Star) -> DataFrame:
    return star.customer.select("customer_key", "customer_id")


def top_customers_by_city(star: Star, n: int = 10) -> DataFrame:
    """Per cinema city, the customers holding the n highest distinct spending
    totals at that city's cinemas; ties kept, null totals first."""
    pre = (star.fact.select("cinema_key", "customer_key", "total_price")
           .join(star.cinema.select("cinema_key", "city"), "cinema_key")
           .groupBy("city", "customer_key").agg(F.sum("total_price").alias("__s")))
    totals = pre.join(_ids(star), "customer_key").groupBy("city", "customer_id").agg(
        F.sum("__s").cast(MONEY_SUM).alias("total_spend"))
    return top_n_per_group(totals, ["city"], "total_spend", n, "spend_rank")


TOP_CUSTOMERS_BY_CITY_SQL = """
WITH s AS (
  SELECT ci.city, c.customer_id, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_spend
  FROM transaction_ft f JOIN cinema_dt ci ON ci.cinema_key = f.cinema_key
  JOIN customer_dt c ON c.customer_key = f.customer_key GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city ORDER BY total_spend DESC NULLS FIRST)
                     AS BIGINT) AS spend_rank FROM s)
SELECT * FROM r WHERE spend_rank <= 10
"""


def repeat_customer_share(star: Star) -> DataFrame:
    """Per calendar year: buying customers, those with at least two distinct
    transactions that year, and their share.

    A customer bought twice when the smallest and largest transaction id differ,
    so one row per customer and year is shuffled, not every transaction id.
    """
    ids = star.fact.groupBy("customer_key", sale_year().alias("sale_year")).agg(
        F.min("transaction_id").alias("__low"), F.max("transaction_id").alias("__high"))
    per_customer = (ids.join(_ids(star), "customer_key").groupBy("sale_year", "customer_id")
                    .agg(F.min("__low").alias("__low"), F.max("__high").alias("__high")))
    out = per_customer.groupBy("sale_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("__low") < F.col("__high")).cast("bigint").alias("repeat_customers"))
    return out.withColumn("repeat_share",
                          F.col("repeat_customers").cast("double") / F.col("customers"))


REPEAT_CUSTOMER_SHARE_SQL = f"""
WITH p AS (
  SELECT CAST(year({_DAY}) AS INTEGER) AS sale_year, c.customer_id,
         count(DISTINCT f.transaction_id) AS n
  FROM transaction_ft f JOIN customer_dt c ON c.customer_key = f.customer_key GROUP BY 1, 2)
SELECT sale_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM p GROUP BY 1
"""


def customer_spend_summary(star: Star) -> DataFrame:
    """Per customer: sales (each transaction once, its first arrival), tickets,
    spending and first and last purchase day."""
    sales = first_arrival(star.fact.select("transaction_id", "loaded_at", "customer_key",
                                           "date_key", "tickets_sold", "total_price"))
    pre = sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("tickets_sold").alias("__t"),
        F.sum("total_price").alias("__s"), F.min("date_key").alias("__first"),
        F.max("date_key").alias("__last"))
    joined = pre.join(_ids(star), "customer_key")
    out = joined.groupBy("customer_id").agg(
        F.sum("__n").cast("bigint").alias("txn_count"),
        F.sum("__t").cast("bigint").alias("tickets"),
        F.sum("__s").cast(MONEY_SUM).alias("total_spend"),
        F.min("__first").alias("__first"), F.max("__last").alias("__last"))
    return out.select("customer_id", "txn_count", "tickets", "total_spend",
                      sale_date("__first").alias("first_sale_date"),
                      sale_date("__last").alias("last_sale_date"))


CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH d AS (SELECT * FROM transaction_ft
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1)
SELECT c.customer_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(f.tickets_sold) AS BIGINT) AS tickets,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS total_spend,
       min({_DAY}) AS first_sale_date, max({_DAY}) AS last_sale_date
FROM d f JOIN customer_dt c ON c.customer_key = f.customer_key GROUP BY 1
"""


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers grouped by the year of their first purchase, with how many of
    each cohort buy in each year since."""
    active = (star.fact.select("customer_key", sale_year().alias("sale_year")).distinct()
              .join(_ids(star), "customer_key")
              .select("customer_id", "sale_year").distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("sale_year").alias("cohort_year"))
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_year", "sale_year")
              .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers")))
    out = counts.join(sizes, "cohort_year")
    return out.select("cohort_year", "sale_year", "cohort_size", "active_customers",
                      (F.col("active_customers").cast("double") / F.col("cohort_size"))
                      .alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT c.customer_id, CAST(year({_DAY}) AS INTEGER) AS sale_year
           FROM transaction_ft f JOIN customer_dt c ON c.customer_key = f.customer_key),
k AS (SELECT customer_id, min(sale_year) AS cohort_year FROM a GROUP BY 1),
z AS (SELECT cohort_year, count(*) AS cohort_size FROM k GROUP BY 1)
SELECT k.cohort_year, a.sale_year, CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN k USING (customer_id) JOIN z USING (cohort_year)
GROUP BY k.cohort_year, a.sale_year, z.cohort_size
"""
