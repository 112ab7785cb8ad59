"""Data-quality jobs: deduplication, orphan keys, rule checks and profiles.

The raw fact arrives dirty: re-sent and exactly repeated rows, late rows,
case and space variants of categories, refunds, null measures and keys with
no dimension row. These jobs measure and repair that before the reports run.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.calendar import (
    date_key_range, iso_year_week, sale_date, sale_year, utc_date,
)
from marquee.functions.text import canonical_spelling
from marquee.operators.dedupe import first_arrival
from marquee.operators.joins import absent_keys, orphans
from marquee.schema import BROWSERS, PAYMETHODS, PAYMETHODS_OFFLINE, PAYMETHODS_ONLINE
from marquee.session import run_folder
from marquee.sources.star import Star

FACT_FIELDS = ["transaction_id", "date_key", "customer_key", "movie_key", "cinema_key",
               "promotion_key", "showing_key", "paymethod", "is_online", "browser",
               "tickets_sold", "total_price", "sold_at", "loaded_at"]


def dedupe_transactions(star: Star) -> DataFrame:
    """One row per transaction id: its first arrival (earliest loaded_at),
    all fourteen columns as stored. Nothing else is changed or dropped."""
    return first_arrival(star.fact.select(*FACT_FIELDS))


DEDUPE_TRANSACTIONS_SQL = """
SELECT transaction_id, date_key, customer_key, movie_key, cinema_key, promotion_key, showing_key,
       paymethod, is_online, browser, tickets_sold, total_price, sold_at, loaded_at
FROM transaction_ft
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1
"""


def customer_key_map(customer: DataFrame) -> DataFrame:
    """customer_key -> canonical_key: the smallest key of its natural key."""
    w = Window.partitionBy("customer_id")
    return customer.select(
        "customer_key", "customer_id",
        F.min("customer_key").over(w).alias("canonical_key"))


def dedupe_customer_dimension(star: Star) -> DataFrame:
    """Each customer row with the canonical key of its natural key and whether
    it is a duplicate (its key differs from the canonical one)."""
    m = customer_key_map(star.customer)
    return m.withColumn("is_duplicate", F.col("customer_key") != F.col("canonical_key"))


def canonical_customers(customer: DataFrame) -> DataFrame:
    """The customer dimension without duplicate natural keys (canonical rows)."""
    m = customer_key_map(customer)
    keep = m.where(F.col("customer_key") == F.col("canonical_key")).select("customer_key")
    return customer.join(keep, "customer_key", "left_semi")


def repoint_fact_customers(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """The fact with customer_key replaced by its canonical key; keys without a
    customer row stay as they are."""
    m = customer_key_map(customer).select("customer_key", "canonical_key")
    cols = [F.coalesce("canonical_key", "customer_key").alias("customer_key")
            if c == "customer_key" else F.col(c) for c in fact.columns]
    return fact.join(m, "customer_key", "left").select(*cols)


DEDUPE_CUSTOMER_DIMENSION_SQL = """
SELECT customer_key, customer_id,
       min(customer_key) OVER (PARTITION BY customer_id) AS canonical_key,
       customer_key <> min(customer_key) OVER (PARTITION BY customer_id) AS is_duplicate
FROM customer_dt
"""

_DIMENSIONS = [("customer", "customer_key"), ("movie", "movie_key"), ("cinema", "cinema_key"),
               ("promotion", "promotion_key"), ("showing", "showing_key")]


def fact_orphan_keys(star: Star) -> DataFrame:
    """Per dimension, the sales whose non-null key has no dimension row and
    the number of distinct such keys (five rows, zeros when clean).

    Sales are counted per key first, so each check joins one row per key,
    however often a key is sold.
    """
    out = None
    for dim_name, key in _DIMENSIONS:
        dim = getattr(star, dim_name)
        per_key = star.fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        row = orphans(per_key, dim, key).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_orphan_keys"),
        ).select(F.lit(dim_name).alias("dimension"), "orphan_rows", "distinct_orphan_keys")
        out = row if out is None else out.unionByName(row)
    return out


FACT_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.{k}) AS BIGINT) AS distinct_orphan_keys
FROM transaction_ft f WHERE f.{k} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {d}_dt x WHERE x.{k} = f.{k})"""
    for d, k in _DIMENSIONS)


def customer_natural_key_duplicates(star: Star) -> DataFrame:
    """Natural keys loaded under several surrogate keys: their row count, the
    keys in ascending order and whether name, dob, address and gender agree
    (null equal to null)."""
    attrs = F.struct("name", "dob", "address", "gender")
    grouped = star.customer.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.array_sort(F.collect_list("customer_key")).alias("keys"),
        F.count_distinct(attrs).alias("__variants"))
    return grouped.where(F.col("row_count") > 1).select(
        "customer_id", "row_count", "keys", (F.col("__variants") == 1).alias("same_attributes"))


CUSTOMER_NATURAL_KEY_DUPLICATES_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS row_count,
       list_sort(list(customer_key)) AS keys,
       count(DISTINCT (name, dob, address, gender)) = 1 AS same_attributes
FROM customer_dt GROUP BY customer_id HAVING count(*) > 1
"""


def standardize_fact_categories(star: Star) -> DataFrame:
    """Canonical payment-method and browser spellings for every sale row."""
    return star.fact.select(
        "transaction_id", "loaded_at",
        canonical_spelling("paymethod", PAYMETHODS).alias("paymethod_std"),
        canonical_spelling("browser", BROWSERS).alias("browser_std"))


def _std_sql(col: str, vocab: list[str]) -> str:
    arms = " ".join(f"WHEN lower(trim({col}, ' \t\n\r\f' || chr(11))) = '{w.lower()}' THEN '{w}'"
                    for w in vocab)
    return f"CASE {arms} ELSE NULL END"


STANDARDIZE_FACT_CATEGORIES_SQL = f"""
SELECT transaction_id, loaded_at, {_std_sql('paymethod', PAYMETHODS)} AS paymethod_std,
       {_std_sql('browser', BROWSERS)} AS browser_std
FROM transaction_ft
"""


def fact_profile(star: Star) -> DataFrame:
    """The raw fact measured against the generator's stated properties, one row
    per metric: shares, means, channel consistency, id and date coverage."""
    f = star.fact
    unit = F.when(F.col("tickets_sold") > 0, F.col("total_price").cast("double")
                  / F.col("tickets_sold"))
    consistent = F.col("browser").isNull() == ~F.col("is_online")
    one = f.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        (F.count("promotion_key") / F.count(F.lit(1))).alias("promoted_share"),
        (F.sum(F.col("is_online").cast("int")) / F.count(F.lit(1))).alias("online_share"),
        F.avg(F.col("tickets_sold").cast("double")).alias("mean_tickets"),
        F.avg(unit).alias("mean_unit_price"),
        (F.sum(consistent.cast("int")) / F.count(F.lit(1))).alias("browser_consistent_share"),
        F.min("date_key").cast("double").alias("min_date_key"),
        F.max("date_key").cast("double").alias("max_date_key"),
    )
    names = ["rows", "promoted_share", "online_share", "mean_tickets", "mean_unit_price",
             "browser_consistent_share", "min_date_key", "max_date_key"]
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in names])).alias("m")).select("m.*")
    ids = (f.select("transaction_id").distinct().agg(F.count(F.lit(1)).cast("double").alias("value"))
           .select(F.lit("distinct_transaction_ids").alias("metric"), "value"))
    return stacked.unionByName(ids)


FACT_PROFILE_SQL = """
WITH f AS (SELECT * FROM transaction_ft)
SELECT * FROM (
  SELECT 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM f UNION ALL
  SELECT 'promoted_share', count(promotion_key) / count(*) FROM f UNION ALL
  SELECT 'online_share', sum(CAST(is_online AS INTEGER)) / count(*) FROM f UNION ALL
  SELECT 'mean_tickets', avg(CAST(tickets_sold AS DOUBLE)) FROM f UNION ALL
  SELECT 'mean_unit_price', avg(CASE WHEN tickets_sold > 0
         THEN CAST(total_price AS DOUBLE) / tickets_sold END) FROM f UNION ALL
  SELECT 'browser_consistent_share',
         sum(CAST((browser IS NULL) = (NOT is_online) AS INTEGER)) / count(*) FROM f UNION ALL
  SELECT 'distinct_transaction_ids', CAST(count(DISTINCT transaction_id) AS DOUBLE) FROM f UNION ALL
  SELECT 'min_date_key', CAST(min(date_key) AS DOUBLE) FROM f UNION ALL
  SELECT 'max_date_key', CAST(max(date_key) AS DOUBLE) FROM f)
"""


def _absent_keys(star: Star) -> DataFrame:
    """(dimension, dimension_key) of keys that sales use without a dimension row.

    Written to a folder of its own, so that Spark knows the table's size before
    it plans the joins with it: few such keys, as is usual, are broadcast.
    """
    found = [absent_keys(star.fact, getattr(star, name), key).select(
        F.lit(name).alias("dimension"), F.col(key).alias("dimension_key")) for name, key in _DIMENSIONS]
    spark = star.fact.sparkSession
    folder = run_folder(spark, "absent-keys")
    reduce(DataFrame.union, found).write.parquet(folder)
    return spark.read.schema("dimension string, dimension_key bigint").parquet(folder)


def fact_rule_violation(star: Star) -> DataFrame:
    """The raw fact with ``reason``: the first warehouse rule each row breaks,
    or null when it passes them all.

    Rules in order: orphan customer, movie, cinema, promotion and showing keys;
    tickets null or outside 1..6; price null or outside 6.00 to 30.00 per
    ticket; browser inconsistent with the channel; payment method not valid
    for the channel. Text compares exactly.
    """
    f = star.fact
    absent = _absent_keys(star)
    for dim_name, key in _DIMENSIONS:
        f = f.join(absent.where(F.col("dimension") == dim_name).select(
            F.col("dimension_key").alias(key), F.lit(True).alias(f"__no_{dim_name}")), key, "left")
    t, p = F.col("tickets_sold"), F.col("total_price")
    online = F.col("is_online")
    browser_ok = F.when(online, F.coalesce(F.col("browser").isin(BROWSERS), F.lit(False))) \
        .otherwise(F.col("browser").isNull())
    pay = F.col("paymethod")
    pay_ok = F.coalesce(F.when(online, pay.isin(PAYMETHODS_ONLINE))
                        .otherwise(pay.isin(PAYMETHODS_OFFLINE)), F.lit(False))
    reason = F.lit(None).cast("string")
    checks = [(F.col(f"__no_{d}").isNotNull(), f"orphan_{d}") for d, _ in _DIMENSIONS]
    checks += [
        (t.isNull() | ~t.between(1, 6), "bad_tickets"),
        (p.isNull() | (p < t * F.lit(6)) | (p > t * F.lit(30)), "bad_price"),
        (~browser_ok, "bad_channel"),
        (~pay_ok, "bad_paymethod"),
    ]
    for cond, name in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(name)).otherwise(reason)
    return f.withColumn("reason", reason).drop(*[f"__no_{d}" for d, _ in _DIMENSIONS])


def validate_fact_rows(star: Star) -> DataFrame:
    """Per raw sale row: its id, arrival time and first broken rule (or null)."""
    return fact_rule_violation(star).select("transaction_id", "loaded_at", "reason")


def split_by_rules(star: Star) -> tuple[DataFrame, DataFrame]:
    """(clean fact rows, quarantined rows with their reason)."""
    checked = fact_rule_violation(star)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    return clean, checked.where(F.col("reason").isNotNull())


def _in_sql(col: str, values: list[str]) -> str:
    return f"{col} IN ({', '.join(repr(v) for v in values)})"


VALIDATE_FACT_ROWS_SQL = f"""
SELECT f.transaction_id, f.loaded_at,
  CASE
    WHEN f.customer_key IS NOT NULL AND c.customer_key IS NULL THEN 'orphan_customer'
    WHEN f.movie_key IS NOT NULL AND m.movie_key IS NULL THEN 'orphan_movie'
    WHEN f.cinema_key IS NOT NULL AND ci.cinema_key IS NULL THEN 'orphan_cinema'
    WHEN f.promotion_key IS NOT NULL AND p.promotion_key IS NULL THEN 'orphan_promotion'
    WHEN f.showing_key IS NOT NULL AND s.showing_key IS NULL THEN 'orphan_showing'
    WHEN f.tickets_sold IS NULL OR f.tickets_sold NOT BETWEEN 1 AND 6 THEN 'bad_tickets'
    WHEN f.total_price IS NULL OR f.total_price < 6 * f.tickets_sold
         OR f.total_price > 30 * f.tickets_sold THEN 'bad_price'
    WHEN (f.is_online AND NOT coalesce({_in_sql('f.browser', BROWSERS)}, false))
         OR (NOT f.is_online AND f.browser IS NOT NULL) THEN 'bad_channel'
    WHEN (f.is_online AND NOT coalesce({_in_sql('f.paymethod', PAYMETHODS_ONLINE)}, false))
         OR (NOT f.is_online AND NOT coalesce({_in_sql('f.paymethod', PAYMETHODS_OFFLINE)}, false))
         THEN 'bad_paymethod'
  END AS reason
FROM transaction_ft f
LEFT JOIN (SELECT DISTINCT customer_key FROM customer_dt) c ON c.customer_key = f.customer_key
LEFT JOIN (SELECT DISTINCT movie_key FROM movie_dt) m ON m.movie_key = f.movie_key
LEFT JOIN (SELECT DISTINCT cinema_key FROM cinema_dt) ci ON ci.cinema_key = f.cinema_key
LEFT JOIN (SELECT DISTINCT promotion_key FROM promotion_dt) p ON p.promotion_key = f.promotion_key
LEFT JOIN (SELECT DISTINCT showing_key FROM showing_dt) s ON s.showing_key = f.showing_key
"""


def missing_city_weeks(star: Star, first_year: int = 2014, last_year: int = 2018) -> DataFrame:
    """City-weeks without any sale in calendar years first..last.

    Candidate weeks are the ISO weeks holding at least one day of those years;
    each city's candidate weeks are generated from its own row (bounded by the
    calendar), and weeks with sales are removed by an anti join.
    """
    first_day = _dt.date(first_year, 1, 1)
    last_day = _dt.date(last_year, 12, 31)
    first_monday = first_day - _dt.timedelta(days=first_day.weekday())
    cities = star.cinema.select("city").distinct()
    grid = cities.select(
        "city",
        F.explode(F.sequence(F.lit(first_monday), F.lit(last_day),
                             F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"))
    grid = grid.withColumn("year_week", iso_year_week("week_start_date"))
    lo, hi = date_key_range(first_year, last_year)
    sold = (star.fact.where(F.col("date_key").between(lo, hi))
            .select("cinema_key", iso_year_week(sale_date("date_key")).alias("year_week")).distinct()
            .join(star.cinema.select("cinema_key", "city"), "cinema_key")
            .select("city", "year_week").distinct())
    return grid.join(sold, ["city", "year_week"], "left_anti").select(
        "city", "year_week", "week_start_date")


MISSING_CITY_WEEKS_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2014-01-01', DATE '2018-12-31',
                                            INTERVAL 1 DAY))::DATE AS d),
weeks AS (SELECT DISTINCT CAST(yearweek(d) AS INTEGER) AS year_week,
                 date_trunc('week', d)::DATE AS week_start_date FROM days),
cities AS (SELECT DISTINCT city FROM cinema_dt),
sold AS (SELECT DISTINCT c.city, CAST(yearweek(DATE '2013-12-31' + CAST(f.date_key AS INTEGER))
                                      AS INTEGER) AS year_week
         FROM transaction_ft f JOIN cinema_dt c ON c.cinema_key = f.cinema_key
         WHERE year(DATE '2013-12-31' + CAST(f.date_key AS INTEGER)) BETWEEN 2014 AND 2018)
SELECT ci.city, w.year_week, w.week_start_date FROM cities ci, weeks w
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.city = ci.city AND s.year_week = w.year_week)
"""

_MICROS_PER_HOUR = 3_600_000_000.0


def late_arrival_profile(star: Star) -> DataFrame:
    """Per UTC month of the sale time: rows, rows loaded over 24 hours late,
    rows loaded before the sale, and the largest and 99th-percentile delay in
    hours.

    The percentile is exact: the delay at rank ceil(0.99 n) of the month. It is
    found in two passes so no month is ever sorted in one task: a histogram of
    whole-second delays (bounded by the spread of delays, not by row count)
    locates the second holding that rank, and the delays of that second are
    counted: at most a million different ones, however many rows share one.
    """
    f = star.fact
    delay = F.unix_micros("loaded_at") - F.unix_micros("sold_at")
    base = f.select(F.trunc(utc_date("sold_at"), "month").alias("sale_month"),
                    delay.alias("delay"))
    summary = base.groupBy("sale_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum((F.col("delay") > F.lit(24 * 3_600_000_000)).cast("int")).cast("bigint")
        .alias("late_rows"),
        F.sum((F.col("delay") < 0).cast("int")).cast("bigint").alias("early_rows"),
        (F.max("delay") / F.lit(_MICROS_PER_HOUR)).alias("max_delay_hours"))
    second = F.floor(F.col("delay") / F.lit(1_000_000))
    hist = base.groupBy("sale_month", second.alias("sec")).agg(
        F.count(F.lit(1)).alias("n"))
    month_w = Window.partitionBy("sale_month")
    hist = (hist.withColumn("cum", F.sum("n").over(month_w.orderBy("sec").rowsBetween(
                Window.unboundedPreceding, 0)))
                .withColumn("total", F.sum("n").over(month_w)))
    target = F.expr("(99 * total + 99) div 100")
    chosen = hist.where((F.col("cum") >= target) & (F.col("cum") - F.col("n") < target)).select(
        "sale_month", "sec", (target - (F.col("cum") - F.col("n"))).alias("pos"))
    # One chosen second per month: bounded by the number of months.
    inside = base.withColumn("sec", second).join(F.broadcast(chosen), ["sale_month", "sec"])
    upto = F.sum("n").over(month_w.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    counted = inside.groupBy("sale_month", "pos", "delay").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", upto)
    p99 = counted.where((F.col("upto") >= F.col("pos")) & (F.col("upto") - F.col("n") < F.col("pos"))).select(
        "sale_month", (F.col("delay") / F.lit(_MICROS_PER_HOUR)).alias("p99_delay_hours"))
    return summary.join(p99, "sale_month", "left").select(
        "sale_month", "rows", "late_rows", "early_rows", "max_delay_hours", "p99_delay_hours")


LATE_ARRIVAL_PROFILE_SQL = """
WITH b AS (
  SELECT date_trunc('month', sold_at)::DATE AS sale_month,
         epoch_us(loaded_at) - epoch_us(sold_at) AS delay FROM transaction_ft),
r AS (SELECT *, row_number() OVER (PARTITION BY sale_month ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY sale_month) AS n FROM b)
SELECT sale_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN delay > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN delay < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early_rows,
       max(delay) / 3600000000.0 AS max_delay_hours,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN delay END) / 3600000000.0 AS p99_delay_hours
FROM r GROUP BY sale_month
"""


def fact_quarantine_summary(star: Star) -> DataFrame:
    """Per sale year and broken rule, the raw sale rows the warehouse rules
    would quarantine, to follow data quality over time."""
    checked = fact_rule_violation(star).where(F.col("reason").isNotNull())
    return checked.groupBy(sale_year().alias("sale_year"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


FACT_QUARANTINE_SUMMARY_SQL = f"""
SELECT CAST(year(DATE '2013-12-31' + CAST(date_key AS INTEGER)) AS INTEGER) AS sale_year,
       reason, CAST(count(*) AS BIGINT) AS rows
FROM ({VALIDATE_FACT_ROWS_SQL.replace("SELECT f.transaction_id, f.loaded_at,",
                                      "SELECT f.transaction_id, f.loaded_at, f.date_key,")}) v
WHERE reason IS NOT NULL
GROUP BY 1, 2
"""


def write_rule_split(star: Star, folder: str) -> DataFrame:
    """Checks every row once and writes it, with its reason, to
    ``<folder>/outcome=clean`` or ``<folder>/outcome=quarantine``; returns the
    written rows."""
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    fact_rule_violation(star).withColumn("outcome", outcome).write.mode("overwrite").partitionBy(
        "outcome").parquet(folder)
    schema = T.StructType([*star.fact.schema.fields, T.StructField("reason", T.StringType())])
    return star.fact.sparkSession.read.schema(schema).parquet(folder)


def write_customer_repair(star: Star, folder: str) -> None:
    """Writes the customer dimension without duplicate natural keys to
    ``<folder>/customer_dt`` and the fact with canonical customer keys to
    ``<folder>/transaction_ft``."""
    root = folder.rstrip("/")
    canonical_customers(star.customer).write.mode("overwrite").parquet(f"{root}/customer_dt")
    repoint_fact_customers(star.fact, star.customer).write.mode("overwrite").parquet(
        f"{root}/transaction_ft")
