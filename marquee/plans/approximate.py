"""Approximate answers with stated error bounds: sketches and samples.

Each estimate is built from mergeable per-task summaries (HLL sketches,
quantile summaries, per-partition candidate lists) so only small summaries
cross the network, never the rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import sale_year
from marquee.functions.draws import seeded_uniform
from marquee.sources.star import Star

# HLL sketches with 2^14 buckets: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct_customers_by_city_year(star: Star) -> DataFrame:
    """Per cinema city and year: exact transactions and the estimated number
    of distinct customer keys.

    One HLL sketch is built per (cinema, year) inside each task, the small
    sketch table is joined to the cinemas, and sketches of a city are merged:
    no customer key is ever shuffled.
    """
    per_cinema = star.fact.groupBy("cinema_key", sale_year().alias("sale_year")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.hll_sketch_agg("customer_key", HLL_LG_K).alias("__sketch"))
    joined = per_cinema.join(star.cinema.select("cinema_key", "city"), "cinema_key")
    merged = joined.groupBy("city", "sale_year").agg(
        F.sum("__n").cast("bigint").alias("txn_count"),
        F.hll_union_agg("__sketch").alias("__sketch"))
    return merged.select("city", "sale_year", "txn_count",
                         F.hll_sketch_estimate("__sketch").cast("bigint").alias("approx_customers"))


def approx_unit_price_quantiles_by_city(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Per cinema city: priced rows and approximate median and 90th percentile
    of the price per ticket (observed values, rank error about N / accuracy)."""
    unit = F.col("total_price").cast("double") / F.col("tickets_sold")
    priced = (star.fact.where(F.col("total_price").isNotNull() & (F.col("tickets_sold") > 0))
              .select("cinema_key", unit.alias("unit")))
    joined = priced.join(star.cinema.select("cinema_key", "city"), "cinema_key")
    out = joined.groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("priced_rows"),
        F.percentile_approx("unit", [0.5, 0.9], accuracy).alias("__q"))
    return out.select("city", "priced_rows", F.col("__q")[0].alias("p50"),
                      F.col("__q")[1].alias("p90"))


def sampled_sales_estimate_by_year(star: Star, fraction: float = 0.01,
                                   seed: int = 42) -> DataFrame:
    """Yearly transactions and sales estimated from a Bernoulli sample of the
    fact (each row independently with probability ``fraction``), scaled by
    1 / fraction.

    Each row is drawn by its file and place in it, so the same files and seed
    give the same sample however the scan is split."""
    place = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    sample = star.fact.where(seeded_uniform(place, "sample", seed) < fraction)
    out = sample.groupBy(sale_year().alias("sale_year")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.coalesce(F.col("total_price"), F.lit(0)).cast("double")).alias("__s"))
    return out.select("sale_year", (F.col("__n") / F.lit(fraction)).alias("est_txn"),
                      (F.col("__s") / F.lit(fraction)).alias("est_sales"))


def heavy_hitter_customers(star: Star, theta: float = 0.0005) -> DataFrame:
    """Customer keys holding at least a ``theta`` share of all sale rows, with
    their exact share.

    Counts are summed inside each scan task first, so the shuffle carries one
    row per customer and task.
    """
    total = star.fact.count()
    counts = star.fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= F.lit(theta * total)).select(
        "customer_key", (F.col("__n") / F.lit(float(max(total, 1)))).alias("approx_share"))
