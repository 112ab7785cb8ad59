"""Sales per cinema and day: a small warehouse table that follows the fact.

Each of its ``sale_year`` partitions notes which fact files it was counted
from. An update recounts the years whose files have changed since, and only
those. So it doesn't matter what changed the fact, or whether an update was
stopped or repeated: afterwards the table equals a full recount.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import MONEY_SUM
from marquee.session import exists
from marquee.sources.star import Star

TABLE = "daily_sales"
COUNTED = ("cinema_key bigint, date_key bigint, tickets_sold int, total_price decimal(12,2), sale_year int")
STORED = ("cinema_key bigint, date_key bigint, txn_count bigint, tickets bigint, total_sales decimal(22,2), "
          "fact_files string, sale_year int")


def _paths(warehouse: str) -> tuple[str, str]:
    return f"{warehouse.rstrip('/')}/transaction_ft", f"{warehouse.rstrip('/')}/{TABLE}"


def _files_by_year(fact: DataFrame) -> dict[int, str]:
    """A digest of the names of each year's data files."""
    names = defaultdict(list)
    for path in fact.inputFiles():
        year, name = re.search(r"sale_year=(\d+)/([^/]+)$", path).groups()
        names[int(year)].append(name)
    return {year: hashlib.md5("\n".join(sorted(n)).encode()).hexdigest() for year, n in names.items()}


def update_daily_sales(spark: SparkSession, warehouse: str) -> list[int]:
    """Brings the table up to date with the warehouse's fact; the years recounted."""
    fact_dir, table = _paths(warehouse)
    fact = spark.read.schema(COUNTED).parquet(fact_dir)
    files = _files_by_year(fact)
    counted = {}
    if exists(spark, table):  # one row per year
        counted = dict(map(tuple, spark.read.schema(STORED).parquet(table).select(
            "sale_year", "fact_files").distinct().collect()))
    changed = sorted(year for year, digest in files.items() if counted.get(year) != digest)
    if changed:
        digest = F.create_map(*(F.lit(x) for year in changed for x in (year, files[year])))
        rows = fact.where(F.col("sale_year").isin(changed)).groupBy("sale_year", "cinema_key", "date_key").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("tickets_sold").alias("tickets"),
            F.sum("total_price").cast(MONEY_SUM).alias("total_sales"))
        (rows.withColumn("fact_files", digest[F.col("sale_year")]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("sale_year").parquet(table))
    return changed


def read_daily_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """(cinema_key, date_key, txn_count, tickets, total_sales) as of the last update."""
    return spark.read.schema(STORED).parquet(_paths(warehouse)[1]).drop("fact_files", "sale_year")


def daily_star(spark: SparkSession, warehouse: str) -> Star:
    """The warehouse with one row per cinema and day in place of its sales.

    Reports that only sum tickets or prices by cinema and time return the same
    rows from it as from all sales: ``cinema_sales_rank``, ``top_cinemas_by_city``,
    ``weekly_sales_moving_avg``, ``top_moving_avg_weeks`` and ``city_peak_moving_avg``.
    """
    sales = spark.read.schema(STORED).parquet(_paths(warehouse)[1]).select(
        "cinema_key", "date_key", F.col("tickets").alias("tickets_sold"), F.col("total_sales").alias("total_price"),
        "sale_year")
    return Star(transaction_ft=sales, cinema_dt=spark.read.parquet(f"{warehouse.rstrip('/')}/cinema_dt"))
