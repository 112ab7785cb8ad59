"""The warehouse folder: guarded, restartable loads and the count audit.

Layout: one Parquet folder per table under the warehouse folder, the fact
partitioned by ``sale_year`` in files of at most 200,000 rows. Each table is
written by one Spark job; a table counts as complete once the marker file
``_LOADED`` sits beside its data (written after Spark's own commit). A
stopped load therefore leaves complete tables, at most one incomplete table,
and nothing else; a restart replaces the incomplete table only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.calendar import sale_year
from marquee.operators.dedupe import first_arrival
from marquee.plans import dimensions
from marquee.plans.quality import FACT_FIELDS
from marquee.schema import FACT_ROWS_PER_FILE
from marquee.session import exists, hadoop_path, shared_dir
from marquee.sources.daily_sales import update_daily_sales
from marquee.sources.star import Star

LOAD_ORDER = ["date_dt", "customer_dt", "movie_dt", "cinema_dt", "promotion_dt", "showing_dt",
              "transaction_ft"]
COUNT_NAMES = {"date_dt": "date_rows", "customer_dt": "customer_rows", "movie_dt": "movie_rows",
               "cinema_dt": "cinema_rows", "promotion_dt": "promo_rows",
               "showing_dt": "showing_rows", "transaction_ft": "fact_rows"}
MARKER = "_LOADED"
CLAIM = "_CLAIM"


class LoadRefused(RuntimeError):
    """The target warehouse already holds sales; nothing was written."""


def table_dir(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def stored_ids(spark: SparkSession, fact_path: str) -> DataFrame:
    """The transaction ids of a fact table; none when its folder is missing or
    holds no data files."""
    if not exists(spark, fact_path):
        return spark.range(0).select(F.col("id").alias("transaction_id"))
    return spark.read.schema("transaction_id bigint").parquet(fact_path).select("transaction_id")


def fact_row_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row: fact_rows of the warehouse fact (0 when missing or empty) and
    whether a load may start (only with no fact rows)."""
    path = table_dir(warehouse, "transaction_ft")
    return fact_table_guard(spark, path)


def fact_table_guard(spark: SparkSession, fact_path: str) -> DataFrame:
    """The guard row for a fact table at ``fact_path``, which may be missing."""
    counted = stored_ids(spark, fact_path).agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
    return counted.withColumn("allowed", F.col("fact_rows") == 0)


def require_empty(spark: SparkSession, warehouse: str) -> None:
    """Raises ``LoadRefused`` when the warehouse fact already has rows.

    Only the presence of one row is checked, so the guard reads at most one
    row group however large the fact is.
    """
    path = table_dir(warehouse, "transaction_ft")
    if not stored_ids(spark, path).isEmpty():
        raise LoadRefused(f"{path} already has rows; refusing to load")


@contextmanager
def claimed(spark: SparkSession, warehouse: str, take_over: bool = False) -> Iterator[None]:
    """Keeps other loads out of a warehouse folder while this one runs.

    The claim is a file that only one of several loads can create. A load whose
    process was killed leaves its claim; ``take_over`` replaces that one. File
    systems that cannot create a file exclusively (some object stores) still
    refuse every load that starts after the claim is visible.
    """
    path, fs = hadoop_path(spark, f"{warehouse.rstrip('/')}/{CLAIM}")
    try:
        fs.create(path, take_over).close()
    except Py4JJavaError as error:
        if not error.java_exception.getClass().getName().endswith("FileAlreadyExistsException"):
            raise
        raise LoadRefused(f"another load has claimed {warehouse}; if it was stopped, resume it") from error
    try:
        yield
    finally:
        fs.delete(path, False)


def _is_complete(spark: SparkSession, warehouse: str, table: str) -> bool:
    return exists(spark, f"{table_dir(warehouse, table)}/{MARKER}")


def _mark_complete(spark: SparkSession, warehouse: str, table: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table_dir(warehouse, table)}/{MARKER}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, True).close()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the schema's columns, in its order, each cast to its type.

    A missing column raises instead of being filled with nulls, and extra
    columns are left out.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_dimension(df: DataFrame, warehouse: str, table: str,
                     schema: T.StructType | None = None) -> None:
    """Appends rows to a warehouse table under an explicit column list (the
    table's existing schema, or ``schema``); existing rows are never updated."""
    spark = df.sparkSession
    path = table_dir(warehouse, table)
    if schema is None:
        schema = spark.read.parquet(path).schema if exists(spark, path) else df.schema
    conform(df, schema).write.mode("append").parquet(path)


def write_table(df: DataFrame, warehouse: str, table: str) -> None:
    """Writes one warehouse table; the fact by sale_year in bounded files.

    ``overwrite`` replaces whatever an interrupted earlier attempt left.
    """
    path = table_dir(warehouse, table)
    writer = df.write.mode("overwrite")
    if table == "transaction_ft":
        # Range-partition on (date_key, transaction_id): each task writes a
        # contiguous span of days, so files map to few sale_year folders and
        # row groups carry tight date_key bounds for the reports' range
        # filters; the secondary key lets one hot day split across tasks.
        df = df.repartitionByRange("date_key", "transaction_id").sortWithinPartitions(
            "date_key", "transaction_id")
        writer = (df.write.mode("overwrite").partitionBy("sale_year")
                  .option("maxRecordsPerFile", FACT_ROWS_PER_FILE))
    writer.parquet(path)
    _mark_complete(df.sparkSession, warehouse, table)


def warehouse_tables(spark: SparkSession, star: Star,
                     as_of: _dt.date = dimensions.DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The seven warehouse tables built from the raw star, each as a thunk."""
    def fact() -> DataFrame:
        return first_arrival(star.fact.select(*FACT_FIELDS)).withColumn(
            "sale_year", sale_year())

    return {
        "date_dt": lambda: dimensions.calendar_dimension(spark, star.fact),
        "customer_dt": lambda: dimensions.customer_dimension_build(star.customer, as_of),
        "movie_dt": lambda: star.movie,
        "cinema_dt": lambda: dimensions.cinema_dimension_build(star.cinema),
        "promotion_dt": lambda: dimensions.promotion_dimension_build(star.promotion),
        "showing_dt": lambda: dimensions.showing_dimension_build(star.showing),
        "transaction_ft": fact,
    }


def audit_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row with the row counts of the seven written tables."""
    parts = []
    for table in LOAD_ORDER:
        df = spark.read.parquet(table_dir(warehouse, table))
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
                     .select(F.lit(COUNT_NAMES[table]).alias("t"), "n"))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    return counted.agg(*[F.coalesce(F.sum(F.when(F.col("t") == COUNT_NAMES[t], F.col("n"))),
                                    F.lit(0)).cast("bigint").alias(COUNT_NAMES[t])
                         for t in LOAD_ORDER])


def load_tables(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]],
                warehouse: str, resume: bool = False) -> DataFrame:
    """Writes the tables in load order and returns the count audit.

    A fresh load refuses a warehouse whose fact has rows or that another load
    has claimed. With ``resume``,
    tables already marked complete are kept and the rest are (re)written,
    replacing whatever a stopped run left, its claim included; a warehouse whose fact is complete
    is refused like a second load. The table of daily sales is brought up to date.
    """
    with claimed(spark, warehouse, take_over=resume):
        if resume:
            if _is_complete(spark, warehouse, "transaction_ft"):
                raise LoadRefused(f"{warehouse} finished loading; refusing to load again")
        else:
            require_empty(spark, warehouse)
        for table in LOAD_ORDER:
            if resume and _is_complete(spark, warehouse, table):
                continue
            write_table(tables[table](), warehouse, table)
        update_daily_sales(spark, warehouse)
    return audit_counts(spark, warehouse)


def completed_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """The tables a (possibly stopped) load has finished, in load order."""
    return [t for t in LOAD_ORDER if _is_complete(spark, warehouse, t)]


def load_warehouse(spark: SparkSession, star: Star, warehouse: str,
                   as_of: _dt.date = dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Loads the raw star into a new warehouse: guard, calendar and five
    dimensions with derived columns, the deduplicated fact, count audit."""
    return load_tables(spark, warehouse_tables(spark, star, as_of), warehouse)


def resume_warehouse_load(spark: SparkSession, star: Star, warehouse: str,
                          as_of: _dt.date = dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Completes a load that stopped partway: finished tables are kept, a
    partly written table is replaced, the rest are written."""
    return load_tables(spark, warehouse_tables(spark, star, as_of), warehouse, resume=True)


__all__ = ["LoadRefused", "load_warehouse", "resume_warehouse_load", "require_empty",
           "append_dimension", "conform",
           "fact_row_count", "fact_table_guard", "audit_counts", "write_table", "load_tables",
           "completed_tables"]


REQUIRE_EMPTY_GUARD_SQL = """
SELECT CAST(count(*) AS BIGINT) AS fact_rows, count(*) = 0 AS allowed FROM transaction_ft
"""

LOAD_WAREHOUSE_SQL = """
SELECT CAST(greatest(4748, (SELECT max(date_key) FROM transaction_ft)) AS BIGINT) AS date_rows,
  (SELECT count(*) FROM customer_dt) AS customer_rows,
  (SELECT count(*) FROM movie_dt) AS movie_rows,
  (SELECT count(*) FROM cinema_dt) AS cinema_rows,
  (SELECT count(*) FROM promotion_dt) AS promo_rows,
  (SELECT count(*) FROM showing_dt) AS showing_rows,
  (SELECT count(DISTINCT transaction_id) FROM transaction_ft) AS fact_rows
"""


def populate_synthetic_warehouse(spark: SparkSession, warehouse: str, seed: int = 42,
                                 as_of: _dt.date = dimensions.DEFAULT_AS_OF,
                                 customers: int = 200_000, movies: int = 5_000,
                                 cinemas: int = 300, promotions: int = 200, showings: int = 72,
                                 facts: int = 1_000_000,
                                 forms: dict[str, T.StructType] | None = None) -> DataFrame:
    """Generates a synthetic star of the given sizes into a new warehouse.

    Refuses a warehouse whose fact has rows. The calendar covers 2014-2026;
    the fact samples its keys from the dimensions as written, and is
    partitioned by sale_year. ``forms`` names the column types that tables
    should have, such as those of an existing source. Returns the count audit row.
    """
    from marquee.plans import generate as g
    shared_dir(spark)  # checkpoints need the shared folder

    def dim(table: str) -> DataFrame:
        return spark.read.parquet(table_dir(warehouse, table))

    tables = {
        "date_dt": lambda: dimensions.calendar_dimension(spark),
        "customer_dt": lambda: g.generate_customer_dimension(spark, customers, seed, as_of),
        "movie_dt": lambda: g.generate_movie_dimension(spark, movies, seed),
        "cinema_dt": lambda: g.generate_cinema_dimension(spark, cinemas, seed),
        "promotion_dt": lambda: g.generate_promotion_dimension(spark, promotions, seed),
        "showing_dt": lambda: g.generate_showing_dimension(spark, showings, seed),
        # Checkpointed into the shared folder so the range partitioning of the
        # write samples stored rows instead of generating every row twice.
        "transaction_ft": lambda: g.generate_sales_fact(
            dim("customer_dt"), dim("movie_dt"), dim("cinema_dt"), dim("promotion_dt"),
            dim("showing_dt"), facts, seed).checkpoint(),
    }
    def formed(table: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: g.in_form_of(build(), forms[table]) if table in (forms or {}) else build()

    return load_tables(spark, {t: formed(t, build) for t, build in tables.items()}, warehouse)


POPULATE_SYNTHETIC_WAREHOUSE_SQL = """
SELECT CAST(4748 AS BIGINT) AS date_rows, CAST(200000 AS BIGINT) AS customer_rows,
  CAST(5000 AS BIGINT) AS movie_rows, CAST(300 AS BIGINT) AS cinema_rows,
  CAST(200 AS BIGINT) AS promo_rows, CAST(72 AS BIGINT) AS showing_rows,
  CAST(1000000 AS BIGINT) AS fact_rows
"""


def read_warehouse(spark: SparkSession, warehouse: str) -> Star:
    """The star stored in a warehouse folder (one folder per table).

    The fact keeps its ``sale_year`` partition column, so year filters prune
    partitions; dimensions keep their derived columns.
    """
    frames = {t: spark.read.parquet(table_dir(warehouse, t)) for t in LOAD_ORDER if t != "date_dt"}
    return Star(**frames)
