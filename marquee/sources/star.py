"""The raw star schema as lazily read DataFrames.

Each table is read from ``<folder>/<name>.parquet`` with its declared schema.
Tables are only opened when a job touches them, so a report that needs the
fact and one dimension never lists the other files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schema import RAW_SCHEMAS


#: Raw tables that a warehouse is built from.
WAREHOUSE_SOURCES = ["customer_dt", "movie_dt", "cinema_dt", "promotion_dt", "showing_dt", "transaction_ft"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def stored_form(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """Columns and types of a raw table as its files have them."""
    return spark.read.parquet(table_path(folder, name)).schema


def stored_forms(spark: SparkSession, folder: str) -> dict[str, T.StructType]:
    """The same of all tables that a warehouse is built from, by name."""
    return {name: stored_form(spark, folder, name) for name in WAREHOUSE_SOURCES}


class Star:
    """The sales fact, five dimensions, refund links and raw text export of one folder.

    Built either from a folder (``read_star``) or from DataFrames directly,
    which is how tests hand in small hand-made tables.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 **frames: DataFrame):
        self._spark = spark
        self._folder = folder
        self._frames = frames

    def _get(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self._spark is None or self._folder is None:
            raise KeyError(f"table {name} was not given")
        df = read_table(self._spark, self._folder, name)
        self._frames[name] = df
        return df

    @cached_property
    def fact(self) -> DataFrame:
        return self._get("transaction_ft")

    @cached_property
    def customer(self) -> DataFrame:
        return self._get("customer_dt")

    @cached_property
    def movie(self) -> DataFrame:
        return self._get("movie_dt")

    @cached_property
    def cinema(self) -> DataFrame:
        return self._get("cinema_dt")

    @cached_property
    def promotion(self) -> DataFrame:
        return self._get("promotion_dt")

    @cached_property
    def showing(self) -> DataFrame:
        return self._get("showing_dt")

    @cached_property
    def text_lines(self) -> DataFrame:
        return self._get("fact_text_lines")

    @cached_property
    def refund_links(self) -> DataFrame:
        return self._get("refund_links")


def read_star(spark: SparkSession, folder: str) -> Star:
    """The raw star stored as Parquet tables in one folder."""
    return Star(spark, folder)
