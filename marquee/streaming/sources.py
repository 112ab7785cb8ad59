"""Streaming sources: arriving sale batches and arriving export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import TRANSACTION_FT
from marquee.sources.text_export import file_lines


def sale_arrivals(spark: SparkSession, folder: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Raw sale rows from Parquet files arriving in ``folder``, oldest file first.

    Rows with a null transaction_id are heartbeats: they carry only a sale
    time, advance event-time watermarks when no sales arrive, and are never
    counted as sales.
    """
    reader = spark.readStream.schema(TRANSACTION_FT)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def export_file_arrivals(spark: SparkSession, folder: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """(source_file, split, line) rows of export files arriving in ``folder``.

    Lines are numbered per micro-batch, which holds whole files.
    """
    reader = spark.readStream
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return file_lines(reader, folder)
