"""Finding the files of a fact that may hold given transaction ids.

Sales are stored roughly in order of their ids, so each data file covers a
narrow range of them. The ranges are kept in a small table beside the fact. It
only repeats what the files say: files it doesn't know yet, such as those of a
run that stopped right after its append, are read once and added, and entries
of files that are gone are ignored. So it can never hide a stored sale.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import exists

#: Ranges that the ids to look for are summed up in, at most.
INTERVALS = 1_000
IDS = "transaction_id bigint"
RANGES = "file string, low bigint, high bigint"


def _file_ranges(spark: SparkSession, fact_path: str) -> dict[str, tuple[int, int]]:
    """The smallest and largest id of each data file that holds any, by its full path."""
    # Spark gives files in several partitions the same name, so the partition belongs to it.
    files = {"/".join(path.split("/")[-2:]): path
             for path in spark.read.schema(IDS).parquet(fact_path).inputFiles()}
    table = f"{fact_path.rstrip('/')}-id-ranges"
    known = spark.read.schema(RANGES).parquet(table).collect() if exists(spark, table) else []
    new = sorted(files.keys() - {r.file for r in known})
    if new:
        name = F.array_join(F.slice(F.split("_metadata.file_path", "/"), -2, 2), "/").alias("file")
        added = (spark.read.schema(IDS).parquet(*(files[n] for n in new)).groupBy(name)
                 .agg(F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).collect())
        spark.createDataFrame(added, RANGES).coalesce(1).write.mode("append").parquet(table)
        known += added
    return {files[r.file]: (r.low, r.high) for r in known if r.file in files and r.low is not None}


def files_near(spark: SparkSession, fact_path: str, ids: DataFrame) -> list[str]:
    """The fact's data files whose id range holds a range of ``ids`` (transaction_id).

    Only file names and at most ``INTERVALS`` ranges of ids reach the driver. A
    few late copies among new ids therefore open only the files around them.
    """
    low, high = ids.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if low is None or not exists(spark, fact_path):
        return []
    width = (high - low) // INTERVALS + 1
    part = F.floor((F.col("transaction_id") - low) / width).alias("part")
    wanted = ids.where("transaction_id IS NOT NULL").groupBy(part).agg(
        F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).orderBy("low").collect()
    ends = [w.high for w in wanted]
    found = []
    for path, (first, last) in _file_ranges(spark, fact_path).items():
        at = bisect_left(ends, first)
        if at < len(wanted) and wanted[at].low <= last:
            found.append(path)
    return found


def stored_ids_near(spark: SparkSession, fact_path: str, ids: DataFrame) -> DataFrame:
    """The stored transaction ids that stand in the same files as any of ``ids`` may do."""
    paths = files_near(spark, fact_path, ids)
    return spark.read.schema(IDS).parquet(*paths) if paths else spark.createDataFrame([], IDS)
