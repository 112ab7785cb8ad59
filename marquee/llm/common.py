"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import shared_dir


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared folder.

    Used where several later steps read a narrow intermediate result: a lost
    executor then costs a re-read, not a second pass over the texts.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def crc_remainder(column: str, parts: int) -> Column:
    """crc32 of an id's decimal text modulo ``parts``: a repeatable row split."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def minimum_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item reachable over the given links."""
    label = np.arange(n)
    while left.size:
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        open_ = label[left] != label[right]
        left, right = left[open_], right[open_]
    while True:
        shorter = label[label]
        if np.array_equal(shorter, label):
            return label
        label = shorter


def whole_groups(batches: Iterable[pa.RecordBatch], key: str,
                 rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroups batches sorted by ``key`` so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last:
            yield table.slice(0, last)
        rest = table.slice(last).combine_chunks()
        held, size = rest.to_batches(), rest.num_rows
    if held:
        yield pa.Table.from_batches(held)
