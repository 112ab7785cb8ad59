"""Fact-to-dimension joins.

A star join is a chain of many-to-one inner equi-joins. No broadcast is forced:
Spark broadcasts a dimension only when its estimated size (from file
statistics, an upper bound after filters) is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution switches a
sort-merge join to a broadcast one only from measured shuffle sizes. Small,
fixed dimensions (cinemas, promotions, show slots) therefore broadcast, while
customers and movies, which grow with the fact, fall back to a shuffle join
whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_join(fact: DataFrame, dim: DataFrame, key: str, cols: list[str] | None = None,
                   how: str = "inner") -> DataFrame:
    """Joins a fact to a dimension on ``key``; with ``cols`` only those columns come along.

    Inner joins drop fact rows whose key is null or has no dimension row.
    """
    if cols is not None:
        dim = dim.select(key, *[c for c in cols if c != key])
    return fact.join(dim, on=key, how=how)


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, list[str]]],
              how: str = "inner") -> DataFrame:
    """Joins the fact to each (dimension, key, columns) in turn, only those asked for."""
    out = fact
    for dim, key, cols in dims:
        out = dimension_join(out, dim, key, cols, how)
    return out


def absent_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """The distinct non-null ``key`` values of the fact that have no dimension row.

    Only distinct keys are shuffled, not the fact's rows.
    """
    return fact.select(key).where(F.col(key).isNotNull()).distinct().join(dim.select(key), key, "left_anti")


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-null ``key`` has no dimension row (left anti join)."""
    keys = dim.select(key).where(F.col(key).isNotNull())
    return fact.where(F.col(key).isNotNull()).join(keys, on=key, how="left_anti")
