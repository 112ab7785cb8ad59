"""Ranking, per-group top-n and top-k.

Rankings follow SQL's defaults for a descending measure with nulls first:
a null measure ranks ahead of every number and nulls tie with each other.
Names or other tie-breakers belong in the final sort only; putting them in
the window would break ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keys import value_ranges
from marquee.session import shared_dir


def _window(keys: Sequence[str], measure: str):
    return Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_first())


def rank_within(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Adds ``name``: 1 + the number of rows of the group with a strictly greater
    measure (gaps after ties: 1, 1, 3), as bigint."""
    return df.withColumn(name, F.rank().over(_window(keys, measure)).cast("bigint"))


def rank_overall(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Adds ``name``: 1 + the number of all rows with a strictly greater measure, a
    null counting as greatest, as bigint.

    Equal to ``rank_within`` without keys, but no task sees more than a range of
    the distinct values: each counts its own rows, and the rows of the ranges
    above are added. Ties are one value, so they never stand across a cut.
    """
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    df = df.checkpoint()
    values = df.groupBy(F.col(measure).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    in_range = value_ranges(values.where(F.col("__value").isNotNull()).select("__value"), "__value")
    ranged = values.withColumn("__range", F.when(F.col("__value").isNotNull(), in_range))
    # One row per range from here on; nulls are a range of their own, the highest.
    above = Window.orderBy(F.col("__range").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__range").agg(F.sum("__n").alias("__rows")).select(
        F.col("__range").alias("__of"), F.coalesce(F.sum("__rows").over(above), F.lit(0)).alias("__above"))
    higher = _window(["__range"], "__value").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.withColumn("__higher", F.coalesce(F.sum("__n").over(higher), F.lit(0)))
             .join(F.broadcast(offsets), F.col("__range").eqNullSafe(F.col("__of")))
             .select("__value", (F.col("__above") + F.col("__higher") + 1).cast("bigint").alias(name)))
    return df.join(ranks, F.col(measure).eqNullSafe(F.col("__value"))).drop("__value")


def dense_rank_within(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Adds ``name``: the dense rank by measure descending (1, 1, 2)."""
    return df.withColumn(name, F.dense_rank().over(_window(keys, measure)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], measure: str, n: int,
                    name: str) -> DataFrame:
    """Rows whose dense rank within the group is at most n; ties are kept, so a
    group can return more than n rows.

    The rank is filtered against a literal directly over the window, which lets
    Spark plan a ``WindowGroupLimit`` that drops losing rows before the shuffle.
    """
    tmp = f"__{name}"
    ranked = dense_rank_within(df, keys, measure, tmp)
    return ranked.where(F.col(tmp) <= F.lit(n)).withColumn(
        name, F.col(tmp).cast("bigint")).drop(tmp)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """At most k rows in the given order; ties at the cut are broken by the order.

    A sort directly followed by a limit plans as ``TakeOrderedAndProject``:
    each task keeps its own top k and only those are merged.
    """
    return df.orderBy(*order).limit(k)
