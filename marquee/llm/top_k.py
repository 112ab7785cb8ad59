"""Exact search for the largest inner products, by norm buckets.

Vectors are turned into integers, sorted by length and cut into buckets of
similar length. For a query ``q`` whose k-th best score so far is ``s``, only
vectors with a cosine of at least ``s / (|q| * longest of the bucket)`` can
still enter its result. Above 1, the bucket is skipped. A high threshold bounds
the coordinate where the query is largest, so only vectors in that range are
multiplied; otherwise vectors that are too short are left out. Everything that
remains is multiplied exactly.

A task compares one block of queries with one stretch of the sorted vectors.
The longest vectors are searched first, then ever more stretches at once. Each
query takes its k-th best score along as a lower bound: it skips stretches whose
vectors are too short to reach it, and tasks pass on only rows that do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import cut, read_corpus, whole_groups
from marquee.llm.vectors import is_finite, padded_matrix

K = 20
SCALE = 64
QUERY_STEP = 20
QUERY_ROWS = 4_096
STRETCH_ROWS = 16_384
BUCKET_ROWS = 1_024
#: Below every score.
LEAST = -(2**62)
#: Each round searches this many times the stretches of the round before.
ROUND_GROWTH = 8
#: Cosine threshold from which a bucket is pruned by coordinate instead of length.
COORDINATE_FROM = 0.95


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector id, score) of each query's k best vectors but itself."""
    query, row, score = best_rows(queries, query_ids, vectors, ids, k)
    return query, ids[row], score


def best_rows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              k: int = K, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of each query's k best vectors but itself.

    Values are whole numbers; ties go to the smaller id. Scores below a query's
    ``least`` are left out.
    """
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**53
    if not exact:  # products beyond what doubles hold exactly
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
    lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
    order = np.argsort(-norms, kind="stable")
    by_id = np.argsort(ids, kind="stable")
    places = np.empty(len(ids), np.int64)  # of the vectors in the order of their ids
    places[by_id] = np.arange(len(ids))
    vectors, ids, norms, places = vectors[order], ids[order], norms[order], places[order]
    n = len(queries)
    worst = LEAST  # can be negated
    least = np.full(n, worst + 1) if least is None else np.maximum(least, worst + 1)
    top = np.full((n, k), worst, np.int64)
    top_places = np.full((n, k), np.iinfo(np.int64).max)

    def merge(rows: np.ndarray, scores: np.ndarray, their_ids: np.ndarray, their_places: np.ndarray) -> None:
        """Keeps the k best of the present results and new scores (rows x vectors)."""
        scores = np.where(their_ids == query_ids[rows, None], worst, scores.astype(np.int64))
        rows_, columns = np.nonzero(scores >= np.maximum(top[rows, -1], least[rows])[:, None])
        if not rows_.size:
            return
        changed, place = np.unique(rows_, return_inverse=True)
        mine = rows[changed]
        at = np.concatenate((np.repeat(np.arange(len(mine)), k), place))
        score = np.concatenate((top[mine].ravel(), scores[rows_, columns]))
        who = np.concatenate((top_places[mine].ravel(), their_places[columns]))
        by = np.lexsort((who, -score, at))
        at = at[by]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        keep = rank < k
        top[mine[at[keep]], rank[keep]] = score[by][keep]
        top_places[mine[at[keep]], rank[keep]] = who[by][keep]

    for start in range(0, len(vectors), BUCKET_ROWS):
        part = slice(start, start + BUCKET_ROWS)
        bucket, bucket_ids, bucket_norms, bucket_places = vectors[part], ids[part], norms[part], places[part]
        kth = np.maximum(top[:, -1], least).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            need = np.where(kth <= 0, -1.0, kth / (lengths * bucket_norms[0]))
        need = np.where(np.isnan(need), -1.0, need) * (1 - 1e-12)
        by_coordinate = np.flatnonzero((need >= COORDINATE_FROM) & (need <= 1))
        if by_coordinate.size:
            unit = bucket / np.maximum(bucket_norms, 1e-300)[:, None]
            for q in by_coordinate:
                focus = int(np.abs(queries[q]).argmax())
                along = queries[q, focus] / lengths[q]
                middle, reach = along * need[q], np.sqrt(max(0.0, (1 - along**2) * (1 - need[q] ** 2)))
                # With |along| <= need, this is the whole range of a cosine of ``need`` or more.
                high = np.inf if along > need[q] else middle + reach
                low = -np.inf if -along > need[q] else middle - reach
                some = np.flatnonzero((unit[:, focus] >= low - 1e-9) & (unit[:, focus] <= high + 1e-9))
                if some.size:
                    merge(np.array([q]), queries[q:q + 1] @ bucket[some].T, bucket_ids[some], bucket_places[some])
        by_length = np.flatnonzero(need < COORDINATE_FROM)
        if by_length.size:
            shortest = np.where(kth[by_length] > 0, kth[by_length] / lengths[by_length], 0).min() * (1 - 1e-12)
            some = bucket_norms >= shortest
            merge(by_length, queries[by_length] @ bucket[some].T, bucket_ids[some], bucket_places[some])
    found, rank = np.nonzero(top > worst)
    return found, by_id[top_places[found, rank]], top[found, rank]


def _search(dims: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 1):
            tasks = table.column("task").to_numpy()
            for task in np.unique(tasks):
                rows = np.flatnonzero(tasks == task)
                part = table.slice(rows[0], len(rows))
                asks = part.column("asks").to_numpy()
                ids, matrix = part.column("vec_id").to_numpy(), padded_matrix(part.column("vec"), dims)
                least = part.column("least").to_numpy()[asks]
                q, found, score = best_rows(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k, least)
                query = ids[asks][q]
                # All vectors of a query id are in this task; each candidate row counts once, by its best score.
                by = np.lexsort((-score, found, query))
                query, found, score = query[by], found[by], score[by]
                new = np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1]))[:len(query)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[new]), pa.array(ids[~asks][found[new]]), pa.array(score[new])],
                    ["query_id", "vec_id", "score"])

    return run


def top_products(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score) of every query against all vectors but itself.

    Both tables hold (vec_id, vec: whole numbers). Shorter vectors count as
    filled up with zeros. Repeated rows are separate candidates, but one query.
    Where a query's vec_id stands for different vectors, a candidate's score is
    its best product with any of them.
    """
    queries = cut(queries.select("vec_id", "vec").distinct())
    dims, n = vectors.agg(F.coalesce(F.max(F.size("vec")), F.lit(1)), F.count("*")).first()
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    squares = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)
    ranged = cut(vectors.select("vec_id", "vec", squares.alias("squares"))
                 .repartitionByRange(max(1, -(-n // STRETCH_ROWS)), F.desc("squares"), "vec_id")
                 .withColumn("stretch", F.spark_partition_id()))
    longest = cut(ranged.groupBy("stretch").agg(F.max("squares").alias("longest")))
    # Spark may have cut more or fewer stretches than asked for.
    stretches = longest.agg(F.coalesce(F.max("stretch"), F.lit(-1))).first()[0] + 1
    asking = queries.select("vec_id", "vec", squares.alias("squares"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = queries.sparkSession.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    start, size = 0, 1
    while start < stretches:
        end = min(stretches, start + size)
        least = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        reach = F.col("least").cast("double")
        asked = (asking.join(least, "vec_id", "left")
                 .withColumn("stretch", F.explode(F.sequence(F.lit(start), F.lit(end - 1)))).join(longest, "stretch")
                 .where(F.col("least").isNull() | (reach <= 0) |
                        (F.col("squares") * F.col("longest") >= reach * reach * (1 - 1e-9))))
        tasks = cut(asked.select("stretch", "group").distinct())
        if tasks.isEmpty():
            break  # all further vectors are shorter still
        task = (F.col("stretch").cast("long") * groups + F.col("group")).alias("task")
        rows = ranged.join(tasks, "stretch").select(
            task, F.lit(False).alias("asks"), "vec_id", "vec", F.lit(LEAST).alias("least")).union(asked.select(
                task, F.lit(True), "vec_id", "vec", F.coalesce("least", F.lit(LEAST))))
        found = (rows.repartition("task").sortWithinPartitions("task")
                 .mapInArrow(_search(dims, k), "query_id long, vec_id long, score long"))
        best = cut(best.drop("rank").union(found).withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= k))
        start, size = end, size * ROUND_GROWTH
    return best.select("query_id", "rank", "vec_id", "score")


def exact_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best products of every 20th vector against all others.

    Vectors that are null or not finite take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    vectors = cut(read_corpus(spark, source_dir, "embeddings").where(
        is_finite("embedding") & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vec")))
    return top_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
