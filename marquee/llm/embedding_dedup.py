"""Near-duplicate vectors by an epsilon grid order join.

For unit vectors, a cosine of at least ``t`` means a distance of at most
``eps = sqrt(2 - 2 t)``. Vectors are sorted by their grid cells of width
``eps`` along the leading principal directions. Near vectors then lie in few
stretches of the sorted sequence. The sequence is cut into blocks; two blocks
are joined only if their bounding boxes along these directions are within
``eps``. A task joins two blocks by halving them again and again, skipping
halves that are provably apart, and computes the cosines of what is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import cut, minimum_labels, read_corpus, whole_groups
from marquee.llm.components import connected_components
from marquee.llm.vectors import is_finite, padded_matrix

MIN_COSINE = 0.98
LEADING = 4
BLOCK_ROWS = 512
#: Intervals this short are compared vector by vector.
SMALL = 64


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Leading principal directions of (vec) rows as columns; bounded by the vectors' length."""
    k = min(LEADING, dims)
    if vectors.limit(2).count() < 2:
        return np.eye(dims)[:, :k]
    padded = F.concat("vec", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vec")))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(
        vectors.select(array_to_vector(padded.cast("array<double>")).alias("v")))
    return model.pc.toArray()


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components keep their direction.
    matrix = matrix / abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_cells(axes: np.ndarray, eps: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if batch.num_rows:
                at = _unit(padded_matrix(table.column("vec"), len(axes))) @ axes
                cells = pa.array(np.floor(at / eps).astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cells"])

    return run


def _numbered_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers blocks of at most BLOCK_ROWS sorted rows that share a label."""
    block, size, last = TaskContext.get().partitionId() << 32, 0, None
    for batch in batches:
        numbers = []
        for label in batch.column("label").to_pylist():
            if size == BLOCK_ROWS or (size and label != last):
                block, size = block + 1, 0
            size, last = size + 1, label
            numbers.append(block)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())],
                                         [*batch.schema.names, "block"])


def near_pairs(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, min_cosine: float,
               eps: float, same: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of ``min_cosine`` or more.

    ``pa_`` and ``pb`` are the vectors' places along the leading directions.
    With ``same`` the intervals hold the same rows, and each pair is given once.
    """
    gap = np.maximum(0, np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)))
    if gap @ gap > eps * eps:
        return []
    if len(a) <= SMALL and len(b) <= SMALL:
        close = a @ b.T >= min_cosine
        return [np.nonzero(np.triu(close, 1) if same else close)]
    out = []
    ha, hb = (len(a) + 1) // 2, (len(b) + 1) // 2
    for i, part_a in enumerate((slice(0, ha), slice(ha, None))):
        for j, part_b in enumerate((slice(0, hb), slice(hb, None))):
            if same and j < i or not len(a[part_a]) or not len(b[part_b]):
                continue
            out += [(x + i * ha, y + j * hb) for x, y in near_pairs(
                a[part_a], b[part_b], pa_[part_a], pb[part_b], min_cosine, eps, same and i == j)]
    return out


def _join_blocks(axes: np.ndarray, min_cosine: float, eps: float):
    """Per pair of blocks: how many vectors each one links with, and links that span its groups."""
    def join(table: pa.Table) -> pa.RecordBatch:
        second = table.column("second").to_numpy()
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        unit = _unit(padded_matrix(table.column("vec"), len(axes)))
        place = unit @ axes
        left = np.flatnonzero(~second)
        same = not second.any()
        right = left if same else np.flatnonzero(second)
        found = near_pairs(unit[left], unit[right], place[left], place[right], min_cosine, eps, same)
        u = left[np.concatenate([f[0] for f in found] or [np.empty(0, int)])]
        v = right[np.concatenate([f[1] for f in found] or [np.empty(0, int)])]
        links = np.zeros(len(node), np.int64)
        np.add.at(links, u, copies[v])
        np.add.at(links, v, copies[u])
        root = minimum_labels(len(node), u, v)
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])], ["u", "v", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair", 4 * BLOCK_ROWS):
            pairs = table.column("pair").to_numpy()
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            for a, b in zip(starts, np.append(starts[1:], len(pairs))):
                yield join(table.slice(a, b - a))

    return run


def vector_links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(u, v, links) from distinct vectors (node, label, copies, vec) of equal labels.

    Rows are partial: ``links`` has to be summed by ``u``. The pairs (u, v)
    connect the same groups as all links do.
    """
    eps = math.sqrt(2 - 2 * min_cosine) * (1 + 1e-6) + 1e-9
    dims = classes.agg(F.coalesce(F.max(F.size("vec")), F.lit(1))).first()[0]
    axes = principal_axes(classes, dims)
    columns = "node long, label int, copies long, vec array<double>"
    order = ["label", *(F.col("cells")[i] for i in range(axes.shape[1])), "node"]
    placed = cut(classes.select("node", "label", "copies", F.col("vec").cast("array<double>"))
                 .mapInArrow(_with_cells(axes, eps), f"{columns}, cells array<int>"))
    blocks = cut(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _numbered_blocks, f"{columns}, cells array<int>, block long"))
    # One row per block of up to BLOCK_ROWS vectors: its corners in the grid.
    axis = range(axes.shape[1])
    boxes = cut(blocks.groupBy("label", "block").agg(
        F.array(*(F.min(F.col("cells")[i]) for i in axis)).alias("low"),
        F.array(*(F.max(F.col("cells")[i]) for i in axis)).alias("high")))
    first = boxes.select("label", F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                         F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("cell"))
    other = boxes.select("label", F.col("block").alias("b"), "low", "high", F.explode(
        F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("cell"))
    near = [(F.col("low_a")[i] - F.col("high")[i] <= 1) & (F.col("low")[i] - F.col("high_a")[i] <= 1) for i in axis]
    pairs = first.join(other, ["label", "cell"]).where("a <= b")
    for condition in near:
        pairs = pairs.where(condition)
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("block"), F.lit(False).alias("second")))
                   ).otherwise(F.array(F.struct(F.col("a").alias("block"), F.lit(False).alias("second")),
                                       F.struct(F.col("b").alias("block"), F.lit(True).alias("second"))))
    wanted = (pairs.select("a", "b").distinct()
              .select(F.xxhash64("a", "b").alias("pair"), F.explode(sides).alias("s")).select("pair", "s.*"))
    return (blocks.join(wanted, "block").select("pair", "second", "node", "copies", "vec")
            .repartition("pair").sortWithinPartitions("pair", "second")
            .mapInArrow(_join_blocks(axes, min_cosine, eps), "u long, v long, links long"))


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``embeddings``.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``. Equal vectors of a label are joined once, as one class.
    Rows with a null label, or a vector that is null, zero or not finite, link
    with nothing. Vectors of unequal lengths compare as if filled up with zeros.
    Rows that share a vec_id but not the vector are compared on their own.
    """
    usable = F.col("label").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = cut(embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("int"),
                                 F.when(usable, F.col("embedding")).alias("vec")))
    keys = (F.xxhash64("vec").alias("k1"), F.hash("vec").alias("k2"))
    keyed = rows.select("vec_id", "label", *keys, F.col("vec").isNotNull().alias("usable"))
    grouped = cut(keyed.where("usable and vec_id is not null").groupBy("label", "k1", "k2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    # Numbered in the order of their smallest vec_id, so a group's smallest node has its smallest vec_id.
    classes = cut(grouped.repartitionByRange("first").sortWithinPartitions("first")
                  .withColumn("node", F.monotonically_increasing_id()))
    vectors = cut(rows.where("vec is not null").select(F.col("vec_id").alias("first"), "label", "vec", *keys)
                  .join(classes, ["first", "label", "k1", "k2"])
                  .select("node", "label", "copies", "vec").dropDuplicates(["node"]))
    links = cut(vector_links(vectors, min_cosine))
    counts = links.groupBy("u").agg(F.sum("links").alias("others"))
    names = classes.select(F.col("node").alias("component"), F.col("first").alias("smallest"))
    components = cut(connected_components(links.select("u", "v")).join(names, "component")
                     .select(F.col("node").alias("n"), "smallest"))
    found = cut(classes.join(counts, F.col("node") == F.col("u"), "left")
                .join(components, F.col("node") == F.col("n"), "left")
                .select("label", "k1", "k2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                        F.coalesce("smallest", "first").alias("component_id")))
    component = F.when(F.col("usable"), F.col("component_id"))
    return keyed.join(found, ["label", "k1", "k2"], "left").select(
        "vec_id", F.coalesce(F.when(F.col("usable"), F.col("n_links")), F.lit(0)).alias("n_links"),
        F.coalesce(component, "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce(component, "vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_duplicate_vectors(read_corpus(spark, source_dir, "embeddings"))
