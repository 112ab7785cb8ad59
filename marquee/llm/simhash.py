"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set when more than half of the hashes of
its word shingles have it set. Two fingerprints link when few bits differ.

Finding the links: the 64 bits form 32 segments of two bits, and a
fingerprint is embedded as its bit count per segment. The Manhattan distance
of two such count vectors never exceeds the number of differing bits, so it
can rule pairs out. The segments lie in blocks; two vectors within the distance
agree wholly in all but ``distance`` blocks, so joining on the grid cells of
every choice of that many blocks finds every link. Pairs of a cell are then
tested by Manhattan distance and last by the differing bits. More blocks make
more but much smaller cells, so their number follows the number of fingerprints
and the comparisons per fingerprint stay bounded; every number finds all links.

Counts are kept in unary (0 = 00, 1 = 01, 2 = 11), which makes the Manhattan
distance the bit count of an exclusive or.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import cut, minimum_labels, read_corpus, text_bytes, whole_groups
from marquee.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555_5555_5555_5555
#: Chance that two random segments have the same bit count: (1/4)^2 + (1/2)^2 + (1/4)^2.
EQUAL_SEGMENTS = 0.375
#: Random fingerprints that one is compared with, at most, as long as more blocks can achieve it.
COMPARISONS = 1_000
#: Rows of one cell that one task compares; larger cells are split into pairs of parts.
CELL_ROWS = 2_000
#: Links held at once while a batch of cells is compared.
HELD_LINKS = 1_000_000


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one UTF-8 text.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    last = ends[width - 1:].tolist()
    first = starts[:len(last)].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), 65_536):
        part = slice(at, at + 65_536)
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(first[part], last[part])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document; ``fp`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([text_fingerprint(t.as_py(), shingle_words)
                            for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, fp long")


def expected_comparisons(fingerprints: int, blocks: int, distance: int) -> float:
    """Random fingerprints that share a cell with one, counted once per cell."""
    agree = blocks - distance
    return fingerprints * comb(blocks, agree) * EQUAL_SEGMENTS ** (SEGMENTS * agree / blocks)


def block_count(fingerprints: int, distance: int) -> int:
    """The fewest blocks that keep the expected comparisons within ``COMPARISONS``."""
    choices = range(distance + 2, max(distance + 2, min(SEGMENTS, distance + 6)) + 1)
    return next((b for b in choices if expected_comparisons(fingerprints, b, distance) <= COMPARISONS), choices[-1])


def _block_masks(distance: int, blocks: int) -> list[int]:
    """For every choice of ``blocks - distance`` blocks, a mask over the unary counts of its segments."""
    edges = np.linspace(0, SEGMENTS, blocks + 1).round().astype(int)
    masks = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [reduce(or_, chosen) for chosen in combinations(masks, blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _cell_links(distance: int):
    """Compares the rows of each cell; yields a spanning set of its links."""
    def links(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        cell, node = table.column("cell").to_numpy(), table.column("node").to_numpy()
        fp = table.column("fp").to_numpy().view(np.uint64)
        counts = table.column("counts").to_numpy().view(np.uint64)
        n = len(cell)
        near: list[tuple[np.ndarray, np.ndarray]] = []
        held, step = 0, 1
        at = np.flatnonzero(cell[:-1] == cell[1:])
        while at.size:
            maybe = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= distance]
            found = maybe[np.bitwise_count(fp[maybe] ^ fp[maybe + step]) <= distance]
            near.append((found, found + step))
            held += found.size
            if held > HELD_LINKS:
                near, held = [spanning(n, near)], 0
            step += 1
            at = at[at + step < n]
            at = at[cell[at] == cell[at + step]]
        left, right = spanning(n, near) if near else (np.empty(0, int),) * 2
        return node[left], node[right]

    def spanning(n: int, near: list[tuple[np.ndarray, np.ndarray]]):
        label = minimum_labels(n, *(np.concatenate(side) for side in zip(*near)))
        linked = np.flatnonzero(label != np.arange(n))
        return linked, label[linked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            u, v = links(table)
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return run


def fingerprint_links(nodes: DataFrame, distance: int = MAX_DISTANCE, blocks: int | None = None) -> DataFrame:
    """Links (u, v) that connect all nodes (node, fp) within ``distance`` bits.

    Fingerprints must be distinct. Links that follow from others of the same
    cell are left out, so a dense group gives as many rows as it has nodes,
    not as many as it has pairs. A cell of more than ``CELL_ROWS`` rows is
    split into parts, and every pair of parts is compared on its own. ``blocks``
    is chosen by the number of nodes unless given.
    """
    blocks = blocks or block_count(nodes.count(), distance)
    either = F.expr(f"(fp | shiftrightunsigned(fp, 1)) & {LOW_BITS}L")
    both = F.expr(f"shiftleft((fp & shiftrightunsigned(fp, 1)) & {LOW_BITS}L, 1)")
    embedded = nodes.select("node", "fp", either.bitwiseOR(both).alias("counts"))
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(_signed(mask))))
                      for i, mask in enumerate(_block_masks(distance, blocks))))
    entries = embedded.withColumn("cell", F.explode(cells))
    parts = F.greatest(F.lit(1), F.ceil(F.col("n") * 2 / F.lit(CELL_ROWS))).cast("int")
    # Counted before the join, so that a crowded cell is never gathered in one task.
    crowded = entries.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        entries.join(crowded, "cell")
        .withColumn("parts", F.when(F.col("n") <= CELL_ROWS, 1).otherwise(parts))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or own <> other")
        .withColumn("cell", F.when(F.col("parts") == 1, F.col("cell")).otherwise(F.xxhash64(
            "cell", F.least("own", "other"), F.greatest("own", "other")))))
    return (shared.select("cell", "node", "fp", "counts").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(_cell_links(distance), "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. A null text counts as empty; texts without words have
    fingerprint 0 and link with each other. Repeated rows get equal results; a
    null doc_id takes its group's id. Other columns of ``docs`` are ignored.
    """
    fps = cut(fingerprints(docs, shingle_words))
    nodes = cut(fps.groupBy("fp").agg(F.min("doc_id").alias("node")))
    # Rows that repeat a doc_id with another text make one node of two fingerprints.
    known = nodes.where("node is not null")
    components = connected_components(fingerprint_links(known, distance))
    of_fp = cut(nodes.join(components, "node", "left")
                .select("fp", F.coalesce("component", "node").alias("component_id")))
    return fps.join(of_fp, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                             distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the documents that nearly repeat one of a smaller doc_id.

    Rows without a doc_id stay, as do all rows that share a kept doc_id.
    """
    repeats = near_duplicates(docs, shingle_words, distance).where(
        "doc_id <> component_id").select("doc_id").distinct()
    return docs.join(cut(repeats), "doc_id", "left_anti").select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, source_dir, "documents"))
