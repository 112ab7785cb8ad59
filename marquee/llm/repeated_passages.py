"""Removing long word passages that stand in more than one place.

The texts form a De Bruijn graph: every window of ``WINDOW_WORDS`` consecutive
words is an edge from its first words to its last ones, and a window that
stands in two places is an edge that two places share. Three steps find these
edges without ever sending all windows through a shuffle:

1. Short runs of words, sampled by their hash, are counted over the corpus. A
   window that holds a run seen only once cannot be repeated.
2. The windows left are cut into paths at the sampled runs. Places that follow
   the same path without branching send equal paths, which aggregation compacts
   into one with a count. Only windows of distinct paths are counted one by one.
3. A count of one carries its source coordinates, so the places that turn out
   not to be repeated are joined back to their text. What remains there are the
   verified repeated spans.

Returning the single places instead of the repeated ones keeps hot passages
cheap: a passage of a million documents is one aggregated row and no join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import cut, read_corpus, text_bytes

WINDOW_WORDS = 35
#: Words of a sampled run, and the share of runs that is sampled (one in so many).
RUN_WORDS = 8
SAMPLED_RUNS = 8
#: Rows that a task hands to Spark at once.
BATCH_ROWS = 100_000

KEY = ["id", "text_crc"]


def _mixed(left: np.ndarray, right: np.ndarray, multiplier: int) -> np.ndarray:
    """One 64-bit hash of two, in order."""
    out = (left * np.uint64(multiplier)) ^ (right + (left >> np.uint64(31)))
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every run of ``length`` words, given the words' own hashes."""
    if len(words) < length:
        return words[:0]
    size, out = 1, words
    while 2 * size <= length:
        out = _mixed(out[:-size], out[size:], multiplier)
        size *= 2
    rest = length - size
    # Two overlapping runs cover a length that is no power of two.
    return _mixed(out[:-rest], out[rest:], multiplier) if rest else out


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def sampled_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the sampled runs; equal runs are sampled everywhere."""
    runs = run_hashes(words, RUN_WORDS)
    at = np.flatnonzero(runs % np.uint64(SAMPLED_RUNS) == 0)
    return at, runs[at]


def open_windows(n_words: int, single_runs: np.ndarray | None) -> np.ndarray:
    """Starts of the windows that hold none of the runs known to be single."""
    n = n_words - WINDOW_WORDS + 1
    if n <= 0:
        return np.empty(0, np.int64)
    change = np.zeros(n + 1, np.int64)
    if single_runs is not None and len(single_runs):
        np.add.at(change, np.maximum(single_runs - (WINDOW_WORDS - RUN_WORDS), 0), 1)
        np.subtract.at(change, np.minimum(single_runs + 1, n), 1)
    return np.flatnonzero(np.cumsum(change[:n]) == 0)


def _lists(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray | None]:
    for value in batch.column(column):
        yield None if value.as_py() is None else value.values.to_numpy(zero_copy_only=False).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, id, text_crc, at) of every sampled run."""
    for batch in batches:
        counts, places, hashes = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for text in batch.column("text"):
            at, found = sampled_runs(word_hashes(text.as_py().split()))
            counts.append(len(at))
            places.append(at)
            hashes.append(found)
        ids, crcs = (np.repeat(batch.column(c).to_numpy(), counts) for c in KEY)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(ids), pa.array(crcs),
             pa.array(np.concatenate(places).astype(np.int32))], ["run", *KEY, "at"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, path_check, id, text_crc, at, windows, checks): stretches of open windows.

    A path ends where the next window has another first sampled run.
    """
    names = ["path", "path_check", *KEY, "at", "windows", "checks"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
             pa.list_(pa.int64()), pa.list_(pa.int16())]
    for batch in batches:
        rows: list[tuple] = []
        for key_id, crc, text, single in zip(
                batch.column("id").to_pylist(), batch.column("text_crc").to_pylist(),
                batch.column("text"), _lists(batch, "single_runs")):
            words = word_hashes(text.as_py().split())
            starts = open_windows(len(words), single)
            if not len(starts):
                continue
            first_run = np.searchsorted(sampled_runs(words)[0], starts)
            ends = np.flatnonzero((np.diff(starts) > 1) | (np.diff(first_run) > 0)) + 1
            hashes = run_hashes(words, WINDOW_WORDS)[starts].view(np.int64)
            checks = run_hashes(words, WINDOW_WORDS, 0xC2B2AE3D27D4EB4F)[starts].astype(np.uint16).view(np.int16)
            for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(starts)]):
                digest = xxhash.xxh3_128_digest(hashes[a:b].tobytes() + checks[a:b].tobytes())
                path, check = np.frombuffer(digest, np.int64).tolist()
                rows.append((path, check, key_id, crc, int(starts[a]), hashes[a:b], checks[a:b]))
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with the words of its repeated windows taken out."""
    for batch in batches:
        n_words, n_removed, kept, spans = [], [], [], []
        for text, single_runs, single in zip(
                batch.column("text"), _lists(batch, "single_runs"), _lists(batch, "single_windows")):
            words = text.as_py().split()
            starts = open_windows(len(words), single_runs)
            if single is not None:
                starts = np.setdiff1d(starts, single, assume_unique=True)
            change = np.zeros(len(words) + 1, np.int64)
            change[starts] += 1
            change[starts + WINDOW_WORDS] -= 1
            repeated = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2)
            n_words.append(len(words))
            n_removed.append(int(repeated.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(~repeated)] if len(edges) else words).decode())
            spans.append([{"first": a, "end": b} for a, b in edges.tolist()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.string()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "n_words", "n_removed", "kept_text", "spans"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text, spans), one row per row of ``docs``.

    A window of ``WINDOW_WORDS`` words whose words also start at any other
    place, in the same text or another, is repeated; all words of repeated
    windows are removed. ``spans`` lists them as word positions, ``kept_text``
    joins the other words by one space. Windows are judged on the texts as they
    come in, so a passage is removed from all its places.

    A null text has no words, and a text shorter than a window keeps all of
    its own. Repeated rows are copies: they lose every window. Other columns
    are ignored. Windows are told apart by 80 bits of hash.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.crc32(text_bytes()).alias("text_crc"), text_bytes().alias("text"))
    runs = texts.mapInArrow(_runs, "run long, id long, text_crc long, at int")
    single_runs = cut(_single_places(runs, ["run"], F.count("*")).withColumnRenamed("places", "single_runs"))
    known = texts.join(single_runs, KEY, "left")
    paths = known.mapInArrow(
        _paths, "path long, path_check long, id long, text_crc long, at int, windows array<long>, checks array<short>")
    compacted = paths.groupBy("path", "path_check").agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min("text_crc").alias("text_crc"), F.min("at").alias("at"),
        F.first("windows").alias("windows"), F.first("checks").alias("checks"))
    # Windows of a shared path cannot be single, so they travel without coordinates.
    source = [F.when(F.col("n") == 1, F.col(c)).alias(c) for c in (*KEY, "at")]
    windows = compacted.select(
        "n", *source, F.posexplode(F.arrays_zip("windows", "checks")).alias("offset", "w")).select(
        "w.windows", "w.checks", "n", *KEY, (F.col("at") + F.col("offset")).alias("at"))
    single_windows = _single_places(windows, ["windows", "checks"], F.sum("n"))
    return known.join(single_windows.withColumnRenamed("places", "single_windows"), KEY, "left").mapInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, kept_text string, "
                          "spans array<struct<first: long, end: long>>")


def _single_places(found: DataFrame, value: list[str], places) -> DataFrame:
    """Per text, the positions of values that stand nowhere else.

    A value of one place has one row, so each minimum is that row's own.
    """
    single = found.groupBy(*value).agg(
        places.alias("n"), F.min("id").alias("id"), F.min("text_crc").alias("text_crc"), F.min("at").alias("at"))
    return single.where("n = 1").groupBy(*KEY).agg(F.collect_list("at").alias("places"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without its repeated passages, as a digest."""
    return remove_repeated_passages(read_corpus(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
