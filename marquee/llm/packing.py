"""Packing documents into fixed-length training sequences.

Documents are placed by best fit, largest first: each goes to the fullest
sequence that still has room for it and that it does not conflict with. A
sequence never holds two copies or near copies of one text, and only a limited
number of documents of one source: ``MAX_PER_SOURCE``, or twice an even spread
where a source has more documents than that leaves room for. Each open sequence
carries bitmaps of its duplicate clusters and of the sources at their limit. Sequences are kept by the room they
have left; the search starts at the document's length and goes on to the next
larger room until a sequence fits without conflict.

A document longer than a sequence is cut into full sequences and a rest; only
the rest is packed. The corpus is dealt into groups of about ``GROUP_ROWS``
pieces that are packed on their own, so no task sees more than one group.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import cut, read_corpus
from marquee.llm.mixing import word_count
from marquee.llm.simhash import near_duplicates

SEQUENCE_WORDS = 2_048
MAX_PER_SOURCE = 6
GROUP_ROWS = 4_096
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
             per_source: int = MAX_PER_SOURCE) -> tuple[list[int], list[int]]:
    """Sequence number and start offset of each item, in the given order.

    ``sources`` and ``clusters`` are small item group numbers from 0. Sizes must
    lie between 0 and ``capacity``.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some sequence has r words left
    holds: list[int] = []  # bitmap of duplicate clusters, by sequence
    full: list[int] = []  # bitmap of sources at their limit, by sequence
    held: Counter[tuple[int, int]] = Counter()  # items by sequence and source
    where, start = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster
        room, chosen = size, None
        while chosen is None:
            larger = rooms >> room
            if not larger:
                break
            room += (larger & -larger).bit_length() - 1
            for at, sequence in enumerate(by_room[room]):
                if not (holds[sequence] & cluster_bit or full[sequence] & source_bit):
                    chosen = sequence
                    del by_room[room][at]
                    if not by_room[room]:
                        rooms ^= 1 << room
                    break
            else:
                room += 1
        if chosen is None:
            chosen, room = len(holds), capacity
            holds.append(0)
            full.append(0)
        holds[chosen] |= cluster_bit
        held[chosen, source] += 1
        if held[chosen, source] >= per_source:
            full[chosen] |= source_bit
        where.append(chosen)
        start.append(capacity - room)
        by_room[room - size].append(chosen)
        rooms |= 1 << room - size
    return where, start


def source_limit(sizes: list[int], sources: list[int], capacity: int, per_source: int = MAX_PER_SOURCE) -> int:
    """Items of one source a sequence may hold: ``per_source``, or twice what the
    largest source has per sequence if all were full."""
    sequences = max(1, -(-sum(sizes) // capacity))
    return max(per_source, 2 * -(-max(Counter(sources).values(), default=0) // sequences))


def _pack_group(capacity: int, per_source: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "cluster", "doc_id", "text_hash", "copy"],
                                ascending=[False, True, True, True, True])
        sources = pd.factorize(rows["source"], use_na_sentinel=False)[0].tolist()
        clusters = pd.factorize(rows["cluster"], use_na_sentinel=False)[0].tolist()
        sizes = rows["words"].tolist()
        where, start = best_fit(sizes, sources, clusters, capacity,
                                source_limit(sizes, sources, capacity, per_source))
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "cluster": rows["cluster"],
            "copy": rows["copy"], "piece": rows["piece"],
            "first_word": rows["first_word"], "words": rows["words"],
            "part": rows["part"], "slot": np.array(where, "int32"), "start": np.array(start, "int32")})

    return pack


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text_hash, words, cluster); copies and near copies share a cluster.

    Texts are grouped by their hashes, not by doc_id, so rows without a doc_id
    or with one that stands for several texts are told apart too.
    """
    text_hash = F.xxhash64("text")
    clusters = near_duplicates(docs.select(text_hash.alias("doc_id"), "text")).groupBy(
        F.col("doc_id").alias("text_hash")).agg(F.min("component_id").alias("cluster"))
    sized = docs.select("doc_id", "source", text_hash.alias("text_hash"), word_count().alias("words"))
    return cut(sized.join(clusters, "text_hash").select("doc_id", "source", "text_hash", "words", "cluster"))


def pack(sized: DataFrame, capacity: int = SEQUENCE_WORDS,
         per_source: int = MAX_PER_SOURCE) -> DataFrame:
    """Where every piece of every document lies.

    ``sized`` holds (doc_id, source, text_hash, words, cluster) and may repeat rows;
    each repeat is placed on its own and numbered in ``copy``. Returns doc_id,
    text_hash, cluster, copy, piece (from 0), first_word (of the piece, in the
    document), words, sequence_id and start (offset in the sequence). Texts
    without words take no room and lie in some sequence like any other. Null
    sources count as one source, null texts as one text.
    """
    rows = cut(sized.groupBy("doc_id", "source", "text_hash", "cluster", "words").agg(F.count("*").alias("copies"))
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    full = (F.col("words") / capacity).cast("int")
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), full))).withColumn(
        "first_word", F.col("piece") * F.lit(capacity).cast("long")).withColumn(
        "size", F.least(F.lit(capacity), F.col("words") - F.col("first_word")).cast("int"))
    pieces = pieces.where("size > 0 or piece = 0")
    whole = pieces.where(F.col("size") == capacity).select(
        "doc_id", "text_hash", "cluster", "copy", "piece", "first_word", F.col("size").alias("words"),
        F.concat_ws("-", F.lit("full"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")),
                    F.hex(F.xxhash64("source", "text_hash")), "copy", "piece").alias("sequence_id"),
        F.lit(0).alias("start"))
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    open_ = pieces.where(F.col("size") < capacity).select(
        "doc_id", "text_hash", "copy", "piece", "first_word", F.col("size").alias("words"), "source", "cluster",
        F.pmod(F.xxhash64("doc_id", "copy", "text_hash"), F.lit(groups)).cast("int").alias("part"))
    packed = open_.groupBy("part").applyInPandas(
        _pack_group(capacity, per_source),
        "doc_id long, text_hash long, cluster long, copy int, piece int, first_word long, words int, "
        "part int, slot int, start int")
    return whole.unionByName(packed.select(
        "doc_id", "text_hash", "cluster", "copy", "piece", "first_word", "words",
        F.concat_ws("-", "part", "slot").alias("sequence_id"), "start"))


def text_piece(text: str | None, first_word: int, words: int) -> str:
    """The words of a piece with the white space between them."""
    spans = [m.span() for m in WORD.finditer(text or "")][first_word:first_word + words]
    return text[spans[0][0]:spans[-1][1]] if spans else ""


def packed_sequences(docs: DataFrame, capacity: int = SEQUENCE_WORDS,
                     per_source: int = MAX_PER_SOURCE) -> DataFrame:
    """(sequence_id, words, doc_ids, texts): the content of every sequence, in order.

    Every row of ``docs`` is packed, repeated rows and copies too.
    """
    @F.pandas_udf("string")
    def piece(text: pd.Series, first_word: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([text_piece(*row) for row in zip(text, first_word, words)], dtype=object)

    layout = pack(sized_documents(docs), capacity, per_source)
    texts = docs.select(F.col("doc_id").alias("text_id"), F.xxhash64("text").alias("hash"),
                        "text").dropDuplicates(["text_id", "hash"])
    same = F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("text_hash") == F.col("hash"))
    rows = layout.join(texts, same).withColumn("text", piece("text", "first_word", "words"))
    listed = F.sort_array(F.collect_list(F.struct("start", "doc_id", "copy", "text")))
    return rows.groupBy("sequence_id").agg(F.sum("words").alias("words"), listed.alias("rows")).select(
        "sequence_id", "words", F.col("rows.doc_id").alias("doc_ids"), F.col("rows.text").alias("texts"))


def best_fit_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return pack(sized_documents(read_corpus(spark, source_dir, "documents")))
