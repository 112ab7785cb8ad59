"""Token ids of a corpus in compact, word-aligned files.

Texts are encoded with a byte-level BPE tokenizer, closed by an end id, and
written in ascending doc_id order. Ids are packed by Simple-8b: each 64-bit
word has a 4-bit selector, which says how many ids of what width share the
other 60 bits. Ids that need more than 60 bits follow an escape selector in a
word of their own.

A file is a Parquet table with one row per block of whole documents: their
ids and lengths, the block's offset in its shard, and the packed words. Spark
writes and commits these files, so they can lie in any store it reaches, and a
lost executor leaves no half-written shard. The number of ids per word follows
from the selectors alone, so a block is decoded by array operations.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from marquee.llm.common import read_corpus, text_or_empty
from marquee.session import run_folder

END_ID = 2
BLOCK_IDS = 65_536
#: Bits per id for selectors 0 to 13; a word holds 60 // width ids.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15

#: The tokenizer's own splitting rule, for texts of the characters below. Letters are
#: named one by one and stand first, which is faster; no text matches two of the first three.
PIECE = re.compile(r" ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Any other character: its class may differ between libraries, or it is a digit sign.
UNUSUAL = re.compile("[^\\t\\n\\r -~¡-±´-¸º»¿-ɏ‐-‧€]")
#: Pieces whose ids a Python worker keeps, about 100 MB.
KEPT_PIECES = 500_000

_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level BPE writes visible bytes as they are and the others from U+0100 on.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _PieceIds(dict):
    """Ids of pieces, worked out by the model when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        ids = array("I", [t.id for t in self.tokenize(symbols)]).tobytes()
        if len(self) < KEPT_PIECES:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file, recurring pieces only once.

    The tokenizer splits a text into pieces and encodes them one by one. Most
    pieces recur, so their ids are kept. Texts with unusual characters or
    special tokens go to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.piece_ids = _PieceIds(self.tokenizer).__getitem__

    def __call__(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if UNUSUAL.search(text) or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.piece_ids, PIECE.findall(text)))


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words (uint64) of ids, given as unsigned 32-bit or 64-bit integers."""
    n = len(ids)
    if not n:
        return np.empty(0, np.uint64)
    padded = np.concatenate((ids, np.zeros(60, ids.dtype)))
    selector = np.full(n, ESCAPE, np.int8)
    # The largest of each id and those after it; the last word may be partly empty.
    ahead, reach = padded, 1
    for k in range(len(WIDTHS) - 1, -1, -1):
        count = 60 // WIDTHS[k]
        if count > reach:
            ahead = np.maximum(ahead[:reach - count], ahead[count - reach:])
            reach = count
        fits = ahead[:n] >> WIDTHS[k] == 0 if WIDTHS[k] < 8 * ids.itemsize else np.ones(n, bool)
        if not fits.any():  # nor does a longer run of narrower ids
            break
        selector[fits] = k
    jump = np.array([60 // w for w in WIDTHS] + [1, 1], np.uint8)[selector].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += jump[at]
    first = np.array(starts)
    chosen = selector[first]
    slots = 1 + (chosen == ESCAPE)
    place = np.cumsum(slots) - slots
    words = np.zeros(int(slots.sum()), np.uint64)
    padded = padded.astype(np.uint64)
    for k in np.unique(chosen[chosen != ESCAPE]).tolist():
        mine = np.flatnonzero(chosen == k)
        at, word = first[mine], np.full(len(mine), k << 60, np.uint64)
        for i in range(60 // WIDTHS[k]):
            word |= padded[at + i] << np.uint64(i * WIDTHS[k])
        words[place[mine]] = word
    escaped = chosen == ESCAPE
    words[place[escaped]] = ESCAPE << 60
    words[place[escaped] + 1] = ids[first[escaped]]
    return words


def unpack_ids(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids (uint64) of Simple-8b words."""
    selector = (words >> np.uint64(60)).astype(np.int8)
    payload = np.zeros(len(words), bool)
    if (selector == ESCAPE).any():  # raw words after an escape may look like anything
        at, kinds = 0, selector.tolist()
        while at < len(kinds):
            if kinds[at] == ESCAPE:
                payload[at + 1] = True
                at += 1
            at += 1
    counts = np.array([60 // w for w in WIDTHS] + [0, 0])[selector]
    counts[payload] = 1
    start = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for k in np.unique(selector[selector != ESCAPE]).tolist():
        width, mine = WIDTHS[k], (selector == k) & ~payload
        word, to = words[mine], start[mine]
        for i in range(60 // width):
            out[to + i] = word >> np.uint64(i * width) & np.uint64((1 << width) - 1)
    out[start[payload]] = words[payload]
    return out[:n]


def _write_blocks(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encode = _encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        first, size = 0, 0
        docs: list[int | None] = []
        lengths: list[int] = []
        held: list[bytes] = []

        def block() -> pa.RecordBatch:
            words = pack_ids(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_id": pa.array([first], pa.int64()),
                "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary())})

        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encode(text.as_py())
                docs.append(doc.as_py())
                held.append(ids + end)
                lengths.append(len(ids) // 4 + 1)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    first += size
                    docs, lengths, held, size = [], [], [], 0
        if docs:
            yield block()

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Writes the ids of every text to a new folder, in ascending doc_id order.

    Null texts are empty; an empty text has only the end id. Rows without a
    doc_id come first; rows that share one keep no set order among themselves.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        _write_blocks(tokenizer_path, end_id),
        "shard int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, words binary",
    ).write.parquet(folder)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            n = np.array(block["lengths"])
            ids = unpack_ids(np.frombuffer(block["words"], "<u8"), int(n.sum())).astype("<u4")
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array(block["first_id"] + ends - n, pa.int64()),
                "n_tokens": pa.array(n, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends)], pa.int64())})


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from its token files.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(folder)
    # One row per shard from here on.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = blocks.join(shards, "shard").select(
        (F.col("first_id") + F.col("base")).alias("first_id"), "doc_ids", "lengths", "words")
    return placed.mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document's token ids and returns the index read back from the files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token-ids")
    write_token_files(read_corpus(spark, source_dir, "documents"), path, folder)
    return token_index(spark, folder)
