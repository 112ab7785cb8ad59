"""How the word use of each source departs from that of its language.

Each language has its own vocabulary: a document's terms are qualified by its
language, and ``CountVectorizer`` finds all terms that enough documents of that
language hold. Over these, each document is an exact sparse vector of counts.
The vectors are summed per language and source, and the sums are compared

* with those of the whole language, which shows the terms a source overuses,
* with those of every other source of the language.

A fitted vocabulary passes through the driver and is sent to every executor.
So its size is measured first, and the terms are dealt by hash into as many
slices as keep each below ``SLICE_TERMS``. A slice is a folder of its own with
one vectorizer of its own, so more slices add no further passes over the texts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import cut, read_corpus, text_bytes, text_or_empty
from marquee.session import run_folder

#: Documents of a language that must hold a term, and overused terms listed per source.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms of one vectorizer, about, and the share of terms whose documents are counted to size them.
SLICE_TERMS = 1_000_000
SIZING_SHARE = 256
#: Sources and terms that one task compares at once, as a dense block.
TILE_SOURCES = 64
BLOCK_TERMS = 8_192
#: Shares of use are whole numbers out of this many.
SCALE = 1_000_000_000

#: Lower-cases ASCII letters and turns all other ASCII characters into spaces.
TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
#: Documents whose terms are held as Python objects, and summed cells a task holds.
STEP_DOCUMENTS = 256
HELD_CELLS = 1_000_000
GROUP = ["lang", "source"]


def _terms(text: bytes) -> list[bytes]:
    """Runs of letters and characters beyond ASCII, in lower-cased UTF-8."""
    return text.translate(TERM_BYTES).split()


def _sizing_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term) once per document, for a hash-chosen share of all terms."""
    for batch in batches:
        langs, terms = [], []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found = [t for t in set(_terms(text.as_py())) if zlib.crc32(t) % SIZING_SHARE == 0]
            terms += found
            langs += [lang] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.binary())], ["lang", "term"])


def slices_needed(texts: DataFrame) -> int:
    """How many slices keep each vocabulary near ``SLICE_TERMS``."""
    sample = texts.mapInArrow(_sizing_terms, "lang string, term binary").groupBy("lang", "term").count()
    return math.ceil(sample.where(F.col("count") >= MIN_DOCUMENTS).count() * SIZING_SHARE / SLICE_TERMS) or 1


def _dealt(terms: list[bytes], slices: int) -> dict[int, Counter]:
    """The terms of a document by slice, each with its number of occurrences."""
    counts = Counter(terms)
    if slices == 1:
        return {0: counts} if counts else {}
    dealt: dict[int, Counter] = defaultdict(Counter)
    for term, count in counts.items():
        dealt[zlib.crc32(term) % slices][term] = count
    return dealt


def _sliced_terms(slices: int):
    """Documents as (lang, source, slice, terms, counts); terms are qualified by their language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, STEP_DOCUMENTS):
                batch = whole.slice(first, STEP_DOCUMENTS)
                rows: list[tuple] = []
                for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                    prefix = quote(lang, safe="").encode() + b" "
                    rows.extend((lang, source, number, prefix + (b"\n" + prefix).join(counts), counts.values())
                                for number, counts in _dealt(_terms(text), slices).items())
                *keys, lines, counts = zip(*rows) if rows else [[]] * 5
                keys = [pa.array(c, t) for c, t in zip(keys, (pa.string(), pa.string(), pa.int32()))]
                terms = pc.split_pattern(pa.array(lines, pa.binary()).cast(pa.string()), "\n")
                numbers = pa.array(np.fromiter(chain.from_iterable(counts), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*keys, terms, pa.ListArray.from_arrays(terms.offsets, numbers)], [*GROUP, "slice", "terms", "counts"])

    return run


def _vector_sums(vocabulary: pa.Array):
    """(lang, source, at, count): the sparse vectors of a task's documents, summed per group.

    ``at`` is a term's place in the vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(vectors: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            if vectors:
                sums = pa.concat_tables(vectors).group_by(["group", "at"]).aggregate([("count", "sum")])
                keys = [pa.array(c, pa.string()).take(sums["group"]) for c in zip(*groups)]
                yield from pa.table([*keys, sums["at"], sums["count_sum"]], [*GROUP, "at", "count"]).to_batches()

        groups: dict[tuple[str, str], int] = {}
        found, held = [], 0
        for whole in batches:
            for first in range(0, whole.num_rows, 4 * STEP_DOCUMENTS):
                batch = whole.slice(first, 4 * STEP_DOCUMENTS)
                terms = batch.column("terms")
                named = zip(*(batch.column(c).to_pylist() for c in GROUP))
                group = pa.array([groups.setdefault(g, len(groups)) for g in named], pa.int32())
                vectors = pa.table({
                    "group": group.take(pc.list_parent_indices(terms)),
                    "at": pc.index_in(terms.flatten(), vocabulary),
                    "count": batch.column("counts").flatten().cast(pa.int64())})
                found.append(vectors.filter(pc.is_valid(vectors["at"])))
                held += found[-1].num_rows
                if held > HELD_CELLS:
                    yield from out(found)
                    found, held = [], 0
        yield from out(found)

    return run


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term_id, term, count) of every kept term in each group that uses it."""
    spark = texts.sparkSession
    slices = slices_needed(texts)
    folder = run_folder(spark, "terms")
    columns = "lang string, source string, slice int, terms array<string>, counts array<int>"
    texts.mapInArrow(_sliced_terms(slices), columns).write.partitionBy("slice").parquet(folder)
    found = []
    for number in range(slices):
        part = spark.read.schema(columns).parquet(folder).where(F.col("slice") == number)
        if part.isEmpty():
            continue
        # Each document names a term once here, so only its number of documents counts.
        model = CountVectorizer(inputCol="terms", minDF=MIN_DOCUMENTS, vocabSize=2**31 - 1).fit(part)
        vocabulary = pa.array(model.vocabulary, pa.string())
        sums = part.select(*GROUP, "terms", "counts").mapInArrow(
            _vector_sums(vocabulary), "lang string, source string, at int, count long").groupBy(*GROUP, "at").agg(
            F.sum("count").alias("count"))
        terms = spark.createDataFrame(pa.table({
            "at": pa.array(np.arange(len(vocabulary), dtype=np.int32)),
            "term": pc.list_element(pc.split_pattern(vocabulary, " "), 1)}))
        found.append(cut(sums.join(terms, "at").select(
            *GROUP, (F.lit(number << 32) + F.col("at")).alias("term_id"), "term", "count")))
    empty = spark.createDataFrame([], "lang string, source string, term_id long, term string, count long")
    return reduce(DataFrame.union, found, empty)


def _div(value: Column, by: Column) -> Column:
    """Quotient of two whole numbers, rounded down."""
    return F.call_function("div", value, by)


def _share(count: Column, total: str) -> Column:
    """Smoothed share of a term's occurrences among all, as a whole number.

    The product may exceed 64 bits, so it is taken as a decimal.
    """
    return 1 + _div((count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                    (F.col(total) + 2 * F.col("n_terms")).cast("decimal(20,0)"))


def _block_divergence(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over one block of terms for all pairs of two tiles of sources.

    Rows without a term name the sources and their share of an unused term.
    """
    heads = rows[rows["term_id"].isna()].drop_duplicates("source").reset_index(drop=True)
    cells = rows[rows["term_id"].notna()]
    terms, column = np.unique(cells["term_id"].to_numpy(np.int64), return_inverse=True)
    shares = np.repeat(heads["share"].to_numpy(np.int64)[:, None], heads["n_block"].iloc[0], axis=1)
    shares[pd.Index(heads["source"]).get_indexer(cells["source"]), column] = cells["share"].to_numpy(np.int64)
    tile, same = heads["tile"].to_numpy(), rows["low"].iloc[0] == rows["high"].iloc[0]
    out: list[tuple] = []
    for i in np.flatnonzero(tile == rows["low"].iloc[0]):
        others = np.arange(i + 1, len(heads)) if same else np.flatnonzero(tile != tile[i])
        sums = ((shares[others] - shares[i]) ** 2 // np.maximum(shares[others] + shares[i], 1)).sum(axis=1)
        out.extend(zip([heads["source"][i]] * len(others), heads["source"][others], sums))
    return pd.DataFrame(out, columns=["source", "item", "value"]).assign(lang=rows["lang"].iloc[0])


def _pair_divergence(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of every pair of a language's sources, both ways.

    Sources are dealt into tiles and terms into blocks. A task sees two tiles
    over one block, so its size is bounded however many sources or terms there are.
    """
    block = F.shiftright("term_id", int(math.log2(BLOCK_TERMS)))
    blocks = shares.select("lang", "term_id").distinct().groupBy("lang", block.alias("block")).agg(
        F.count("*").alias("n_block"))
    tile = F.pmod(F.xxhash64("source"), F.col("tiles"))
    unused = F.when(F.col("n_terms") > 0, _share(F.lit(0), "total")).otherwise(0)
    columns = ["lang", "source", "tiles", "block", "n_block", "term_id", "share"]
    heads = groups.join(blocks, "lang", "left").select(
        "lang", "source", "tiles", F.coalesce("block", F.lit(0)).alias("block"),
        F.coalesce("n_block", F.lit(0)).alias("n_block"), F.lit(None).cast("long").alias("term_id"),
        unused.alias("share"))
    cells = shares.select("lang", "source", "tiles", block.alias("block"), F.lit(0).alias("n_block"), "term_id", "share")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    dealt = heads.select(columns).union(cells.select(columns)).select("*", tile.alias("tile"), other).select(
        "*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    sums = dealt.groupBy("lang", "low", "high", "block").applyInPandas(
        _block_divergence, "source string, item string, value long, lang string")
    total = cut(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return total.select("lang", "source", "item", "value").union(
        total.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    A term's share in a group is ``1 + floor(SCALE * (count + 2) / (N + 2 * V))``
    for N occurrences of the language's V kept terms in the group. Shares p
    and q diverge by ``floor((p - q)^2 / (p + q))``.

    * ``part`` 'pair': ``item`` is another source of the language and ``value``
      the divergence summed over all kept terms, 0 if there are none.
    * ``part`` 'term': ``item`` is a term that the source uses more than its
      language does, ``value`` its divergence; only the ``TOP_TERMS`` highest.

    Ranks run by value from the highest, then by ``item``. Null texts,
    languages and sources count as empty; a source without terms still takes
    part in pairs. Repeated rows are documents of their own. Other columns are
    ignored, and an empty table gives no rows.
    """
    texts = docs.select(*(text_or_empty(c).alias(c) for c in GROUP), text_bytes().alias("text"))
    counts = term_counts(texts)
    n_terms = counts.select("lang", "term_id").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    langs = Window.partitionBy("lang")
    # One row per source from here on.
    groups = cut(texts.select(*GROUP).distinct().join(totals, GROUP, "left").join(n_terms, "lang", "left").select(
        *GROUP, F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
        .withColumn("lang_total", F.sum("total").over(langs))
        .withColumn("tiles", F.ceil(F.count("*").over(langs) / TILE_SOURCES)))
    in_lang = F.sum("count").over(Window.partitionBy("lang", "term_id"))
    shares = cut(counts.withColumn("lang_count", in_lang).join(groups, GROUP).select(
        *GROUP, "tiles", "term_id", "term", _share(F.col("count"), "total").alias("share"),
        _share(F.col("lang_count"), "lang_total").alias("lang_share")))
    excess = F.col("share") - F.col("lang_share")
    terms = shares.where(excess > 0).select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
        _div(excess * excess, F.col("share") + F.col("lang_share")).alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    pairs = _pair_divergence(shares, groups).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    return ranked.union(pairs.withColumn("rank", F.row_number().over(order)))


def source_divergence_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The divergence of all sources of a folder's documents."""
    return source_divergence(read_corpus(spark, source_dir, "documents"))
