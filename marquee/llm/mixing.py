"""Mixing sources to target weights by dependent rounding.

Every source gets a target number of words. A document is then taken once,
twice or not at all, so that each source's total meets its target: with
``c = target / source size``, each document is taken ``floor(c)`` times, and
once more with probability ``p = c - floor(c)``.

These draws are not independent. Documents are paired, and probability mass
moves at random from one to the other, weighted by size, until one of the two
is certain to be taken or left. The source's expected total never changes. The
documents of a source are dealt into small groups that each end with one open
document; these are dealt into groups again, until one is left per source. It is
taken or left, whichever is nearer, and decisions of the last group are reversed
where that brings the source's total nearer to its target.
Draws are hashes of the two ids, so a rerun decides alike.

All of it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import cut, read_corpus

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words.
TOTAL_SHARE = 1.5
#: The most a source, and a document, is repeated.
MAX_REPEATS = 2
#: Documents that one group rounds, about.
GROUP_ROWS = 256
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE) -> DataFrame:
    """(source, source_size, n, target) from rows (source, size).

    Sources share the total by weight, but none gets more than ``MAX_REPEATS``
    times its size; what is left over goes to the others by weight again. This
    gives ``min(cap, level * weight)`` for one common level, which is the
    largest of the levels found by capping the sources in order of cap / weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    # One row per source from here on.
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
               .withColumn("weight", weight).withColumn("cap", F.col("source_size") * MAX_REPEATS))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * total_share
    return (sources.withColumn("level", (total - before) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "n",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _settled(p: Column) -> Column:
    """Probabilities that rounding errors keep from 0 or 1 are set to it."""
    return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)


def _pivot(state: Column, item: Column) -> Column:
    """Moves mass between the open document and the next; one of them is then decided."""
    a, b = state["open"], item
    gain = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
    loss = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    draw = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], a["size"], b["size"]), F.lit(1 << 52)) / float(1 << 52)

    def moved(mass: Column) -> Column:
        def decide(pair: Column) -> Column:
            first_done = pair["a"]["p"].isin(0.0, 1.0)
            return F.struct(
                F.when(first_done, pair["b"]).otherwise(pair["a"]).alias("open"),
                F.concat(state["done"], F.array(
                    F.when(first_done, pair["a"]).otherwise(pair["b"]))).alias("done"))

        return _let(F.struct(
            _item(a, _settled(a["p"] + mass / a["size"])).alias("a"),
            _item(b, _settled(b["p"] - mass / b["size"])).alias("b")), decide)

    def step(room: Column) -> Column:
        up = draw * (room["gain"] + room["loss"]) < room["loss"]
        return _let(F.when(up, room["gain"]).otherwise(-room["loss"]), moved)

    return _let(F.struct(gain.alias("gain"), loss.alias("loss")), step)


def _item(row: Column, p: Column) -> Column:
    return F.struct(row["size"].alias("size"), row["doc_id"].alias("doc_id"), p.alias("p"))


def _round_groups(items: DataFrame) -> DataFrame:
    """One row per group of a source: its open document and the decided ones.

    ``items``: source, n (rows of the source), size, doc_id, p.
    """
    groups = F.ceil(F.col("n") / GROUP_ROWS)
    own = F.pmod(F.xxhash64("doc_id", "n"), groups)
    # Large documents first, so that the one left open at the end tends to be small.
    listed = items.groupBy("source", groups.alias("n"), own.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id", "p")), asc=False).alias("items"))
    first = F.col("items")[0]
    start = F.struct(_item(first, first["p"]).alias("open"),
                     F.slice(F.transform("items", lambda i: _item(i, i["p"])), 1, 0).alias("done"))
    folded = F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, _pivot)
    return cut(listed.select("source", "n", folded.alias("f")).select("source", "n", "f.open", "f.done"))


def _closed(open_: Column, done: Column) -> Column:
    """The decided documents of a source's last group, with the open one among them.

    Rounding the open document misses the target by up to half its size. Every
    decision whose reversal makes up for some of that is reversed.
    """
    taken = F.round(open_["p"])
    start = F.struct(((taken - open_["p"]) * open_["size"]).alias("excess"),
                     F.array(_item(open_, taken)).alias("done"))

    def settle(state: Column, item: Column) -> Column:
        change = F.when(item["p"] == 0, item["size"]).otherwise(-item["size"]).cast("double")
        better = F.abs(state["excess"] + change) < F.abs(state["excess"])
        return F.struct(
            F.when(better, state["excess"] + change).otherwise(state["excess"]).alias("excess"),
            F.concat(state["done"], F.array(
                _item(item, F.when(better, 1 - item["p"]).otherwise(item["p"])))).alias("done"))

    return F.aggregate(done, start, settle)["done"]


def copies_to_take(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row (doc_id, source, size)."""
    # Sources are renamed so that null sources also meet their target.
    targets = cut(targets.withColumnRenamed("source", "of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = cut(sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
               .withColumn("sure", F.floor(rate)).withColumn("p", _settled(rate - F.floor(rate))))
    certain = (F.col("size") == 0) | F.col("p").isin(0.0, 1.0)
    decided = [rows.where(certain).select("source", "doc_id", "size", F.col("p").cast("int").alias("more"))]
    items = rows.where(~certain).select("source", "n", "size", "doc_id", "p")
    while True:
        groups = _round_groups(items)
        last = F.col("n") == 1
        ends = F.when(last, _closed(F.col("open"), F.col("done"))).otherwise(F.col("done"))
        decided.append(groups.select("source", F.explode(ends).alias("d"))
                       .select("source", "d.doc_id", "d.size", F.col("d.p").cast("int").alias("more")))
        items = groups.where(~last).select("source", "n", "open.size", "open.doc_id", "open.p")
        if items.isEmpty():
            break
    return (reduce(DataFrame.union, decided)
            .join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                     .otherwise(0) + F.col("more")).alias("copies")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                total_share: float = TOTAL_SHARE) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken), one row per row of ``docs``.

    A null or empty text has size 0 and is never taken; null sources form one
    source. Repeated rows are decided one by one. An empty table gives no rows.
    """
    sized = cut(docs.select("doc_id", "source", word_count().alias("size")))
    return copies_to_take(sized, source_targets(sized, weights, total_share)).withColumn(
        "taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Rows that share a doc_id are repeated alike; rows without one stay as they are.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    times = F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("mixed_copies")).cast("int")
    return (docs.join(copies, F.col("doc_id") == F.col("mixed_id"), "left")
            .withColumn("mixed_copies", F.explode(F.array_repeat(F.lit(0), times)))
            .select([docs[c] for c in docs.columns]))


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mix takes every document."""
    return mix_sources(read_corpus(spark, source_dir, "documents"))
