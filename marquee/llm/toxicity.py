"""Toxicity scores from boosted trees over a few dense text features.

A lexicon of word stems that mark toxic texts is learned from labelled rows.
Each text becomes rates per word: lexicon hits, hits near a second-person
pronoun, capitals, punctuation and obfuscated spellings. Gradient-boosted
trees are fitted to these features, and isotonic regression, fitted to rows
that the trees have not seen, turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import crc_remainder, cut, read_corpus, text_or_empty

#: Labelled rows that the lexicon and the trees are fitted to, about; chosen by a hash of the id.
TRAINING_ROWS = 20_000
LEXICON_STEMS = 5_000
STEM_LENGTHS = (4, 5, 6)
#: A stem enters the lexicon when its smoothed log odds of a toxic text exceed this.
MIN_LOG_ODDS = 2.0
REJECT_SCORE = 0.7
NEAR_WORDS = 5

WORD = re.compile(r"[^\W\d_]+")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!+]+[^\W\d_]")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
LOUD = re.compile(r"[!?#*%&$]")
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi "
                          "ton ta vous votre tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand for letters in obfuscated words.
PLAIN = str.maketrans("013457@$!+", "oieastasit")


def _stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LENGTHS} if len(word) > 2 else set()


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per stem and label, summed per batch."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text"), batch.column("toxic")):
            stems = set().union(*map(_stems, set(WORD.findall(text.as_py().lower()))))
            (toxic if label.as_py() else clean).update(stems)
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({
            "stem": pa.array(names, pa.string()),
            "toxic": pa.array([toxic[s] for s in names], pa.int64()),
            "clean": pa.array([clean[s] for s in names], pa.int64())})


def learn_lexicon(train: DataFrame) -> dict[str, float]:
    """Stem to log odds, for the stems that most favour toxic texts."""
    toxic, clean = train.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                             F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    rows = (train.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic >= 3").select("stem", odds.alias("odds")).where(F.col("odds") > MIN_LOG_ODDS)
            .orderBy(F.desc("odds"), "stem").limit(LEXICON_STEMS).collect())
    return {r.stem: r.odds for r in rows}


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text; an empty text gives zeros."""
    plain = OBFUSCATED.sub(lambda m: m[0].translate(PLAIN), text)
    words = WORD.findall(plain.lower())
    if not words:
        return [0.0] * 10
    weight = {}
    for word in set(words):
        if len(word) > 2 and (best := max(lexicon.get(word[:n], 0.0) for n in STEM_LENGTHS)):
            weight[word] = best
    hits = near = 0
    total = 0.0
    if weight:
        person = -math.inf
        waiting: list[int] = []
        for i, word in enumerate(words):
            if word in weight:
                hits += 1
                total += weight[word]
                if i - person <= NEAR_WORDS:
                    near += 1
                else:
                    waiting.append(i)
            if word in SECOND_PERSON:
                person = i
                near += sum(i - at <= NEAR_WORDS for at in waiting)
                waiting.clear()
    n, chars = len(words), len(text)
    strong = sum(w > 4 for w in weight.values())
    return [hits / n, total / n, max(weight.values(), default=0.0), math.log1p(len(weight)),
            math.log1p(strong), near / n, len(CAPITAL.findall(text)) / chars,
            len(LOUD.findall(text)) / chars, len(OBFUSCATED.findall(text)) / n, math.log(n)]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t, lexicon))

    return features(text)


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text, toxic) of about ``rows`` labelled documents, or of all if fewer.

    Rows whose id has crc32 remainder 1 modulo 3 are held out and never used.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(
        (crc_remainder("doc_id", 3) != 1) & F.col("toxic").isin(0, 1))
    share = min(1.0, rows / max(1, usable.count()))
    # Hashing bounds the chosen labels to about ``rows``, so they can be broadcast.
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1e6))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return cut(texts.join(F.broadcast(chosen), "doc_id"))


def with_scores(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """``docs`` with a column of toxicity probabilities, learned from ``labels``.

    Null and empty texts are scored like texts without any feature. Without
    training rows of both labels every score is the share of toxic rows (0
    without rows). Rows repeat as given; a name that ``docs`` already has is
    replaced.
    """
    train = training_rows(docs, labels)
    lexicon = learn_lexicon(train)
    share = train.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    if share in (0.0, 1.0):
        return docs.withColumn(name, F.lit(float(share)))
    data = cut(train.select(
        array_to_vector(feature_column(F.col("text"), lexicon)).alias("features"),
        F.col("toxic").cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0).alias("aside"))
        .coalesce(4))
    fitted, aside = data.where("not aside"), data.where("aside")
    if fitted.select("label").distinct().count() < 2 or aside.isEmpty():
        fitted = aside = data  # too few rows to set some aside
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=42).fit(fitted)
    raw = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        trees.transform(aside).select(raw.alias("raw"), "label"))
    own = [c for c in docs.columns if c.lower() != name.lower()]
    row = docs.select(F.struct(*own).alias("row"),
                      array_to_vector(feature_column(text_or_empty(), lexicon)).alias("features"))
    scored = calibration.transform(trees.transform(row).select("row", raw.alias("raw")))
    return scored.select("row.*", F.col("calibrated").alias(name))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score ``REJECT_SCORE`` or more."""
    score = "toxicity score"
    return with_scores(docs, labels, score).where(F.col(score) < REJECT_SCORE).select(docs.columns)


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    return with_scores(docs, read_corpus(spark, source_dir, "labels")).select(
        "doc_id", F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))
