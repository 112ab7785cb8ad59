"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words
padded with blanks) in order of frequency. A text's profile is compared with
each language's by the out-of-place distance: the sum, over the text's n-grams,
of how far their ranks differ; a missing n-gram counts as the full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import crc_remainder, read_corpus

PROFILE_GRAMS = 400
#: Documents per language that profiles are learned from, about; chosen by a hash of the id.
TRAINING_ROWS = 2_000
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's n-grams and how often each occurs; none without letters."""
    plain = f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "
    if not any(map(str.isalpha, plain)):  # signs such as ½ are left, but are no letters
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    # No n-gram spans two words.
    grams = np.concatenate((one[one != 32], two, three[one[1:-1] != 32]))
    return np.unique(grams, return_counts=True)


def text_profile(text: str) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by code."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_GRAMS]]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in batch.to_pandas().groupby("lang"):
            grams, counts = gram_counts(" ".join(rows["text"]))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                              "gram": pa.array(grams), "n": pa.array(counts)})


def learn_profiles(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Language to profile, from documents with text, language and an id that is not held out.

    Ids whose crc32 has remainder 0 modulo 5 are held out.
    """
    usable = docs.select("doc_id", "lang", "text").where(
        (crc_remainder("doc_id", 5) != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = (chosen.select("lang", "text").mapInArrow(_language_counts, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE_GRAMS)
            .orderBy("lang", "rank").toPandas())  # one profile per language
    return {lang: rows["gram"].to_numpy() for lang, rows in best.groupby("lang")}


class Classifier:
    """Names the language whose profile is nearest."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), [-1]]))
        # Rank of every known n-gram in every language; -1 where it is missing.
        self.ranks = np.full((len(self.languages), len(self.grams)), -1)
        for i, lang in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is 1 for equal profiles and 0 for disjoint ones."""
        own = text_profile(text or "")
        if not own.size or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        away = np.where(ranks < 0, PROFILE_GRAMS, abs(ranks - np.arange(own.size))).sum(1)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (PROFILE_GRAMS * own.size))


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score), one row per row of ``docs``.

    Texts that are null or have no letter get ``und`` and score 0, as do all
    texts when no language could be learned. Ties go to the first language by name.
    """
    classify = Classifier(learn_profiles(docs))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t) for t in texts], columns=["lang_pred", "score"])

    held_out = F.coalesce(crc_remainder("doc_id", 5) == 0, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_corpus(spark, source_dir, "documents"))
