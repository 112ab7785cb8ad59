"""License phrases and notices in texts, by diagonal voting.

All word pairs of a text are hashed and joined to the word pairs of the license
templates. A match votes for the diagonal "position in the text minus position
in the template"; a verbatim phrase puts all its votes on one diagonal.
Inserted or missing words spread a notice over neighbouring diagonals, which
are merged before their votes are counted. The words of each span are compared
with the template last.

All of it is DataFrame expressions. The templates are a fixed short list, so
their side of the join is always broadcast and no word pair without a match is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import read_corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Opening words of common license notices, which may differ in a few words.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "creative-commons": "this work is licensed under a creative commons attribution license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mozilla": "this source code form is subject to the terms of the mozilla public license",
}
#: Diagonals this close belong to one occurrence of a notice.
NEAR_DIAGONALS = 3
#: Share of a notice's word pairs, and of its words, that an occurrence must have.
MIN_SHARE = 0.7


def template_pairs(spark: SparkSession) -> DataFrame:
    """(pair, label, at, template): each word pair's hash, and one row with pair 0."""
    rows = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
            for label, text in (PHRASES | NOTICES).items()]
    templates = spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select(
        "t.label", F.split("t.text", " ").alias("template"))
    pairs = templates.select("label", "template", F.posexplode(
        F.expr("slice(template, 1, size(template) - 1)")).alias("at", "word")).select(
        F.xxhash64("word", F.col("template")[F.col("at") + 1]).alias("pair"), "label", "at", "template")
    return pairs.union(spark.range(1).select(
        "id", F.lit(None).cast("string"), F.lit(0), F.lit(None).cast("array<string>")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices, one row per row of ``docs``.

    ``n_base`` counts the places of verbatim phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start in words from 0 (null
    without any), ``base_labels`` and ``labels`` list the labels of phrases and
    of all finds. ``score`` is the largest share of a template's word pairs
    found. A null or empty text has no words and no labels.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))
    # The closing 0 matches once in every text, so texts without a find keep their row.
    pairs = F.concat(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1))),
                     F.array(F.lit(0).cast("long")))
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    # Exploded as a plain column, so that code generation never copies ``words`` per pair.
    paired = texts.select("doc_id", "row", "words", pairs.alias("pairs"))
    votes = paired.select("doc_id", "row", "words", F.posexplode("pairs").alias("position", "pair")).join(
        F.broadcast(template_pairs(docs.sparkSession)), "pair")
    diagonal = F.col("position") - F.col("at")
    length = F.size("template")
    span = F.slice("words", F.greatest(diagonal, F.lit(0)) + 1, length)
    votes = votes.select("doc_id", "row", "label", diagonal.alias("diagonal"), (length - 1).alias("pairs"),
                         (span == F.col("template")).alias("verbatim"),
                         (F.size(F.array_intersect(span, "template")) /
                          F.size(F.array_distinct("template"))).alias("words_share"))
    diagonals = votes.groupBy("doc_id", "row", "label", "diagonal").agg(
        F.count("*").alias("votes"), F.first("pairs").alias("pairs"), F.first("verbatim").alias("verbatim"),
        F.first("words_share").alias("words_share"))
    of_label = Window.partitionBy("doc_id", "row", "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(of_label) > NEAR_DIAGONALS, F.lit(True))
    places = (diagonals.withColumn("apart", apart.cast("int"))
              .withColumn("place", F.sum("apart").over(of_label))
              .groupBy("doc_id", "row", "label", "place").agg(
                  F.least(F.lit(1.0), F.sum("votes") / F.first("pairs")).alias("share"),
                  F.max("words_share").alias("words_share"), F.max("diagonal").alias("end"),
                  F.count_if("verbatim").alias("n"),
                  F.min(F.when(F.col("verbatim"), F.col("diagonal"))).alias("first"),
                  F.max(F.when(F.col("verbatim"), F.col("diagonal"))).alias("last")))
    phrase = F.col("label").isin(*PHRASES) & (F.col("n") > 0)
    notice = F.col("label").isin(*NOTICES) & (F.col("share") >= MIN_SHARE) & (F.col("words_share") >= MIN_SHARE)

    def joined(found):
        return F.array_join(F.sort_array(F.collect_set(F.when(found, F.col("label")))), ",")

    return places.groupBy("doc_id", "row").agg(
        F.max(F.when(F.col("label").isNull(), F.col("end"))).cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(phrase, F.col("n"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("last"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(phrase | notice).alias("labels"),
        F.coalesce(F.max(F.when(phrase | notice, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_licenses(read_corpus(spark, source_dir, "documents"))
