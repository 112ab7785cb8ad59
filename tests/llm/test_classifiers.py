"""Held-out accuracy of the text classifiers, and license phrases against plain search."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marquee.llm import language, licenses, toxicity


def test_toxicity_on_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right >= 0.95 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels_and_odd_rows(spark, odd_documents, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.toxicity for r in toxicity.with_scores(odd_documents, none, "toxicity").collect()} == {0.0}
    made_up = documents([(i, "you utter fool" if i % 2 else "a calm day", "en", "a") for i in range(200)])
    labels = made_up.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    both = made_up.union(odd_documents)
    kept = toxicity.without_toxic(both, labels)
    assert kept.columns == both.columns
    assert kept.where("text like '%fool%'").count() == 0 and kept.count() == 108


def test_toxicity_without_telling_words(spark, documents):
    # Made-up texts of the same words; only capitals and exclamation marks tell them apart.
    texts = documents([(i, "GO AWAY NOW !!!" if i % 2 else "go away now", "en", "a") for i in range(200)])
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.with_scores(texts, labels).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(200))


def test_language_on_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.language_id(spark, sf01).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_language_of_odd_rows(odd_documents, documents):
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_documents).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"
    assert language.identify_languages(documents([])).count() == 0
    signs = documents([(i, t, "en", "a") for i, t in enumerate(["½", "²", "①", "12 !", "é ½"])] + [
        (i, "some words", "en", "a") for i in range(5, 50)])
    predicted = {r.doc_id: r.lang_pred for r in language.identify_languages(signs).collect()}
    assert [predicted[i] for i in range(5)] == ["und"] * 4 + ["en"]


def test_license_phrases_and_notices(documents, odd_documents):
    texts = ["All rights reserved. CC-BY 4.0 all RIGHTS reserved", "all right reserved", "general public license",
             "Licensed under the (new) Apache License, Version 2.0.", "cc by cc by", "ccé by", None, ""]
    rows = {r.doc_id: r for r in licenses.find_licenses(
        documents([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for label, p in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(p.split())] == p.split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert rows[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert rows[i].first_word == min(places, default=[None])[0]
        assert rows[i].last_word == max(places, default=[None])[0]
    assert rows[3].labels == "apache" and 0.7 <= rows[3].score <= 1
    assert licenses.find_licenses(odd_documents).count() == 8
    assert licenses.find_licenses(documents([])).count() == 0
