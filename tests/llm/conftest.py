"""Small made-up document tables with the odd rows that real corpora hold."""

from __future__ import annotations

import pytest

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars int, "
             "node string, score string, words string, label string")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table; its last columns clash with names used inside the operators."""
    def build(rows: list[tuple]):
        full = [(i, text, lang, source, None if text is None else len(text), "x", "x", "x", "x")
                for i, text, lang, source in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null columns, empty and very long texts, white space only, and a repeated row."""
    long_text = " ".join(f"word{i % 977} of number {i}" for i in range(20_000))
    return documents([
        (1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, long_text, "en", "a"),
        (5, "Same words here again", "en", None), (5, "Same words here again", "en", None),
        (6, "same WORDS here  again", "en", "b"), (None, "a row without an id", "en", "b"),
    ])
