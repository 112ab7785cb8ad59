"""Removal of repeated passages against a plain count of all word windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from marquee.llm import repeated_passages

W = repeated_passages.WINDOW_WORDS


def plain_removal(texts: list[str | None]) -> list[tuple[int, int, str]]:
    """Word count, removed words and the digest of the rest, straight from the definition."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + W]) for w in words for i in range(len(w) - W + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - W + 1) if seen[tuple(w[i:i + W])] > 1 for k in range(W)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def digests(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in df.collect()}


def test_removal_matches_brute_force(documents):
    rng = random.Random(11)

    def prose(n):
        return [f"w{rng.randrange(3_000)}" for _ in range(n)]

    passages = [prose(n) for n in (20, W - 1, W, W + 1, 50, 90, 300)]
    texts: list[str | None] = [None, "", " \t\n", " ".join(["same"] * 400), " ".join(["a", "b"] * 60), "é\xa0ü " * 40]
    for i in range(500):
        words = prose(rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(passages)
            low = rng.randrange(len(part))
            words += (part if rng.random() < 0.5 else part[low:low + rng.randint(20, 80)]) + prose(rng.randint(0, 40))
        if i % 5 == 0:  # a near copy of an earlier text, with one word changed
            words = (texts[-1] or "").split() or words
            words[rng.randrange(len(words))] = "changed"
        texts.append(rng.choice([" ", "\n", " \x0b "]).join(words))
    texts += texts[40:50]
    found = digests(repeated_passages.remove_repeated_passages(
        documents([(i, t, "en", "a") for i, t in enumerate(texts)])))
    expected = plain_removal(texts)
    assert sum(n for _, n, _ in expected) > 10_000
    assert [found[i] for i in range(len(texts))] == expected


def test_spans_and_odd_rows(odd_documents, documents):
    shared = " ".join(f"s{i}" for i in range(W))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(
        documents([(1, f"one two {shared} three", "en", "a"), (2, shared, "en", "a")])).collect()}
    assert rows[1].kept_text == "one two three" and [tuple(s) for s in rows[1].spans] == [(2, 2 + W)]
    assert (rows[2].kept_text, rows[2].n_removed) == ("", W)
    found = repeated_passages.remove_repeated_passages(odd_documents).collect()
    assert len(found) == 8 and all(r.n_removed == 0 for r in found if r.doc_id != 4)
    assert repeated_passages.remove_repeated_passages(documents([])).count() == 0
    # Copies of one row, and rows without an id, lose what they share.
    long_text = " ".join(f"t{i}" for i in range(60))
    copies = documents([(None, long_text, "en", "a"), (7, long_text, None, None), (7, long_text, None, None)])
    assert {r.n_removed for r in repeated_passages.remove_repeated_passages(copies).collect()} == {60}
