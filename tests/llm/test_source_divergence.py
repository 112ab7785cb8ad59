"""Divergence of sources against a plain count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import source_divergence as sd


def plain_divergence(rows: list[tuple]) -> set[tuple]:
    """The whole result, straight from the definition."""
    out = set()
    by_lang = defaultdict(list)
    for _, text, lang, source in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        by_lang[lang or ""].append((source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)))
    for lang, docs in by_lang.items():
        held = Counter(t for _, terms in docs for t in set(terms))
        kept = [t for t, n in held.items() if n >= 10]
        counts = {source: Counter() for source, _ in docs}
        for source, terms in docs:
            counts[source].update(t for t in terms if held[t] >= 10)
        whole = sum(counts.values(), Counter())

        def share(counter, term):
            return 1 + 10**9 * (counter[term] + 2) // (sum(counter.values()) + 2 * len(kept))

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for source, own in counts.items():
            pairs = [(-sum(f(share(own, t), share(c, t)) for t in kept), other)
                     for other, c in counts.items() if other != source]
            terms = [(-f(share(own, t), share(whole, t)), t) for t in kept
                     if own[t] and share(own, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Ré", "to", "ñu", "ße", "x") for b in ("li", "MO", "中", "su", "", "É")]
    rows = [(None, None, None, None), (0, "", "en", "empty"), (1, "rare words only", "zz", "a"), (2, None, "zz", "b")]
    for i in range(900):
        source = rng.choice(["web", "books", "code", "Äther", None, "a b"])
        weights = [1 + (k % 7) * (len(source or "") % 3) for k in range(len(words))]
        text = rng.choice([" ", "_", "1", "\n"]).join(rng.choices(words, weights, k=rng.randint(0, 40)))
        rows.append((i + 3, text, rng.choice(["en", "de", None, "x y"]), source))
    return rows + rows[50:80]


@pytest.mark.parametrize("slice_terms, tile, block", [(1_000_000, 64, 8_192), (40, 2, 8)])
def test_divergence_matches_brute_force(rows, documents, monkeypatch, slice_terms, tile, block):
    monkeypatch.setattr(sd, "SLICE_TERMS", slice_terms)
    monkeypatch.setattr(sd, "SIZING_SHARE", 1)
    monkeypatch.setattr(sd, "TILE_SOURCES", tile)
    monkeypatch.setattr(sd, "BLOCK_TERMS", block)
    found = [tuple(r) for r in sd.source_divergence(documents(rows)).collect()]
    expected = plain_divergence(rows)
    assert len(found) == len(expected) > 300 and set(found) == expected


def test_odd_rows(odd_documents, documents):
    found = sd.source_divergence(odd_documents).collect()
    assert {(r.source, r.item, r.value) for r in found if r.lang == "en" and r.part == "pair"} == {
        (a, b, 0) for a in ("a", "b", "") for b in ("a", "b", "") if a != b}
    assert sd.source_divergence(documents([])).count() == 0
