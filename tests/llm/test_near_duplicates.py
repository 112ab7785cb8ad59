"""Fingerprints, links and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from marquee.llm import simhash
from marquee.llm.common import minimum_labels
from marquee.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 60):
        text = "".join(rng.choice(["Ärger ", "WORD\t", "x\n", "two  ", " y "]) for _ in range(n))
        assert simhash.text_fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)  # so that dense cells are split
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    fps = {int(c) for c in centres}
    for c in centres:
        for _ in range(60):
            fps.add(int(c) ^ sum(1 << b for b in set(rng.integers(0, 64, 3).tolist())))
    values = np.array(sorted(fps), np.uint64)
    left, right = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    expected = minimum_labels(len(values), left, right)
    nodes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, fp long")
    for blocks in (None, 7, 8, 10):
        links = simhash.fingerprint_links(nodes, blocks=blocks)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert [found.get(i, i) for i in range(len(values))] == expected.tolist()


def test_comparisons_stay_bounded_as_the_corpus_grows():
    used = []
    for fingerprints in (10**3, 10**6, 10**7, 10**8):
        used.append(simhash.block_count(fingerprints, 4))
        assert simhash.expected_comparisons(fingerprints, used[-1], 4) <= simhash.COMPARISONS
    assert used == sorted(used) and used[0] == 6


def test_components_of_a_chain_and_of_no_edges(spark):
    chain = spark.range(1, 200).selectExpr("id as u", "id + 1 as v")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 1) for i in range(1, 201)}
    assert connected_components(chain.limit(0)).count() == 0


def test_odd_rows_and_kept_documents(odd_documents, documents):
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()}
    groups = {i: c for i, _, c in found}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4 and groups[6] == groups[5] == 5
    assert {f for i, f, _ in found if i in (1, 2, 3)} == {"0" * 16}
    kept = simhash.keep_first_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 5]
    assert simhash.near_duplicates(documents([])).count() == 0
