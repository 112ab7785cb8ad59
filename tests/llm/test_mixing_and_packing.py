"""Source targets, dependent rounding and sequence packing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing, packing, simhash


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5) -> dict:
    """Reshares the excess of capped sources until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.fixture(scope="module")
def sources(documents):
    rng = random.Random(6)
    names = ["hot"] * 6 + ["a", "b", "é", None]
    return documents([(i, "w " * rng.randint(0, 40), "en", rng.choice(names)) for i in range(3_000)])


def test_totals_meet_their_targets(sources):
    source = {r.doc_id: r.source for r in sources.collect()}
    rows = mixing.mix_sources(sources).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert target == pytest.approx(plain_targets(size))
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(sources.repartition(7)).collect()))


def test_small_sources_with_one_long_document_come_near_their_targets(documents):
    rng = random.Random(3)
    docs = documents([(i, "w " * (4_000 if i < 3 else rng.randint(1, 300)), "en", "abc"[i % 3]) for i in range(150)])
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in mixing.mix_sources(docs).collect():
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in "abc")


def test_mixing_odd_rows(odd_documents, documents):
    rows = mixing.mix_sources(odd_documents).collect()
    assert len(rows) == 8 and all(r.taken == 0 for r in rows if r["size"] == 0)
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.where("doc_id is null").count() == 1
    assert mixing.mix_sources(documents([])).count() == 0


def test_best_fit_takes_the_fullest_sequence_without_conflict():
    # Sizes 6, 5, 4 and 3 in sequences of 10; the item of 4 repeats the text of the 6.
    where, start = packing.best_fit([6, 5, 4, 3], [0, 1, 2, 3], [0, 1, 0, 2], 10)
    assert (where, start) == ([0, 1, 1, 0], [0, 0, 5, 6])
    where, _ = packing.best_fit([2, 2, 2], [0, 0, 0], [0, 1, 2], 10, per_source=2)
    assert where == [0, 0, 1]


@pytest.mark.parametrize("names", [1, 2, 40])
def test_sequences_are_full_however_many_sources_there_are(names):
    rng = random.Random(names)
    sizes = sorted((rng.randint(20, 80) for _ in range(4_096)), reverse=True)
    sources = [rng.randrange(names) for _ in sizes]
    limit = packing.source_limit(sizes, sources, 2_048)
    where, _ = packing.best_fit(sizes, sources, list(range(len(sizes))), 2_048, limit)
    assert sum(sizes) >= 0.95 * 2_048 * len(set(where))
    assert max(Counter(zip(where, sources)).values()) <= limit


def test_best_fit_takes_a_fullest_sequence_each_time():
    rng = random.Random(4)
    items = [(rng.randint(0, 40), rng.randrange(3), rng.randrange(60)) for _ in range(300)]
    where, start = packing.best_fit(*map(list, zip(*items)), 64, per_source=3)
    held: list[list[tuple]] = []
    for (size, source, cluster), sequence, offset in zip(items, where, start):
        # Every open sequence is looked at, with what it holds so far.
        used = {n: sum(i[0] for i in rows) for n, rows in enumerate(held)
                if sum(i[0] for i in rows) + size <= 64 and all(i[2] != cluster for i in rows)
                and sum(i[1] == source for i in rows) < 3}
        if used:
            assert used[sequence] == max(used.values()) == offset
        else:
            assert (sequence, offset) == (len(held), 0)
            held.append([])
        held[sequence].append((size, source, cluster))


def test_every_word_is_packed_once(sources, odd_documents, documents):
    for docs in (sources, odd_documents):
        rows = packing.pack(packing.sized_documents(docs), capacity=64).collect()
        lengths, ends, clusters = Counter(), defaultdict(int), set()
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.start, r.words)):
            lengths[r.doc_id] += r.words
            assert r.start == ends[r.sequence_id]
            ends[r.sequence_id] += r.words
            assert (r.sequence_id, r.cluster) not in clusters
            clusters.add((r.sequence_id, r.cluster))
        assert max(ends.values()) <= 64
        expected = Counter()
        for r in docs.select("doc_id", mixing.word_count().alias("n")).collect():
            expected[r.doc_id] += r.n
        assert +lengths == +expected
    assert packing.pack(packing.sized_documents(documents([]))).count() == 0


def test_near_copies_never_share_a_sequence(documents):
    rng = random.Random(8)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(5_000)}" for _ in range(400)]
        changed = [*words[:200], "another", *words[201:]]
        for text in (" ".join(words), " ".join(words).upper(), "  ".join(words), " ".join(changed)):
            rows.append((len(rows), text, "en", f"s{len(rows) % 9}"))
    docs = documents(rows)
    group = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert len(set(group.values())) < len(rows) / 2
    # The same texts without ids are kept apart as well.
    for some in (docs, docs.withColumn("doc_id", F.lit(None).cast("long"))):
        held = defaultdict(list)
        for r in packing.pack(packing.sized_documents(some)).collect():
            held[r.sequence_id].append(r.cluster if r.doc_id is None else group[r.doc_id])
        assert sum(map(len, held.values())) == len(rows)
        assert max(map(len, held.values())) > 1
        assert all(len(set(groups)) == len(groups) for groups in held.values())


def test_sequences_hold_the_texts(odd_documents):
    packed = packing.packed_sequences(odd_documents, capacity=1_000)
    words = Counter(w for r in packed.collect() for t in r.texts for w in t.split())
    assert words == Counter(w for r in odd_documents.collect() for w in (r.text or "").split())
