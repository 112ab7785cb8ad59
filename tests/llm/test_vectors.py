"""Near-duplicate vectors and exact search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import embedding_dedup, top_k
from marquee.llm.common import minimum_labels


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 16))
    rows = centres[rng.integers(0, 30, 900)] + rng.normal(scale=0.08, size=(900, 16))
    rows[::50] = rows[0]
    rows[0, :] *= 3
    return rows.astype(np.float32).astype(float)


def table(spark, vectors, labels):
    odd = [(-1, None, 1), (-2, [0.0] * 16, 1), (-3, [float("nan")] * 16, 1), (-4, [None] + [1.0] * 15, 1),
           (-5, [float("inf")] * 16, 1), (-6, vectors[0].tolist(), None), (-7, [1.0, 2.0], 1), (-8, [], 1)]
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(odd + rows, "vec_id long, embedding array<float>, label int").repartition(4)


def test_links_and_groups(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    labels = np.arange(len(vectors)) // 10 % 2
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table(spark, vectors, labels)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    left, right = np.nonzero(np.triu(close, 1))
    group = minimum_labels(len(vectors), left, right)
    assert len(left) > 500
    for i in range(len(vectors)):
        row = found[i]
        assert (row.n_links, row.component_id, row.kept) == (close[i].sum() - 1, group[i], group[i] == i)
    assert all((found[-i].n_links, found[-i].component_id) == (0, -i) for i in range(1, 9))
    empty = table(spark, vectors, labels).limit(0)
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0


def test_different_vectors_of_one_id_keep_their_links(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [0.01, 1.0], 0), (1, [-1.0, 0.0], 1),
         (4, [-1.0, 0.01], 1)], "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicate_vectors(rows).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True)] * 3 + [(i, 1, 1, False) for i in (2, 3, 4)]


@pytest.mark.parametrize("scale", [3, 40, 2.0**30])
def test_products_match_brute_force(scale):
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(3_000, 8)) * scale * rng.uniform(0.2, 2, (3_000, 1)))
    ids = rng.permutation(9_000)[:3_000]
    asked = np.arange(0, 3_000, 97)
    query, found, score = top_k.best_products(vectors[asked], ids[asked], vectors, ids)
    whole = vectors.astype(np.int64)
    for i, at in enumerate(asked):
        scores = whole @ whole[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:20]
        assert list(zip(found[query == i], score[query == i])) == [(ids[j], scores[j]) for j in best]


def test_search_over_several_stretches(spark, monkeypatch):
    monkeypatch.setattr(top_k, "STRETCH_ROWS", 60)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 10)
    rng = np.random.default_rng(9)
    values = np.floor(rng.normal(size=(200, 4)) * 20)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vec array<double>")
    found = top_k.top_products(rows.where("vec_id % 5 = 0"), rows, k=7).collect()
    for q in range(0, 200, 5):
        scores = values @ values[q]
        best = [j for j in np.lexsort((np.arange(200), -scores)) if j != q][:7]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert mine == [(k + 1, j, scores[j]) for k, j in enumerate(best)]
    assert top_k.top_products(rows.limit(0), rows.limit(0)).count() == 0


def test_queries_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(top_k, "STRETCH_ROWS", 60)
    rng = np.random.default_rng(10)
    values = np.floor(rng.normal(size=(150, 4)) * 20)
    ids = np.arange(150)
    ids[1], values[1] = 0, values[0]  # a repeated row
    ids[3] = 2  # one id with two vectors
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, values)], "vec_id long, vec array<double>")
    found = top_k.top_products(rows.where("vec_id in (0, 2)"), rows, k=7).collect()
    for q in (0, 2):
        scores = (values @ values[ids == q].T).max(axis=1)
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:7]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert mine == [(k + 1, ids[j], scores[j]) for k, j in enumerate(best)]
