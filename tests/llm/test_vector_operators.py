"""Operators on vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from opinio.llm import vector_links, vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors with copies, near copies, groups and odd vectors."""
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 16))
    vectors[100:160] = vectors[5] + 0.08 * rng.standard_normal((60, 16))
    vectors[160:200] = vectors[6]
    labels = rng.integers(0, 3, 300).tolist()
    labels[100:200] = [1] * 100
    out = [(i * 10, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    return out + [(5000 + 100 * i, v, 1) for i, v in enumerate(odd)] + [(6000, out[5][1], None)]


def _sound(v, zero: bool) -> bool:
    return v is not None and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))


def test_links_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_links, "PART", 40)  # so that filters are compared in parts
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and _sound(v, False)]
    links, parent = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for n, (i, a, x) in enumerate(usable):
        for j, b, y in usable[:n]:
            if x == y and a @ b >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], root(i), root(i) == i) for i in links}


def test_vectors_of_other_lengths_do_not_cost_links(spark):
    rng = np.random.default_rng(3)
    vectors = [*(rng.standard_normal(16) + 0.01 * rng.standard_normal((20, 16))), *(rng.standard_normal(8) + 0.01 * rng.standard_normal((20, 8))),
               *rng.standard_normal((400, 12))]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(40)] == [(19, 0)] * 20 + [(19, 20)] * 20


def test_pairs_at_the_limit_share_filters():
    rng = np.random.default_rng(0)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 2000, 64)))
    b = b - (a * b).sum(axis=1, keepdims=True) * a
    near = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    code = vector_links.ProductCode(64)
    found = [bool(np.intersect1d(x, y).size) for x, y in zip(code.decode(a), code.decode(near))]
    assert np.mean(found) >= 0.98


def test_search_is_exact(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "PACK", 50)
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, SCHEMA))
    got: dict[int, list] = {}
    for r in vector_search.top_k(vectors.where("id % 100 = 0"), vectors).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = [(i, np.floor(1024 * np.array(v)).astype(np.int64)) for i, v, _ in rows if _sound(v, True)]
    for i, v in whole:
        if i % 100 == 0:
            best = sorted(((-int(v @ w), j) for j, w in whole if j != i))[:10]
            assert sorted(got.pop(i)) == [(n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert not got


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_links.link_vectors(empty).count() == 0
    vectors = vector_search.integer_vectors(empty)
    assert vector_search.top_k(vectors, vectors).count() == 0
