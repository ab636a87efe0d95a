"""Near-duplicate vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm.embeddings import Filters, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, component_id string"


def brute_force(rows):
    ok = [r for r in rows if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    near = {r[0]: set() for r in rows}
    for i, a in enumerate(ok):
        for b in ok[i + 1:]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = (np.array(v[1], np.float32).astype(float) for v in (a, b))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    near[a[0]].add(b[0])
                    near[b[0]].add(a[0])
    smallest = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in smallest:
                smallest[at] = start
                todo += near[at]
    return {i: (len(near[i]), smallest[i], smallest[i] == i) for i in near}


def test_links_equal_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.embeddings.BLOCK_ROWS", 25)
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=64) for _ in range(150)]
    for centre in vectors[:6]:
        vectors += [centre * 3 + rng.normal(size=64) * rng.uniform(0.1, 0.8) for _ in range(15)]
    vectors += [vectors[0]] * 40
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 20 else 0, "x", "y") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], [1.0, 2.1], [1.0]]
    rows += [(1000 + i, v, 0, None, None) for i, v in enumerate(odd)]
    rows += [(2000, rows[0][1], None, None, None), (2001, rows[0][1], None, None, None)]
    found = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute_force(rows)
    assert len(found) == len(rows)
    assert {i: v for i, v in found.items() if v != expected[i]} == {}
    assert max(n for n, _, _ in expected.values()) > 50


@pytest.mark.parametrize("dimensions", [64, 128, 384, 1024])
def test_most_close_pairs_share_a_filter(dimensions):
    rng = np.random.default_rng(6)
    x, z = rng.normal(size=(2, 1500, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    filters = Filters(dimensions)
    for cosine, least in ((0.93, 0.96), (0.97, 0.995)):
        y = cosine * x + np.sqrt(1 - cosine**2) * z
        sides = [set(zip(*(c.tolist() for c in filters.decode(v)))) for v in (x, y)]
        assert len({row for row, _ in sides[0] & sides[1]}) >= least * len(x)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    rows = [(1, [1.0, 0.0], 1, None, None)] * 2 + [(None, [1.0, 0.0], 1, None, None), (None, None, 1, None, None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.n_links, r.component_id, r.kept) for r in found), key=str) == [(0, None, False), (2, 1, False), (2, 1, True), (2, 1, True)]
