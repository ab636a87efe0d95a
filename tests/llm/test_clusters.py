"""Column-wise k-means against the same rounds on whole vectors in plain integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cartwheel.llm.clusters import cluster_vectors, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, chunk string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def whole_vectors(rows, clusters, rounds, dimensions):
    kept = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha(f"2:{i}"))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(len(centroids))]
    return {i: (n, d, inertia[n], sum(inertia), sha(",".join(map(str, centroids[n])))) for i, (d, n) in found.items()}


def rounded(values):
    return [float(np.float32(x)) for x in values]


def test_equals_rounds_on_whole_vectors(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.clusters.CHUNK_ROWS", 30)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=20) * rng.uniform(0.1, 3) for _ in range(300)]
    vectors += [vectors[0]] * 90 + [np.round(v) for v in vectors[:40]]
    rows = [(7 * i, rounded(v), "x", None) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 19, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20]
    rows += [(9000 + i, v, None, "x") for i, v in enumerate(odd)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=12, dimensions=20).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == whole_vectors(rows, 12, 5, 20)
    assert len(found) == len(vectors)


def test_ties_go_to_the_smaller_number_and_empty_clusters_stay(spark):
    rows = [(i, [1.0, 2.0], None, None) for i in range(6)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=4, dimensions=2).collect()
    assert {tuple(r)[1:] for r in found} == {(0, 0, 0, 0, sha("256,512"))}


def test_distances_are_exact_beyond_floating_point():
    rows = np.array([[2**30 - 1, -(2**30)], [1, 2]], np.int32)
    far = np.array([[-(2**30), 2**30 - 1]], np.int64)
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(r, far[0]))] for r in rows]
    assert squared_distances(rows, far).tolist() == expected


def test_odd_tables(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 0.0], None, None)] * 2 + [(None, [1.0, 0.0], None, None), (3, [3e38, -3e38], None, None)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=2, dimensions=2).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "3", "None"]
