"""SimHash groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from cartwheel.llm.simhash import near_duplicate_report, near_fingerprints, one_per_group, trie_pairs, trie_tops
from tests.llm.helpers import DOC_SCHEMA, documents, with_clashing_columns


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: list[int], prints: list[int], distance: int) -> dict[int, int]:
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= distance and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_comparing_every_pair(spark):
    rng = random.Random(3)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", "  \t\n", "One", "one ", "a b c d", "A  B\x0bc\nd", "x\x1fy z"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(80, 700))
        for _ in range(5):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = rng.choice(words)
    docs = with_clashing_columns(documents(spark, texts, first_id=10))
    rows = {r.doc_id: r for r in near_duplicate_report(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    ids = list(range(10, 10 + len(texts)))
    assert [rows[i].fingerprint for i in ids] == [f"{p:016x}" for p in prints]
    expected = smallest_reachable(ids, prints, 4)
    assert {i: rows[i].component_id for i in ids} == expected
    assert len(set(expected.values())) < len(texts) - 20
    assert sorted(r.doc_id for r in one_per_group(docs).collect()) == sorted(set(expected.values()))


def test_trie_walk_finds_what_brute_force_finds():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(600)], np.uint64)
    values = np.unique(np.concatenate([centres[rng.integers(0, 20, 600)] ^ flips, np.arange(40, dtype=np.uint64)]))
    a, b = trie_pairs(values, np.array([0]), np.array([len(values)]), 4)
    assert (np.bitwise_count(values[a] ^ values[b]) <= 4).all()

    def groups(pairs):
        root = list(range(len(values)))
        for i, j in pairs:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
        return root

    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert groups(zip(a, b)) == groups(zip(*np.nonzero(near)))


def test_every_pair_within_distance_shares_a_top():
    rng = random.Random(9)
    for count in (10, 10**7, 10**10):
        tops = trie_tops(count, 4)
        for _ in range(2000):
            difference = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(difference & top == 0 for top in tops)
    assert len(trie_tops(10**10, 4)) > len(trie_tops(10, 4))


def test_large_subtrees_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.simhash.BLOCK_ROWS", 8)
    links = near_fingerprints(spark.range(0, 64).selectExpr("id AS fingerprint"), 1).collect()
    reached, todo = {0}, [0]
    while todo:
        at = todo.pop()
        for a, b in links:
            for x, y in ((a, b), (b, a)):
                if x == at and y not in reached:
                    reached.add(y)
                    todo.append(y)
    assert reached == set(range(64))


def test_odd_rows(spark):
    assert near_duplicate_report(documents(spark, ["x"]).limit(0)).count() == 0
    assert one_per_group(documents(spark, ["x"]).limit(0)).count() == 0
    rows = [(1, "a b", None, None, None)] * 2 + [(None, "a b", None, None, None)] * 2
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    assert [r.component_id for r in near_duplicate_report(docs).collect()] == [1] * 4
    assert sorted(str(r.doc_id) for r in one_per_group(docs).collect()) == ["1", "None", "None"]
