"""The tree of shared openings against a dictionary of all openings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cartwheel.llm.prefixes import shared_openings

SCHEMA = "conv_id long, turn int, role string, text string, depth string, part string"


def every_opening(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)

    def below(opening):
        yield opening
        for child in children[opening]:
            yield from below(child)

    found = set()
    for opening, ids in members.items():
        under = list(below(opening))
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(opening))
        found.add((
            min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children[opening]),
            sum(not children[o] for o in under), sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in under if o),
            hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows_of(talks):
    return [(c, t, role or None, text or None, "x", None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_equals_every_opening(spark, parts):
    draw = random.Random(parts)
    texts = ["", "a", "a b", "c d e", "ä b c"]  # invented turns
    talks = {c * 3: [(draw.choice(["user", "", "bot"]), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 6]))] for c in range(150)}
    talks |= {1000 + c: [("user", "a b")] * 4 for c in range(60)}  # equal conversations that many tasks share
    talks |= {2000 + c: [("user", "a b")] * c for c in range(9)}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows_of(talks), SCHEMA)
        ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
        found = [tuple(r) for r in shared_openings(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = every_opening(talks)
    assert len(found) == len(expected)
    assert set(found) == expected


def test_odd_tables(spark):
    assert shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 0, "user", "lost", None, None), (5, 1, "bot", "b", None, None), (5, None, "user", "a a", None, None), (5, 1, "bot", "b", None, None)]
    found = {(r.depth, r.conv_id, r.n_convs, r.n_children) for r in shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(0, 5, 1, 1), (1, 5, 1, 1), (2, 5, 1, 1), (3, 5, 1, 0)}
    assert [r.n_leaves for r in shared_openings(spark.createDataFrame([], SCHEMA), spark.range(3).selectExpr("id AS conv_id")).collect()] == [1]
