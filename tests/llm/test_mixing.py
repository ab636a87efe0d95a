"""Source mixing: targets against resharing in rounds, and what the copies add up to."""

from __future__ import annotations

import random

import pytest

from cartwheel.llm.mixing import mix_sources, mixing_report, source_targets
from tests.llm.helpers import documents, with_clashing_columns


def reshared(sizes: dict, most: float = 3.0) -> dict:
    """Share everything by weight, stop what is above its limit, and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in names if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_targets_equal_resharing_in_rounds(spark):
    rng = random.Random(2)
    for n in (1, 2, 5, 9):
        sizes = {f"s{i}": rng.choice([0, 1, 10, 500, 100_000]) for i in range(n)} | {None: 7, "é": 40, "Z": 3}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        want = reshared(sizes)
        assert {r.source: r.target for r in rows} == pytest.approx(want)
        assert all(r.target <= 3 * r.source_size for r in rows)


def test_mix_holds_the_copies_that_the_report_states(spark):
    texts = [None, ""] + ["a b\tc"] * 600 + ["x " * 50] * 3
    docs = documents(spark, texts, "b").union(documents(spark, ["a  b c d"] * 3000, None, 10_000)).union(documents(spark, ["q"] * 20, "a", 20_000))
    docs = with_clashing_columns(docs)
    report = mixing_report(docs).collect()
    assert len(report) == docs.count()
    assert all(r.taken == r.size * r.copies and r.copies <= 3 for r in report)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.copies for r in report if r.copies}
    assert sorted(report) == sorted(mixing_report(docs.repartition(7)).collect())
    for source_size, target in {(r.source_size, r.target) for r in report}:
        assert sum(r.taken for r in report if r.source_size == source_size) == pytest.approx(target, rel=0.15)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert mixing_report(docs).count() == 0 and mix_sources(docs).count() == 0
    assert [r.taken for r in mixing_report(documents(spark, [None, ""])).collect()] == [0, 0]
