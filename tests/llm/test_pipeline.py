"""All pipeline stages in order, over a small corpus and over an empty one."""

from __future__ import annotations

import corpus_pipeline
from cartwheel.llm.tables import read_corpus_table


def test_stages_keep_their_promises(spark, sf001):
    docs = read_corpus_table(spark, sf001, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001).cache()
        if name != "sharding":
            assert out.columns == docs.columns
        counts.append(out.count())
        docs = out
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    assert counts[4] == counts[5]
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1


def test_empty_and_odd_documents(spark, odd):
    docs = read_corpus_table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
        docs = stage(spark, docs, odd).cache()
    assert docs.count() > 0
