"""Shards: equal numbers of rows, gapless slots, and few rows away from home."""

from __future__ import annotations

from collections import Counter, defaultdict

from cartwheel.llm.sharding import plan_ring, ring_owners, shard_documents, sharding_report
from tests.llm.helpers import DOC_SCHEMA, documents, with_clashing_columns


def test_shards_are_even_and_gapless(spark):
    texts = [None, "", "é"] + ["same text"] * 700 + [f"text {i}" for i in range(1500)]
    docs = with_clashing_columns(documents(spark, texts).repartition(13))
    rows = sharding_report(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
    assert set(slots) == set(range(16))
    assert {len(s) for s in slots.values()} <= {len(texts) // 16, len(texts) // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding_report(docs.repartition(3)).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(tuple(r)[:6] for r in again)
    pairs = sharding_report(documents(spark, [f"text {i // 2}" for i in range(2000)])).collect()
    together = Counter((r.text_crc32, r.shard) for r in pairs)
    assert sum(n == 2 for n in together.values()) > 600  # most equal texts share a shard


def test_only_the_overflow_leaves_home():
    counts = {p: 5 + p % 7 for p in range(4096)}
    owners = ring_owners(16)
    total, load = sum(counts.values()), Counter()
    for point, n in counts.items():
        load[owners[point]] += n
    away = sum(last - first for point, first, last, shard, _ in plan_ring(counts, 16) if shard != owners[point])
    assert away <= sum(max(0, n - total // 16) for n in load.values())
    more = ring_owners(17)
    assert all(b in (a, 16) for a, b in zip(owners, more))


def test_odd_rows(spark):
    assert sharding_report(documents(spark, ["x"]).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, None, None, None, None)] * 3 + [(1, "a", None, None, None)] * 2, DOC_SCHEMA)
    sharded = shard_documents(docs, 2)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sorted(Counter(r.shard for r in sharded.collect()).values()) == [2, 3]
