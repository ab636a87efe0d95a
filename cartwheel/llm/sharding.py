"""Equal shards from a consistent-hash ring with virtual nodes and bounded loads.

A row's key places it on the ring; the next virtual node clockwise names its
shard. Every shard has room for an equal number of rows. What a full shard
cannot take continues clockwise to the next one with room, so shards differ by
one row at most, and only the overflow is away from home.
"""

from __future__ import annotations

import zlib
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize

#: Points of the ring, which bound what the driver plans with, and virtual nodes of each shard.
RING_POINTS, VIRTUAL_NODES = 4096, 64

#: Bits of a row's place within its partition in `monotonically_increasing_id`.
PLACE_BITS = 33


def ring_owners(shards: int, points: int = RING_POINTS, nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each point: that of the first virtual node at or after it, clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            at.setdefault(zlib.crc32(f"{shard}/{node}".encode()) % points, shard)
    owners, owner = [0] * points, at[min(at)]
    for point in reversed(range(points)):
        owner = at.get(point, owner)
        owners[point] = owner
    return owners


def plan_ring(counts: dict[int, int], shards: int, points: int = RING_POINTS) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of every point go: (point, from, to, shard, slot of the first), `from` and `to` ranks within the point."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken, owners = [0] * shards, ring_owners(shards, points)
    plan, waiting = [], {}

    def give(point: int, first: int, last: int, shard: int) -> int:
        """Put as many of the rows first..last into `shard` as it has room for; returns the first that is left."""
        n = min(last - first, room[shard] - taken[shard])
        if n > 0:
            plan.append((point, first, first + n, shard, taken[shard]))
            taken[shard] += n
        return first + max(n, 0)

    for point in sorted(counts):
        left = give(point, 0, counts[point], owners[point])
        if left < counts[point]:
            waiting[point] = left
    moving: deque[tuple[int, int]] = deque()
    for step in range(2 * points):  # once round to pick all overflow up, once more to bring the last of it home
        point = step % points
        if step < points and point in waiting:
            moving.append((point, waiting[point]))
        while moving and taken[owners[point]] < room[owners[point]]:
            origin, first = moving.popleft()
            left = give(origin, first, counts[origin], owners[point])
            if left < counts[origin]:
                moving.appendleft((origin, left))
    return plan


def shard_rows(rows: DataFrame, key: Column, order: list[str], shards: int = 16) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (0, 1, 2, ... within the shard).

    Rows with equal `key` stay side by side and share a shard unless it fills up.
    `order` names columns that order such rows; rows equal in these too are
    interchangeable. Nulls are values like any other. Equally named columns are
    replaced. The rows are sorted by ring point over all tasks, so that a key
    with a third of the rows is spread as well; the driver sees one count per
    ring point.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*columns).alias("row"), F.xxhash64(key).alias("key_hash"), *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)])
    ways = [F.pmod("key_hash", F.lit(RING_POINTS)).cast("int").alias("point"), "key_hash", *[f"by_{i}" for i in range(len(order))]]
    dealt = keyed.select("row", *ways)
    by = [c for c in dealt.columns if c != "row"]
    placed = materialize(
        dealt.repartitionByRange(*by).sortWithinPartitions(*by).select("row", "point", F.monotonically_increasing_id().alias("place")),
        "ring-order",
    )
    part = F.shiftright("place", PLACE_BITS)
    parts = placed.groupBy(part.alias("part"), "point").agg(F.count(F.lit(1)).alias("n"))
    # Rank of a partition's first row of each point: what earlier partitions hold of that point.
    before = F.sum("n").over(Window.partitionBy("point").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("point").rowsBetween(Window.unboundedPreceding, -1))
    offsets = materialize(parts.select("part", "point", "n", (F.coalesce(before, F.lit(0)) - F.coalesce(inside, F.lit(0))).alias("shift")), "ring-parts")
    counts = {r.point: r.n for r in offsets.groupBy("point").agg(F.sum("n").alias("n")).collect()}
    plan = rows.sparkSession.createDataFrame(
        plan_ring(counts, shards), "point int, first long, last long, shard int, first_slot long")
    rank = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + F.col("shift")
    ranked = placed.withColumn("part", part).join(offsets.drop("n"), ["part", "point"]).select("row", "point", rank.alias("rank"))
    found = ranked.join(F.broadcast(plan), ["point"]).where("rank >= first AND rank < last")  # a few rows per ring point
    return found.select(*[F.col("row")[c].alias(c) for c in columns], "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Whole documents with `shard` and `slot`; equal texts stay together as far as a shard has room."""
    return shard_rows(docs, F.col("text"), ["doc_id"], shards)


def sharding_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: size in bytes plus one, checksum of the text, and its place; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    return shard_rows(digests, F.col("text_hash"), ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
