"""Near-duplicates by SimHash: fingerprints of word shingles, joined by walking binary tries in pairs.

Fingerprints within a few bits of each other agree fully on some blocks of their
bits. For every choice of such blocks the fingerprints form a trie with these
blocks on top, whose subtrees Spark deals out. Inside a subtree, pairs of nodes
are followed down together while their differing bits stay within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.blocks import block_pairs, forest, whole_buckets
from cartwheel.llm.components import connected_components
from cartwheel.llm.tables import materialize, texts_of

BITS, SEED = 64, 42

#: White space between words, and ASCII upper to lower case.
SPACE = b" \t\n\x0b\x0c\r"
SPACES_TO_ONE = bytes.maketrans(SPACE + bytes(range(65, 91)), b" " * 6 + bytes(range(97, 123)))

#: Fingerprints per subtree to aim at, rows of one subtree in a task, and pairs of nodes held at once.
SUBTREE_ROWS, BLOCK_ROWS, FRONTIER = 64, 20_000, 2_000_000

#: Shingles whose bits are counted at once: byte-wide counters hold up to 255.
LANE_ROWS = 255


def fingerprint(text: str, words: int) -> int:
    """Majority of each bit over the XXH64 hashes of all shingles; 0 for a text without words."""
    w = text.encode("utf-8", "surrogatepass").translate(SPACES_TO_ONE).split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*[w[i:] for i in range(words)])) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    # One byte per bit, added up eight lanes at a time.
    lanes = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, BITS // 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), LANE_ROWS), axis=0).view(np.uint8).reshape(-1, BITS)
    ones = sums.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Per row of `docs`: `doc_id` and `fingerprint`, the 64 bits as a bigint. Null counts as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or "", words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(of, f"doc_id {id_type}, fingerprint long")


def trie_tops(count: int, distance: int) -> list[int]:
    """Masks of the bits on top of each trie: all choices of blocks that fingerprints within `distance` can agree on.

    More blocks give longer agreeing parts, so that subtrees stay small however many fingerprints there are.
    """
    blocks = distance + 1
    while blocks < 2 * distance + 2 and (1 << (BITS * (blocks - distance) // blocks)) * SUBTREE_ROWS < count:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def trie_pairs(values: np.ndarray, begins: np.ndarray, ends: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions of `values` whose bits differ in `budget` places at most.

    Each subtree is a slice begin:end of distinct, sorted values. The links join
    everything that is within reach, but leave out what others imply.
    """
    linked_a, linked_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ones: dict[int, np.ndarray] = {}
    todo = [(BITS - 1, begins, ends, begins, ends, np.zeros(len(begins), np.int64))]
    while todo:
        bit, a, a_end, b, b_end, differ = todo.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        near = single & (a != b)
        near[near] = np.bitwise_count(values[a[near]] ^ values[b[near]]) <= budget
        linked_a.append(a[near])
        linked_b.append(b[near])
        # Whatever lies below such a pair of nodes is within the budget: join it all to the first.
        close = ~single & (differ + bit + 1 <= budget)
        for start, stop in ((a, a_end), (b, b_end)):
            size = (stop - start)[close]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            linked_a.append(np.repeat(a[close], size))
            linked_b.append(np.repeat(start[close], size) + within)
        down = ~single & ~close
        if not down.any():
            continue
        a, a_end, b, b_end, differ = (x[down] for x in (a, a_end, b, b_end, differ))
        if len(a) > FRONTIER:
            half = len(a) // 2
            todo += [(bit, *(x[part] for x in (a, a_end, b, b_end, differ))) for part in (slice(half), slice(half, None))]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
        count, same = ones[bit], a == b
        a_half, b_half = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        children = [(a, a_half, b, b_half, differ), (a_half, a_end, b_half, b_end, differ),
                    (a, a_half, b_half, b_end, differ + 1), (a_half, a_end, b, b_half, np.where(same, budget + 1, differ + 1))]
        nodes = [np.concatenate(x) for x in zip(*children)]
        alive = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= budget)
        todo.append((bit - 1, *(x[alive] for x in nodes)))
    return np.concatenate(linked_a), np.concatenate(linked_b)


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints within `distance` bits; `prints` has distinct `fingerprint` values."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in trie_tops(prints.count(), distance)]
    tops = F.array(*[F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("top")) for i, m in enumerate(signed)])
    keys = ["trie", "top", "first", "second"]
    rows = prints.select("fingerprint", F.inline(tops))
    shared = rows.join(rows.groupBy("trie", "top").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), ["trie", "top"])
    dealt = block_pairs(shared, ["trie", "top"], "fingerprint", BLOCK_ROWS).drop("side")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, keys, BLOCK_ROWS):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            columns = [table.column(k).to_numpy() for k in keys]
            new = np.zeros(len(values), bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            subtree = np.cumsum(new)
            order = np.lexsort((values, subtree))
            values, subtree = values[order], subtree[order]
            begins = np.flatnonzero(np.r_[True, subtree[1:] != subtree[:-1]])
            a, b = trie_pairs(values, begins, np.r_[begins[1:], len(values)], distance)
            root = forest(a, b, len(values))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(values[x].view(np.int64)) for x in (moved, root[moved])], names=["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Per row of `docs`: `doc_id`, `fingerprint` (bigint) and `component_id`, the smallest `doc_id` of its group.

    Texts link when their fingerprints differ in at most `distance` bits; a group
    is what links join, directly or through others. Texts without words, null
    ones included, have fingerprint 0 and link like any other. A group whose ids
    are all null has a null `component_id`. Other columns are ignored.
    """
    marked = materialize(fingerprints(docs, words), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(prints.select("fingerprint"), distance))
    joined = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    roots = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    moved = materialize(joined.join(roots, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    alone = prints.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "smallest").alias("component_id"))
    return marked.join(materialize(alone, "group-of-fingerprint"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """`docs` with one document of each group of near-duplicates: the one with the smallest id.

    Rows without an id cannot be told apart; they all stay. Of repeated rows with the kept id one stays.
    """
    groups = near_duplicate_groups(docs, words, distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id")
    found = rows.join(materialize(kept, "kept-documents"), F.col("doc_id") == F.col("kept_id"), "left_semi")
    once = found.groupBy("doc_id").agg(F.min("row").alias("row")).select("row")
    return once.union(rows.where("doc_id IS NULL").select("row")).select("row.*")


def near_duplicate_report(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id of its group."""
    groups = near_duplicate_groups(docs, words, distance)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
