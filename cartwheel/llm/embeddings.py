"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; it holds the vectors that point close enough to it. The
directions are all combinations of one codeword per block of coordinates, so a
vector decodes the list of its filters block by block, without visiting the
others. Vectors that share a filter are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.blocks import block_pairs, forest, whole_buckets
from cartwheel.llm.components import connected_components
from cartwheel.llm.tables import materialize

#: Blocks of coordinates, codewords of each, and the least cosine between a vector and the directions of its filters.
#: The cosine holds up to `CAP_DIMENSIONS`. Cosines with random directions shrink with the root of the dimensions, and so
#: does the cap beyond them, from `LONG_CAP`, so that longer vectors find as many of their pairs.
#: Of pairs with a cosine of just 0.93 some 98 in 100 share a filter, of those above 0.96 all but a few in 10,000.
CODE_BLOCKS, CODEWORDS, CAP, LONG_CAP, CAP_DIMENSIONS = 2, 256, 0.38, 0.37, 64

#: Rows of one bucket that a task compares at once, and the seed of the codewords.
BLOCK_ROWS, SEED = 4_000, 7


class Filters:
    """A random product code over the unit sphere: `CODEWORDS` ** `CODE_BLOCKS` directions."""

    def __init__(self, dimensions: int):
        rng = np.random.default_rng(SEED)
        self.cap = CAP if dimensions <= CAP_DIMENSIONS else LONG_CAP * (CAP_DIMENSIONS / dimensions) ** 0.5
        self.turn = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        edges = [dimensions * i // CODE_BLOCKS for i in range(CODE_BLOCKS + 1)]
        self.parts = [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]
        self.words = []
        for part in self.parts:
            w = rng.normal(size=(CODEWORDS, part.stop - part.start))
            self.words.append(w / np.linalg.norm(w, axis=1, keepdims=True) / np.sqrt(len(self.parts)))

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and filter numbers of all (vector, direction) pairs with a cosine of the cap or more.

        A prefix of codewords is followed only while the best rest can still reach
        the cap. A vector that no cap holds gets its nearest direction.
        """
        turned = units @ self.turn
        scores = [turned[:, part] @ words.T for part, words in zip(self.parts, self.words)]
        best = [s.max(axis=1) for s in scores]
        cap = np.minimum(self.cap, sum(best) - 1e-9)
        rows, number, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for at, s in enumerate(scores):
            rest = sum(best[at + 1:]) if at + 1 < len(best) else np.zeros(len(units))
            reach = sums[:, None] + s[rows]
            r, word = np.nonzero(reach >= (cap - rest)[rows][:, None])
            rows, number, sums = rows[r], number[r] * CODEWORDS + word, reach[r, word]
        return rows, number


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as double-precision unit rows."""
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    matrix = flat.reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _memberships(vectors: DataFrame) -> DataFrame:
    """`label`, `dims`, `filter`, `node`: one row per vector and filter that holds it."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, Filters] = {}
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims).tolist():
                of = batch.filter(pa.array(dims == d))
                for at in range(0, of.num_rows, 500):
                    piece = of.slice(at, 500)
                    if d not in filters:
                        filters[d] = Filters(d)
                    rows, number = filters[d].decode(_units(piece.column("embedding")))
                    rows = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("label").take(rows), piece.column("dims").take(rows), pa.array(number), piece.column("node").take(rows)],
                        names=["label", "dims", "filter", "node"])

    return vectors.select("label", "dims", "node", "embedding").mapInArrow(
        decoded, f"label {vectors.schema['label'].dataType.simpleString()}, dims int, filter long, node long")


def _groups(table: pa.Table, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]]:
    """Each bucket of a sorted table: nodes, unit vectors, sides, and the rows."""
    columns = [table.column(k).to_numpy() for k in keys]
    new = np.zeros(table.num_rows, bool)
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    edges = [0, *np.flatnonzero(new).tolist(), table.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b - a > 1:
            rows = table.slice(a, b - a)
            yield rows.column("node").to_numpy(), _units(rows.column("embedding").combine_chunks()), rows.column("side").to_numpy(), rows


def _with_vectors(dealt: DataFrame, vectors: DataFrame, keys: list[str], *more: str) -> DataFrame:
    found = dealt.join(vectors.select("node", "embedding", *more), "node")
    return found.repartition(*keys).sortWithinPartitions(*keys)


def near_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """Links `a`, `b` that connect the vectors of equal label with a cosine of `least` or more and a common filter."""
    keys = ["label", "dims", "filter", "first", "second"]
    dealt = block_pairs(_memberships(vectors), keys[:3], "node", BLOCK_ROWS)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, keys, BLOCK_ROWS):
            for node, units, _, _ in _groups(table, keys):
                a, b = np.nonzero(units @ units.T >= least)
                root = forest(a, b, len(node))
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], names=["a", "b"])

    return _with_vectors(dealt, vectors, keys).mapInArrow(links, "a long, b long")


def count_links(grouped: DataFrame, least: float) -> DataFrame:
    """Per `node`: `others`, how many vectors of its `component` have a cosine of `least` or more with it.

    Each component is compared in full, block against block, and gives one count
    per vector and block. A vector with `copies` counts that often.
    """
    keys = ["component", "first", "second"]
    dealt = block_pairs(grouped.select("node", "component"), keys[:1], "node", BLOCK_ROWS)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, keys, BLOCK_ROWS):
            for node, units, side, rows in _groups(table, keys):
                near = (units @ units.T >= least).astype(np.float64)
                np.fill_diagonal(near, 0)
                if rows.column("first")[0] != rows.column("second")[0]:
                    near[side[:, None] == side[None, :]] = 0  # these meet in blocks of their own
                n = near @ rows.column("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(n.round().astype(np.int64))], names=["node", "others"])

    compared = _with_vectors(dealt, grouped, keys, "copies").mapInArrow(counts, "node long, others long")
    return compared.groupBy("node").agg(F.sum("others").alias("others"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Per vector: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors of equal, non-null label link at a cosine of `least` or more. `n_links`
    counts the vectors linked directly, `component_id` is the smallest `vec_id`
    reachable over links, and `kept` marks that vector. A vector that is null,
    empty or zero, or holds a null, NaN or infinite component, links with nothing,
    as do vectors of different length. Equal vectors are compared once. Every row
    gives a row; other columns are ignored. A row without an id, or a group in which
    all ids are null, has a null `component_id` and is not kept.
    """
    e = F.col("embedding")
    sound = F.col("label").isNotNull() & (F.size(e) > 0) & F.exists(e, lambda x: x != 0) & F.forall(
        e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    distinct = materialize(
        rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
        .select("*", F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("node")),
        "distinct-vectors",
    )
    groups = connected_components(near_vectors(distinct, least))
    grouped = materialize(distinct.join(groups, "node"), "linked-vectors")
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = grouped.select("node", "component").join(smallest, "component").join(count_links(grouped, least), "node", "left")
    known = materialize(
        distinct.join(found.drop("component"), "node", "left").select(
            F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "smallest").alias("component_id")),
        "vector-groups",
    )
    same = F.col("sound") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    component = F.when(F.col("sound"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
