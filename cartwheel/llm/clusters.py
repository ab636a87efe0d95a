"""Clusters of vectors by exact k-means whose work is split by columns.

The vectors are cut into column blocks. A task that holds a block of some vectors
knows only the same columns of the centroids; it computes its share of the squared
distances, the shares of a vector are added up to find its nearest centroid, and
each block then moves its own columns of the centroids. Vectors are compared as
integers, so that the result does not depend on the order in which shares are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize

#: Columns of a block, and vectors whose blocks travel together.
BLOCK_COLUMNS, CHUNK_ROWS = 16, 1024

#: Bits of a chunk's number within the partition that made it.
CHUNK_BITS = 33


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) for every component.

    Components so large that squared distances would leave 64 bits count as the largest ones that fit.
    """
    most = min(2.0**30, (2.0**62 / vectors.shape[1]) ** 0.5 // 2)
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -most, most).astype(np.int32)


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every centroid, over the columns given."""
    reach = max(int(np.abs(rows).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    # Below 2 ** 53 floating point is exact, and much faster.
    kind = np.float64 if rows.shape[1] * 4 * reach**2 < 2**53 else np.int64
    x, c = rows.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _column_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """`chunk`, `block`, `ids` (with block 0 only) and `components`: some vectors' columns of one block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << CHUNK_BITS
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
                rows = to_integers(flat.reshape(part.num_rows, dimensions), scale)
                columns = [rows[:, a:a + BLOCK_COLUMNS].tobytes() for a in range(0, dimensions, BLOCK_COLUMNS)]
                ids = [part.column("vec_id").to_pylist()] + [None] * (len(columns) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(columns), pa.int64()), pa.array(range(len(columns)), pa.int32()),
                     pa.array(ids, pa.list_(part.schema.field("vec_id").type)), pa.array(columns, pa.binary())],
                    names=["chunk", "block", "ids", "components"])
                chunk += 1

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(cut, f"chunk long, block int, ids array<{id_type}>, components binary")


def _first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest hashes, in the order of these."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where(drawn.isNotNull()).orderBy(drawn, "embedding").limit(clusters).select("embedding").collect()
    return to_integers(np.array([r.embedding for r in first]), scale).astype(np.int64) if first else np.empty((0, 0), np.int64)


def _distances(blocks: RDD, slices: list[np.ndarray]) -> RDD:
    """Per chunk: squared distances of its vectors to all centroids, added up over the column blocks."""

    def share(item: tuple) -> tuple[int, np.ndarray]:
        (chunk, block), rows = item
        return chunk, squared_distances(rows, slices[block])

    return blocks.map(share).reduceByKey(np.add)


def _moved(blocks: RDD, slices: list[np.ndarray], parts: int) -> list[np.ndarray]:
    """The centroids after one round, by column block. A centroid without vectors stays."""
    numbers, clusters = range(len(slices)), len(slices[0])

    def to_blocks(item: tuple) -> list[tuple]:
        chunk, distances = item
        nearest = distances.argmin(axis=1).astype(np.int32)  # the first of equal ones
        return [((chunk, block), nearest) for block in numbers]

    def sums(item: tuple) -> tuple[int, np.ndarray]:
        (_, block), (rows, nearest) = item
        total = np.zeros((clusters, rows.shape[1] + 1), np.int64)  # the last column counts
        np.add.at(total, nearest, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        return block, total

    def move(item: tuple) -> tuple[int, np.ndarray]:
        block, total = item
        count = total[:, -1:]
        return block, np.where(count > 0, total[:, :-1] // np.maximum(count, 1), slices[block])

    nearest = _distances(blocks, slices).flatMap(to_blocks).partitionBy(parts)
    new = blocks.join(nearest, parts).map(sums).reduceByKey(np.add, len(slices)).map(move)
    return [centroids for _, centroids in sorted(new.collect(), key=lambda item: item[0])]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Per vector: `vec_id`, `cluster`, squared `distance`, `cluster_inertia`, `inertia` and `centroid_sha256`.

    Takes the vectors with exactly `dimensions` components, none of them null, NaN
    or infinite, each component as floor(`scale` * x); other rows have no result.
    The `clusters` vectors whose `seed`:`vec_id` has the smallest SHA-256 are the
    first centroids 0, 1, ...; there are fewer if the table has fewer. Each round
    moves every centroid to the floor of the mean of its vectors; of equally near
    centroids the smaller number counts. `distance` is to the last centroids,
    `cluster_inertia` and `inertia` are its sums over the cluster and over all (null
    beyond 64 bits), and `centroid_sha256` is the digest of the centroid's
    components, joined by commas. Rows without an id are clustered but never start a
    centroid; repeated rows each count. Other columns are ignored.

    The driver holds the centroids only, whose number does not depend on the table.
    """
    e = F.col("embedding")
    sound = (F.size(e) == dimensions) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "embedding").where(sound)
    centroids = _first_centroids(kept, clusters, seed, scale)
    table = materialize(_column_blocks(kept, dimensions, scale), "column-blocks")
    edges = range(0, dimensions, BLOCK_COLUMNS)
    slices = [centroids[:, a:a + BLOCK_COLUMNS] for a in edges]

    def keyed(row: tuple) -> tuple:
        width = min(BLOCK_COLUMNS, dimensions - row.block * BLOCK_COLUMNS)
        return (row.chunk, row.block), np.frombuffer(row.components, np.int32).reshape(-1, width)

    found = "chunk long, cluster array<int>, distance array<long>"
    if len(centroids):
        pieces = table.select("chunk", "block", "components").rdd
        parts = max(pieces.getNumPartitions(), vectors.sparkSession.sparkContext.defaultParallelism)
        blocks = pieces.map(keyed).partitionBy(parts)  # dealt once; later rounds read the same shuffle files
        for _ in range(rounds):
            slices = _moved(blocks, slices, parts)
        nearest = _distances(blocks, slices).map(lambda item: (item[0], item[1].argmin(axis=1).tolist(), item[1].min(axis=1).tolist()))
        assigned = materialize(vectors.sparkSession.createDataFrame(nearest, found), "nearest-centroids")
    else:
        assigned = vectors.sparkSession.createDataFrame([], found)
    rows = assigned.join(table.where("block = 0").select("chunk", "ids"), "chunk").select(
        F.explode(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")).alias("row")).select("row.*")
    by_cluster = assigned.select(F.explode(F.arrays_zip("cluster", "distance")).alias("row")).groupBy("row.cluster").agg(
        F.sum(F.col("row.distance").cast("decimal(38,0)")).alias("total"))
    totals = {r.cluster: int(r.total) for r in by_cluster.collect()}  # one row per centroid
    digests = vectors.sparkSession.createDataFrame(
        [(c, *(t if t < 2**63 else None for t in (total, sum(totals.values()))), ",".join(str(x) for s in slices for x in s[c].tolist()))
         for c, total in totals.items()],
        "cluster int, cluster_inertia long, inertia long, components string",
    )
    return rows.join(F.broadcast(digests), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
