"""Comparing rows within buckets of any size: large buckets are dealt out as pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize


def block_pairs(rows: DataFrame, keys: list[str], spread_by: str, block_rows: int) -> DataFrame:
    """Give every row the block pairs in which it meets the others of its bucket.

    A bucket is what shares `keys`. One with up to `block_rows` rows is a single
    block, paired with itself. A larger one is cut into blocks by the hash of
    `spread_by`, and its rows are repeated once for each block they must meet.
    Adds `first`, `second` (the pair, first <= second) and `side` (0 if the row
    is of `first`, 1 if of `second`, which differ only for two blocks). Buckets
    of one row have nothing to compare and are left out.
    """
    rows = materialize(rows, "bucket-rows")
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("bucket_rows"))
    large = materialize(
        sizes.where(F.col("bucket_rows") > block_rows)
        .select(*keys, F.ceil(F.col("bucket_rows") / block_rows).cast("int").alias("blocks")),
        "large-buckets",
    )
    if large.isEmpty():
        return rows.withColumns({c: F.lit(0) for c in ("first", "second", "side")})
    blocks = F.coalesce("blocks", F.lit(1))
    own = rows.join(large, keys, "left").withColumn("own_block", F.pmod(F.xxhash64(spread_by), blocks).cast("int"))
    met = F.explode(F.sequence(F.lit(0), blocks - 1))
    return own.withColumn("other_block", met).select(
        *rows.columns,
        F.least("own_block", "other_block").alias("first"),
        F.greatest("own_block", "other_block").alias("second"),
        (F.col("own_block") > F.col("other_block")).cast("int").alias("side"),
    )


def whole_buckets(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int) -> Iterator[pa.Table]:
    """Join sorted Arrow batches into tables of `least_rows` or more that never cut a bucket in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        table = pa.Table.from_batches(held)
        same = np.ones(table.num_rows, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            same &= column == column[-1]
        begin = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if begin:
            yield table.slice(0, begin)
        held = table.slice(begin).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each of `nodes` numbered nodes reaches over the links between `a` and `b`."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
