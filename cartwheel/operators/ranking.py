"""Exact global ranks and equal-count buckets (NTILE) without a single-partition window.

`ntile(k).over(Window.orderBy(...))` moves every row to one task. Here the
rows are instead range-partitioned and sorted on the full ordering (which
includes a unique tie-breaker, so even a value shared by a third of the rows
is split across partitions), written once to the checkpoint folder so the
partitioning is fixed, and numbered with the position inside each partition
plus the sizes of all earlier partitions. Only the per-partition sizes (one
row per partition) are broadcast. The bucket then follows from the rank and
the total count N exactly as NTILE defines it: with q = N div k and
m = N mod k, the first m buckets hold q + 1 rows and the rest q.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.scratch import stored

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add `rank_col` (1..N, a bigint) and `_total` (N) in the given total order.

    `order` must be a total order: end it with a unique column. Without
    `num_partitions`, adaptive execution merges small neighbouring ranges, so a
    short table takes few tasks.
    """
    ranges = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    with_id = stored(ranges.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranked-rows")
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    with_id = with_id.withColumn("_pid", pid).withColumn("_local", local)
    sizes = with_id.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    ranked = with_id.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + 1).drop("_mid", "_pid", "_local", "_offset")


def ntile_of_rank(rank: Column, total: Column, k: int) -> Column:
    """The NTILE(k) bucket of 1-based `rank` among `total` rows (larger buckets first)."""
    q = F.call_function("div", total, F.lit(k))
    m = total % k
    c = m * (q + 1)
    first = F.call_function("div", rank - 1, q + 1) + 1
    rest = m + F.call_function("div", rank - c - 1, F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= c, first).otherwise(rest).cast("int")


def equal_count_buckets(
    df: DataFrame, order: Sequence[Column], k: int, bucket_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add `bucket_col`, the NTILE(k) bucket of each row in the given total order."""
    ranked = global_rank(df, order, "_rank", num_partitions)
    return ranked.withColumn(bucket_col, ntile_of_rank(F.col("_rank"), F.col("_total"), k)).drop("_rank", "_total")
