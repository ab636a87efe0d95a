"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize

#: Weights of the sources in code-point order, repeated; and how often a source may be shown at most.
WEIGHTS, MOST_REPETITION = (1, 2, 3), 3

SEED = 20_240_101


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPETITION) -> DataFrame:
    """How much of each source the mix takes: `source`, `source_size`, `target`.

    `docs` has `source` and `size`. Targets share the total of all sizes by
    weight. One above `most` times its source's size stops there, and the others
    share the excess by weight. Sources are ordered by code point, null last, and
    take the weights in turn. There is one row per source from the first step on.
    """
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    # The sources that stop at their limit are those with the least limit per weight: fill them up in that order,
    # until the level that the rest can reach together lies below the next limit.
    limited = totals.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows, onwards = Window.partitionBy(), order.rowsBetween(0, Window.unboundedFollowing)
    earlier = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = limited.withColumn("level", (F.sum("source_size").over(all_rows) - earlier) / F.sum("weight").over(onwards))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(all_rows)
    return levels.select("source", "source_size", F.when(full, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def _planned(docs: DataFrame, weights: Sequence[float], most: float, seed: int) -> DataFrame:
    """Each row of `docs` as a struct `row`, with its size, its source's figures and the copies the mix takes of it."""
    sized = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    targets = materialize(source_targets(sized.select("source", "size"), weights, most), "source-targets")
    named = targets.withColumnRenamed("source", "of_source")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return sized.join(named, F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPETITION, seed: int = SEED) -> DataFrame:
    """The mix: rows of `docs`, each as often as its source's repetition rate asks for.

    With rate r a document appears floor(r) times, and once more with probability
    r - floor(r), drawn from the hash of seed, id and text; reruns agree, and so do
    repeated rows. A source of empty texts has rate 0. All columns stay as they are.
    """
    planned = _planned(docs, weights, most, seed).where("copies > 0")
    repeated = planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixing_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPETITION, seed: int = SEED) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes from it."""
    planned = _planned(docs.select("doc_id", "source", "text"), weights, most, seed)
    return planned.select(F.col("row")["doc_id"].alias("doc_id"), "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "copies")
