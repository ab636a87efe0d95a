"""Connected components of a large link table, by repeated hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each node's parent by the root that its chain of parents ends in, doubling the step every time."""
    while True:
        up = pointers.select(F.col("node").alias("at"), F.col("parent").alias("above"))
        # Only nodes whose parent is not yet a root move, and roots are no one's child.
        moved = materialize(
            pointers.join(up.where("at <> above"), F.col("parent") == F.col("at"), "left")
            .select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")),
            "pointers",
        )
        pointers = moved.select("node", "parent")
        if moved.where("moved").isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """Every node that has a link, with the smallest node reachable from it: `node`, `component`.

    `links` has two bigint columns `a` and `b`; order, repetition, nulls and
    self-links do not matter. Each pass lets every node point to its smallest
    neighbour, follows the pointers to their roots, and links the roots in turn,
    until no link joins two roots. At least half of the linked nodes vanish per
    pass. All steps are joins and grouped minima; nothing is gathered in one task.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _follow(materialize(pointers.select("node", F.least("node", "parent").alias("parent")), "pointers"))
        if labels is None:
            labels = roots.select("node", F.col("parent").alias("component"))
        else:
            labels = materialize(
                labels.join(roots.withColumnRenamed("node", "root"), F.col("component") == F.col("root"), "left")
                .select("node", F.coalesce("parent", "component").alias("component")),
                "components",
            )
        for end in ("a", "b"):
            links = links.join(roots, F.col(end) == F.col("node")).select(
                *[F.col("parent").alias(c) if c == end else F.col(c) for c in ("a", "b")]
            )
        links = materialize(links.where("a <> b").distinct(), "links")
    return labels
