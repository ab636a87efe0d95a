"""What happens together in sessions: products seen side by side, and what users do after each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import double_ratio, exact_int, pct
from cartwheel.functions.time import ntz_micros
from cartwheel.sources.scratch import stored

#: Products of one session that a task pairs with the others; sessions with more are cut into parts of about this size.
SESSION_PART = 200


def _products_together(baskets: DataFrame, part: int) -> DataFrame:
    """`product_id` < `other_product_id` and the number of `sessions_together`, from distinct (session, product) rows.

    A session with n products makes n squared pairs. Those with more than `part`
    products are cut: each of their products belongs to one cut and meets the
    others of every cut, so that the pairs are counted by many tasks.
    """
    sizes = baskets.groupBy("session_id").agg(F.count(F.lit(1)).alias("products"))
    large = sizes.where(F.col("products") > part).select("session_id", F.ceil(F.col("products") / part).cast("int").alias("cuts"))
    cut = stored(baskets.join(stored(large, "large-sessions"), "session_id", "left").fillna(1, ["cuts"]), "session-products")
    own = cut.select("session_id", "product_id", F.pmod(F.xxhash64("product_id"), F.col("cuts")).cast("int").alias("cut"))
    others = cut.select("session_id", F.col("product_id").alias("other_product_id"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("cut"))
    return own.join(others, ["session_id", "cut"]).where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("sessions_together"))


def product_affinity_pairs(events: DataFrame, part: int = SESSION_PART) -> DataFrame:
    """Products viewed or bought in the same session as each product, the most frequent partner first.

    `support` is the share of all sessions with a product that hold both, `lift`
    how many times more often they meet than independent products would. The
    table has a row for each direction of a pair. Pairs are counted once, for the
    smaller id first, before anything is ranked; the ranking of a product is as
    large as the catalog at most.
    """
    seen = events.where((F.col("event_type").isin("view_product") | is_purchase(F.col("event_type"))) & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = stored(seen.select("session_id", "product_id").distinct(), "baskets")
    sessions = baskets.agg(F.count_distinct("session_id")).first()[0]
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    pairs = stored(_products_together(baskets, part), "product-pairs")
    both = pairs.union(pairs.select("other_product_id", "product_id", "sessions_together"))
    of_other = per_product.select(F.col("product_id").alias("other_product_id"), F.col("sessions").alias("other_sessions"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "other_product_id"))
    together, expected = exact_int(F.col("sessions_together")), exact_int(F.col("sessions")) * exact_int(F.col("other_sessions"))
    return both.join(per_product, "product_id").join(of_other, "other_product_id").select(
        "product_id", "other_product_id", "sessions_together",
        double_ratio(together, F.lit(sessions)).alias("support"),
        double_ratio(together * F.lit(sessions), expected).alias("lift"),
        rank.alias("position"))


PRODUCT_AFFINITY_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT session_id, product_id FROM user_events
           WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view_product', 'purchase')),
n AS (SELECT count(DISTINCT session_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS s FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS t
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p.product_id, other_product_id, t AS sessions_together, t::DOUBLE / n AS support,
       (t * n)::DOUBLE / (a.s * c.s)::DOUBLE AS lift,
       row_number() OVER (PARTITION BY p.product_id ORDER BY t DESC, other_product_id)::INTEGER AS position
FROM p, n, s a, s c WHERE a.product_id = p.product_id AND c.product_id = other_product_id
"""


def session_next_events(events: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """How often each kind of event is followed by each other kind in its session, or by nothing.

    Repeated deliveries count once. Neighbours are found within (session, hour)
    buckets; only the first and last event of a bucket meet those of the next
    one, so that no task has to sort a very long session. The events are shuffled
    once, by bucket, which also brings repeated deliveries together.
    """
    told = events.where("session_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL")
    bucket = F.call_function("div", ntz_micros(F.col("event_time")), F.lit(bucket_minutes * 60_000_000))
    once = told.select("session_id", bucket.alias("bucket"), "event_time", "event_id", "event_type").repartition("session_id", "bucket").distinct()
    order = ["event_time", "event_id", "event_type"]
    inside = Window.partitionBy("session_id", "bucket").orderBy(*order)
    placed = once.select("*", F.lag("event_type").over(inside).alias("before"), F.lead("event_type").over(inside).alias("next_event_type"))
    pairs = placed.where("next_event_type IS NOT NULL").select("event_type", "next_event_type")
    edges = placed.where("before IS NULL OR next_event_type IS NULL").withColumn("ends_bucket", F.col("next_event_type").isNull())
    following = F.lead("event_type").over(Window.partitionBy("session_id").orderBy("bucket", *order))
    across = edges.select("event_type", following.alias("next_event_type"), "ends_bucket").where("ends_bucket").drop("ends_bucket")
    counted = pairs.union(across).groupBy("event_type", "next_event_type").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("event_type"))
    return counted.select("event_type", "next_event_type", "transitions", pct(F.col("transitions"), total).alias("share_pct"))


SESSION_NEXT_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT session_id, event_id, event_time, event_type FROM user_events
           WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL),
n AS (SELECT event_type, lead(event_type) OVER (PARTITION BY session_id ORDER BY event_time, event_id, event_type) AS next_event_type FROM d),
c AS (SELECT event_type, next_event_type, count(*) AS transitions FROM n GROUP BY 1, 2)
SELECT *, {duck.pct("transitions", "sum(transitions) OVER (PARTITION BY event_type)")} AS share_pct FROM c
"""
