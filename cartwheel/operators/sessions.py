"""Sessions: summaries of the supplied session ids, and sessions rebuilt from event times.

Rebuilding sessions needs each event's predecessor in time within its user.
A window partitioned by user would put a hot user (a load-test account can
hold a third of the rows) into one task, so the ordering is done inside
(user, hour) buckets instead, and only one row per bucket crosses bucket
borders: the bucket's last time and its last session start, carried forward
by windows over the bucket-level rows, whose number per user is bounded by
the hours in the data's time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import money
from cartwheel.functions.time import ntz_micros, whole_seconds_between
from cartwheel.sources.scratch import ensure_checkpoint_dir



def session_summary(events: DataFrame) -> DataFrame:
    """One row per supplied session id: user, start, end, length, events, purchases, revenue."""
    purchase = is_purchase(F.col("event_type"))
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min(F.col("event_time")).alias("session_start"),
            F.max(F.col("event_time")).alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(purchase).alias("purchases"),
            money(F.coalesce(F.sum(F.when(purchase, F.col("sales_amount"))), F.lit(0))).alias("revenue"),
        )
        .select(
            "session_id",
            "user_id",
            "session_start",
            "session_end",
            whole_seconds_between(F.col("session_start"), F.col("session_end")).cast("bigint").alias(
                "duration_seconds"
            ),
            "events",
            "purchases",
            "revenue",
        )
    )


SESSION_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       ((epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000)::BIGINT AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(sales_amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id
"""


def sessionize(points: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Assign each (user_id, event_time) point the start time of its derived session.

    `points` has one row per distinct (user_id, event_time) and any measure
    columns. A point starts a session when it is the user's first or comes
    more than `gap_minutes` after the previous point. Returns `points` with
    `session_start` added. Buckets are `bucket_minutes` wide.

    The points are used by several branches of the plan (bucket bounds, the
    point-level pass, the carried starts), so they are written once to the
    checkpoint folder; every branch then reads that copy instead of
    recomputing the aggregation that produced the points.
    """
    ensure_checkpoint_dir(points.sparkSession)
    gap = gap_minutes * 60 * 1_000_000
    b = F.call_function("div", ntz_micros(F.col("event_time")), F.lit(bucket_minutes * 60 * 1_000_000))
    pts = points.withColumn("_bucket", b).checkpoint(eager=True)
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("event_time")
    across = Window.partitionBy("user_id").orderBy("_bucket")

    # Last time of the nearest earlier bucket of the same user.
    bounds = pts.groupBy("user_id", "_bucket").agg(F.max("event_time").alias("_last"))
    bounds = bounds.select(
        "user_id", "_bucket", F.lag("_last").over(across).alias("_prev_bucket_last")
    )
    pts = pts.join(bounds, ["user_id", "_bucket"])
    prev = F.coalesce(F.lag("event_time").over(in_bucket), F.col("_prev_bucket_last"))
    starts = prev.isNull() | ((ntz_micros(F.col("event_time")) - ntz_micros(prev)) > F.lit(gap))
    pts = pts.withColumn("_is_start", starts)
    pts = pts.withColumn(
        "_start_here",
        F.max(F.when(F.col("_is_start"), F.col("event_time"))).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
    ).checkpoint(eager=True)

    # Latest session start in any earlier bucket, for points whose session began there.
    carried = pts.groupBy("user_id", "_bucket").agg(F.max(F.when(F.col("_is_start"), F.col("event_time"))).alias("_bucket_start"))
    carried = carried.select(
        "user_id",
        "_bucket",
        F.last("_bucket_start", ignorenulls=True)
        .over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried_start"),
    )
    pts = pts.join(carried, ["user_id", "_bucket"])
    return pts.withColumn("session_start", F.coalesce(F.col("_start_here"), F.col("_carried_start"))).drop(
        "_bucket", "_prev_bucket_last", "_is_start", "_start_here", "_carried_start"
    )


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt per user from event times: a new one starts after a gap of more than 30 minutes.

    Rows with equal (user, time) are combined first, so equal times never
    split and a burst of repeated rows costs one point.
    """
    points = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_purchase(F.col("event_type"))).alias("p"))
    )
    sessions = sessionize(points, gap_minutes)
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.sum("n").alias("events"),
        F.sum("p").alias("purchases"),
    )


SESSIONIZE_EVENTS_SQL = """
WITH p AS (SELECT user_id, event_time, count(*) AS n, count(*) FILTER (WHERE event_type = 'purchase') AS p
           FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       sum(n)::BIGINT AS events, sum(p)::BIGINT AS purchases
FROM g GROUP BY user_id, sid
"""
