"""Profiling of the raw event table: counts, distributions and session-duration statistics.

All operators take the event DataFrame as stored (repeated rows count each
time unless a query says otherwise) and compare labels byte for byte. Each is
one grouped aggregate with map-side partial aggregation, so a hot key (one
device, one user) is combined inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import age_group
from cartwheel.functions.numeric import double_mean


def events_preview(events: DataFrame, n: int = 10) -> DataFrame:
    """Up to `n` raw rows with every column, to see what the data looks like.

    A plain limit: Spark stops after the first partitions that supply n rows,
    so the cost does not grow with the table.
    """
    return events.limit(n)


def total_users(events: DataFrame) -> DataFrame:
    """Exact number of distinct non-null users."""
    return events.agg(F.count_distinct("user_id").alias("total_no_of_users"))


TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS total_no_of_users FROM user_events"


def device_distribution(events: DataFrame) -> DataFrame:
    """Events per device type; the null device is a group that shows 0."""
    return (
        events.groupBy("device_type")
        .agg(F.count("device_type").alias("device_type_distribution"))
        .orderBy("device_type_distribution")
    )


DEVICE_DISTRIBUTION_SQL = """
SELECT device_type, count(device_type) AS device_type_distribution
FROM user_events GROUP BY device_type
"""


def user_top_device(events: DataFrame) -> DataFrame:
    """Each user's most used non-null device, keeping every device tied for first.

    Counting per (user, device) first leaves one row per device a user has, so
    the per-user window that finds the maximum is small even for a hot user.
    """
    counts = (
        events.where(F.col("device_type").isNotNull())
        .groupBy("user_id", "device_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = F.max("n").over(Window.partitionBy("user_id"))
    return counts.withColumn("top", top).where(F.col("n") == F.col("top")).select("user_id", "device_type")


USER_TOP_DEVICE_SQL = """
WITH c AS (SELECT user_id, device_type, count(*) AS n FROM user_events
           WHERE device_type IS NOT NULL GROUP BY user_id, device_type)
SELECT user_id, device_type FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.user_id IS NOT DISTINCT FROM c.user_id)
"""


def category_interactions(events: DataFrame) -> DataFrame:
    """Events per non-null product category."""
    return (
        events.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("product_category_interactions"))
        .orderBy(F.desc("product_category_interactions"))
    )


CATEGORY_INTERACTIONS_SQL = """
SELECT product_category, count(*) AS product_category_interactions
FROM user_events WHERE product_category IS NOT NULL GROUP BY product_category
"""


def membership_distribution(events: DataFrame) -> DataFrame:
    """Distinct users per non-null tier; a null user is one value, a user can be in several tiers."""
    return (
        events.where(F.col("membership_type").isNotNull())
        .select("membership_type", "user_id")
        .distinct()
        .groupBy("membership_type")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy(F.desc("user_count"))
    )


MEMBERSHIP_DISTRIBUTION_SQL = """
SELECT membership_type, count(*) AS user_count
FROM (SELECT DISTINCT membership_type, user_id FROM user_events WHERE membership_type IS NOT NULL)
GROUP BY membership_type
"""


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Events per event type; the null type is a group that shows 0."""
    return (
        events.groupBy("event_type")
        .agg(F.count("event_type").alias("count"))
        .orderBy(F.desc("count"))
    )


EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(event_type) AS count FROM user_events GROUP BY event_type
"""


def _duration_stats():
    return [
        double_mean(F.col("session_duration")).alias("average_time_spent_per_event"),
        F.max("session_duration").alias("max_time_spent_per_event"),
        F.min("session_duration").alias("min_time_spent_per_event"),
    ]


def duration_stats(events: DataFrame, *by) -> DataFrame:
    """Unrounded mean, max and min of session_duration over event rows, per group.

    Averages are over events, not sessions, so busy sessions weigh more; -1 and
    other odd values are used as they are.
    """
    return (
        events.groupBy(*by)
        .agg(*_duration_stats())
        .orderBy(F.desc("average_time_spent_per_event"))
    )


def duration_by_event_type(events: DataFrame) -> DataFrame:
    return duration_stats(events, "event_type")


def duration_by_device(events: DataFrame) -> DataFrame:
    return duration_stats(events, "device_type")


def duration_by_device_segment(events: DataFrame) -> DataFrame:
    return duration_stats(events, "device_type", "user_segment")


def duration_by_age_group(events: DataFrame) -> DataFrame:
    """Duration statistics per inclusive age band; other and null ages share the null band."""
    return duration_stats(events, age_group(F.col("age")).alias("age_group"))


def duration_by_event_age_group(events: DataFrame) -> DataFrame:
    return duration_stats(events, F.col("event_type"), age_group(F.col("age")).alias("age_group"))


def _duration_sql(keys: str, key_exprs: str | None = None) -> str:
    key_exprs = key_exprs or keys
    return f"""
SELECT {key_exprs}, {duck.mean('session_duration')} AS average_time_spent_per_event,
       max(session_duration) AS max_time_spent_per_event,
       min(session_duration) AS min_time_spent_per_event
FROM user_events GROUP BY ALL
"""


DURATION_BY_EVENT_TYPE_SQL = _duration_sql("event_type")
DURATION_BY_DEVICE_SQL = _duration_sql("device_type")
DURATION_BY_DEVICE_SEGMENT_SQL = _duration_sql("device_type, user_segment")
DURATION_BY_AGE_GROUP_SQL = _duration_sql("age_group", f"{duck.age_group()} AS age_group")
DURATION_BY_EVENT_AGE_GROUP_SQL = _duration_sql(
    "event_type, age_group", f"event_type, {duck.age_group()} AS age_group"
)
