"""Missing user and session ids, filled from other events of the same session or user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.scratch import stored


def with_repaired_identity(events: DataFrame, margin_minutes: int = 30) -> DataFrame:
    """`events` with ids filled where they are certain, and `user_filled` and `session_filled`.

    A row without a user gets the user of its session if that has exactly one. A
    row without a session then gets the session of its user that was going on at its
    time, give or take `margin_minutes`, unless there are several. Ids that are
    present never change. Only rows that lack an id are joined; sessions meet them
    day by day, so that a very active user is spread over many tasks.
    """
    names = events.columns
    users = events.where("session_id IS NOT NULL AND user_id IS NOT NULL").groupBy("session_id").agg(
        F.min("user_id").alias("only_user"), F.max("user_id").alias("other_user")).where("only_user = other_user").drop("other_user")
    lacks_user = F.col("user_id").isNull() & F.col("session_id").isNotNull()
    found = events.where(lacks_user).join(stored(users, "session-users"), "session_id", "left").withColumns(
        {"user_id": F.col("only_user"), "user_filled": F.col("only_user").isNotNull()})
    with_users = stored(events.where(~lacks_user).withColumn("user_filled", F.lit(False)).union(found.select(*names, "user_filled")), "events-with-users")

    margin = F.make_dt_interval(mins=F.lit(margin_minutes))
    spans = with_users.where("user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL").groupBy("user_id", "session_id").agg(
        (F.min("event_time") - margin).alias("begin"), (F.max("event_time") + margin).alias("end"))
    daily = spans.select("*", F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))).alias("day"))
    lacks_session = F.col("session_id").isNull() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    moments = with_users.where(lacks_session).select("user_id", "event_time", F.to_date("event_time").alias("day")).distinct()
    fitting = moments.join(daily, ["user_id", "day"]).where("event_time BETWEEN begin AND end").groupBy("user_id", "event_time").agg(
        F.min("session_id").alias("only_session"), F.count(F.lit(1)).alias("sessions")).where("sessions = 1").drop("sessions")
    placed = with_users.where(lacks_session).join(stored(fitting, "fitting-sessions"), ["user_id", "event_time"], "left").withColumns(
        {"session_id": F.col("only_session"), "session_filled": F.col("only_session").isNotNull()})
    return with_users.where(~lacks_session).withColumn("session_filled", F.lit(False)).union(placed.select(*names, "user_filled", "session_filled"))


REPAIR_EVENT_IDENTITY_SQL = """
WITH e AS (SELECT *, row_number() OVER () AS n FROM user_events),
u AS (SELECT session_id, min(user_id) AS u FROM e WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) = 1),
f AS (SELECT n, event_id, event_time, ingested_at, coalesce(user_id, u) AS user_id, e.session_id, user_id IS NULL AND u IS NOT NULL AS user_filled
      FROM e LEFT JOIN u ON e.session_id = u.session_id),
s AS (SELECT user_id, session_id, min(event_time) - INTERVAL 30 MINUTE AS a, max(event_time) + INTERVAL 30 MINUTE AS b
      FROM f WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
g AS (SELECT n, min(s.session_id) AS s FROM f JOIN s ON f.user_id = s.user_id AND f.event_time BETWEEN a AND b
      WHERE f.session_id IS NULL GROUP BY n HAVING count(*) = 1)
SELECT event_id, event_time, ingested_at, user_id, coalesce(session_id, s) AS session_id, user_filled, s IS NOT NULL AS session_filled
FROM f LEFT JOIN g USING (n)
"""
