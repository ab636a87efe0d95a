"""Sessions kept current from an event stream in which rows may arrive in any order and however late.

A late row can lengthen a session, join two sessions or open a new one, so a closed
session is never final. `SessionStore` therefore keeps one short row per session
instead of waiting for a watermark. A batch of events is first reduced to sessions of
its own; those are joined with the stored sessions of the days they reach, and only
these days are written anew.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import pct
from cartwheel.operators.sessions import sessionize
from cartwheel.plans import tables
from cartwheel.sources.scratch import scratch_path, stored
from cartwheel.streaming.jobs import event_stream_of, run_stream

SESSION = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, first_cart timestamp_ntz, purchased boolean"
STORED = f"{SESSION}, start_date date, version string"
DAY = "start_date date, version string, last_date date, cart_date date, cart_sessions long, abandoned_sessions long"


class SessionStore:
    """Sessions of all users and the daily cart figures, under one folder.

    * `sessions/<version>/` holds the sessions that one batch wrote, sorted by the day they start on;
    * `days/` says for each such day which version is current, on which day its last
      session ends, and its cart figures: a few rows for each day, whatever the
      number of events. Publishing it is the one step that makes a batch count.

    The published version names the last batch it holds, so a batch that a restarted
    stream delivers again changes nothing, and one that was stopped half-way is done
    anew into a folder of its own.
    """

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        self.spark, self.root, self.gap_minutes = spark, root.rstrip("/"), gap_minutes

    def _last_batch(self) -> int:
        return int(json.loads(tables.read_text(self.spark, f"{self.root}/current") or '{"batch": -1}')["batch"])

    def days(self) -> DataFrame:
        """`DAY`: one row per start day and day of the first cart event; the latter is null without any."""
        current = tables.read_text(self.spark, f"{self.root}/current")
        if not current:
            return self.spark.createDataFrame([], DAY)
        return self.spark.read.schema(DAY).parquet(f"{self.root}/days/{json.loads(current)['version']}")

    def _sessions(self, versions: dict[dt.date, str]) -> DataFrame:
        """The stored sessions that start on the given days."""
        if not versions:
            return self.spark.createDataFrame([], SESSION)
        paths = [f"{self.root}/sessions/{version}" for version in sorted(set(versions.values()))]
        rows = self.spark.read.schema(STORED).parquet(*paths).where(F.col("start_date").between(min(versions), max(versions)))
        current = self.spark.createDataFrame(list(versions.items()), "start_date date, version string")
        return rows.join(F.broadcast(current), ["start_date", "version"]).drop("start_date", "version")  # one row per calendar day

    def sessions(self) -> DataFrame:
        """All sessions as of the last batch."""
        return self._sessions({r.start_date: r.version for r in self.days().select("start_date", "version").distinct().collect()})

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Add a batch of events; rows without a user or a time belong to no session."""
        if batch_id <= self._last_batch():
            return
        kind = F.col("event_type")
        points = stored(
            events.where("user_id IS NOT NULL AND event_time IS NOT NULL").groupBy("user_id", "event_time").agg(
                F.min(F.when(kind == "add_to_cart", F.col("event_time"))).alias("first_cart"),
                F.coalesce(F.bool_or(is_purchase(kind)), F.lit(False)).alias("purchased")),
            "session-points")
        gap = F.make_dt_interval(mins=F.lit(self.gap_minutes))
        reached = points.select(F.explode(F.array(*[F.to_date(t) for t in (F.col("event_time") - gap, F.col("event_time") + gap)])).alias("day"))
        reached = {r.day for r in reached.distinct().collect()}  # calendar days
        if not reached:
            return
        days = self.days().collect()  # a few rows per calendar day
        old = {r.start_date: r.version for r in days if any(r.start_date <= d <= r.last_date for d in reached)}
        # A stored session takes part as a chain of points, each near enough to the next to keep it whole.
        step = F.when(F.col("session_end") > F.col("session_start"), F.sequence("session_start", "session_end", gap))
        chain = F.explode(F.array_distinct(F.concat(F.coalesce(step, F.array("session_start")), F.array("session_end")))).alias("event_time")
        known = self._sessions(old).select("user_id", chain, "first_cart", "purchased")
        merged = sessionize(
            points.unionByName(known).groupBy("user_id", "event_time").agg(F.min("first_cart").alias("first_cart"), F.bool_or("purchased").alias("purchased")),
            self.gap_minutes)
        sessions = merged.groupBy("user_id", "session_start").agg(
            F.max("event_time").alias("session_end"), F.min("first_cart").alias("first_cart"), F.bool_or("purchased").alias("purchased"))
        self._publish(sessions, days, old, batch_id)

    def _publish(self, sessions: DataFrame, days: list, replaced: dict[dt.date, str], batch_id: int) -> None:
        version = tables.new_version()
        path = f"{self.root}/sessions/{version}"
        dated = sessions.withColumns({"start_date": F.to_date("session_start"), "version": F.lit(version)})
        dated.repartitionByRange("start_date", "user_id").sortWithinPartitions("start_date").write.parquet(path)
        written = self.spark.read.schema(STORED).parquet(path)
        ends = F.max(F.to_date("session_end"))
        fresh = written.groupBy("start_date", F.to_date("first_cart").alias("cart_date")).agg(
            ends.alias("last_date"), F.count("first_cart").alias("cart_sessions"),
            F.count_if(F.col("first_cart").isNotNull() & ~F.col("purchased")).alias("abandoned_sessions"))
        # The last day of a start day holds for all its rows.
        last = fresh.groupBy("start_date").agg(F.max("last_date").alias("last_date"))
        fresh = fresh.drop("last_date").join(last, "start_date").withColumn("version", F.lit(version)).select(*[c.split()[0] for c in DAY.split(", ")])
        kept = self.spark.createDataFrame([r for r in days if r.start_date not in replaced], DAY)
        kept.union(fresh).coalesce(1).write.parquet(f"{self.root}/days/{version}")
        tables.write_text(self.spark, f"{self.root}/current", json.dumps({"version": version, "batch": batch_id}))

    def cart_abandonment(self) -> DataFrame:
        """Per day: sessions whose first cart event is on that day, and how many of them hold no purchase."""
        daily = self.days().where("cart_date IS NOT NULL").groupBy("cart_date").agg(
            F.sum("cart_sessions").alias("cart_sessions"), F.sum("abandoned_sessions").alias("abandoned_sessions"))
        return daily.withColumn("abandonment_pct", pct(F.col("abandoned_sessions"), F.col("cart_sessions")))


def start_session_store(events: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Feed a stream of events into the `SessionStore` under `root`."""
    return run_stream(events, lambda batch, batch_id: SessionStore(batch.sparkSession, root).merge(batch, batch_id), checkpoint, "append", available_now)


def streaming_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `user_events` to the end of its input; return the daily cart figures."""
    root = scratch_path(spark, "stream-carts")
    start_session_store(event_stream_of(spark, data_dir), f"{root}/store", f"{root}/checkpoint")
    return SessionStore(spark, f"{root}/store").cart_abandonment()


STREAMING_CART_ABANDONMENT_SQL = f"""
WITH e AS (SELECT user_id, event_time, bool_or(coalesce(event_type = 'add_to_cart', false)) AS cart, bool_or(coalesce(event_type = 'purchase', false)) AS bought
           FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f),
c AS (SELECT min(event_time) FILTER (WHERE cart)::DATE AS cart_date, bool_or(bought) AS bought FROM g GROUP BY user_id, sid),
d AS (SELECT cart_date, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT bought) AS abandoned_sessions FROM c WHERE cart_date IS NOT NULL GROUP BY 1)
SELECT *, {duck.pct("abandoned_sessions", "cart_sessions")} AS abandonment_pct FROM d
"""
