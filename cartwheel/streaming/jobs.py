"""Structured Streaming jobs over the event feed.

Events arrive as Parquet files in a folder, in ingestion order. Each job reads
them with the declared schema, keeps its progress and state in a checkpoint
folder, and writes through `foreachBatch` to a sink that is idempotent per
micro-batch id, so a restart (which may replay the last batch) never loses or
double-counts rows.

Lateness: a row counts when it was ingested at most two days after its event
time (read as UTC). The watermark on event time trails the latest event time
by three days, a day more than the lateness bound, so Spark never discards a
row that the explicit lateness rule accepts; it only bounds how long
de-duplication state and open windows are kept.

Jobs that count on-time first deliveries read a staged feed
(`stage_on_time_feed`) in which copies inside one micro-batch are already
resolved to the earliest delivery; copies in different batches are dropped
by Spark's watermarked de-duplication.

The functions taking (spark, data_dir) run a job over the `user_events` table
of that folder to the end of its input (`availableNow`) into a fresh folder
under the session's checkpoint folder and return the final table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.labels import FUNNEL_STAGES, is_purchase
from cartwheel.functions.numeric import money
from cartwheel.functions.time import instant_as_utc_ntz, lateness_micros, ntz_as_utc_instant
from cartwheel.operators import quality
from cartwheel.plans import tables
from cartwheel.plans.jobs import read_clean_table
from cartwheel.sources.scratch import scratch_path
from cartwheel.sources.tables import CLEAN_EVENT_COLUMNS, USER_EVENTS_SCHEMA, table_path

LATENESS_DAYS = 2
WATERMARK_DELAY = "3 days"
SESSION_GAP_MINUTES = 30
_DAY_MICROS = 86_400_000_000

#: Files, and writing tasks, of a staged micro-batch, at least; `feed_files` gives larger inputs more.
FEED_FILES = 16
#: Input bytes and rows for each file of a staged micro-batch, at most.
FEED_FILE_BYTES = 32 * 2**20
FEED_FILE_ROWS = 250_000


def read_event_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the event files of `source_dir` (oldest first) with the declared event schema."""
    reader = spark.readStream.schema(USER_EVENTS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def on_time(events: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows with an event time, ingested at most `lateness_days` after it; adds `et`, the event instant."""
    late = lateness_micros(F.col("ingested_at"), F.col("event_time"))
    return events.where(F.col("event_time").isNotNull() & (late <= lateness_days * _DAY_MICROS)).withColumn(
        "et", ntz_as_utc_instant(F.col("event_time"))
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Drop later deliveries of an event id, keeping de-duplication state for the watermark delay."""
    return events.withWatermark("et", WATERMARK_DELAY).dropDuplicatesWithinWatermark(["event_id"])


def feed_files(spark: SparkSession, source: str) -> int:
    """Files to stage a micro-batch in that may hold everything in `source`, a file or a folder.

    Rows count too, since a table that compresses well has few bytes for its rows.
    """
    rows = spark.read.schema(USER_EVENTS_SCHEMA).parquet(source).count()
    return max(FEED_FILES, math.ceil(tables.size(spark, source) / FEED_FILE_BYTES), math.ceil(rows / FEED_FILE_ROWS))


def stage_on_time_feed(events: DataFrame, feed_path: str, checkpoint: str, available_now: bool = True, files: int = FEED_FILES):
    """Write the on-time rows of each micro-batch, one row per event id, to `feed_path`.

    Spark's streaming de-duplication keeps whichever copy of an event it meets
    first inside a micro-batch. This step resolves copies inside each batch
    the way the batch ingest does (earliest `ingested_at`, ties by row
    content). Every batch becomes `files` files, dealt by event id and written by
    a task of its own each; a row without any value keeps each file from being left out.
    Choose `files` for the largest batch, so that no task has much to write. The aggregates read that many files per trigger, so they see one whole batch
    at a time, in ingestion order, and at most one copy per batch. A batch that a
    restart delivers again is already there.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{feed_path}/b{batch_id:012d}"
        if tables.exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            return
        file = F.pmod(F.xxhash64("event_id"), F.lit(files)).cast("int")
        first = quality.first_delivery(on_time(batch).drop("et")).withColumn("file", file)
        fill = batch.sparkSession.range(files).select(F.col("id").cast("int").alias("file"))
        dealt = first.unionByName(fill, allowMissingColumns=True).repartitionById(files, F.col("file"))
        dealt.write.mode("overwrite").partitionBy("file").parquet(folder)

    return run_stream(events, write, checkpoint, "append", available_now)


def read_on_time_feed(spark: SparkSession, feed_path: str, files: int = FEED_FILES) -> DataFrame:
    """Stream the staged on-time feed, one staged micro-batch per trigger; `files` as it was staged with."""
    return read_event_stream(spark, f"{feed_path}/*/*", max_files_per_trigger=files)


class UpsertLog:
    """A sink for update-mode aggregates: each micro-batch's changed rows in their own folder.

    Writing batch `n` always replaces folder `batch_id=n`, so a replayed batch
    overwrites itself. The table is the latest row per key over all batches.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(full).parquet(self.path)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_stream(query_df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool = True, trigger: str | None = None):
    writer = query_df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _empty_log(spark: SparkSession, path: str) -> None:
    """Make sure a sink folder exists even when the stream produced no batch."""
    tables.make_dirs(spark, path)


# --------------------------------------------------------------------------- daily event counts

DAILY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def daily_event_counts_stream(events: DataFrame) -> DataFrame:
    """Running counts per (event date, event type as stored) of on-time first deliveries."""
    counted = first_deliveries(on_time(events))
    return counted.groupBy(F.to_date("event_time").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def start_daily_event_counts(events: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    log = UpsertLog(sink_path, ["event_date", "event_type"])
    return run_stream(daily_event_counts_stream(events), log.write, checkpoint, "update", available_now)


# --------------------------------------------------------------------------- hourly revenue

HOURLY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def _hours(window: Column, purchases: Column, revenue: Column) -> list[Column]:
    return [
        instant_as_utc_ntz(window["start"]).alias("window_start"),
        purchases.alias("purchases"),
        money(F.coalesce(revenue, F.lit(0))).alias("revenue"),
    ]


def hourly_revenue_stream(events: DataFrame) -> DataFrame:
    """Purchases and revenue per event-time hour of on-time first deliveries."""
    counted = first_deliveries(on_time(events)).where(is_purchase(F.col("event_type")))
    grouped = counted.groupBy(F.window("et", "1 hour")).agg(F.count(F.lit(1)).alias("purchases"), F.sum("sales_amount").alias("revenue"))
    return grouped.select(*_hours(F.col("window"), F.col("purchases"), F.col("revenue")))


def start_hourly_revenue(events: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Append each hour once it is finished, that is when the watermark has passed its end."""
    return run_stream(
        hourly_revenue_stream(events),
        lambda df, batch_id: df.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}"),
        checkpoint,
        "append",
        available_now,
    )


def finished_hours(spark: SparkSession, sink_path: str) -> DataFrame:
    """Hours that no later row can change."""
    return spark.read.schema(HOURLY_REVENUE_SCHEMA).parquet(sink_path).select(*HOURLY_REVENUE_SCHEMA.fieldNames())


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours still open in the job's state, as far as they have come."""
    state = spark.read.format("statestore").load(checkpoint)
    value = F.col("value")
    purchases, revenue = (value[f] for f in state.schema["value"].dataType.fieldNames()[:2])  # the aggregates' buffers, in order
    return state.select(*_hours(F.col("key")["window"], purchases, revenue))


def all_hours(spark: SparkSession, sink_path: str, checkpoint: str) -> DataFrame:
    """Finished hours and those still open."""
    return finished_hours(spark, sink_path).unionByName(open_hours(spark, checkpoint))


# --------------------------------------------------------------------------- funnel users

FUNNEL_USERS_SCHEMA = T.StructType(
    [T.StructField("event_type", T.StringType()), T.StructField("users", T.LongType())]
)


def funnel_users_stream(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Running distinct users per funnel stage; any lateness is accepted, so state keeps every pair."""
    pairs = (
        events.where(F.col("event_type").isin(*stages) & F.col("user_id").isNotNull())
        .select("event_type", "user_id")
        .dropDuplicates(["event_type", "user_id"])
    )
    return pairs.groupBy("event_type").agg(F.count(F.lit(1)).alias("users"))


def start_funnel_users(events: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    log = UpsertLog(sink_path, ["event_type"])
    return run_stream(funnel_users_stream(events), log.write, checkpoint, "update", available_now)


# --------------------------------------------------------------------------- session windows

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
    ]
)


def session_windows_stream(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per-user session windows over on-time first deliveries; a gap of more than `gap_minutes` closes one."""
    counted = first_deliveries(on_time(events)).where(F.col("user_id").isNotNull())
    grouped = counted.groupBy("user_id", F.session_window("et", f"{gap_minutes} minutes").alias("s"))
    return grouped.agg(F.count(F.lit(1)).alias("events")).select(
        "user_id", *_session_bounds(F.col("s"), gap_minutes), "events"
    )


def _session_bounds(window, gap_minutes: int):
    """Session start and last event time from a session window, whose end is the last event plus the gap."""
    end = instant_as_utc_ntz(window["end"])
    return [
        instant_as_utc_ntz(window["start"]).alias("session_start"),
        F.timestamp_add("MINUTE", F.lit(-gap_minutes), end).alias("session_end"),
    ]


def start_session_windows(events: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Append each session once it closes (the watermark passed its end)."""
    return run_stream(
        session_windows_stream(events),
        lambda df, batch_id: df.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}"),
        checkpoint,
        "append",
        available_now,
    )


def open_sessions(spark: SparkSession, checkpoint: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions still open in the job's state, read with Spark's state data source.

    Each state row holds the grouping key, the session window and the count's
    aggregation buffer (its last field).
    """
    state = spark.read.format("statestore").load(checkpoint)
    fields = state.schema["value"].dataType.fieldNames()
    v = F.col("value")
    return state.select(
        v["user_id"].alias("user_id"),
        *_session_bounds(v[fields[1]], gap_minutes),
        v[fields[-1]].cast("bigint").alias("events"),
    )


def all_sessions(spark: SparkSession, sink_path: str, checkpoint: str) -> DataFrame:
    """Closed sessions from the sink plus the sessions still open in state."""
    closed = spark.read.schema(SESSION_SCHEMA).parquet(sink_path).select(*SESSION_SCHEMA.fieldNames())
    return closed.unionByName(open_sessions(spark, checkpoint).select(*SESSION_SCHEMA.fieldNames()))


# --------------------------------------------------------------------------- incremental ingest


def ingest_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str) -> None:
    """Ingest one micro-batch: quarantine bad rows, append event ids not yet in the clean table.

    An event id counts once whatever date its copies carry, so redeliveries are
    recognised by an anti-join with all event ids of the clean table, the only
    column read from it. A replayed batch finds its rows already present and
    appends nothing twice; the quarantine folder of a batch is overwritten.
    """
    spark = batch.sparkSession
    quality.quarantined_rows(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    fresh = quality.clean_events(batch)
    if tables.exists(spark, clean_path):
        fresh = fresh.join(read_clean_table(spark, clean_path).select("event_id"), "event_id", "left_anti")
    # Rows arrive spread by event id; regroup them by date so each date folder
    # gets a few files rather than one per task.
    fresh = fresh.select(*CLEAN_EVENT_COLUMNS).hint("rebalance", "event_date")
    fresh.write.mode("append").partitionBy("event_date").parquet(clean_path)


def start_incremental_ingest(
    events: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
):
    return run_stream(
        events,
        lambda df, batch_id: ingest_batch(df, batch_id, clean_path, quarantine_path),
        checkpoint,
        "append",
        available_now,
    )


# --------------------------------------------------------------------------- named runs over a data folder


def event_stream_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole event table as a stream, be it one file or a folder of part files."""
    folder = f"{data_dir.rstrip('/')}/user_events.parquet"
    if tables.is_folder(spark, folder):
        return read_event_stream(spark, folder)
    return read_event_stream(spark, data_dir, "user_events.parquet")


def incremental_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-ingest")
    start_incremental_ingest(event_stream_of(spark, data_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    return read_clean_table(spark, f"{root}/clean")


def _staged(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    files = feed_files(spark, table_path(data_dir, "user_events"))
    stage_on_time_feed(event_stream_of(spark, data_dir), f"{root}/feed", f"{root}/feed-checkpoint", files=files)
    tables.make_dirs(spark, f"{root}/feed")
    return read_on_time_feed(spark, f"{root}/feed", files)


def streaming_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-daily")
    start_daily_event_counts(_staged(spark, data_dir, root), f"{root}/sink", f"{root}/checkpoint")
    _empty_log(spark, f"{root}/sink")
    return UpsertLog(f"{root}/sink", ["event_date", "event_type"]).read(spark, DAILY_COUNT_SCHEMA)


def streaming_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-hourly")
    start_hourly_revenue(_staged(spark, data_dir, root), f"{root}/sink", f"{root}/checkpoint")
    _empty_log(spark, f"{root}/sink")
    return all_hours(spark, f"{root}/sink", f"{root}/checkpoint")


def streaming_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-funnel")
    start_funnel_users(event_stream_of(spark, data_dir), f"{root}/sink", f"{root}/checkpoint")
    _empty_log(spark, f"{root}/sink")
    return UpsertLog(f"{root}/sink", ["event_type"]).read(spark, FUNNEL_USERS_SCHEMA)


def streaming_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-sessions")
    start_session_windows(_staged(spark, data_dir, root), f"{root}/sink", f"{root}/checkpoint")
    _empty_log(spark, f"{root}/sink")
    return all_sessions(spark, f"{root}/sink", f"{root}/checkpoint")


# --------------------------------------------------------------------------- final tables stated in SQL

_ON_TIME_SQL = """
WITH t AS (SELECT * FROM user_events
           WHERE event_time IS NOT NULL AND epoch_us(ingested_at) - epoch_us(event_time) <= 2 * 86400000000),
f AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, TIE_BREAK) AS rn FROM t) WHERE rn = 1)
""".replace(
    "TIE_BREAK",
    ", ".join(f"{f.name} NULLS FIRST" for f in USER_EVENTS_SCHEMA.fields if f.name not in ("event_id", "ingested_at")),
)

STREAMING_DAILY_EVENT_COUNTS_SQL = _ON_TIME_SQL + """
SELECT event_time::DATE AS event_date, event_type, count(*) AS events FROM f GROUP BY 1, 2
"""

STREAMING_HOURLY_REVENUE_SQL = _ON_TIME_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS purchases,
       coalesce(sum(sales_amount), 0)::DECIMAL(38,2) AS revenue
FROM f WHERE event_type = 'purchase' GROUP BY 1
"""

STREAMING_FUNNEL_USERS_SQL = """
SELECT event_type, count(DISTINCT user_id) AS users FROM user_events
WHERE event_type IN ('login', 'view_product', 'add_to_cart', 'checkout', 'purchase') AND user_id IS NOT NULL
GROUP BY event_type
"""

STREAMING_SESSION_WINDOWS_SQL = _ON_TIME_SQL + """
, s AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                        OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
        FROM f WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM g GROUP BY user_id, sid
"""


def _clean_sql() -> str:
    from cartwheel.operators.quality import INGEST_USER_EVENTS_SQL

    return INGEST_USER_EVENTS_SQL


INCREMENTAL_EVENT_INGEST_SQL = _clean_sql()
