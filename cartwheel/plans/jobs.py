"""Jobs that write tables: ingest, erasure, incremental daily KPIs, profile store, and the batch run.

Each job takes its input DataFrame(s) and output folders as arguments. The
functions at the bottom taking (spark, data_dir) run a job over the tables in
`data_dir`, into a fresh folder under the session's checkpoint folder, and
return the table it wrote.
"""

from __future__ import annotations

import json
import secrets
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import money
from cartwheel.operators import identity, profiles, pseudonyms, quality, spelling
from cartwheel.plans import tables
from cartwheel.sources.scratch import scratch_path, stored
from cartwheel.sources.tables import (
    CLEAN_EVENT_COLUMNS,
    USER_EVENTS_SCHEMA,
    read_profile_updates,
    read_user_events,
)

# --------------------------------------------------------------------------- ingest


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str


def write_clean_table(clean: DataFrame, path: str, only_present_dates: bool = False) -> None:
    """Write clean events partitioned by event_date.

    A full ingest replaces the whole table (a date that no longer has valid rows
    disappears); with `only_present_dates` only the dates present in `clean`
    are replaced and all other dates are left alone. The rebalance hint lets
    adaptive execution split a very large day into several files and merge
    small days, instead of one task per date.
    """
    writer = clean.hint("rebalance", "event_date").write.mode("overwrite")
    if only_present_dates:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path)


def ingest_events(raw: DataFrame, clean_path: str, quarantine_path: str) -> IngestResult:
    """Validate raw events, quarantine bad rows with a reason, keep each event id's earliest delivery.

    Rerunning on the same input overwrites the same partitions with the same
    rows, so the job is idempotent.
    """
    quarantine = quality.quarantined_rows(raw).withColumn("quarantined_on", F.to_date("ingested_at"))
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    write_clean_table(quality.first_delivery_of_few_copies(quality.valid_rows(raw)), clean_path)
    return IngestResult(clean_path, quarantine_path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*USER_EVENTS_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*CLEAN_EVENT_COLUMNS)


# --------------------------------------------------------------------------- erasure


def erase_users(spark: SparkSession, clean_path: str, updates: DataFrame, report_path: str) -> DataFrame:
    """Delete every row of erased users from the clean table and report removed rows per user.

    The report adds up over all runs. Each run that removes rows writes a folder
    under `report_path` named after the rows it removes, so repeating a run that
    stopped before the removal replaces its figures instead of adding them again.

    Only the event dates that hold an erased user's rows are rewritten. Their kept
    rows are first written to a folder of their own, and a note beside the table
    says so; then the dates are replaced. A run that finds such a note finishes the
    replacement from the kept rows before it does anything else, so a stop at any
    point loses nothing. A rerun finds nothing to remove and changes nothing.
    """
    _finish_erasure(spark, clean_path)
    clean = read_clean_table(spark, clean_path)
    erased = stored(profiles.erased_users(updates), "erased-users")
    hit = clean.join(erased, "user_id", "left_semi").groupBy("user_id", "event_date")
    removed = stored(hit.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("event_id")).alias("rows")), "erased-rows")
    rows = removed.agg(F.bit_xor("rows").alias("rows")).first().rows
    if rows is None:
        return read_erasure_report(spark, report_path)
    report = removed.groupBy("user_id").agg(F.sum("n").alias("removed_rows"))
    report.write.mode("overwrite").parquet(f"{report_path}/rows={rows}")
    dates = removed.select("event_date").distinct()
    kept_path = scratch_path(spark, "kept-rows")
    clean.join(dates, "event_date", "left_semi").join(erased, "user_id", "left_anti").select(*CLEAN_EVENT_COLUMNS).write.parquet(kept_path)
    kept = read_clean_table(spark, kept_path)
    emptied = dates.join(kept.select("event_date").distinct(), "event_date", "left_anti")
    note = {"kept": kept_path, "emptied": [str(r.event_date) for r in emptied.collect()]}
    tables.write_text(spark, f"{clean_path}/{ERASURE_NOTE}", json.dumps(note))
    _finish_erasure(spark, clean_path)
    return read_erasure_report(spark, report_path)


#: Where a running erasure says which rows replace which dates; readers of the table skip names with an underscore.
ERASURE_NOTE = "_erasure"


def _finish_erasure(spark: SparkSession, clean_path: str) -> None:
    """Replace the dates of an erasure whose kept rows are written; doing it again gives the same table."""
    note = json.loads(tables.read_text(spark, f"{clean_path}/{ERASURE_NOTE}") or "{}")
    if not note:
        return
    kept = read_clean_table(spark, note["kept"])
    write_clean_table(kept, clean_path, only_present_dates=True)
    for date in note["emptied"]:  # a dynamic overwrite leaves dates without rows alone
        kept.limit(0).drop("event_date").coalesce(1).write.mode("overwrite").parquet(f"{clean_path}/event_date={date}")
    tables.write_text(spark, f"{clean_path}/{ERASURE_NOTE}", "{}")


def read_erasure_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Rows removed per erased user over all runs."""
    tables.make_dirs(spark, report_path)
    runs = spark.read.schema("user_id long, removed_rows long").parquet(report_path)
    return runs.groupBy("user_id").agg(F.sum("removed_rows").alias("removed_rows"))


# --------------------------------------------------------------------------- incremental daily KPIs


class DailyKpiStore:
    """The daily KPI table, kept current by merging event batches.

    State lives in three folders under `root`:

    * `batches/batch=<id>` per-day additive figures of each batch (events,
      purchases, revenue) and its distinct (day, user) and (day, session) pairs,
      so distinct counts stay exact when a user appears in several batches.
      Rows are sorted by day within each file, so reading the touched days
      skips the row groups of other days without a folder per day;
    * `commits/<id>` written after a batch's figures, marking it complete, and
      `published/<id>` written once its days are in the daily table;
    * `daily/` the published table: one row per day, so it is small whatever
      the event volume. Each publish writes a new version (kept days of the
      current version plus the recomputed touched days) and then moves the
      `_current` pointer, so readers never see a half-written table.

    A batch is identified by the caller (for instance its ingestion range), so
    a restarted job skips committed batches and redoes an interrupted one,
    overwriting its own folder. Every merge also publishes the days of committed
    batches that a stop kept from being published. Publishing recomputes the touched days from all
    committed batches, so it never double counts and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[str]:
        return tables.list_names(self.spark, f"{self.root}/commits")

    def merge(self, batch_id: str, events: DataFrame) -> None:
        if batch_id not in self.committed():
            self._commit(batch_id, events)
        self._publish_pending()

    def _publish_pending(self) -> None:
        """Publish the days of every committed batch that is not yet published."""
        pending = sorted(set(self.committed()) - set(tables.list_names(self.spark, f"{self.root}/published")))
        self.publish(sorted({date for b in pending for date in self._dates(b)}))
        for b in pending:
            tables.write_text(self.spark, f"{self.root}/published/{b}", "")

    def _dates(self, batch_id: str) -> list[str]:
        return json.loads(tables.read_text(self.spark, f"{self.root}/commits/{batch_id}"))["dates"]

    def _commit(self, batch_id: str, events: DataFrame) -> None:
        """Store the figures of one batch."""
        timed = events.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
        purchase = is_purchase(F.col("event_type"))
        additive = timed.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(purchase).alias("purchases"),
            F.sum(F.when(purchase, F.col("sales_amount"))).alias("revenue"),
        ).select("event_date", F.lit("totals").alias("kind"), F.lit(None).cast("string").alias("member"),
                 "events", "purchases", "revenue")
        members = timed.select(
            "event_date",
            F.explode(
                F.array(
                    F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("member")),
                    F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("member")),
                )
            ).alias("m"),
        ).select("event_date", "m.kind", "m.member").where(F.col("member").isNotNull()).distinct()
        members = members.select(
            "event_date", "kind", "member",
            F.lit(None).cast("bigint").alias("events"),
            F.lit(None).cast("bigint").alias("purchases"),
            F.lit(None).cast("decimal(28,2)").alias("revenue"),
        )
        rows = additive.unionByName(members)
        rows.sortWithinPartitions("event_date").write.mode("overwrite").parquet(f"{self.root}/batches/batch={batch_id}")
        touched = [str(r.event_date) for r in additive.select("event_date").distinct().collect()]
        tables.write_text(self.spark, f"{self.root}/commits/{batch_id}", json.dumps({"dates": touched}))

    def publish(self, dates: list[str]) -> None:
        """Recompute the given days from every committed batch and replace them in the daily table."""
        if not dates:
            return
        committed = self.committed()
        paths = [f"{self.root}/batches/batch={b}" for b in committed]
        rows = self.spark.read.option("basePath", f"{self.root}/batches").parquet(*paths) if paths else None
        if rows is None:
            return
        touched = F.col("event_date").isin(*[F.lit(d).cast("date") for d in dates])
        rows = rows.where(touched)
        daily = rows.groupBy("event_date").agg(
            F.sum("events").cast("bigint").alias("events"),
            F.count_distinct(F.when(F.col("kind") == "user", F.col("member"))).alias("users"),
            F.count_distinct(F.when(F.col("kind") == "session", F.col("member"))).alias("sessions"),
            F.sum("purchases").cast("bigint").alias("purchases"),
            money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        )
        current = tables.current_version(self.spark, f"{self.root}/daily")
        if current is not None:
            daily = self.spark.read.parquet(current).where(~touched).unionByName(daily)
        tables.publish_version(self.spark, f"{self.root}/daily", daily)

    def republish_all(self) -> None:
        """Recompute every day touched by a committed batch."""
        self.publish(sorted({date for b in self.committed() for date in self._dates(b)}))

    def table(self) -> DataFrame:
        return self.spark.read.parquet(tables.current_version(self.spark, f"{self.root}/daily")).select(
            "event_date", "events", "users", "sessions", "purchases", "revenue"
        )


def ingestion_batches(events: DataFrame, batches: int) -> list[tuple[str, DataFrame]]:
    """Split events into consecutive ingestion-time ranges of roughly equal size.

    Only `batches - 1` cut points travel to the driver (approximate quantiles
    of the ingestion time); each batch is a filter on the same table.
    """
    micros = F.unix_micros("ingested_at")
    probs = [i / batches for i in range(1, batches)]
    cuts = events.select(micros.alias("m")).approxQuantile("m", probs, 0.001) if probs else []
    cuts = sorted(set(int(c) for c in cuts))
    bounds = [None, *cuts, None]
    out = []
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        out.append((f"{i:06d}-{lo or 0}", events.where(cond)))
    return out


# --------------------------------------------------------------------------- profile store


class ProfileStore:
    """The current-profile table, kept by merging batches of change records.

    The stored state holds the latest record of every user, deletes included
    (as tombstones), so an older record arriving late cannot bring an erased
    profile back and merging batches in any order gives the same state. Each
    merge publishes a new version; merging the same batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def state(self) -> DataFrame | None:
        path = tables.current_version(self.spark, self.root)
        return self.spark.read.parquet(path) if path else None

    def merge(self, updates: DataFrame) -> None:
        state = self.state()
        merged = updates if state is None else state.unionByName(updates.select(*state.columns))
        tables.publish_version(self.spark, self.root, profiles.latest_record(merged))

    def current(self) -> DataFrame:
        state = self.state()
        return state.where(F.col("op") != F.lit(profiles.DELETE)).select(
            "user_id", "updated_at", *profiles.PROFILE_COLUMNS
        )


# --------------------------------------------------------------------------- named runs over a data folder


def ingest_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest over `user_events` and return the clean table it wrote."""
    root = scratch_path(spark, "ingest")
    result = ingest_events(read_user_events(spark, data_dir), f"{root}/clean", f"{root}/quarantine")
    return read_clean_table(spark, result.clean_path)


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then erase users whose profile was deleted; return the remaining clean table."""
    root = scratch_path(spark, "erase")
    ingest_events(read_user_events(spark, data_dir), f"{root}/clean", f"{root}/quarantine")
    erase_users(spark, f"{root}/clean", read_profile_updates(spark, data_dir), f"{root}/removed")
    return read_clean_table(spark, f"{root}/clean")


def daily_kpi_incremental_merge(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge `user_events` into the daily KPI table in ingestion-time batches; return the table."""
    store = DailyKpiStore(spark, scratch_path(spark, "daily-kpi"))
    for batch_id, batch in ingestion_batches(read_user_events(spark, data_dir), batches):
        store.merge(batch_id, batch)
    return store.table()


def current_user_profiles(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Merge the profile change records into the current-profile table in batches; return it."""
    updates = read_profile_updates(spark, data_dir)
    store = ProfileStore(spark, scratch_path(spark, "profiles"))
    micros = F.unix_micros("received_at")
    cuts = updates.select(micros.alias("m")).approxQuantile("m", [i / batches for i in range(1, batches)], 0.001)
    bounds = [None, *sorted(set(int(c) for c in cuts)), None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        store.merge(updates.where(cond))
    return store.current()


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned profile history table and return it."""
    path = scratch_path(spark, "profile-history")
    profiles.user_profile_history(read_profile_updates(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def standardise_labels(events: DataFrame, table_path: str, labels_path: str) -> DataFrame:
    """Write `events` with one spelling per label to `table_path` and every spelling with its rows to `labels_path`."""
    spelling.standard_labels(events).write.mode("overwrite").parquet(labels_path)
    labels = events.sparkSession.read.parquet(labels_path)
    spelling.with_standard_labels(events, labels).write.mode("overwrite").parquet(table_path)
    return labels


def standardise_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `user_events` with standard labels; return every stored spelling and what stands for it."""
    root = scratch_path(spark, "labels")
    return standardise_labels(read_user_events(spark, data_dir), f"{root}/user_events", f"{root}/labels")


def repair_event_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `user_events` with missing user and session ids filled where they are certain; return the ids of every row."""
    path = scratch_path(spark, "repaired-events")
    identity.with_repaired_identity(read_user_events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("event_id", "event_time", "ingested_at", "user_id", "session_id", "user_filled", "session_filled")


def pseudonymised_event_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write `user_events` for outside readers and return it. Without a `secret` each export has pseudonyms of its own."""
    path = scratch_path(spark, "event-export")
    pseudonyms.pseudonymised_events(read_user_events(spark, data_dir), secret or secrets.token_hex(32)).write.parquet(path)
    return spark.read.parquet(path)


def run_all_analyses(spark: SparkSession, data_dir: str, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Run every analysis over the tables in `data_dir` and write each result as its own table.

    Analyses run as concurrent Spark jobs from a small thread pool; Spark's
    scheduler shares the executors between them. Returns one row per analysis:
    its name, the folder written and the rows in it.
    """
    from cartwheel.plans import queries as q

    names = [
        n for n in dir(q)
        if not n.startswith("_") and callable(getattr(q, n)) and getattr(getattr(q, n), "__module__", "") == q.__name__
    ]

    def run(name: str) -> tuple[str, str, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        getattr(q, name)(spark, data_dir).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(run, names))
    return spark.createDataFrame(done, "analysis string, path string, rows bigint")


def analytics_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every analysis into a fresh folder; return the list of tables written."""
    return run_all_analyses(spark, data_dir, scratch_path(spark, "batch-run"))


def _daily_kpi_sql() -> str:
    from cartwheel.operators.timeseries import DAILY_KPI_SUMMARY_SQL

    return DAILY_KPI_SUMMARY_SQL


# The merged table equals the daily summary computed over the whole table at once.
DAILY_KPI_INCREMENTAL_MERGE_SQL = _daily_kpi_sql()
