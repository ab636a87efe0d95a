"""Laws of the table-writing jobs and the streaming jobs: idempotent reruns, batch-order
independence, restarts, and agreement between streaming and batch results."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import profiles, quality, timeseries
from cartwheel.plans import jobs
from cartwheel.sources.tables import read_profile_updates, read_user_events
from cartwheel.streaming import jobs as streams
from tests.helpers import assert_same_rows, made_up_events


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _staged_feed(spark, events, folder, pieces=4):
    """Write the events as several files in ingestion order, as a landing folder would hold them."""
    micros = F.unix_micros("ingested_at")
    cuts = events.select(micros.alias("m")).approxQuantile("m", [i / pieces for i in range(1, pieces)], 0.0)
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        events.where(cond).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(pieces)]


def test_ingest_laws(spark, sf001, scratch):
    raw = read_user_events(spark, sf001)
    jobs.ingest_events(raw, f"{scratch}/clean", f"{scratch}/q")
    first = _rows(jobs.read_clean_table(spark, f"{scratch}/clean"))
    jobs.ingest_events(raw, f"{scratch}/clean", f"{scratch}/q")
    again = jobs.read_clean_table(spark, f"{scratch}/clean")
    assert _rows(again) == first
    assert again.select("event_id").distinct().count() == again.count()
    quarantined = spark.read.parquet(f"{scratch}/q")
    valid = quality.valid_rows(raw).count()
    assert quarantined.count() + valid == raw.count()


def test_erase_laws(spark, odd, scratch):
    raw = read_user_events(spark, odd)
    updates = read_profile_updates(spark, odd)
    jobs.ingest_events(raw, f"{scratch}/clean", f"{scratch}/q")
    before = jobs.read_clean_table(spark, f"{scratch}/clean")
    before_rows = _rows(before)
    erased = {r.user_id for r in profiles.erased_users(updates).collect()}
    report = jobs.erase_users(spark, f"{scratch}/clean", updates, f"{scratch}/removed")
    after = jobs.read_clean_table(spark, f"{scratch}/clean")
    after_rows = _rows(after)
    assert not [r for r in after_rows if r[1] in erased]
    assert after_rows == [r for r in before_rows if r[1] not in erased]
    assert sum(r.removed_rows for r in report.collect()) == len(before_rows) - len(after_rows)
    again = jobs.erase_users(spark, f"{scratch}/clean", updates, f"{scratch}/removed")
    assert sum(r.removed_rows for r in again.collect()) == len(before_rows) - len(after_rows)
    assert _rows(jobs.read_clean_table(spark, f"{scratch}/clean")) == after_rows


def test_daily_kpi_merge_equals_summary_in_any_batching(spark, odd, scratch):
    events = read_user_events(spark, odd)
    expected = _rows(timeseries.daily_kpi_summary(events))
    for n, order in ((1, 1), (3, 1), (5, -1)):
        store = jobs.DailyKpiStore(spark, f"{scratch}/kpi-{n}")
        batches = jobs.ingestion_batches(events, n)[::order]
        for batch_id, batch in batches:
            store.merge(batch_id, batch)
        assert _rows(store.table()) == expected
    # A restart that replays every batch changes nothing.
    for batch_id, batch in jobs.ingestion_batches(events, 5):
        store.merge(batch_id, batch)
    assert _rows(store.table()) == expected


def test_daily_kpi_replay_publishes_what_a_stop_left_out(spark, odd, scratch, monkeypatch):
    events = read_user_events(spark, odd)
    batches = jobs.ingestion_batches(events, 2)
    store = jobs.DailyKpiStore(spark, f"{scratch}/kpi")

    def stop(dates):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(store, "publish", stop)
        with pytest.raises(InterruptedError):
            store.merge(*batches[0])
    for batch in batches:
        store.merge(*batch)
    assert _rows(store.table()) == _rows(timeseries.daily_kpi_summary(events))


def test_redelivery_with_another_date_adds_no_row(spark, odd, scratch):
    first = quality.valid_rows(read_user_events(spark, odd)).where("event_time IS NOT NULL").limit(20)
    later = first.withColumn("event_time", F.expr("event_time - INTERVAL 1 DAY"))
    for n, batch in enumerate((first, later)):
        streams.ingest_batch(batch, n, f"{scratch}/clean", f"{scratch}/q")
    got = jobs.read_clean_table(spark, f"{scratch}/clean")
    assert _rows(got) == _rows(quality.clean_events(first))


def test_hot_user_is_split_in_the_as_of_join(spark, odd):
    """Made-up events: one user has nearly all of them."""
    updates = read_profile_updates(spark, odd)
    user = updates.where("user_id IS NOT NULL").first().user_id
    events = spark.range(0, 60_000, 1, 8).select(
        F.col("id").cast("string").alias("event_id"), F.when(F.col("id") % 50 > 0, user).otherwise(F.col("id")).alias("user_id"),
        F.lit("2024-06-01").cast("timestamp_ntz").alias("event_time"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = profiles.events_with_profile_asof(events, updates)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_profile_store_order_and_rerun(spark, odd, scratch):
    updates = read_profile_updates(spark, odd)
    expected = _rows(profiles.current_user_profiles(updates))
    parts = updates.randomSplit([1.0, 1.0, 1.0], seed=7)
    for name, order in (("fwd", parts), ("rev", parts[::-1])):
        store = jobs.ProfileStore(spark, f"{scratch}/{name}")
        for p in order:
            store.merge(p)
        assert _rows(store.current()) == expected
    store.merge(parts[0])
    assert _rows(store.current()) == expected


def test_incremental_ingest_matches_batch_and_survives_restart(spark, odd, scratch):
    raw = read_user_events(spark, odd)
    feed = f"{scratch}/feed"
    parts = _staged_feed(spark, raw, feed)
    clean, q, ckpt = f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ckpt"
    # First run sees half the files, then the job stops; the restart picks up the rest.
    source = spark.readStream.schema(raw.schema).parquet(f"{feed}/part00[01]")
    streams.start_incremental_ingest(source, clean, q, ckpt)
    rest = spark.readStream.schema(raw.schema).parquet(f"{feed}/part*")
    streams.start_incremental_ingest(rest, clean, q, f"{scratch}/ckpt2")
    got = jobs.read_clean_table(spark, clean)
    assert got.select("event_id").distinct().count() == got.count()
    expected = quality.clean_events(raw)
    assert sorted(r.event_id for r in got.select("event_id").collect()) == sorted(
        r.event_id for r in expected.select("event_id").collect()
    )
    assert len(parts) == 4


def test_streaming_counts_restart(spark, sf001, scratch):
    raw = read_user_events(spark, sf001)
    feed = f"{scratch}/feed"
    _staged_feed(spark, raw, feed)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    q = streams.start_daily_event_counts(streams.read_event_stream(spark, feed + "/*", max_files_per_trigger=1), sink, ckpt)
    assert q.lastProgress is not None
    # Rerunning on the same checkpoint with nothing new must not change the result.
    streams.start_daily_event_counts(streams.read_event_stream(spark, feed + "/*", max_files_per_trigger=1), sink, ckpt)
    got = streams.UpsertLog(sink, ["event_date", "event_type"]).read(spark, streams.DAILY_COUNT_SCHEMA)
    on_time = streams.on_time(raw)
    first = quality.first_delivery(on_time.drop("et"))
    expected = first.groupBy(F.to_date("event_time").alias("event_date"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    assert _rows(got) == _rows(expected)


def test_erase_empties_a_whole_date(spark, scratch):
    # Made-up rows for the test: user 2 is the only user on 2024-01-02 and is erased.
    from cartwheel.sources.tables import USER_EVENTS_SCHEMA, USER_PROFILE_UPDATES_SCHEMA
    import datetime as dt

    def ev(eid, uid, day):
        row = {f.name: None for f in USER_EVENTS_SCHEMA.fields}
        row.update(event_id=eid, user_id=uid, event_time=dt.datetime(2024, 1, day, 10), event_type="login",
                   ingested_at=dt.datetime(2024, 1, day, 11))
        return tuple(row[f.name] for f in USER_EVENTS_SCHEMA.fields)

    raw = spark.createDataFrame([ev("a", 1, 1), ev("b", 2, 2), ev("c", 1, 2)], USER_EVENTS_SCHEMA)
    raw = raw.where(F.col("event_id") != "c")
    upd = {f.name: None for f in USER_PROFILE_UPDATES_SCHEMA.fields}
    upd.update(user_id=2, updated_at=dt.datetime(2024, 2, 1), op="delete", received_at=dt.datetime(2024, 2, 1))
    updates = spark.createDataFrame([tuple(upd[f.name] for f in USER_PROFILE_UPDATES_SCHEMA.fields)],
                                    USER_PROFILE_UPDATES_SCHEMA)
    jobs.ingest_events(raw, f"{scratch}/clean", f"{scratch}/q")
    jobs.erase_users(spark, f"{scratch}/clean", updates, f"{scratch}/removed")
    left = jobs.read_clean_table(spark, f"{scratch}/clean").collect()
    assert [r.event_id for r in left] == ["a"]


def test_staged_streams_over_three_files_with_a_restart(spark, odd, scratch):
    raw = read_user_events(spark, odd)
    _staged_feed(spark, raw, f"{scratch}/landing", pieces=4)
    names = ("feed", "feed-checkpoint", "hours", "hours-checkpoint")
    feed, feed_checkpoint, hours, checkpoint = (f"{scratch}/{n}" for n in names)

    def run(pattern):
        streams.stage_on_time_feed(streams.read_event_stream(spark, f"{scratch}/landing/{pattern}", max_files_per_trigger=1), feed, feed_checkpoint, files=3)
        streams.start_hourly_revenue(streams.read_on_time_feed(spark, feed, files=3), hours, checkpoint)

    run("part00[01]")
    early = set(_rows(streams.finished_hours(spark, hours)))
    run("part*")
    finished = _rows(streams.finished_hours(spark, hours))
    assert early and early < set(finished) and len({r[0] for r in finished}) == len(finished)
    assert not streams.open_hours(spark, checkpoint).isEmpty()
    assert_same_rows(streams.all_hours(spark, hours, checkpoint), odd, streams.STREAMING_HOURLY_REVENUE_SQL)
    files = spark.read.parquet(f"{feed}/b000000000000").inputFiles()
    assert len(files) == 3


@pytest.mark.parametrize("stop_at", ["report", "note", "dates", "end"])
def test_erasure_stopped_anywhere_ends_in_the_same_table(spark, odd, scratch, monkeypatch, stop_at):
    raw, updates = read_user_events(spark, odd), read_profile_updates(spark, odd)
    clean = f"{scratch}/clean"
    jobs.ingest_events(raw, clean, f"{scratch}/q")
    erased = profiles.erased_users(updates)
    expected = _rows(jobs.read_clean_table(spark, clean).join(erased, "user_id", "left_anti").select(*jobs.CLEAN_EVENT_COLUMNS))
    removed = jobs.read_clean_table(spark, clean).join(erased, "user_id", "left_semi").count()

    def stop(*args, **kwargs):
        raise InterruptedError

    write_text, written = jobs.tables.write_text, []

    def write_once(*args):
        if written:
            stop()
        written.append(write_text(*args))

    def half_written(kept, path, only_present_dates):
        some = kept.select("event_date").distinct().limit(3)
        write_clean(kept.join(some, "event_date", "left_semi").select(*kept.columns).limit(5), path, only_present_dates=True)
        stop()

    write_clean = jobs.write_clean_table
    broken = {"report": (jobs, "stored", stop), "note": (jobs.tables, "write_text", stop),
              "dates": (jobs, "write_clean_table", half_written), "end": (jobs.tables, "write_text", write_once)}
    with monkeypatch.context() as stopped:
        stopped.setattr(*broken[stop_at])
        with pytest.raises(InterruptedError):
            jobs.erase_users(spark, clean, updates, f"{scratch}/removed")
    report = jobs.erase_users(spark, clean, updates, f"{scratch}/removed")
    assert _rows(jobs.read_clean_table(spark, clean)) == expected
    assert sum(r.removed_rows for r in report.collect()) == removed > 0


def test_each_file_of_the_feed_is_written_by_a_task_of_its_own(spark, scratch):
    made_up_events(spark).write.parquet(f"{scratch}/user_events.parquet")
    streams.stage_on_time_feed(streams.event_stream_of(spark, scratch), f"{scratch}/feed", f"{scratch}/checkpoint", files=24)
    tasks = [path.name.split("-")[1] for path in Path(scratch).glob("feed/*/file=*/part-*")]
    assert len(tasks) == len(set(tasks)) == 24


@pytest.mark.parametrize("query", ["streaming_hourly_revenue", "streaming_session_windows", "streaming_daily_event_counts"])
def test_a_larger_table_is_staged_in_more_files(spark, scratch, monkeypatch, query):
    table = f"{scratch}/user_events.parquet"
    made_up_events(spark).write.parquet(table)
    expected = _rows(getattr(streams, query)(spark, scratch))
    monkeypatch.setattr(streams, "FEED_FILE_BYTES", sum(f.stat().st_size for f in Path(table).glob("part-*")) / 20, raising=False)
    monkeypatch.setattr(streams, "scratch_path", lambda spark, name: f"{scratch}/{name}")
    assert _rows(getattr(streams, query)(spark, scratch)) == expected
    assert len(list(Path(scratch).glob("*/feed/*/file=*"))) >= 20


@pytest.mark.parametrize("query", ["streaming_session_windows", "streaming_daily_event_counts"])
def test_a_table_that_compresses_well_is_staged_in_more_files(spark, scratch, monkeypatch, query):
    events = made_up_events(spark)
    events.write.parquet(f"{scratch}/user_events.parquet")
    expected = _rows(getattr(streams, query)(spark, scratch))
    monkeypatch.setattr(streams, "FEED_FILE_ROWS", events.count() / 20, raising=False)
    monkeypatch.setattr(streams, "scratch_path", lambda spark, name: f"{scratch}/{name}")
    assert _rows(getattr(streams, query)(spark, scratch)) == expected
    assert len(list(Path(scratch).glob("*/feed/*/file=*"))) == 20


def test_ingest_compares_only_rows_whose_event_id_repeats(spark, scratch, monkeypatch):
    raw, compared, first_delivery = made_up_events(spark), [], quality.first_delivery
    expected = _rows(quality.clean_events(raw))

    def watched(rows, *args):
        compared.append(rows.count())
        return first_delivery(rows, *args)

    monkeypatch.setattr(quality, "first_delivery", watched)
    for most in (quality.MAX_SENT_IDS, 59):
        monkeypatch.setattr(quality, "MAX_SENT_IDS", most)
        jobs.ingest_events(raw, f"{scratch}/clean", f"{scratch}/q")
        assert _rows(jobs.read_clean_table(spark, f"{scratch}/clean")) == expected
    assert compared == [120, 3060]
