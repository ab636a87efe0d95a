"""Sessions from a stream: any order, any batches, late rows that join sessions, and restarts."""

from __future__ import annotations

import random

import pytest

from cartwheel.plans import tables
from cartwheel.sources.tables import read_user_events
from cartwheel.streaming import jobs as streams
from cartwheel.streaming.sessions import STREAMING_CART_ABANDONMENT_SQL, SessionStore, start_session_store
from tests.helpers import assert_same_rows, multiset

EVENT = "user_id long, event_time timestamp_ntz, event_type string"


def _events(spark, rows):
    """Made-up events of (user, minute since 2024-01-01, type)."""
    frame = spark.createDataFrame(rows, "user_id long, minute int, event_type string")
    return frame.selectExpr("user_id", "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, minute) AS event_time", "event_type")


def _rows(df):
    return multiset(tuple(r) for r in df.collect())


def test_three_files_in_any_order_with_a_restart(spark, odd, scratch):
    events = read_user_events(spark, odd)
    parts = events.repartition(3).randomSplit([1.0, 1.0, 1.0], seed=11)
    feed = f"{scratch}/feed"
    parts[2].coalesce(1).write.parquet(f"{feed}/a")
    source = streams.read_event_stream(spark, f"{feed}/*", max_files_per_trigger=1)
    start_session_store(source, f"{scratch}/store", f"{scratch}/checkpoint")
    for name, part in (("b", parts[0]), ("c", parts[1])):
        part.coalesce(1).write.parquet(f"{feed}/{name}")
    start_session_store(source, f"{scratch}/store", f"{scratch}/checkpoint")
    store = SessionStore(spark, f"{scratch}/store")
    assert store._last_batch() == 2
    assert_same_rows(store.cart_abandonment(), odd, STREAMING_CART_ABANDONMENT_SQL)


def test_late_rows_join_sessions_across_days(spark, scratch):
    draw = random.Random(5)
    # User 1 never pauses for 30 minutes in two and a half days; the others come and go.
    rows = [(1, m, "view_product") for m in range(0, 3600, 25)] + [(1, 1500, "add_to_cart"), (1, 3590, "purchase")]
    rows += [(draw.randint(2, 9), draw.randint(0, 4000), draw.choice(["add_to_cart", "login", "purchase", None])) for _ in range(300)]
    whole = SessionStore(spark, f"{scratch}/whole")
    whole.merge(_events(spark, rows), 0)
    draw.shuffle(rows)
    pieces = SessionStore(spark, f"{scratch}/pieces")
    for n in range(4):
        pieces.merge(_events(spark, rows[n::4] + rows[:20]), n)
    assert _rows(pieces.sessions()) == _rows(whole.sessions())
    assert _rows(pieces.cart_abandonment()) == _rows(whole.cart_abandonment())


def test_a_batch_counts_once_and_a_stop_loses_nothing(spark, scratch, monkeypatch):
    store = SessionStore(spark, f"{scratch}/store")
    first, second = _events(spark, [(1, 0, "add_to_cart"), (1, 90, "add_to_cart")]), _events(spark, [(1, 20, "login"), (1, 70, "purchase"), (1, 45, "login")])
    store.merge(first, 0)
    before = _rows(store.cart_abandonment())

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "write_text", stop)
        with pytest.raises(InterruptedError):
            store.merge(second, 1)
    assert _rows(store.cart_abandonment()) == before
    store.merge(second, 1)
    after = [tuple(r)[1:3] for r in store.cart_abandonment().collect()]
    assert after == [(1, 0)]
    store.merge(first, 1)
    assert [tuple(r)[1:3] for r in store.cart_abandonment().collect()] == after
