"""Reports that learn from past behaviour, and reports on what happens within sessions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets, churn, demand, recommendations, spelling
from cartwheel.plans import jobs
from cartwheel.sources.tables import read_product_catalog, read_user_events
from tests.conftest import DATA_ROOT


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ordered_pairs(rows) -> float:
    """Share of (churned, returning) pairs in which the churned user has the higher probability; ties count half."""
    gone, back = ([r.churn_probability for r in rows if r.churned is c] for c in (True, False))
    return sum((a > b) + (a == b) / 2 for a in gone for b in back) / (len(gone) * len(back))


def test_churn_is_predicted_from_the_past_alone(spark, sf001):
    events = read_user_events(spark, sf001)
    rows = churn.churn_prediction(events).collect()
    cutoff = dt.datetime(2025, 12, 1)
    told = events.where("user_id IS NOT NULL AND event_time IS NOT NULL").select("user_id", "event_time").collect()
    before = {r.user_id for r in told if r.event_time < cutoff}
    after = {r.user_id for r in told if cutoff <= r.event_time < cutoff + dt.timedelta(days=30)}
    assert {r.user_id: r.churned for r in rows} == {u: u not in after for u in before}
    assert len(rows) == len(before) and all(0 <= r.churn_probability <= 1 for r in rows)
    assert ordered_pairs(rows) >= 0.6
    past = events.where(F.col("event_time") < F.lit("2025-12-01").cast("timestamp_ntz"))
    alone = {r.user_id: r.churn_probability for r in churn.churn_prediction(past).collect()}
    assert alone == pytest.approx({r.user_id: r.churn_probability for r in rows}, abs=1e-9)


def test_churn_without_examples(spark, sf001):
    events = read_user_events(spark, sf001)
    assert churn.churn_prediction(events.limit(0)).count() == 0
    late = events.where(F.to_date("event_time") == "2025-11-30")
    assert {r.churn_probability for r in churn.churn_prediction(late).collect()} == {0.5}


def test_large_sessions_are_cut_without_losing_pairs(spark, odd):
    events = read_user_events(spark, odd)
    assert _rows(baskets.product_affinity_pairs(events, part=2)) == _rows(baskets.product_affinity_pairs(events))


def test_next_events_do_not_depend_on_the_buckets(spark, odd):
    events = read_user_events(spark, odd)
    found = _rows(baskets.session_next_events(events, bucket_minutes=7))
    assert found == _rows(baskets.session_next_events(events, bucket_minutes=100_000))
    told = events.where("session_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL")
    assert sum(n for _, following, n, _ in found if following is None) == told.select("session_id").distinct().count()


def test_cleaned_labels_stay_as_they_are(spark, odd, scratch):
    events = read_user_events(spark, odd)
    labels = jobs.standardise_labels(events, f"{scratch}/events", f"{scratch}/labels")
    cleaned = spark.read.parquet(f"{scratch}/events")
    assert cleaned.schema == events.schema
    new = {(r.column_name, r.stored_label): r.standard_label for r in labels.collect()}
    assert any(old != standard for (_, old), standard in new.items())
    columns = spelling.LABEL_COLUMNS
    expected = [tuple(new.get((c, r[c])) if c in columns else r[c] for c in events.columns) for r in events.collect()]
    assert _rows(cleaned) == sorted(expected, key=repr)
    assert spelling.standard_labels(cleaned).where("stored_label <> standard_label").isEmpty()


def test_recommendations_find_held_out_purchases(spark):
    """At least as many as a list of the best selling products, which the store's buyers mostly follow."""
    folder = str(DATA_ROOT / "sf0.1")
    events, catalog = read_user_events(spark, folder), read_product_catalog(spark, folder)
    cut = F.lit("2025-10-01").cast("timestamp_ntz")
    past = events.where(F.col("event_time") < cut)
    found = {}
    for r in recommendations.product_recommendations(past, catalog).collect():
        found.setdefault(r.user_id, {})[r.position] = r.product_id
    assert all(sorted(places) == list(range(1, len(places) + 1)) and len(places) <= 10 for places in found.values())
    assert len(found) == past.where("user_id IS NOT NULL").select("user_id").distinct().count()
    purchases = events.where("event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL")
    bought = {(r.user_id, r.product_id) for r in purchases.where(F.col("event_time") < cut).collect()}
    later = {(r.user_id, r.product_id) for r in purchases.where(F.col("event_time") >= cut).collect() if r.user_id in found} - bought
    offered = {(u, p) for u, places in found.items() for p in places.values()}
    active = {r.product_id for r in catalog.where("is_active").collect()}
    assert not offered & bought and {p for _, p in offered} <= active
    buyers = {}
    for _, p in bought:
        buyers[p] = buyers.get(p, 0) + (p in active)
    best = sorted(buyers, key=lambda p: (-buyers[p], p))[:10]
    assert len(offered & later) >= sum(p in best for _, p in later) > 100


def test_recommendations_follow_interest_where_it_tells(spark):
    """Made-up shop: everyone looks at the products of one category in spring and buys them in summer."""
    rows = []
    for user in range(120):
        own = range(10 * (user % 3), 10 * (user % 3) + 10)
        rows += [(user, p, "view_product", "2025-03-01") for p in own]
        rows += [(user, own[(user + n) % 10], "purchase", "2025-07-01") for n in range(4)]
    events = spark.createDataFrame(rows, "user_id long, product_id long, event_type string, day string").withColumn("event_time", F.col("day").cast("timestamp_ntz"))
    catalog = spark.range(30).select(F.col("id").alias("product_id"), F.floor(F.col("id") / 10).cast("string").alias("product_category"), F.lit(True).alias("is_active"))
    found = recommendations.product_recommendations(events, catalog, top=6).collect()
    assert len(found) == 6 * 120 and all(r.product_id // 10 == r.user_id % 3 for r in found)
    assert recommendations.product_recommendations(events.limit(0), catalog).count() == 0


def test_recommendations_skip_what_a_user_bought(spark):
    """Made-up shop: users bought the zero to seven best selling products, and nothing else tells them apart."""
    rows = [(user, p, "purchase") for user in range(40) for p in range(user % 8)] + [(user, None, "login") for user in range(40)]
    events = spark.createDataFrame(rows, "user_id long, product_id long, event_type string").withColumn("event_time", F.lit("2025-07-01").cast("timestamp_ntz"))
    catalog = spark.range(30).select(F.col("id").alias("product_id"), F.lit("all").alias("product_category"), F.lit(True).alias("is_active"))
    found = {user: [] for user in range(40)}
    for r in recommendations.product_recommendations(events, catalog, top=3).orderBy("user_id", "position").collect():
        found[r.user_id].append(r.product_id)
    assert found == {user: list(range(6))[user % 8:][:3] for user in range(40)}


def test_demand_is_forecast_better_than_by_the_last_month(spark):
    folder = str(DATA_ROOT / "sf0.1")
    events, catalog = read_user_events(spark, folder), read_product_catalog(spark, folder)
    rows = demand.product_demand_forecast(events, catalog).collect()
    bought = events.where("event_type = 'purchase' AND product_id IS NOT NULL AND event_time IS NOT NULL").select("product_id", "event_id", "event_time").collect()

    def units(first, days):
        found = {}
        for r in bought:
            if first <= r.event_time < first + dt.timedelta(days=days):
                found.setdefault(r.product_id, set()).add(r.event_id)
        return {p: len(ids) for p, ids in found.items()}

    cutoff = dt.datetime(2025, 12, 1)
    actual, month = units(cutoff, 30), units(cutoff - dt.timedelta(days=30), 30)
    active = {r.product_id for r in catalog.where("is_active").collect()}
    assert {r.product_id: r.actual_units for r in rows} == {p: actual.get(p, 0) for p in active} and len(rows) == len(active)
    assert all(r.forecast_units >= 0 for r in rows) and sum(r.actual_units for r in rows) > 200
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
    assert error <= 0.6 * sum((month.get(r.product_id, 0) - r.actual_units) ** 2 for r in rows)
    past = events.where(F.col("event_time") < F.lit("2025-12-01").cast("timestamp_ntz"))
    alone = {r.product_id: r.forecast_units for r in demand.product_demand_forecast(past, catalog).collect()}
    assert alone == {r.product_id: r.forecast_units for r in rows}
    assert {r.forecast_units for r in demand.product_demand_forecast(events.limit(0), catalog).collect()} == {0.0}
