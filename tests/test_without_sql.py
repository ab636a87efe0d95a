"""Queries without a DuckDB statement, checked against brute force in Python or by their laws."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import approx, customers, experiments, profile, ranking
from cartwheel.plans import jobs, queries
from cartwheel.sources.tables import read_user_events


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW user_events AS SELECT * FROM read_parquet('{data_dir}/user_events.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_users_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(_duck(data_dir, "SELECT event_time::DATE, count(DISTINCT user_id) FROM user_events "
                                 "WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"))
    got = {r.event_date: r.approx_users for r in queries.approx_daily_active_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
    exact_city = {c: n for c, n in _duck(data_dir, "SELECT city, count(DISTINCT user_id) FROM user_events GROUP BY 1")}
    got_city = {r.city: r.approx_users for r in queries.approx_users_by_city(spark, data_dir).collect()}
    assert set(got_city) == set(exact_city)
    for c, n in exact_city.items():
        assert abs(got_city[c] - n) <= 0.05 * n


def test_approx_percentiles_rank_error(spark, sf001):
    rows = _duck(sf001, "SELECT device_type, list(session_duration ORDER BY session_duration) FROM user_events "
                        "WHERE session_duration IS NOT NULL GROUP BY 1")
    values = {d: v for d, v in rows}
    got = {r.device_type: r for r in queries.approx_duration_percentiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for d, vals in values.items():
        n = len(vals)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_viewed_products(spark, sf001):
    counts = dict(_duck(sf001, "SELECT product_id, count(*) FROM user_events WHERE event_type = 'view_product' "
                               "AND product_id IS NOT NULL GROUP BY 1"))
    v = sum(counts.values())
    got = queries.approx_top_viewed_products(spark, sf001).collect()
    assert len(got) == min(20, len(counts)) and len({r.product_id for r in got}) == len(got)
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for r in got:
        assert abs(r.approx_views - counts[r.product_id]) <= 0.001 * v
        assert counts[r.product_id] >= twentieth - 0.002 * v


def test_significance_matches_brute_force(spark, sf001):
    rows = _duck(sf001, "SELECT test_group, count(DISTINCT user_id), count(DISTINCT user_id) FILTER "
                        "(WHERE event_type = 'purchase') FROM user_events WHERE test_group IN ('control', 'test') "
                        "GROUP BY 1")
    g = {name: (n, c) for name, n, c in rows}
    (nc, cc), (nt, ct) = g["control"], g["test"]
    pc, pt = cc / nc, ct / nt
    p = (cc + ct) / (nc + nt)
    z = (pt - pc) / math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
    pv = math.erfc(abs(z) / math.sqrt(2))
    r = queries.ab_test_significance(spark, sf001).collect()[0]
    assert r.control_rate == pytest.approx(pc, rel=1e-12)
    assert r.test_rate == pytest.approx(pt, rel=1e-12)
    assert r.z_score == pytest.approx(z, rel=1e-9)
    assert r.p_value == pytest.approx(pv, rel=1e-9)


def test_significance_without_groups(spark):
    # Made-up rows for the test: only one A/B group present.
    df = spark.createDataFrame([(1, "purchase", "control")], "user_id long, event_type string, test_group string")
    r = experiments.ab_test_significance(df).collect()[0]
    assert r.z_score is None and r.p_value is None and r.test_rate is None


@pytest.mark.parametrize("z", [0.0, 0.3, 1.0, 1.96, 2.5, 3.7, 6.0, 12.0])
def test_normal_tail(spark, z):
    from cartwheel.functions.stats import normal_two_sided_p

    got = spark.range(1).select(normal_two_sided_p(F.lit(z)).alias("p")).collect()[0].p
    assert got == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-12)


def _ntile(n: int, k: int) -> list[int]:
    q, m = divmod(n, k)
    out = []
    for b in range(1, k + 1):
        out += [b] * (q + 1 if b <= m else q)
    return out


@pytest.mark.parametrize("n,k,parts", [(1, 5, 4), (7, 5, 3), (23, 3, 8), (60, 5, 5), (101, 5, 16), (4, 5, 2)])
def test_equal_count_buckets_matches_ntile(spark, n, k, parts):
    # Made-up metric values with heavy ties, so the tie-breaker column decides the order.
    rows = [(i, (i * 7) % 3) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, metric int")
    got = ranking.equal_count_buckets(df, [F.col("metric").desc(), F.col("id")], k, "b", parts).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    expected = dict(zip([r[0] for r in order], _ntile(n, k)))
    assert {r.id: r.b for r in got} == expected


def test_equal_count_buckets_empty(spark):
    df = spark.createDataFrame([], "id long, metric int")
    assert ranking.equal_count_buckets(df, [F.col("metric"), F.col("id")], 3, "b").count() == 0


def test_a_short_table_is_ranked_in_one_range(spark):
    ranked = ranking.global_rank(spark.range(500, numPartitions=4), [F.col("id").desc()])
    assert {r.id: r.rank for r in ranked.collect()} == {i: 500 - i for i in range(500)}
    assert len(ranked.inputFiles()) == 1


def test_rfm_scores_repartitioning_changes_nothing(spark, sf001):
    events = read_user_events(spark, sf001)
    a = {tuple(r) for r in customers.rfm_scores(events).collect()}
    b = {tuple(r) for r in customers.rfm_scores(events.repartition(13)).collect()}
    assert a == b


def test_events_preview(spark, odd):
    got = queries.events_preview(spark, odd)
    rows = got.collect()
    assert len(rows) == 10
    assert got.columns == read_user_events(spark, odd).columns
    table = {tuple(r) for r in read_user_events(spark, odd).collect()}
    assert all(tuple(r) in table for r in rows)


def test_events_preview_small_table(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("a", 1), ("b", None)], "event_id string, user_id long")
    assert profile.events_preview(df).count() == 2


def test_ltv_prediction_columns(spark, sf001):
    got = {r.user_id: r for r in queries.ltv_prediction(spark, sf001).collect()}
    ltv = {r.user_id: r for r in queries.customer_ltv(spark, sf001).collect()}
    assert set(got) == set(ltv)
    for uid, r in got.items():
        assert r.historical_revenue == ltv[uid].lifetime_revenue
        assert 1 <= r.active_months <= r.tenure_months
        assert r.predicted_ltv >= 0


def test_ltv_prediction_held_out(spark):
    """Fit on 2024, score against each user's capped purchase revenue in 2025."""
    from tests.conftest import DATA_ROOT

    events = read_user_events(spark, str(DATA_ROOT / "sf0.1"))
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    past = events.where(F.col("event_time") < cut)
    cap = past.where(F.col("event_type") == "purchase").agg(
        F.percentile_approx(F.col("sales_amount").cast("double"), 0.99, 10_000)).collect()[0][0]
    clipped = F.least(F.greatest(F.col("sales_amount").cast("double"), F.lit(0.0)), F.lit(cap))
    future = (events.where((F.col("event_time") >= cut) & (F.col("event_type") == "purchase"))
              .groupBy("user_id").agg(F.sum(clipped).alias("actual")))
    pred = customers.ltv_prediction(past).join(future, "user_id", "left").fillna(0.0, ["actual"])
    mean_actual = pred.agg(F.avg("actual")).collect()[0][0]
    r = pred.select(
        F.sum((F.col("predicted_ltv") - F.col("actual")) ** 2).alias("model"),
        F.sum((F.lit(mean_actual) - F.col("actual")) ** 2).alias("constant"),
        F.sum(F.col("actual") ** 2).alias("zero"),
        F.corr("predicted_ltv", "actual").alias("corr"),
    ).collect()[0]
    assert r.model < r.constant and r.model < r.zero
    assert r.corr > 0.3


def test_batch_run_writes_every_analysis(spark, scratch):
    data_dir = str(__import__("tests.conftest", fromlist=["DATA_ROOT"]).DATA_ROOT / "sf0.001")
    summary = jobs.run_all_analyses(spark, data_dir, scratch)
    rows = {r.analysis: r for r in summary.collect()}
    assert {"funnel_dropoff", "rfm_scores", "daily_kpi_summary", "sessionize_events"} <= set(rows)
    for r in rows.values():
        assert r.rows == spark.read.parquet(r.path).count()
