"""A small hand-computed example that pins the semantics of the reports.

The eleven rows are made up for the test. Empty fields are null; every other
column of the event table is null too.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import customers, experiments, funnels, profile, timeseries
from cartwheel.sources.tables import USER_EVENTS_SCHEMA

ROWS = [
    # user, time, type, amount, device, duration, age, group, signup
    (1, "2024-01-29 09:00:00", "login", None, "mobile", 10, 25, "control", "2023-12-05"),
    (1, "2024-01-29 09:05:00", "view_product", None, "mobile", 20, 25, "control", "2023-12-05"),
    (1, "2024-01-29 09:10:00", "purchase", "10.00", "desktop", 30, 25, "control", "2023-12-05"),
    (1, "2024-02-02 10:00:00", "purchase", "20.00", "desktop", 40, 25, "control", "2023-12-05"),
    (2, "2024-01-30 08:00:00", "login", None, "mobile", 5, 26, "control", "2024-01-10"),
    (2, "2024-01-30 08:05:00", "view_product", None, "mobile", 15, 26, "control", "2024-01-10"),
    (2, "2024-01-30 08:10:00", "view_product", None, None, None, 26, "control", "2024-01-10"),
    (2, "2024-01-30 08:15:00", "add_to_cart", None, "tablet", 25, 26, "control", "2024-01-10"),
    (3, "2024-02-06 12:00:00", "checkout", None, "desktop", 50, 61, "test", "2024-01-20"),
    (3, "2024-02-06 12:05:00", "purchase", "60.00", "desktop", 60, 61, "test", "2024-01-20"),
    (4, "2024-02-11 18:00:00", "logout", None, None, 10, 17, "test", "2024-01-25"),
]


@pytest.fixture(scope="module")
def events(spark):
    out = []
    for i, (u, t, typ, amt, dev, dur, age, grp, signup) in enumerate(ROWS):
        row = {f.name: None for f in USER_EVENTS_SCHEMA.fields}
        row.update(
            event_id=f"e{i}", user_id=u, event_time=dt.datetime.fromisoformat(t), event_type=typ,
            sales_amount=Decimal(amt) if amt else None, device_type=dev, session_duration=dur, age=age,
            test_group=grp, user_signup_date=dt.date.fromisoformat(signup),
            ingested_at=dt.datetime.fromisoformat(t),
        )
        out.append(tuple(row[f.name] for f in USER_EVENTS_SCHEMA.fields))
    return spark.createDataFrame(out, USER_EVENTS_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _set(df):
    return set(_rows(df))


def test_device_distribution_null_group_shows_zero(events):
    assert _rows(events.transform(profile.device_distribution))[:2] == [(None, 0), ("tablet", 1)]
    assert _set(events.transform(profile.device_distribution)) == {(None, 0), ("tablet", 1), ("desktop", 4), ("mobile", 4)}


def test_user_top_device_keeps_ties(events):
    assert _set(profile.user_top_device(events)) == {(1, "desktop"), (1, "mobile"), (2, "mobile"), (3, "desktop")}


def test_duration_by_age_group(events):
    assert _set(profile.duration_by_age_group(events)) == {(None, 40.0, 60, 10), ("18-25", 25.0, 40, 10), ("26-35", 15.0, 25, 5)}


def test_funnel_dropoff_text(events):
    assert _rows(funnels.funnel_dropoff(events)) == [
        ("login", 2, "-"), ("view_product", 3, "-50.00"), ("add_to_cart", 1, "66.67"),
        ("checkout", 1, "0.00"), ("purchase", 3, "-200.00"),
    ]


def test_cohort_funnel_any_order(events):
    assert _set(funnels.cohort_funnel(events)) == {("2023-12", 1, 1, 1, 0, 0, 1), ("2024-01", 3, 1, 1, 1, 1, 1)}


def test_sales_by_weekday_and_month_number(events):
    d = Decimal
    assert _set(timeseries.sales_by_weekday(events)) == {("Tuesday", d("60.00")), ("Friday", d("20.00")),
                                                         ("Monday", d("10.00")), ("Sunday", None)}
    assert _set(timeseries.sales_by_month_number(events)) == {("02", d("80.00")), ("01", d("10.00"))}


def test_moving_sales_blocks(events):
    assert _rows(timeseries.moving_sales_7d(events)) == [
        (dt.date(2024, 2, 4), Decimal("30.00")), (dt.date(2024, 2, 11), Decimal("60.00"))]
    assert _rows(timeseries.moving_sales_30d(events)) == []


def test_forecasts(events):
    assert _rows(timeseries.forecast_sales_7d(events)) == [(25.0, -20.0, 180.0)]
    assert _rows(timeseries.forecast_sales_30d(events)) == [(25.0, -20.0, 755.0)]


def test_monthly_arpu(events):
    assert sorted(r[0] for r in _rows(customers.monthly_arpu(events))) == [Decimal("5.00"), Decimal("26.67")]


def test_rfm_and_spend_segments(events):
    assert _set(customers.rfm_scores(events)) == {(1, 2, 1, 2, 212), (3, 1, 2, 1, 121)}
    assert _set(customers.spend_segments(events)) == {(3, Decimal("60.00"), "highspender"),
                                                      (1, Decimal("30.00"), "medium spender")}


def test_ab_summary_and_lift(events):
    d = Decimal
    assert _set(experiments.ab_test_summary(events)) == {
        ("control", 2, 2, d("100.00"), d("30.00"), d("30.00")), ("test", 2, 1, d("50.00"), d("60.00"), d("60.00"))}
    assert _set(experiments.ab_conversion_lift(events)) == {
        ("control", 2, 1, d("50.00"), d("0.00")), ("test", 2, 1, d("50.00"), d("0.00"))}


def test_empty_table(spark):
    empty = spark.createDataFrame([], USER_EVENTS_SCHEMA)
    assert _rows(profile.total_users(empty)) == [(0,)]
    assert _rows(timeseries.forecast_sales_7d(empty)) == [(None, None, None)]
    assert _rows(profile.device_distribution(empty)) == []
    assert _rows(timeseries.moving_sales_7d(empty)) == []
    assert _set(timeseries.mean_period_sales(empty)) == {(7, None), (30, None)}
