"""Results do not depend on the session time zone (wall-clock timestamps are read without a zone)."""

from __future__ import annotations

import pytest

from cartwheel.plans import queries
from cartwheel.streaming import jobs as stream_jobs

NAMES = [
    "sales_trend_weekly", "sales_by_weekday", "sales_by_month_name", "events_by_hour", "session_summary",
    "time_to_first_purchase", "daily_kpi_summary", "monthly_arpu", "sessionize_events", "quarantine_summary",
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_a_daylight_saving_zone(spark, odd, name):
    fn = getattr(queries, name)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = _rows(fn(spark, odd))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _rows(fn(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_streaming_hours_in_a_daylight_saving_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = _rows(stream_jobs.streaming_hourly_revenue(spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        other = _rows(stream_jobs.streaming_hourly_revenue(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
