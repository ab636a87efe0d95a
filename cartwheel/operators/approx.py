"""Approximate aggregates for very large tables: sketches instead of exact distinct sets.

HyperLogLog++ (`approx_count_distinct`) keeps a fixed-size register array per
group, so distinct users per day or city cost the same memory whatever the
number of events, and partial sketches merge before the shuffle. Quantiles use
Spark's Greenwald-Khanna based `percentile_approx` with a bounded summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimate: about 0.8 %,
# so the 5 % error allowance is more than six standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most N / 10000.
PERCENTILE_ACCURACY = 10_000


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per event date."""
    return (
        events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
        .orderBy("event_date")
    )


def approx_users_by_city(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per city label (0 for a city with no known user)."""
    return events.groupBy("city").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def approx_duration_percentiles(events: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session_duration per device type."""
    q = F.percentile_approx("session_duration", [0.5, 0.9, 0.99], accuracy)
    return (
        events.where(F.col("session_duration").isNotNull())
        .groupBy("device_type")
        .agg(q.alias("q"))
        .select(
            "device_type",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_viewed_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed products with their view counts.

    Products are a bounded set (a catalog plus strays), so the per-product
    counts after partial aggregation are small; counting them exactly and
    taking the top k is both cheaper and tighter than a frequency sketch.
    """
    return (
        events.where((F.col("event_type") == "view_product") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_views"))
        .orderBy(F.desc("approx_views"), F.asc("product_id"))
        .limit(k)
    )
