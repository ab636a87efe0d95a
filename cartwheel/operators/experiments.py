"""A/B comparisons: group summaries, conversion lift and a two-proportion z-test.

Users are first reduced to one row per (segment, group, user) with partial
aggregation; the per-group statistics are then a handful of rows, so the
control group's rate is found with a window over that tiny result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import exact_int, exact_mean, money, pct, round_ratio
from cartwheel.functions.stats import normal_two_sided_p

CONTROL = "control"
TEST = "test"


def ab_test_summary(events: DataFrame) -> DataFrame:
    """Per group: users, purchase events, purchases per 100 users and revenue per user.

    Records are (user, group) pairs, so a user seen in two groups counts in
    both and a null user adds purchases but no user.
    """
    records = events.groupBy("user_id", "test_group").agg(
        F.count_if(is_purchase(F.col("event_type"))).alias("converted"),
        money(F.sum("sales_amount")).alias("sales"),
    )
    return records.groupBy("test_group").agg(
        F.count("user_id").alias("users"),
        F.sum("converted").alias("total_converted"),
        pct(F.sum("converted"), F.count("user_id"), 20).alias("conversion_rate"),
        money(F.sum("sales")).alias("total_revenue"),
        exact_mean(F.sum("sales"), F.count("sales")).alias("avg_revenue_per_user"),
    )


AB_TEST_SUMMARY_SQL = f"""
WITH r AS (SELECT user_id, test_group, count(*) FILTER (WHERE event_type = 'purchase') AS converted,
                  sum(sales_amount)::DECIMAL(38,2) AS sales FROM user_events GROUP BY user_id, test_group)
SELECT test_group, count(user_id) AS users, sum(converted)::BIGINT AS total_converted,
       {duck.pct('sum(converted)', 'count(user_id)', 'DECIMAL(20,2)')} AS conversion_rate,
       sum(sales)::DECIMAL(38,2) AS total_revenue,
       {duck.ratio('sum(sales)', 'count(sales)')} AS avg_revenue_per_user
FROM r GROUP BY test_group
"""


def group_conversion(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users and distinct converters per (*by, test_group); every group present appears."""
    per_user = events.groupBy(*by, "test_group", "user_id").agg(
        F.max(is_purchase(F.col("event_type"))).alias("bought")
    )
    return per_user.groupBy(*by, "test_group").agg(
        F.count("user_id").alias("users"),
        F.count_if(F.col("user_id").isNotNull() & F.col("bought")).alias("converters"),
    )


def _lift(users: Column, converters: Column, cu: Column, cc: Column) -> Column:
    """100 * (c/u - cc/cu) / (cc/cu) from unrounded rates, rounded to 2 places."""
    numer = (exact_int(converters) * exact_int(cu) - exact_int(cc) * exact_int(users)) * F.lit(100)
    return round_ratio(numer, exact_int(users) * exact_int(cc), 2, 20)


def conversion_lift(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Conversion share per group and its relative lift over the 'control' group of the same segment."""
    g = group_conversion(events, by)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    is_control = F.col("test_group") == F.lit(CONTROL)
    cu = F.max(F.when(is_control, F.col("users"))).over(w)
    cc = F.max(F.when(is_control, F.col("converters"))).over(w)
    return g.select(
        *by,
        "test_group",
        "users",
        "converters",
        pct(F.col("converters"), F.col("users")).alias("conversion_pct"),
        _lift(F.col("users"), F.col("converters"), cu, cc).alias("lift_pct"),
    )


def ab_conversion_lift(events: DataFrame) -> DataFrame:
    return conversion_lift(events)


def ab_lift_by_device(events: DataFrame) -> DataFrame:
    return conversion_lift(events, ["device_type"])


def _lift_sql(seg: str | None = None) -> str:
    sel = f"{seg}, " if seg else ""
    part = f"PARTITION BY {seg}" if seg else ""
    lift_num = "((converters::HUGEINT * cu - cc::HUGEINT * users) * 100)"
    return f"""
WITH u AS (SELECT {sel}test_group, user_id, bool_or(event_type = 'purchase') AS bought
           FROM user_events GROUP BY ALL),
g AS (SELECT {sel}test_group, count(user_id) AS users,
             count(*) FILTER (WHERE user_id IS NOT NULL AND bought) AS converters FROM u GROUP BY ALL),
c AS (SELECT *, max(users) FILTER (WHERE test_group = 'control') OVER ({part}) AS cu,
               max(converters) FILTER (WHERE test_group = 'control') OVER ({part}) AS cc FROM g)
SELECT {sel}test_group, users, converters, {duck.pct('converters', 'users')} AS conversion_pct,
       {duck.ratio(lift_num, 'users::HUGEINT * cc', 2, 'DECIMAL(20,2)')} AS lift_pct
FROM c
"""


AB_CONVERSION_LIFT_SQL = _lift_sql()
AB_LIFT_BY_DEVICE_SQL = _lift_sql("device_type")


def ab_test_significance(events: DataFrame) -> DataFrame:
    """Two-proportion z-test of user conversion, 'test' against 'control'.

    The group statistics reduce to one row; the normal tail probability is a
    JVM expression (`stats.normal_two_sided_p`).
    """
    g = group_conversion(events)
    is_c = F.col("test_group") == F.lit(CONTROL)
    is_t = F.col("test_group") == F.lit(TEST)
    stats = g.agg(
        F.max(F.when(is_c, F.col("users"))).alias("nc"),
        F.max(F.when(is_c, F.col("converters"))).alias("cc"),
        F.max(F.when(is_t, F.col("users"))).alias("nt"),
        F.max(F.when(is_t, F.col("converters"))).alias("ct"),
    )
    nc, cc, nt, ct = (F.col(c).cast("double") for c in ("nc", "cc", "nt", "ct"))
    control_rate = F.when(nc > 0, cc / nc)
    test_rate = F.when(nt > 0, ct / nt)
    p = (cc + ct) / (nc + nt)
    se = F.sqrt(p * (1 - p) * (F.lit(1.0) / nc + F.lit(1.0) / nt))
    z = F.when((nc > 0) & (nt > 0) & (se > 0), (test_rate - control_rate) / se)
    return stats.select(
        control_rate.alias("control_rate"), test_rate.alias("test_rate"), z.alias("z_score")
    ).withColumn("p_value", normal_two_sided_p(F.col("z_score")))
