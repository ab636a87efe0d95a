"""Purchase funnels, signup cohorts and cart abandonment.

Stage rows are reduced to small aggregates (per stage, per user or per
session) with partial aggregation before any window runs; the windows that
compute drop-offs see at most five rows per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import FUNNEL_STAGES, age_group, is_purchase, stage_position
from cartwheel.functions.numeric import exact_int, pct, round_ratio
from cartwheel.functions.time import months_index, whole_seconds_between
from cartwheel.sources.scratch import ensure_checkpoint_dir



def funnel_stage_counts(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Events (not users) per funnel stage, in stage order; absent stages have no row."""
    return (
        events.where(F.col("event_type").isin(*stages))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("user_at_each_stage"))
        .orderBy(stage_position(F.col("event_type"), stages))
    )


FUNNEL_STAGE_COUNTS_SQL = f"""
SELECT event_type, count(*) AS user_at_each_stage FROM user_events
WHERE event_type IN {duck.STAGE_LIST} GROUP BY event_type
"""


def _dropoff(prev: Column, current: Column) -> Column:
    """100 * (prev - current) / prev, rounded half away from zero to 2 places."""
    return round_ratio((exact_int(prev) - exact_int(current)) * F.lit(100), prev, 2, 10)


def funnel_dropoff(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Events per stage and the drop from the previous present stage, as text ('-' first)."""
    counts = funnel_stage_counts(events, stages)
    prev = F.lag("user_at_each_stage").over(Window.orderBy(stage_position(F.col("event_type"), stages)))
    text = _dropoff(prev, F.col("user_at_each_stage")).cast("string")
    return counts.select(
        "event_type", "user_at_each_stage", F.coalesce(text, F.lit("-")).alias("funnel_dropoff_percentage")
    ).orderBy(stage_position(F.col("event_type"), stages))


FUNNEL_DROPOFF_SQL = f"""
WITH c AS (SELECT event_type, count(*) AS n, {duck.STAGE_POS} AS pos FROM user_events
           WHERE event_type IN {duck.STAGE_LIST} GROUP BY event_type),
l AS (SELECT *, lag(n) OVER (ORDER BY pos) AS prev FROM c)
SELECT event_type, n AS user_at_each_stage,
       coalesce({duck.ratio('(prev - n) * 100', 'prev', 2, 'DECIMAL(10,2)')}::VARCHAR, '-') AS funnel_dropoff_percentage
FROM l
"""


def unique_user_funnel(events: DataFrame, by: Sequence[Column] = (), stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Distinct users per stage within each segment, and the drop from the previous present stage.

    `by` are segment columns (aliased); the drop-off window is partitioned by
    them and orders at most `len(stages)` rows per segment.
    """
    counts = (
        events.where(F.col("event_type").isin(*stages) & F.col("user_id").isNotNull())
        .groupBy(*by, F.col("event_type"))
        .agg(F.count_distinct("user_id").alias("users"))
    )
    seg = [F.col(n) for n in counts.columns[: len(by)]]
    order = stage_position(F.col("event_type"), stages)
    w = Window.partitionBy(*seg).orderBy(order) if seg else Window.orderBy(order)
    return counts.select(*seg, "event_type", "users", _dropoff(F.lag("users").over(w), F.col("users")).alias("dropoff_pct"))


def funnel_unique_users(events: DataFrame) -> DataFrame:
    return unique_user_funnel(events).orderBy(stage_position(F.col("event_type")))


def funnel_by_device(events: DataFrame) -> DataFrame:
    return unique_user_funnel(events, [F.col("device_type")])


def funnel_by_gender(events: DataFrame) -> DataFrame:
    return unique_user_funnel(events, [F.col("gender")])


def funnel_by_age_group(events: DataFrame) -> DataFrame:
    return unique_user_funnel(events, [age_group(F.col("age")).alias("age_group")])


def funnel_by_traffic_source(events: DataFrame) -> DataFrame:
    return unique_user_funnel(events, [F.col("traffic_source")])


def _funnel_sql(seg: str | None = None, seg_expr: str | None = None) -> str:
    sel = f"{seg_expr or seg} AS {seg}, " if seg else ""
    part = f"PARTITION BY {seg} " if seg else ""
    segcol = f"{seg}, " if seg else ""
    return f"""
WITH c AS (SELECT {sel}event_type, count(DISTINCT user_id) AS users, {duck.STAGE_POS} AS pos FROM user_events
           WHERE event_type IN {duck.STAGE_LIST} AND user_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(users) OVER ({part}ORDER BY pos) AS prev FROM c)
SELECT {segcol}event_type, users, {duck.ratio('(prev - users) * 100', 'prev', 2, 'DECIMAL(10,2)')} AS dropoff_pct FROM l
"""


FUNNEL_UNIQUE_USERS_SQL = _funnel_sql()
FUNNEL_BY_DEVICE_SQL = _funnel_sql("device_type")
FUNNEL_BY_GENDER_SQL = _funnel_sql("gender")
FUNNEL_BY_AGE_GROUP_SQL = _funnel_sql("age_group", duck.age_group())
FUNNEL_BY_TRAFFIC_SOURCE_SQL = _funnel_sql("traffic_source")

_COHORT_STAGE_COLUMNS = ("login_users", "viewed_users", "cart_users", "checkout_users", "purchased_users")


def cohort_funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Per signup-month cohort: its users and how many ever reached each stage, in any order.

    A user belongs to every cohort month seen on its rows. Stage flags are one
    row per user and cohorts one row per (user, month), so the join between
    them is user-sized, not event-sized.
    """
    users = events.where(F.col("user_id").isNotNull())
    cohorts = users.select("user_id", F.date_format("user_signup_date", "yyyy-MM").alias("cohort_month")).distinct()
    timed = F.col("event_time").isNotNull()
    flags = users.where(timed & F.col("event_type").isin(*stages)).groupBy("user_id").agg(
        *[F.max(F.when(F.col("event_type") == s, F.lit(1))).alias(f"s{i}") for i, s in enumerate(stages)]
    )
    joined = cohorts.join(flags, "user_id", "left")
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("total_users"),
        *[F.count(f"s{i}").alias(name) for i, name in enumerate(_COHORT_STAGE_COLUMNS)],
    ).orderBy("cohort_month")


COHORT_FUNNEL_SQL = """
WITH c AS (SELECT DISTINCT user_id, strftime(user_signup_date, '%Y-%m') AS cohort_month
           FROM user_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id,
        max(CASE WHEN event_type = 'login' THEN 1 END) AS s0,
        max(CASE WHEN event_type = 'view_product' THEN 1 END) AS s1,
        max(CASE WHEN event_type = 'add_to_cart' THEN 1 END) AS s2,
        max(CASE WHEN event_type = 'checkout' THEN 1 END) AS s3,
        max(CASE WHEN event_type = 'purchase' THEN 1 END) AS s4
      FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id)
SELECT cohort_month, count(*) AS total_users, count(s0) AS login_users, count(s1) AS viewed_users,
       count(s2) AS cart_users, count(s3) AS checkout_users, count(s4) AS purchased_users
FROM c LEFT JOIN f USING (user_id) GROUP BY cohort_month
"""


def ordered_session_funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Sessions that pass the stages in order, counted per stage (always one row per stage).

    A session reaches stage k at the earliest stage-k event not before the time
    it reached stage k-1. Each step joins the stage's rows to the previous
    step's one-row-per-session result and keeps the minimum time, so every
    operator is a shuffle join or an algebraic aggregate; adaptive execution
    splits a hot session's partition, and no session is gathered into one list.
    The stage rows and each step's result are checkpointed, so the events are
    scanned once and no step recomputes the chain before it.
    """
    ensure_checkpoint_dir(events.sparkSession)
    base = (
        events.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_type").isin(*stages))
        .select("session_id", "event_type", "event_time")
        .checkpoint()
    )
    reached = (
        base.where(F.col("event_type") == stages[0]).groupBy("session_id").agg(F.min("event_time").alias("t")).checkpoint()
    )
    steps = [reached]
    for stage in stages[1:]:
        candidates = (
            base.where(F.col("event_type") == stage)
            .join(reached, "session_id")
            .where(F.col("event_time") >= F.col("t"))
        )
        reached = candidates.groupBy("session_id").agg(F.min("event_time").alias("t")).checkpoint()
        steps.append(reached)
    out = None
    for i, (stage, step) in enumerate(zip(stages, steps), start=1):
        row = step.agg(F.count(F.lit(1)).alias("sessions")).select(
            F.lit(i).alias("step"), F.lit(stage).alias("event_type"), "sessions"
        )
        out = row if out is None else out.unionByName(row)
    return out.orderBy("step")


ORDERED_SESSION_FUNNEL_SQL = """
WITH b AS (SELECT session_id, event_type, event_time FROM user_events
           WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT session_id, min(event_time) AS t FROM b WHERE event_type = 'login' GROUP BY 1),
s2 AS (SELECT b.session_id, min(event_time) AS t FROM b JOIN s1 USING (session_id)
       WHERE event_type = 'view_product' AND event_time >= s1.t GROUP BY 1),
s3 AS (SELECT b.session_id, min(event_time) AS t FROM b JOIN s2 USING (session_id)
       WHERE event_type = 'add_to_cart' AND event_time >= s2.t GROUP BY 1),
s4 AS (SELECT b.session_id, min(event_time) AS t FROM b JOIN s3 USING (session_id)
       WHERE event_type = 'checkout' AND event_time >= s3.t GROUP BY 1),
s5 AS (SELECT b.session_id, min(event_time) AS t FROM b JOIN s4 USING (session_id)
       WHERE event_type = 'purchase' AND event_time >= s4.t GROUP BY 1)
SELECT 1 AS step, 'login' AS event_type, (SELECT count(*) FROM s1) AS sessions
UNION ALL SELECT 2, 'view_product', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'add_to_cart', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'checkout', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'purchase', (SELECT count(*) FROM s5)
"""


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per day: sessions that first added to cart that day, and the share that never purchased."""
    per_session = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(F.when((F.col("event_type") == "add_to_cart") & F.col("event_time").isNotNull(), F.col("event_time"))).alias(
                "cart_time"
            ),
            F.count_if(is_purchase(F.col("event_type"))).alias("purchases"),
        )
        .where(F.col("cart_time").isNotNull())
    )
    return (
        per_session.groupBy(F.to_date("cart_time").alias("cart_date"))
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count_if(F.col("purchases") == 0).alias("abandoned_sessions"),
        )
        .select("cart_date", "cart_sessions", "abandoned_sessions",
                pct(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_pct"))
        .orderBy("cart_date")
    )


CART_ABANDONMENT_DAILY_SQL = f"""
WITH s AS (SELECT session_id,
             min(event_time) FILTER (WHERE event_type = 'add_to_cart' AND event_time IS NOT NULL) AS cart_time,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
           FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT cart_date, cart_sessions, abandoned_sessions, {duck.pct('abandoned_sessions', 'cart_sessions')} AS abandonment_pct
FROM (SELECT cart_time::DATE AS cart_date, count(*) AS cart_sessions,
             count(*) FILTER (WHERE purchases = 0) AS abandoned_sessions
      FROM s WHERE cart_time IS NOT NULL GROUP BY 1)
"""


def cohort_retention_monthly(events: DataFrame) -> DataFrame:
    """Active users of each signup-month cohort per month since signup.

    A user's cohort is the month of its earliest signup date. Activity is
    reduced to distinct (user, month) pairs before joining the per-user cohort,
    so the join is user-sized.
    """
    users = events.where(F.col("user_id").isNotNull())
    cohort = (
        users.groupBy("user_id")
        .agg(F.min("user_signup_date").alias("signup"))
        .where(F.col("signup").isNotNull())
        .select("user_id", F.trunc("signup", "month").alias("cohort_month"))
    )
    active = users.where(F.col("event_time").isNotNull()).select(
        "user_id", months_index(F.col("event_time")).alias("m")
    ).distinct()
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    activity = (
        active.join(cohort, "user_id")
        .groupBy("cohort_month", (F.col("m") - months_index(F.col("cohort_month"))).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users"
    ).orderBy("cohort_month", "months_since")


COHORT_RETENTION_MONTHLY_SQL = """
WITH c AS (SELECT user_id, date_trunc('month', min(user_signup_date))::DATE AS cohort_month
           FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(user_signup_date) IS NOT NULL),
a AS (SELECT DISTINCT user_id, year(event_time) * 12 + month(event_time) AS m
      FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_month, (m - (year(cohort_month) * 12 + month(cohort_month)))::INTEGER AS months_since,
       any_value(s.cohort_users) AS cohort_users, count(*) AS active_users
FROM a JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """For each purchasing user: first event, first purchase and whole seconds between them."""
    per_user = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.min(F.when(is_purchase(F.col("event_type")), F.col("event_time"))).alias("first_purchase_time"),
        )
        .where(F.col("first_purchase_time").isNotNull())
    )
    return per_user.withColumn(
        "seconds_to_first_purchase",
        whole_seconds_between(F.col("first_event_time"), F.col("first_purchase_time")).cast("bigint"),
    )


TIME_TO_FIRST_PURCHASE_SQL = """
SELECT user_id, first_event_time, first_purchase_time,
       ((epoch_us(first_purchase_time) - epoch_us(first_event_time)) // 1000000)::BIGINT AS seconds_to_first_purchase
FROM (SELECT user_id, min(event_time) AS first_event_time,
             min(event_time) FILTER (WHERE event_type = 'purchase') AS first_purchase_time
      FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id)
WHERE first_purchase_time IS NOT NULL
"""


def cohort_revenue_retention(events: DataFrame) -> DataFrame:
    """Purchase revenue and purchasing users of each signup-month cohort per month since signup.

    Cohorts are as in `cohort_retention_monthly` (month of the user's earliest
    signup date). Purchases are reduced to one row per (user, month) before the
    join with the per-user cohort.
    """
    users = events.where(F.col("user_id").isNotNull())
    cohort = (
        users.groupBy("user_id")
        .agg(F.min("user_signup_date").alias("signup"))
        .where(F.col("signup").isNotNull())
        .select("user_id", F.trunc("signup", "month").alias("cohort_month"))
    )
    bought = (
        users.where(is_purchase(F.col("event_type")) & F.col("event_time").isNotNull())
        .groupBy("user_id", months_index(F.col("event_time")).alias("m"))
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    return (
        bought.join(cohort, "user_id")
        .groupBy("cohort_month", (F.col("m") - months_index(F.col("cohort_month"))).cast("int").alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("purchasing_users"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
        .orderBy("cohort_month", "months_since")
    )


COHORT_REVENUE_RETENTION_SQL = """
WITH c AS (SELECT user_id, date_trunc('month', min(user_signup_date))::DATE AS cohort_month
           FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(user_signup_date) IS NOT NULL),
b AS (SELECT user_id, year(event_time) * 12 + month(event_time) AS m, sum(sales_amount) AS revenue
      FROM user_events WHERE user_id IS NOT NULL AND event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT cohort_month, (m - (year(cohort_month) * 12 + month(cohort_month)))::INTEGER AS months_since,
       count(*) AS purchasing_users, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
FROM b JOIN c USING (user_id) GROUP BY 1, 2
"""
