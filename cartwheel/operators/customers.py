"""Customer value: ARPU, lifetime value, RFM scores, spend segments and activity profiles.

Per-user work is one grouped aggregate (partial aggregation combines a hot
user's rows inside each task). Quintiles and terciles use the distributed
exact NTILE of `ranking`, never a single-partition window over all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import SPEND_LABELS, is_purchase
from cartwheel.functions.numeric import exact_mean, money, pct
from cartwheel.functions.time import day_text, month_start, months_index
from cartwheel.operators.ranking import equal_count_buckets



def monthly_arpu(events: DataFrame, keep_month: bool = False) -> DataFrame:
    """Revenue per active user for each 'yyyy-MM' month (null time is its own group).

    Only the value is returned, as the historical report did; `keep_month`
    adds the month for callers who want to know which row is which.
    """
    per_month = events.groupBy(day_text(F.col("event_time"), "yyyy-MM").alias("month")).agg(
        F.sum(F.col("sales_amount")).alias("revenue"), F.count_distinct("user_id").alias("users")
    )
    value = exact_mean(F.col("revenue"), F.col("users")).alias("ltv_per_user")
    cols = ["month", value] if keep_month else [value]
    return per_month.select(*cols).orderBy(F.desc("ltv_per_user"))


MONTHLY_ARPU_SQL = f"""
SELECT {duck.ratio('sum(sales_amount)', 'count(DISTINCT user_id)')} AS ltv_per_user
FROM user_events GROUP BY strftime(event_time, '%Y-%m')
"""


def customer_ltv(events: DataFrame) -> DataFrame:
    """Lifetime revenue, months with activity and revenue per active month of each user."""
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            money(F.coalesce(F.sum(F.col("sales_amount")), F.lit(0))).alias("lifetime_revenue"),
            F.count_distinct(months_index(F.col("event_time"))).alias("active_months"),
        )
        .withColumn("revenue_per_active_month", exact_mean(F.col("lifetime_revenue"), F.col("active_months")))
    )


CUSTOMER_LTV_SQL = f"""
SELECT user_id, lifetime_revenue, active_months,
       {duck.ratio('lifetime_revenue', 'active_months')} AS revenue_per_active_month FROM (
  SELECT user_id, coalesce(sum(sales_amount), 0)::DECIMAL(38,2) AS lifetime_revenue,
         count(DISTINCT year(event_time) * 12 + month(event_time)) AS active_months
  FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id)
"""


def purchaser_metrics(events: DataFrame) -> DataFrame:
    """Per purchaser (null user included): last purchase date, purchase rows and spend."""
    return (
        events.where(is_purchase(F.col("event_type")))
        .groupBy("user_id")
        .agg(
            F.max(F.to_date(F.col("event_time"))).alias("last_date"),
            F.count(F.lit(1)).alias("purchases"),
            money(F.sum(F.col("sales_amount"))).alias("spend"),
        )
    )


def rfm_scores(events: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles of purchasers (1 best) and their 3-digit score.

    Orders: last date descending (nulls first), purchase count descending,
    spend descending (nulls last); ties by user_id ascending, null first. The
    null user takes a slot in each ranking and is dropped afterwards.
    """
    uid = F.col("user_id").asc_nulls_first()
    m = purchaser_metrics(events)
    m = equal_count_buckets(m, [F.col("last_date").desc_nulls_first(), uid], 5, "recency_score")
    m = equal_count_buckets(m, [F.col("purchases").desc(), uid], 5, "frequency_score")
    m = equal_count_buckets(m, [F.col("spend").desc_nulls_last(), uid], 5, "monetary_score")
    score = F.col("recency_score") * 100 + F.col("frequency_score") * 10 + F.col("monetary_score")
    return (
        m.where(F.col("user_id").isNotNull())
        .select("user_id", "recency_score", "frequency_score", "monetary_score", score.cast("int").alias("rfm_score"))
        .orderBy(F.desc("rfm_score"))
    )


_RFM_BASE_SQL = """
WITH m AS (SELECT user_id, max(event_time::DATE) AS last_date, count(*) AS purchases,
                  sum(sales_amount)::DECIMAL(38,2) AS spend
           FROM user_events WHERE event_type = 'purchase' GROUP BY user_id),
s AS (SELECT user_id,
        ntile(5) OVER (ORDER BY last_date DESC NULLS FIRST, user_id ASC NULLS FIRST) AS recency_score,
        ntile(5) OVER (ORDER BY purchases DESC, user_id ASC NULLS FIRST) AS frequency_score,
        ntile(5) OVER (ORDER BY spend DESC NULLS LAST, user_id ASC NULLS FIRST) AS monetary_score FROM m),
r AS (SELECT user_id, recency_score::INTEGER AS recency_score, frequency_score::INTEGER AS frequency_score,
             monetary_score::INTEGER AS monetary_score,
             (recency_score * 100 + frequency_score * 10 + monetary_score)::INTEGER AS rfm_score
      FROM s WHERE user_id IS NOT NULL)
"""
RFM_SCORES_SQL = _RFM_BASE_SQL + "SELECT * FROM r"


def rfm_segment_summary(events: DataFrame) -> DataFrame:
    """Purchasing users per combined RFM score."""
    return rfm_scores(events).groupBy("rfm_score").agg(F.count(F.lit(1)).alias("users")).orderBy("rfm_score")


RFM_SEGMENT_SUMMARY_SQL = _RFM_BASE_SQL + "SELECT rfm_score, count(*) AS users FROM r GROUP BY rfm_score"


def spend_segments(events: DataFrame, labels=SPEND_LABELS) -> DataFrame:
    """Users (null included as one) cut into equal-count terciles of total spend, best first."""
    per_user = (
        events.where(F.col("sales_amount").isNotNull())
        .groupBy("user_id")
        .agg(money(F.sum(F.col("sales_amount"))).alias("total_spent"))
    )
    bucketed = equal_count_buckets(
        per_user, [F.col("total_spent").desc(), F.col("user_id").asc_nulls_first()], len(labels), "bucket"
    )
    label = None
    for i, name in enumerate(labels, start=1):
        cond = F.col("bucket") == i
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return bucketed.select("user_id", "total_spent", label.alias("spend_category"))


_SPEND_BASE_SQL = """
WITH u AS (SELECT user_id, sum(sales_amount)::DECIMAL(38,2) AS total_spent
           FROM user_events WHERE sales_amount IS NOT NULL GROUP BY user_id),
b AS (SELECT *, ntile(3) OVER (ORDER BY total_spent DESC, user_id ASC NULLS FIRST) AS t FROM u),
s AS (SELECT user_id, total_spent,
             CASE t WHEN 1 THEN 'highspender' WHEN 2 THEN 'medium spender' ELSE 'low spender' END AS spend_category
      FROM b)
"""
SPEND_SEGMENTS_SQL = _SPEND_BASE_SQL + "SELECT * FROM s"


def spend_segment_summary(events: DataFrame) -> DataFrame:
    """Size and spend range of each spend tercile."""
    return spend_segments(events).groupBy("spend_category").agg(
        F.count(F.lit(1)).alias("users"),
        money(F.sum("total_spent")).alias("total_spent"),
        money(F.min("total_spent")).alias("min_spent"),
        money(F.max("total_spent")).alias("max_spent"),
    )


SPEND_SEGMENT_SUMMARY_SQL = _SPEND_BASE_SQL + """
SELECT spend_category, count(*) AS users, sum(total_spent)::DECIMAL(38,2) AS total_spent,
       min(total_spent)::DECIMAL(38,2) AS min_spent, max(total_spent)::DECIMAL(38,2) AS max_spent
FROM s GROUP BY spend_category
"""


def repeat_purchase_rate(events: DataFrame) -> DataFrame:
    """Purchasers, those with two or more purchase rows, and their share."""
    per_user = (
        events.where(is_purchase(F.col("event_type")) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("purchasers"), F.count_if(F.col("n") >= 2).alias("repeat_purchasers")
    ).withColumn("repeat_rate_pct", pct(F.col("repeat_purchasers"), F.col("purchasers")))


REPEAT_PURCHASE_RATE_SQL = f"""
SELECT purchasers, repeat_purchasers, {duck.pct('repeat_purchasers', 'purchasers')} AS repeat_rate_pct FROM (
  SELECT count(*) AS purchasers, count(*) FILTER (WHERE n >= 2) AS repeat_purchasers FROM (
    SELECT user_id, count(*) AS n FROM user_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id))
"""


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One row per user: first and last event, events, sessions, purchases and purchase revenue."""
    purchase = is_purchase(F.col("event_type"))
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.col("event_time")).alias("first_event_time"),
            F.max(F.col("event_time")).alias("last_event_time"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(purchase).alias("purchases"),
            money(F.coalesce(F.sum(F.when(purchase, F.col("sales_amount"))), F.lit(0))).alias("revenue"),
        )
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(sales_amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def ltv_prediction(events: DataFrame, horizon_months: int = 12, prior_months: int = 12, cap_quantile: float = 0.99) -> DataFrame:
    """Predicted purchase revenue of each user over the next `horizon_months`.

    A credibility-weighted run rate: the user's monthly purchase revenue since
    their first event, shrunk toward the population's monthly revenue per user
    with the weight of `prior_months` months of data, so a short history says
    little and a long one says a lot. Purchase amounts are capped at the
    `cap_quantile` quantile of all purchase amounts (and floored at 0) so a few
    outliers cannot dominate a prediction. The cap and the population rate are
    two scalar aggregates; everything else is one per-user aggregate.
    """
    users = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    month = months_index(F.col("event_time"))
    purchase = is_purchase(F.col("event_type")) & F.col("sales_amount").isNotNull()
    cap = users.where(purchase).agg(F.percentile_approx(F.col("sales_amount").cast("double"), cap_quantile, 10_000)).scalar()
    data_end = users.agg(F.max(month)).scalar()
    clipped = F.least(F.greatest(F.col("sales_amount").cast("double"), F.lit(0.0)), cap)
    per_user = users.groupBy("user_id").agg(
        money(F.coalesce(F.sum("sales_amount"), F.lit(0))).alias("historical_revenue"),
        F.count_distinct(month).alias("active_months"),
        F.min(month).alias("first_month"),
        F.coalesce(F.sum(F.when(purchase, clipped)), F.lit(0.0)).alias("capped_revenue"),
    ).withColumn("tenure_months", (F.lit(data_end) - F.col("first_month") + 1).cast("bigint"))
    population_rate = per_user.agg(F.sum("capped_revenue") / F.sum("tenure_months")).scalar()
    rate = (F.col("capped_revenue") + F.lit(prior_months) * population_rate) / (F.col("tenure_months") + prior_months)
    return per_user.select(
        "user_id",
        "historical_revenue",
        "active_months",
        "tenure_months",
        F.round(rate * horizon_months, 2).alias("predicted_ltv"),
    )


def user_growth_accounting(events: DataFrame) -> DataFrame:
    """Per month: active users, split into new, retained and returned ones, and users lost since the month before.

    Events shrink to one row per user and month first; a user's months are then
    compared with their neighbours. Months without any active user are included.
    """
    rows = events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    active = rows.select("user_id", month_start(F.col("event_time")).alias("month")).distinct()
    of_user = Window.partitionBy("user_id").orderBy("month")
    seen = active.select("month", F.lag("month").over(of_user).alias("before"), F.lead("month").over(of_user).alias("after"))
    following = F.add_months("month", 1)
    stayed = F.col("before") == F.add_months("month", -1)
    one = F.struct(F.col("month"), F.when(F.col("before").isNull(), "new").when(stayed, "retained").otherwise("returned").alias("kind"))
    gone = F.when(F.col("after").isNull() | (F.col("after") > following), F.struct(following.alias("month"), F.lit("lost").alias("kind")))
    counted = seen.select(F.explode(F.array_compact(F.array(one, gone))).alias("c")).groupBy("c.month").agg(
        *[F.count_if(F.col("c.kind") == kind).alias(f"{kind}_users") for kind in ("new", "retained", "returned", "lost")])
    calendar = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(counted, "month", "left").fillna(0)
    return filled.select(
        "month", (F.col("new_users") + F.col("retained_users") + F.col("returned_users")).alias("active_users"),
        "new_users", "retained_users", "returned_users", "lost_users").orderBy("month")


USER_GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month FROM user_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM a)
SELECT month, (SELECT count(*) FROM a WHERE a.month = m.month) AS active_users,
  (SELECT count(*) FROM a WHERE a.month = m.month AND user_id NOT IN (SELECT user_id FROM a b WHERE b.month < m.month)) AS new_users,
  (SELECT count(*) FROM a WHERE a.month = m.month AND user_id IN (SELECT user_id FROM a b WHERE b.month = m.month - INTERVAL 1 MONTH)) AS retained_users,
  (SELECT count(*) FROM a WHERE a.month = m.month AND user_id IN (SELECT user_id FROM a b WHERE b.month < m.month)
     AND user_id NOT IN (SELECT user_id FROM a b WHERE b.month = m.month - INTERVAL 1 MONTH)) AS returned_users,
  (SELECT count(*) FROM a WHERE a.month = m.month - INTERVAL 1 MONTH AND user_id NOT IN (SELECT user_id FROM a b WHERE b.month = m.month)) AS lost_users
FROM m
"""
