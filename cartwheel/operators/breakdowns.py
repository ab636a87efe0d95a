"""Breakdowns of users, sessions and money by category, channel, city, payment method and product.

Each operator is a grouped aggregate over the event rows (partial aggregation
before the shuffle), optionally followed by work on the small aggregated
result. Shares of a grand total take the total from the grouped rows, so the
events are read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartwheel.functions import duck
from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import exact_mean, money, pct, round_ratio
from cartwheel.functions.time import month_start, ntz_micros
from cartwheel.sources.scratch import stored


def _sales_total():
    """Exact sum of sales_amount (nulls skipped), null when there is none."""
    return money(F.sum(F.col("sales_amount")))


def _purchase_revenue():
    """Sum of sales_amount over exact 'purchase' rows, 0 when there is none."""
    return money(F.coalesce(F.sum(F.when(is_purchase(F.col("event_type")), F.col("sales_amount"))), F.lit(0)))


def _purchases():
    return F.count_if(is_purchase(F.col("event_type"))).cast("bigint")


def category_sales(events: DataFrame) -> DataFrame:
    """Sales per non-null product category, all event types."""
    return (
        events.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(_sales_total().alias("sales"))
        .orderBy(F.desc("sales"))
    )


CATEGORY_SALES_SQL = """
SELECT product_category, sum(sales_amount)::DECIMAL(38,2) AS sales
FROM user_events WHERE product_category IS NOT NULL GROUP BY product_category
"""


def category_scorecard(events: DataFrame) -> DataFrame:
    """Per category: sales, mean product rating over all its rows, and purchase events."""
    rating = F.col("product_rating")
    return (
        events.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            _sales_total().alias("sales"),
            round_ratio(F.sum(rating), F.count(rating), 2, 10).alias("average_rating"),
            _purchases().alias("number_of_time_ofpurchase"),
        )
        .orderBy(F.asc("sales"), F.asc("average_rating"), F.desc("number_of_time_ofpurchase"))
    )


CATEGORY_SCORECARD_SQL = f"""
SELECT product_category, sum(sales_amount)::DECIMAL(38,2) AS sales,
       {duck.ratio('sum(product_rating)', 'count(product_rating)', 2, 'DECIMAL(10,2)')} AS average_rating,
       count(*) FILTER (WHERE event_type = 'purchase') AS number_of_time_ofpurchase
FROM user_events WHERE product_category IS NOT NULL GROUP BY product_category
"""


def acquisition_cost_by_channel(events: DataFrame) -> DataFrame:
    """Mean acquisition cost per channel over event rows, so busy users weigh more."""
    cost = F.col("acquisition_cost")
    return (
        events.groupBy("channel")
        .agg(exact_mean(F.sum(cost), F.count(cost)).alias("acquisition_cost_bychannel"))
        .orderBy(F.desc("acquisition_cost_bychannel"))
    )


ACQUISITION_COST_BY_CHANNEL_SQL = f"""
SELECT channel, {duck.ratio('sum(acquisition_cost)', 'count(acquisition_cost)')} AS acquisition_cost_bychannel
FROM user_events GROUP BY channel
"""


def _distinct_users_by(events: DataFrame, key: str, out: str, what: str = "user_id") -> DataFrame:
    return events.groupBy(key).agg(F.count_distinct(what).alias(out)).orderBy(F.desc(out))


def users_by_traffic_source(events: DataFrame) -> DataFrame:
    """Distinct users per traffic source; a user counts under every source they used."""
    return _distinct_users_by(events, "traffic_source", "number_of_users")


USERS_BY_TRAFFIC_SOURCE_SQL = """
SELECT traffic_source, count(DISTINCT user_id) AS number_of_users FROM user_events GROUP BY traffic_source
"""


def sessions_by_channel(events: DataFrame) -> DataFrame:
    """Distinct sessions per marketing channel."""
    return _distinct_users_by(events, "channel", "sessions", "session_id")


SESSIONS_BY_CHANNEL_SQL = """
SELECT channel, count(DISTINCT session_id) AS sessions FROM user_events GROUP BY channel
"""


def users_by_city(events: DataFrame) -> DataFrame:
    """Distinct users per city label."""
    return _distinct_users_by(events, "city", "number_of_users")


USERS_BY_CITY_SQL = """
SELECT city, count(DISTINCT user_id) AS number_of_users FROM user_events GROUP BY city
"""


def avg_sale_by_city(events: DataFrame) -> DataFrame:
    """Mean of the non-null sale amounts per city, any event type."""
    return (
        events.groupBy("city")
        .agg(exact_mean(F.sum(F.col("sales_amount")), F.count(F.col("sales_amount"))).alias("avg_sales_amount"))
        .orderBy(F.desc("avg_sales_amount"))
    )


AVG_SALE_BY_CITY_SQL = f"""
SELECT city, {duck.ratio('sum(sales_amount)', 'count(sales_amount)')} AS avg_sales_amount
FROM user_events GROUP BY city
"""


def membership_by_city(events: DataFrame) -> DataFrame:
    """Events per (city, tier); pairs with a null tier show 0."""
    return (
        events.groupBy("city", "membership_type")
        .agg(F.count("membership_type").alias("membership_breakup_bycity"))
        .orderBy(F.desc("membership_breakup_bycity"))
    )


MEMBERSHIP_BY_CITY_SQL = """
SELECT city, membership_type, count(membership_type) AS membership_breakup_bycity
FROM user_events GROUP BY city, membership_type
"""


def revenue_by_city(events: DataFrame) -> DataFrame:
    """Total revenue per city and its share of all revenue in the table."""
    return (
        events.groupBy("city")
        .agg(F.sum(F.col("sales_amount")).alias("revenue"))
        .select(
            "city",
            money(F.col("revenue")).alias("revenue"),
            pct_of(F.col("revenue"), group_total("revenue")).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("revenue"))
    )


def group_total(column: str) -> Column:
    """The sum of `column` over every row of a grouped result.

    Meant for results with one row per member of a small set (cities, payment
    methods): the total comes from the grouped rows, so the events are scanned
    once. Null group sums are skipped, as in a sum over the events themselves.
    """
    return F.sum(F.col(column)).over(Window.partitionBy()).cast(DecimalType(28, 2))


def pct_of(part, total):
    """100 * part / total for exact money, rounded to 2 places; null when total is 0."""
    return round_ratio(part * F.lit(10_000), total * F.lit(100), 2, 10)


REVENUE_BY_CITY_SQL = f"""
WITH t AS (SELECT sum(sales_amount) AS total FROM user_events)
SELECT city, sum(sales_amount)::DECIMAL(38,2) AS revenue,
       {duck.ratio('sum(sales_amount) * 10000', 'any_value(t.total) * 100', 2, 'DECIMAL(10,2)')} AS revenue_share_pct
FROM user_events, t GROUP BY city
"""


def payment_method_distribution(events: DataFrame) -> DataFrame:
    """Paid purchases (non-null amount and method) per payment method."""
    return (
        events.where(
            is_purchase(F.col("event_type")) & F.col("sales_amount").isNotNull() & F.col("payment_method").isNotNull()
        )
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("payment_method_distribution"))
        .orderBy(F.desc("payment_method_distribution"))
    )


PAYMENT_METHOD_DISTRIBUTION_SQL = """
SELECT payment_method, count(*) AS payment_method_distribution FROM user_events
WHERE event_type = 'purchase' AND sales_amount IS NOT NULL AND payment_method IS NOT NULL
GROUP BY payment_method
"""


def payment_method_revenue_share(events: DataFrame) -> DataFrame:
    """Revenue per payment method (null included) and its share of paid purchase revenue."""
    paid = events.where(is_purchase(F.col("event_type")) & F.col("sales_amount").isNotNull())
    return (
        paid.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("sales_amount")).alias("revenue"))
        .select(
            "payment_method",
            "purchases",
            money(F.col("revenue")).alias("revenue"),
            pct_of(F.col("revenue"), group_total("revenue")).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("revenue"))
    )


PAYMENT_METHOD_REVENUE_SHARE_SQL = f"""
WITH p AS (SELECT * FROM user_events WHERE event_type = 'purchase' AND sales_amount IS NOT NULL),
     t AS (SELECT sum(sales_amount) AS total FROM p)
SELECT payment_method, count(*) AS purchases, sum(sales_amount)::DECIMAL(38,2) AS revenue,
       {duck.ratio('sum(sales_amount) * 10000', 'any_value(t.total) * 100', 2, 'DECIMAL(10,2)')} AS revenue_share_pct
FROM p, t GROUP BY payment_method
"""


def channel_revenue(events: DataFrame) -> DataFrame:
    """Users, purchase revenue and revenue per user for each marketing channel."""
    return (
        events.groupBy("channel")
        .agg(F.count_distinct("user_id").alias("users"), _purchase_revenue().alias("revenue"))
        .select("channel", "users", "revenue", exact_mean(F.col("revenue"), F.col("users")).alias("revenue_per_user"))
        .orderBy(F.desc("revenue"))
    )


CHANNEL_REVENUE_SQL = f"""
SELECT channel, users, revenue, {duck.ratio('revenue', 'users')} AS revenue_per_user FROM (
  SELECT channel, count(DISTINCT user_id) AS users,
         coalesce(sum(sales_amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
  FROM user_events GROUP BY channel)
"""


def new_vs_returning_sales(events: DataFrame) -> DataFrame:
    """Users, purchase events and purchase revenue per user segment label."""
    return (
        events.groupBy("user_segment")
        .agg(
            F.count_distinct("user_id").alias("users"),
            _purchases().alias("purchases"),
            _purchase_revenue().alias("revenue"),
        )
        .orderBy(F.desc("revenue"))
    )


NEW_VS_RETURNING_SALES_SQL = """
SELECT user_segment, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(sales_amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
FROM user_events GROUP BY user_segment
"""


def events_by_hour(events: DataFrame) -> DataFrame:
    """Events, distinct users and purchases per hour of day (null time is its own group)."""
    return (
        events.groupBy(F.hour("event_time").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            _purchases().alias("purchases"),
        )
        .orderBy("hour")
    )


EVENTS_BY_HOUR_SQL = """
SELECT hour(event_time)::INTEGER AS hour, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM user_events GROUP BY 1
"""


def category_monthly_sales(events: DataFrame) -> DataFrame:
    """Sales per (calendar month, product category), all event types."""
    return (
        events.where(F.col("product_category").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(F.trunc(F.to_date("event_time"), "month").alias("month_start"), "product_category")
        .agg(_sales_total().alias("sales"))
        .orderBy("month_start", "product_category")
    )


CATEGORY_MONTHLY_SALES_SQL = """
SELECT date_trunc('month', event_time)::DATE AS month_start, product_category,
       sum(sales_amount)::DECIMAL(38,2) AS sales
FROM user_events WHERE product_category IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""


def _product_revenue(events: DataFrame) -> DataFrame:
    return (
        events.where(is_purchase(F.col("event_type")) & F.col("product_id").isNotNull() & F.col("sales_amount").isNotNull())
        .groupBy("product_id")
        .agg(money(F.sum(F.col("sales_amount"))).alias("sales"))
    )


def top_bottom_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest and the k with the lowest purchase revenue.

    Each side is a top-k over the per-product totals (`TakeOrderedAndProject`),
    so only k rows per task reach the final merge. Ties go to the lower id.
    """
    per_product = _product_revenue(events)
    top = per_product.orderBy(F.desc("sales"), F.asc("product_id")).limit(k)
    bottom = per_product.orderBy(F.asc("sales"), F.asc("product_id")).limit(k)
    w_top = Window.orderBy(F.desc("sales"), F.asc("product_id"))
    w_bottom = Window.orderBy(F.asc("sales"), F.asc("product_id"))
    return top.select(
        F.lit("top").alias("side"), F.row_number().over(w_top).alias("position"), "product_id", "sales"
    ).unionByName(
        bottom.select(
            F.lit("bottom").alias("side"), F.row_number().over(w_bottom).alias("position"), "product_id", "sales"
        )
    )


TOP_BOTTOM_PRODUCTS_SQL = """
WITH p AS (SELECT product_id, sum(sales_amount)::DECIMAL(38,2) AS sales FROM user_events
           WHERE event_type = 'purchase' AND product_id IS NOT NULL AND sales_amount IS NOT NULL
           GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY sales DESC, product_id) AS t,
                row_number() OVER (ORDER BY sales ASC, product_id) AS b FROM p)
SELECT 'top' AS side, t::INTEGER AS position, product_id, sales FROM r WHERE t <= 10
UNION ALL
SELECT 'bottom', b::INTEGER, product_id, sales FROM r WHERE b <= 10
"""


def top_products_per_category(events: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest purchase revenue in each category.

    Revenue is first summed per (category, product), so the ranking window
    holds one row per product of a category; Spark keeps only k per task
    (`WindowGroupLimit`) before the final rank.
    """
    per = (
        events.where(
            is_purchase(F.col("event_type"))
            & F.col("product_category").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("sales_amount").isNotNull()
        )
        .groupBy("product_category", "product_id")
        .agg(money(F.sum(F.col("sales_amount"))).alias("revenue"))
    )
    w = Window.partitionBy("product_category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("product_category", "rank", "product_id", "revenue")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category, rank::INTEGER AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT product_category, product_id, sum(sales_amount)::DECIMAL(38,2) AS revenue FROM user_events
        WHERE event_type = 'purchase' AND product_category IS NOT NULL AND product_id IS NOT NULL
          AND sales_amount IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


def product_revenue_with_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchases and revenue for every catalog product, including products never bought.

    Events are reduced to one row per product before the join, so the join
    sees two product-sized inputs whatever the event volume.
    """
    per = (
        events.where(is_purchase(F.col("event_type")) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("sales_amount")).alias("revenue"))
    )
    return catalog.select("product_id", "product_name", "product_category").join(per, "product_id", "left").select(
        "product_id",
        "product_name",
        "product_category",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
    )


PRODUCT_REVENUE_WITH_CATALOG_SQL = """
SELECT c.product_id, c.product_name, c.product_category,
       coalesce(p.purchases, 0)::BIGINT AS purchases, coalesce(p.revenue, 0)::DECIMAL(38,2) AS revenue
FROM product_catalog c LEFT JOIN (
  SELECT product_id, count(*) AS purchases, sum(sales_amount) AS revenue FROM user_events
  WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY product_id) p
ON c.product_id = p.product_id
"""


def orphan_product_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids used by events but absent from the catalog, with counts and first/last time."""
    per = (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return per.join(catalog.select("product_id"), "product_id", "left_anti").orderBy(F.desc("events"))


ORPHAN_PRODUCT_EVENTS_SQL = """
SELECT product_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM user_events e WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = e.product_id)
GROUP BY product_id
"""


def channel_attribution(events: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Purchase revenue credited to the first and to the last channel that led the buyer there.

    For each purchase with a time, only the buyer's events up to that time count:
    its first channel is the one of their earliest event with a channel, its last
    channel that of the latest. Of events at the same time the smaller (for the
    first) or greater (for the last) label wins. A purchase without any such event
    is credited to a null channel. One row per (model, channel): model is
    'first_touch' or 'last_touch', users are distinct buyers, and revenue is 0 when
    no purchase has an amount.

    The channels seen so far are carried forward within (user, hour) buckets and then
    from bucket to bucket, so that a very active user is spread over many tasks. The
    events are shuffled once; only purchases and the end of each bucket are kept.
    """
    purchase = is_purchase(F.col("event_type"))
    bucket = F.call_function("div", ntz_micros(F.col("event_time")), F.lit(bucket_minutes * 60_000_000))
    moments = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", bucket.alias("bucket"), "event_time", "channel", "event_type", "sales_amount")
        .repartition("user_id", "bucket")
        .groupBy("user_id", "bucket", "event_time")
        .agg(
            F.min("channel").alias("least"), F.max("channel").alias("greatest"),
            F.count_if(purchase).alias("purchases"), F.sum(F.when(purchase, F.col("sales_amount"))).alias("revenue"),
        )
    )
    touch = F.when(F.col("least").isNotNull(), F.struct("event_time", "least", "greatest"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_time")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    seen = stored(
        moments.select(
            "user_id", "bucket", "purchases", "revenue", F.min(touch).over(so_far).alias("first_here"), F.max(touch).over(so_far).alias("last_here"),
            F.lead("event_time").over(in_bucket).isNull().alias("ends_bucket"),
        ).where("purchases > 0 OR ends_bucket"),
        "channels-so-far",
    )
    earlier = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    known = stored(
        seen.where("ends_bucket").select(
            "user_id", "bucket", F.min("first_here").over(earlier).alias("first_before"), F.max("last_here").over(earlier).alias("last_before")),
        "channels-before",
    )
    credited = seen.where("purchases > 0").join(known, ["user_id", "bucket"]).select(
        "user_id", "revenue",
        F.explode(
            F.array(
                F.struct(F.lit("first_touch").alias("model"), F.coalesce("first_before", "first_here")["least"].alias("channel")),
                F.struct(F.lit("last_touch").alias("model"), F.coalesce("last_here", "last_before")["greatest"].alias("channel")),
            )
        ).alias("m"),
    )
    per_user = credited.groupBy("m.model", "m.channel", "user_id").agg(F.sum("revenue").alias("revenue"))
    return per_user.groupBy("model", "channel").agg(
        F.count(F.lit(1)).alias("users"), money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")
    ).orderBy("model", F.desc("revenue"))


CHANNEL_ATTRIBUTION_SQL = """
WITH e AS (SELECT * FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT user_id, event_time, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             sum(sales_amount) FILTER (WHERE event_type = 'purchase') AS revenue, min(channel) AS least, max(channel) AS greatest
      FROM e GROUP BY 1, 2),
c AS (SELECT *, first_value(least IGNORE NULLS) OVER w AS f, last_value(greatest IGNORE NULLS) OVER w AS l
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING))
SELECT 'first_touch' AS model, f AS channel, count(DISTINCT user_id) AS users, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
FROM c WHERE purchases > 0 GROUP BY 1, 2
UNION ALL
SELECT 'last_touch', l, count(DISTINCT user_id), coalesce(sum(revenue), 0)::DECIMAL(38,2) FROM c WHERE purchases > 0 GROUP BY 1, 2
"""


#: Rows of one task whose sixteen groupings are held in memory together.
CUBE_ROWS_PER_TASK = 2**16


def _every_grouping(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Each row once for every subset of `labels`; `merged` has a bit for each label left out, the last label's being 1."""
    groupings = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(labels) - 1))).alias("merged"))
    bits = {c: 2**i for i, c in enumerate(reversed(labels))}
    return groupings.withColumns({c: F.when(F.col("merged").bitwiseAND(bit) == 0, F.col(c)) for c, bit in bits.items()})


def dashboard_cube(events: DataFrame) -> DataFrame:
    """Events, users, sessions, purchases and revenue for every combination of month, channel, device and tier, with all subtotals.

    `merged` adds 8, 4, 2 and 1 for the month, channel, device and tier that a row
    does not split by, and so tells a subtotal from a missing label. The events are
    added up per session of a user before the sixteen groupings multiply the rows.

    To count distinct users, all rows of a user go to one task, which finds the groups
    the user belongs to; the tasks' counts then add up. The number of tasks follows the
    number of rows, so none holds more groupings in memory as the table grows. Sessions
    are counted in the same way.
    """
    purchase = is_purchase(F.col("event_type"))
    labels = ["month", "channel", "device_type", "membership_type"]
    per_session = stored(
        events.withColumn("month", month_start(F.col("event_time"))).groupBy(*labels, "user_id", "session_id").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(purchase).alias("purchases"), F.sum(F.when(purchase, F.col("sales_amount"))).alias("revenue")),
        "session-labels",
    )
    tasks = per_session.count() // CUBE_ROWS_PER_TASK + 1

    def distinct(member: str, name: str) -> DataFrame:
        members = per_session.where(F.col(member).isNotNull()).select(*labels, member).distinct().repartition(tasks, member)
        return _every_grouping(members, labels).distinct().groupBy("merged", *labels).agg(F.count(F.lit(1)).alias(name))

    added = per_session.groupBy(*labels).agg(*[F.sum(c).alias(c) for c in ("events", "purchases", "revenue")])
    parts = [_every_grouping(added, labels), distinct("user_id", "users"), distinct("session_id", "sessions")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("events", "users", "sessions", "purchases", "revenue")}
    return rows.groupBy("merged", *labels).agg(*[(money(t) if c == "revenue" else t).alias(c) for c, t in total.items()])


DASHBOARD_CUBE_SQL = """
SELECT grouping_id(month, channel, device_type, membership_type)::INTEGER AS merged, month, channel, device_type, membership_type,
       count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(sales_amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month FROM user_events)
GROUP BY CUBE (month, channel, device_type, membership_type) HAVING count(*) > 0
"""
