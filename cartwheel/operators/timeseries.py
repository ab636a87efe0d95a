"""Sales over time: calendar groupings, gap-free daily series, rolling totals and linear forecasts.

The event table is reduced to one row per date (or per date and category)
with partial aggregation before anything else happens. Everything after that
works on day-sized data whose size is bounded by the time span, not by the
number of events, so the ordered windows over days are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import duck
from cartwheel.functions.labels import is_purchase
from cartwheel.functions.numeric import exact_int, money, round_ratio
from cartwheel.functions.time import day_text, month_start, week_start



def sales_by(events: DataFrame, key: Column) -> DataFrame:
    """Sum of sales_amount (all event types, nulls skipped) per value of `key`; null key is a group."""
    return events.groupBy(key).agg(money(F.sum(F.col("sales_amount"))).alias("sales")).orderBy(F.desc("sales"))


def sales_by_month_name(events: DataFrame) -> DataFrame:
    """Sales per full English month name, merging years."""
    return sales_by(events, day_text(F.col("event_time"), "MMMM").alias("month"))


def sales_by_weekday(events: DataFrame) -> DataFrame:
    """Sales per full English weekday name."""
    return sales_by(events, day_text(F.col("event_time"), "EEEE").alias("day_name"))


def sales_by_month_number(events: DataFrame) -> DataFrame:
    """Sales per two-digit month number '01'..'12'; the column keeps its historical name."""
    return sales_by(events, day_text(F.col("event_time"), "MM").alias("day_of_month"))


def sales_by_day_of_month(events: DataFrame) -> DataFrame:
    """Sales per day of the month 1..31, merging months and years."""
    return sales_by(events, F.dayofmonth(F.col("event_time")).cast("int").alias("day_of_month"))


def sales_trend_monthly(events: DataFrame) -> DataFrame:
    """Sales per calendar month, years kept apart."""
    return sales_by(events, month_start(F.col("event_time")).alias("month_start")).orderBy("month_start")


def sales_trend_weekly(events: DataFrame) -> DataFrame:
    """Sales per calendar week starting on Monday."""
    return sales_by(events, week_start(F.col("event_time")).alias("week_start")).orderBy("week_start")


def _sales_by_sql(key_expr: str, name: str) -> str:
    return f"SELECT {key_expr} AS {name}, sum(sales_amount)::DECIMAL(38,2) AS sales FROM user_events GROUP BY 1"


SALES_BY_MONTH_NAME_SQL = _sales_by_sql("monthname(event_time)", "month")
SALES_BY_WEEKDAY_SQL = _sales_by_sql("dayname(event_time)", "day_name")
SALES_BY_MONTH_NUMBER_SQL = _sales_by_sql("strftime(event_time, '%m')", "day_of_month")
SALES_BY_DAY_OF_MONTH_SQL = _sales_by_sql("day(event_time)::INTEGER", "day_of_month")
SALES_TREND_MONTHLY_SQL = _sales_by_sql("date_trunc('month', event_time)::DATE", "month_start")
SALES_TREND_WEEKLY_SQL = _sales_by_sql("date_trunc('week', event_time)::DATE", "week_start")


def daily_sales_calendar(events: DataFrame) -> DataFrame:
    """Every date from the first to the last event date, with that day's sales (0 when none).

    Columns: sales_date, day_index (1 = first date), sales. The calendar comes
    from `sequence` over the two bounds of the daily totals, so it has one row
    per day of the span and is joined to the day-sized totals.
    """
    daily = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date(F.col("event_time")).alias("sales_date"))
        .agg(F.sum(F.col("sales_amount")).alias("day_sales"))
    )
    bounds = daily.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi"))
    calendar = bounds.select(
        "lo", F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("sales_date")
    )
    return calendar.join(daily, "sales_date", "left").select(
        "sales_date",
        (F.datediff("sales_date", "lo") + 1).alias("day_index"),
        money(F.coalesce(F.col("day_sales"), F.lit(0))).alias("sales"),
    )


def _calendar_sql() -> str:
    return """
WITH d AS (SELECT event_time::DATE AS sales_date, coalesce(sum(sales_amount), 0) AS s
           FROM user_events WHERE event_time IS NOT NULL GROUP BY 1),
b AS (SELECT min(sales_date) AS lo, max(sales_date) AS hi FROM d),
cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS sales_date, lo FROM b WHERE lo IS NOT NULL),
c AS (SELECT cal.sales_date, (cal.sales_date - cal.lo) + 1 AS idx, coalesce(d.s, 0)::DECIMAL(38,2) AS sales
      FROM cal LEFT JOIN d USING (sales_date))
"""


def moving_sales(events: DataFrame, days: int) -> DataFrame:
    """Trailing `days`-day sales totals on the gap-free calendar, kept on every `days`-th date."""
    cal = daily_sales_calendar(events)
    w = Window.orderBy("day_index").rowsBetween(1 - days, 0)
    return (
        cal.withColumn("moving", F.sum("sales").over(w))
        .where(F.col("day_index") % days == 0)
        .select("sales_date", money(F.col("moving")).alias(f"moving_{days}d_sales"))
        .orderBy("sales_date")
    )


def moving_sales_7d(events: DataFrame) -> DataFrame:
    return moving_sales(events, 7)


def moving_sales_30d(events: DataFrame) -> DataFrame:
    return moving_sales(events, 30)


def _moving_sql(days: int) -> str:
    return _calendar_sql() + f"""
SELECT sales_date, moving_{days}d_sales FROM (
  SELECT sales_date, idx, sum(sales) OVER (ORDER BY idx ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW)::DECIMAL(38,2)
         AS moving_{days}d_sales FROM c)
WHERE idx % {days} = 0
"""


MOVING_SALES_7D_SQL = _moving_sql(7)
MOVING_SALES_30D_SQL = _moving_sql(30)


def sales_moving_average(events: DataFrame) -> DataFrame:
    """Daily sales with trailing 7- and 30-day mean sales; null until the window is full."""
    cal = daily_sales_calendar(events)
    out = [F.col("sales_date"), F.col("sales")]
    for days in (7, 30):
        w = Window.orderBy("day_index").rowsBetween(1 - days, 0)
        mean = round_ratio(F.sum("sales").over(w), F.lit(days))
        out.append(F.when(F.col("day_index") >= days, mean).alias(f"moving_avg_{days}d"))
    return cal.select(*out).orderBy("sales_date")


SALES_MOVING_AVERAGE_SQL = _calendar_sql() + f"""
SELECT sales_date, sales,
  CASE WHEN idx >= 7 THEN {duck.ratio('sum(sales) OVER (ORDER BY idx ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', '7')} END
    AS moving_avg_7d,
  CASE WHEN idx >= 30 THEN {duck.ratio('sum(sales) OVER (ORDER BY idx ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)', '30')} END
    AS moving_avg_30d
FROM c
"""


def mean_period_sales(events: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Mean total of the complete consecutive `p`-day blocks of the calendar, for each p."""
    cal = daily_sales_calendar(events)
    out = None
    for p in periods:
        blocks = (
            cal.groupBy(F.floor((F.col("day_index") - 1) / p).alias("block"))
            .agg(F.sum("sales").alias("total"), F.count(F.lit(1)).alias("days"))
            .where(F.col("days") == p)
        )
        row = blocks.agg(
            round_ratio(F.sum("total"), F.count(F.lit(1))).alias("mean_sales")
        ).select(F.lit(p).cast("int").alias("period_days"), "mean_sales")
        out = row if out is None else out.unionByName(row)
    return out


MEAN_PERIOD_SALES_SQL = _calendar_sql() + f"""
, blk AS (SELECT p, (idx - 1) // p AS block, sum(sales) AS total, count(*) AS days
         FROM c, (VALUES (7), (30)) v(p) GROUP BY 1, 2)
SELECT v.p::INTEGER AS period_days,
       {duck.ratio('sum(total) FILTER (WHERE days = v.p)', 'count(*) FILTER (WHERE days = v.p)')} AS mean_sales
FROM (VALUES (7), (30)) v(p) LEFT JOIN blk ON blk.p = v.p GROUP BY v.p
"""


def linear_forecast(daily: DataFrame, points: int, at: int, by: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Least-squares line through the last `points` dates of a daily series, evaluated at x = `at`.

    `daily` has columns (*by, d, y): one row per date (a null date ranks below
    every date) with y possibly null. The latest `points` dates are numbered
    x = 1..n from the earliest. Null y is skipped in Sy and Sxy but counted in
    n and Sx. The slope is A / D and the intercept B / D with exact numerators
    A = n*Sxy - Sx*Sy, B = Sy*Sxx - Sx*Sxy and D = n*Sxx - Sx^2, each divided
    once; the forecast (A*at + B) / D is rounded exactly. All are null when
    n < 2 or every y is null.
    """
    order = F.col("d").desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    kept = daily.withColumn("r", F.row_number().over(w)).where(F.col("r") <= points)
    # With r = 1 for the latest date, x = n + 1 - r; sums over x follow from n.
    agg = kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("r")).alias("sry"),
    ) if by else kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("r")).alias("sry"),
    )
    nl = F.col("n")
    n = exact_int(nl)
    sx = exact_int(F.call_function("div", nl * (nl + 1), F.lit(2)))
    sxx = exact_int(F.call_function("div", nl * (nl + 1) * (nl * 2 + 1), F.lit(6)))
    sy = F.col("sy")
    sxy = (n + 1) * sy - F.col("sry")
    a = n * sxy - sx * sy
    b = sy * sxx - sx * sxy
    d = n * sxx - sx * sx
    valid = (F.col("n") >= 2) & sy.isNotNull() & (d != 0)
    name = out or f"forecast_sales_day_{at}"
    return agg.select(
        *by,
        F.when(valid, a.cast("double") / d.cast("double")).alias("slope"),
        F.when(valid, b.cast("double") / d.cast("double")).alias("intercept"),
        F.when(valid, round_ratio(a * F.lit(at) + b, d).cast("double")).alias(name),
    )


def _daily_purchase_totals(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        events.where(is_purchase(F.col("event_type")))
        .groupBy(*by, F.to_date(F.col("event_time")).alias("d"))
        .agg(money(F.sum(F.col("sales_amount"))).alias("y"))
    )


def forecast_sales(events: DataFrame, points: int) -> DataFrame:
    """Linear forecast one step past the last `points` purchase dates."""
    return linear_forecast(_daily_purchase_totals(events), points, points + 1)


def forecast_sales_7d(events: DataFrame) -> DataFrame:
    return forecast_sales(events, 7)


def forecast_sales_30d(events: DataFrame) -> DataFrame:
    return forecast_sales(events, 30)


def sales_forecast_by_category(events: DataFrame, points: int = 30) -> DataFrame:
    """The `points`-date linear forecast computed separately for each non-null category."""
    daily = _daily_purchase_totals(events.where(F.col("product_category").isNotNull()), ["product_category"])
    return linear_forecast(daily, points, points + 1, ["product_category"])


def _forecast_sql(points: int, by: str | None = None) -> str:
    at = points + 1
    part = f"PARTITION BY {by} " if by else ""
    sel = f"{by}, " if by else ""
    where = f" AND {by} IS NOT NULL" if by else ""
    grp = f"GROUP BY {by}" if by else ""
    num_a = "(n * sxy - sx * sy)"
    num_b = "(sy * sxx - sx * sxy)"
    den = "(n * sxx - sx * sx)"
    ok = f"n >= 2 AND sy IS NOT NULL AND {den} <> 0"
    return f"""
WITH d AS (SELECT {sel}event_time::DATE AS d, sum(sales_amount)::DECIMAL(38,2) AS y FROM user_events
           WHERE event_type = 'purchase'{where} GROUP BY ALL),
k AS (SELECT *, row_number() OVER ({part}ORDER BY d DESC NULLS LAST) AS r FROM d),
x AS (SELECT *, count(*) OVER ({part.strip() if part else ''}) + 1 - r AS x FROM k WHERE r <= {points}),
s AS (SELECT {sel}count(*)::HUGEINT AS n, sum(x)::HUGEINT AS sx, sum(x * x)::HUGEINT AS sxx,
             sum(y) AS sy, sum(x * y) AS sxy FROM x {grp})
SELECT {sel}CASE WHEN {ok} THEN {num_a}::DOUBLE / {den}::DOUBLE END AS slope,
       CASE WHEN {ok} THEN {num_b}::DOUBLE / {den}::DOUBLE END AS intercept,
       CASE WHEN {ok} THEN {duck.ratio(f'({num_a} * {at} + {num_b})', den)}::DOUBLE END AS forecast_sales_day_{at}
FROM s
"""


FORECAST_SALES_7D_SQL = _forecast_sql(7)
FORECAST_SALES_30D_SQL = _forecast_sql(30)
SALES_FORECAST_BY_CATEGORY_SQL = _forecast_sql(30, "product_category")


def forecast_backtest(events: DataFrame, points: int = 7) -> DataFrame:
    """Compare the `points`-date forecast with the actual total, date by date.

    Purchase dates are numbered j = 1..D. For date j > points the line is fitted
    to dates j-points..j-1 with x = 1..points, so x = i - (j - points - 1) for
    date i, and Sxy = S(i*y) - (j - points - 1) * Sy over the trailing frame.
    Two trailing-window sums over the day-sized series give every fit at once.
    """
    daily = (
        events.where(is_purchase(F.col("event_type")) & F.col("event_time").isNotNull())
        .groupBy(F.to_date(F.col("event_time")).alias("sales_date"))
        .agg(money(F.coalesce(F.sum(F.col("sales_amount")), F.lit(0))).alias("actual"))
    )
    j = F.row_number().over(Window.orderBy("sales_date"))
    frame = Window.orderBy("j").rowsBetween(-points, -1)
    n = points
    sx = n * (n + 1) // 2
    sxx = n * (n + 1) * (2 * n + 1) // 6
    d = n * sxx - sx * sx
    numbered = daily.withColumn("j", j)
    sums = numbered.select(
        "sales_date",
        "actual",
        "j",
        F.sum("actual").over(frame).alias("sy"),
        F.sum(F.col("actual") * F.col("j")).over(frame).alias("siy"),
    ).where(F.col("j") > points)
    sy = F.col("sy")
    sxy = F.col("siy") - (F.col("j") - (points + 1)) * sy
    a = sxy * n - sy * sx
    b = sy * sxx - sxy * sx
    predicted = round_ratio(a * (points + 1) + b, F.lit(d)).cast("double")
    return sums.select(
        "sales_date",
        "actual",
        predicted.alias("predicted"),
        (F.col("actual").cast("double") - predicted).alias("error"),
    ).orderBy("sales_date")


FORECAST_BACKTEST_SQL = f"""
WITH d AS (SELECT event_time::DATE AS sales_date, coalesce(sum(sales_amount), 0)::DECIMAL(38,2) AS actual
           FROM user_events WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1),
n AS (SELECT *, row_number() OVER (ORDER BY sales_date) AS j FROM d),
s AS (SELECT *, sum(actual) OVER w AS sy, sum(actual * j) OVER w AS siy FROM n
      WINDOW w AS (ORDER BY j ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
f AS (SELECT sales_date, actual, j, sy, siy - (j - 8) * sy AS sxy FROM s WHERE j > 7)
SELECT sales_date, actual, {duck.ratio('((7 * sxy - 28 * sy) * 8 + (sy * 140 - 28 * sxy))', '196')}::DOUBLE AS predicted,
       actual::DOUBLE - {duck.ratio('((7 * sxy - 28 * sy) * 8 + (sy * 140 - 28 * sxy))', '196')}::DOUBLE AS error
FROM f
"""


def average_order_value_monthly(events: DataFrame) -> DataFrame:
    """Paid purchase orders, revenue and average order value per calendar month."""
    paid = events.where(is_purchase(F.col("event_type")) & F.col("sales_amount").isNotNull() & F.col("event_time").isNotNull())
    return (
        paid.groupBy(month_start(F.col("event_time")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("orders"), money(F.sum(F.col("sales_amount"))).alias("revenue"))
        .withColumn("average_order_value", round_ratio(F.col("revenue"), F.col("orders")))
        .orderBy("month_start")
    )


AVERAGE_ORDER_VALUE_MONTHLY_SQL = f"""
SELECT month_start, orders, revenue, {duck.ratio('revenue', 'orders')} AS average_order_value FROM (
  SELECT date_trunc('month', event_time)::DATE AS month_start, count(*) AS orders,
         sum(sales_amount)::DECIMAL(38,2) AS revenue FROM user_events
  WHERE event_type = 'purchase' AND sales_amount IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
"""


def daily_kpi_summary(events: DataFrame) -> DataFrame:
    """Events, distinct users and sessions, purchases and purchase revenue per calendar day."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date(F.col("event_time")).alias("event_date"))
        .agg(*daily_kpi_measures())
        .orderBy("event_date")
    )


def daily_kpi_measures() -> list[Column]:
    purchase = is_purchase(F.col("event_type"))
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(purchase).alias("purchases"),
        money(F.coalesce(F.sum(F.when(purchase, F.col("sales_amount"))), F.lit(0))).alias("revenue"),
    ]


DAILY_KPI_SUMMARY_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(sales_amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
FROM user_events WHERE event_time IS NOT NULL GROUP BY 1
"""
