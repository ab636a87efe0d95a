"""How likely each user is to stay away, learned from how earlier users behaved."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.labels import is_purchase
from cartwheel.sources.scratch import stored

FEATURES = ("away", "away_for_them", "tenure", "days_30", "days_90", "days_all", "events_30", "purchases")


def _habits(days: DataFrame, at: Column) -> DataFrame:
    """Per user with activity before the date `at`: logarithms of absence, age and activity up to then."""
    since = F.datediff(at, "event_date")

    def within(n: int, value: Column) -> Column:
        return F.sum(F.when(since <= n, value).otherwise(0))

    one = F.lit(1)
    told = days.where(F.col("event_date") < at).groupBy("user_id").agg(
        F.min(since).alias("away"), F.max(since).alias("tenure"), within(30, one).alias("days_30"), within(90, one).alias("days_90"),
        F.count(one).alias("days_all"), within(30, F.col("events")).alias("events_30"), F.sum("purchases").alias("purchases"))
    # Two weeks away mean little for someone who comes once a month.
    told = told.withColumn("away_for_them", F.col("away") * F.col("days_all") / F.col("tenure"))
    return told.select("user_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def _returned(days: DataFrame, at: Column, horizon_days: int) -> DataFrame:
    """Users with activity in the `horizon_days` days from `at` on."""
    return days.where((F.col("event_date") >= at) & (F.col("event_date") < F.date_add(at, horizon_days))).select(
        F.col("user_id"), F.lit(False).alias("churned")).distinct()


def churn_prediction(events: DataFrame, cutoff: str = "2025-12-01", horizon_days: int = 30, periods: int = 3) -> DataFrame:
    """Per user seen before `cutoff`: the estimated chance of no event in the following `horizon_days` days, and what happened.

    A logistic regression learns from `periods` earlier cutoffs, each a horizon
    before the next, whose outcome was known by `cutoff`. Later rows only tell
    `churned`. If all users of these periods churned or none did, everyone gets
    their smoothed share; without any, one half.
    """
    at = F.lit(cutoff).cast("date")
    rows = events.where("user_id IS NOT NULL AND event_time IS NOT NULL").withColumn("event_date", F.to_date("event_time"))
    days = stored(
        rows.where(F.col("event_date") < F.date_add(at, horizon_days)).groupBy("user_id", "event_date").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(is_purchase(F.col("event_type"))).alias("purchases")),
        "active-days")

    def known(cut: Column) -> DataFrame:
        return _habits(days, cut).join(_returned(days, cut, horizon_days), "user_id", "left").fillna(True, ["churned"])

    past = stored(reduce(DataFrame.union, [known(F.date_sub(at, horizon_days * n)) for n in range(1, periods + 1)]), "churn-training")
    n, gone = past.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    now = known(at)
    if gone in (0, n):
        return now.select("user_id", F.lit((gone + 1) / (n + 2)).alias("churn_probability"), "churned")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=1e-3).fit(
        vectors.transform(past.withColumn("label", F.col("churned").cast("double"))))
    scored = model.transform(vectors.transform(now))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
