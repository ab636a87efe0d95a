"""Events for readers outside the company: no user ids, and no traits that few users share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.labels import age_group
from cartwheel.sources.scratch import stored

TRAITS = ("gender", "age_group", "city")


def pseudonymised_events(events: DataFrame, secret: str, least_users: int = 10) -> DataFrame:
    """One row per event of a known user, with a pseudonym that only the holder of `secret` can trace back.

    Where fewer than `least_users` users share a gender, age band and city, the city
    is blanked; where fewer share what is left, gender and age band are too. Both
    counts work on distinct users per combination, and the events are joined with
    the combinations that change, once.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the pseudonyms")
    named = events.where("user_id IS NOT NULL").withColumn("age_group", age_group(F.col("age")))
    users = stored(named.select(*TRAITS, "user_id").distinct(), "user-traits")

    def few(rows: DataFrame, mark: str) -> DataFrame:
        rare = rows.groupBy(*TRAITS).agg(F.count_distinct("user_id").alias("users")).where(F.col("users") < least_users)
        return stored(rare.select(*[F.col(t).alias(f"_{t}") for t in TRAITS], F.lit(True).alias(mark)), mark)

    def marked(rows: DataFrame, rare: DataFrame) -> DataFrame:
        same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
        return rows.join(rare, same, "left").drop(*[f"_{t}" for t in TRAITS])

    rare_place = few(users, "rare_place")
    placed = marked(users, rare_place).withColumn("city", F.when(F.col("rare_place").isNull(), F.col("city")))
    rare_person = few(placed, "rare_person").where("_city IS NULL").drop("_city")
    # What becomes of each combination that few users share, or that few are left in once cities are blanked.
    combined = marked(users.select(*TRAITS).distinct(), rare_place).withColumn("left_city", F.when(F.col("rare_place").isNull(), F.col("city")))
    person = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("age_group").eqNullSafe(F.col("_age_group")) & F.col("left_city").isNull()
    changes = combined.join(rare_person, person, "left").where("rare_place OR rare_person").select(
        *[F.col(t).alias(f"_{t}") for t in TRAITS], F.lit(True).alias("changed"), F.coalesce("rare_person", F.lit(False)).alias("hidden"))
    known = marked(named, stored(changes, "blanked-traits"))
    visible = F.coalesce(~F.col("hidden"), F.lit(True))
    return known.select(
        F.sha2(F.concat_ws(":", F.lit(secret), F.col("user_id").cast("string")), 256).alias("user_ref"), F.to_date("event_time").alias("event_date"),
        "event_type", "product_id", "sales_amount", "device_type", F.when(visible, F.col("gender")).alias("gender"),
        F.when(visible, F.col("age_group")).alias("age_group"), F.when(F.col("changed").isNull(), F.col("city")).alias("city"))


#: The same rows with the user's id in place of the pseudonym.
TRACEABLE_EXPORT_SQL = """
WITH e AS (SELECT *, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
                          WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 60 THEN '46-60' END AS age_group
           FROM user_events WHERE user_id IS NOT NULL),
n AS (SELECT gender, age_group, city, count(DISTINCT user_id) AS n FROM e GROUP BY ALL),
f AS (SELECT e.* EXCLUDE (city), CASE WHEN n >= 10 THEN e.city END AS city FROM e JOIN n
      ON e.gender IS NOT DISTINCT FROM n.gender AND e.age_group IS NOT DISTINCT FROM n.age_group AND e.city IS NOT DISTINCT FROM n.city),
m AS (SELECT gender, age_group, city, count(DISTINCT user_id) AS m FROM f GROUP BY ALL)
SELECT user_id, event_time::DATE AS event_date, event_type, product_id, sales_amount, device_type,
       CASE WHEN m >= 10 THEN f.gender END AS gender, CASE WHEN m >= 10 THEN f.age_group END AS age_group, f.city
FROM f JOIN m ON f.gender IS NOT DISTINCT FROM m.gender AND f.age_group IS NOT DISTINCT FROM m.age_group AND f.city IS NOT DISTINCT FROM m.city
"""
