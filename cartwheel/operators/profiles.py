"""User profiles from change records: current state, versioned history, as-of lookups and erasure.

A profile change record is an upsert (full new profile) or a delete. The
latest record per user is found with `max` over a struct led by (updated_at,
received_at), an algebraic aggregate, so the records are never
sorted per user. History needs each version's successor, found with a window
over one user's versions (a handful per user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.scratch import stored

PROFILE_COLUMNS = (
    "gender",
    "age",
    "user_signup_date",
    "membership_type",
    "city",
    "user_segment",
    "test_group",
    "acquisition_cost",
)

DELETE = "delete"

# Record columns after the two ordering times; ties on both times are broken by
# these values in this order (greatest first, a value above null), so reruns
# and other engines pick the same record.
_TIE_COLUMNS = ("op", *PROFILE_COLUMNS)


def _tie_break_sql() -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in _TIE_COLUMNS)


def latest_record(updates: DataFrame, by=("user_id",)) -> DataFrame:
    """One record per key of `by`: the greatest (updated_at, received_at), ties broken by content.

    `max` over a struct that starts with the ordering times is an algebraic
    aggregate: Spark keeps one candidate per key in each task before the shuffle.
    """
    order = ["updated_at", "received_at", *_TIE_COLUMNS]
    packed = F.struct(*[F.col(c) for c in order])
    others = [c for c in updates.columns if c not in by]
    return updates.groupBy(*by).agg(F.max(packed).alias("_r")).select(
        *by, *[F.col(f"_r.{c}").alias(c) for c in others]
    )


def current_user_profiles(updates: DataFrame) -> DataFrame:
    """One current profile row per user whose latest record is not a delete."""
    latest = latest_record(updates)
    return latest.where(F.col("op") != F.lit(DELETE)).select("user_id", "updated_at", *PROFILE_COLUMNS)


CURRENT_USER_PROFILES_SQL = f"""
SELECT user_id, updated_at, gender, age, user_signup_date, membership_type, city, user_segment, test_group,
       acquisition_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, received_at DESC, {_tie_break_sql()}) AS rn
  FROM user_profile_updates) WHERE rn = 1 AND op <> 'delete'
"""


def profile_versions(updates: DataFrame) -> DataFrame:
    """One version per distinct (user_id, updated_at): the record received last, ties broken by content."""
    return latest_record(updates, ("user_id", "updated_at"))


def user_profile_history(updates: DataFrame) -> DataFrame:
    """Versioned profile history with validity intervals [valid_from, valid_to) per user."""
    versions = profile_versions(updates)
    nxt = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    return versions.select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        (F.col("op") == F.lit(DELETE)).alias("is_deleted"),
        *PROFILE_COLUMNS,
    )


USER_PROFILE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY received_at DESC, {_tie_break_sql()}) AS rn
  FROM user_profile_updates) WHERE rn = 1)
SELECT user_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       op = 'delete' AS is_deleted, gender, age, user_signup_date, membership_type, city, user_segment, test_group,
       acquisition_cost
FROM v
"""


def events_with_profile_asof(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event with the profile version in effect at its time (as-of join on user and time).

    Versions become validity intervals, so the as-of lookup is an equi-join on
    user_id with a range condition that matches at most one interval. The
    interval side has a few rows per user and is stored first, so that adaptive
    execution can split the partition that holds a hot user's events.
    """
    history = stored(user_profile_history(updates), "profile-intervals").select(
        "user_id",
        F.col("valid_from").alias("profile_updated_at"),
        "valid_to",
        F.col("is_deleted").alias("profile_deleted"),
        F.col("membership_type").alias("profile_membership_type"),
        F.col("city").alias("profile_city"),
        F.col("test_group").alias("profile_test_group"),
    )
    ev = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "event_id", "user_id", "event_time"
    ).alias("e")
    h = history.alias("h")
    cond = (
        (F.col("e.user_id") == F.col("h.user_id"))
        & (F.col("e.event_time") >= F.col("h.profile_updated_at"))
        & (F.col("h.valid_to").isNull() | (F.col("e.event_time") < F.col("h.valid_to")))
    )
    return ev.join(h, cond, "left").select(
        "e.event_id",
        "e.user_id",
        "e.event_time",
        "h.profile_updated_at",
        "h.profile_deleted",
        "h.profile_membership_type",
        "h.profile_city",
        "h.profile_test_group",
    )


EVENTS_WITH_PROFILE_ASOF_SQL = f"""
WITH h AS ({USER_PROFILE_HISTORY_SQL})
SELECT e.event_id, e.user_id, e.event_time, h.valid_from AS profile_updated_at, h.is_deleted AS profile_deleted,
       h.membership_type AS profile_membership_type, h.city AS profile_city, h.test_group AS profile_test_group
FROM user_events e LEFT JOIN h ON e.user_id = h.user_id AND e.event_time >= h.valid_from
     AND (h.valid_to IS NULL OR e.event_time < h.valid_to)
WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL
"""


def erased_users(updates: DataFrame) -> DataFrame:
    """user_ids whose latest record is a delete; among records tied on both times, any delete counts."""
    key = F.struct("updated_at", "received_at", (F.col("op") == F.lit(DELETE)).alias("is_delete"))
    return (
        updates.groupBy("user_id")
        .agg(F.max(key).alias("k"))
        .where(F.col("k.is_delete"))
        .select("user_id")
    )


def erase_deleted_users(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """The clean event table without any row of an erased user."""
    return clean.join(erased_users(updates), "user_id", "left_anti").select(*clean.columns)


def _erase_sql() -> str:
    from cartwheel.operators.quality import _CLEAN_SQL_BASE

    return _CLEAN_SQL_BASE + """
, ranked AS (SELECT user_id, op, row_number() OVER (PARTITION BY user_id
               ORDER BY updated_at DESC, received_at DESC, (op = 'delete') DESC) AS rn FROM user_profile_updates),
erased AS (SELECT user_id FROM ranked WHERE rn = 1 AND op = 'delete')
SELECT * FROM clean WHERE user_id NOT IN (SELECT user_id FROM erased)
"""


ERASE_DELETED_USERS_SQL = _erase_sql()
