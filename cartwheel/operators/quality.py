"""Validation, de-duplication and data-quality reports for raw delivered events.

The same rules serve the batch ingest, the streaming ingest and the reports,
so a row is judged identically wherever it is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.labels import VALID_EVENT_TYPES, normalized_event_type
from cartwheel.sources.scratch import stored
from cartwheel.sources.tables import CLEAN_EVENT_COLUMNS, USER_EVENTS_SCHEMA

# Rejection reasons, in the order they are tested; a row gets the first that applies.
REASONS = ("missing_event_id", "missing_user_id", "missing_event_time", "bad_event_type")


def rejection_reason() -> Column:
    """The first validation rule a raw event row breaks, or null for a valid row."""
    norm = normalized_event_type(F.col("event_type"))
    return (
        F.when(F.col("event_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("user_id").isNull(), F.lit(REASONS[1]))
        .when(F.col("event_time").isNull(), F.lit(REASONS[2]))
        .when(F.col("event_type").isNull() | ~norm.isin(*VALID_EVENT_TYPES), F.lit(REASONS[3]))
    )


def with_reason(events: DataFrame) -> DataFrame:
    return events.withColumn("reason", rejection_reason())


def valid_rows(events: DataFrame) -> DataFrame:
    """Valid rows with event_type normalised and event_date added (duplicates kept)."""
    return (
        with_reason(events)
        .where(F.col("reason").isNull())
        .withColumn("event_type", normalized_event_type(F.col("event_type")))
        .withColumn("event_date", F.to_date("event_time"))
        .select(*CLEAN_EVENT_COLUMNS)
    )


def quarantined_rows(events: DataFrame) -> DataFrame:
    """Invalid rows as delivered, with the reason they were rejected."""
    return with_reason(events).where(F.col("reason").isNotNull())


def first_delivery(rows: DataFrame, key: str = "event_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the earliest `order` value.

    Copies that tie on `order` but differ are resolved by the smallest row
    content (columns in table order), so reruns pick the same row. `min` over a
    struct led by `order` is an algebraic aggregate: Spark keeps one candidate
    per key in each task before the shuffle, so no key's rows are ever gathered
    in one place.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in others])
    return rows.groupBy(key).agg(F.min(packed).alias("_row")).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in [order, *others]]
    ).select(*rows.columns)


#: Repeated ids, at most, that are sent to every executor, 8 bytes each.
MAX_SENT_IDS = 4_000_000


def first_delivery_of_few_copies(rows: DataFrame, key: str = "event_id") -> DataFrame:
    """`first_delivery` for many rows that seldom repeat a key; it reads `rows` three times.

    Only the keys' hashes are shuffled to find those that occur more than once.
    Rows with such a hash are compared with each other, all others stay where
    they are. If more hashes than `MAX_SENT_IDS` repeat, all rows are compared.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    repeated = stored(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), "repeated-ids")
    if repeated.count() > MAX_SENT_IDS:
        return first_delivery(rows, key)
    copies = hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*rows.columns)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*rows.columns)
    return single.unionByName(first_delivery(copies, key))


def clean_events(events: DataFrame) -> DataFrame:
    """The clean event table: valid rows, one per event_id (its earliest delivery)."""
    return first_delivery(valid_rows(events))


_CLEAN_SQL_BASE = """
WITH v AS (SELECT * REPLACE (lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) AS event_type),
                  event_time::DATE AS event_date
           FROM user_events
           WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
             AND lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13)))
                 IN ('login', 'view_product', 'add_to_cart', 'checkout', 'purchase', 'logout')),
clean AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, TIE_BREAK) AS rn FROM v) WHERE rn = 1)
""".replace(
    "TIE_BREAK",
    ", ".join(f"{c} NULLS FIRST" for c in CLEAN_EVENT_COLUMNS if c not in ("event_id", "ingested_at")),
)

INGEST_USER_EVENTS_SQL = _CLEAN_SQL_BASE + "SELECT * FROM clean"


def quarantine_summary(events: DataFrame) -> DataFrame:
    """Rejected rows per reason with the first and last ingestion time."""
    return (
        quarantined_rows(events)
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


QUARANTINE_SUMMARY_SQL = """
SELECT reason, count(*) AS rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (SELECT *, CASE WHEN event_id IS NULL THEN 'missing_event_id'
                     WHEN user_id IS NULL THEN 'missing_user_id'
                     WHEN event_time IS NULL THEN 'missing_event_time'
                     WHEN event_type IS NULL OR lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13)))
                          NOT IN ('login', 'view_product', 'add_to_cart', 'checkout', 'purchase', 'logout')
                     THEN 'bad_event_type' END AS reason FROM user_events)
WHERE reason IS NOT NULL GROUP BY reason
"""


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per column of the raw table: total rows, null rows and exact distinct non-null values.

    Each column has an aggregate of its own, whose scan reads that column alone, so
    the table is read once in all. An empty table gives a row of zeros per column.
    """
    counted = [
        events.agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("total_rows"),
            (F.count(F.lit(1)) - F.count(c)).alias("null_rows"),
            F.count_distinct(c).alias("distinct_values"),
        )
        for c in events.columns
    ]
    return reduce(DataFrame.union, counted)


EVENT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS total_rows, count(*) - count({f.name}) AS null_rows, "
    f"count(DISTINCT {f.name}) AS distinct_values FROM user_events"
    for f in USER_EVENTS_SCHEMA.fields
)
