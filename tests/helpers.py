"""Comparison helpers: run a DuckDB statement over the same tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from cartwheel.sources.tables import USER_EVENTS_SCHEMA

TABLES = ("user_events", "user_profile_updates", "product_catalog")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, int):
        return ("i", v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = multiset(got), multiset(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}")


def made_up_events(spark, rows: int = 3_000):
    """Events made up for a test: 100 users, a session an hour, every tenth event a purchase, every 50th delivered twice."""
    i = F.col("id")
    day = F.timestamp_seconds(F.lit(1_717_200_000) + i * 600)
    values = {
        "event_id": i.cast("string"), "user_id": i % 100, "session_id": (i / 6).cast("int").cast("string"), "event_time": day.cast("timestamp_ntz"),
        "event_type": F.when(i % 10 == 0, "purchase").otherwise("view_product"), "sales_amount": (i % 7).cast("decimal(18,2)"),
        "channel": F.when(i % 3 > 0, (i % 3).cast("string")), "device_type": (i % 4).cast("string"), "membership_type": (i % 2).cast("string"), "ingested_at": day,
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_EVENTS_SCHEMA.fields]
    events = spark.range(0, rows, 1, 2).select(*columns)
    again = events.where("event_id % 50 = 0").withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 HOUR"))
    return events.unionByName(again)
