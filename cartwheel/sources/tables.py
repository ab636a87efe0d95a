"""Declared schemas and readers for the store's three tables.

Every job reads through these functions so that the schema is declared, not
inferred: a column that changes type in new files fails loudly at read time
instead of silently widening, and Catalyst gets an exact `ReadSchema` to prune
against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_amount", T.DecimalType(18, 2)),
        T.StructField("gender", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("test_group", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("session_duration", T.IntegerType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("user_signup_date", T.DateType()),
        T.StructField("product_rating", T.DecimalType(3, 2)),
        T.StructField("channel", T.StringType()),
        T.StructField("acquisition_cost", T.DecimalType(18, 2)),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

USER_PROFILE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("user_signup_date", T.DateType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("test_group", T.StringType()),
        T.StructField("acquisition_cost", T.DecimalType(18, 2)),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("list_price", T.DecimalType(18, 2)),
        T.StructField("avg_rating", T.DecimalType(3, 2)),
        T.StructField("launched_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "user_events": USER_EVENTS_SCHEMA,
    "user_profile_updates": USER_PROFILE_UPDATES_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
}

# Columns of the clean event table: the raw columns plus the partition column.
CLEAN_EVENT_COLUMNS = [f.name for f in USER_EVENTS_SCHEMA.fields] + ["event_date"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the store's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_events")


def read_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profile_updates")


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")
