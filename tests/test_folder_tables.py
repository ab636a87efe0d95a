"""Tables stored as folders of part files, and totals below zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.numeric import round_ratio
from cartwheel.plans import tables
from cartwheel.sources.tables import read_user_events
from cartwheel.streaming import jobs


def test_stream_reads_every_part_file(spark, sf001, scratch):
    events = read_user_events(spark, sf001)
    events.repartition(3).write.parquet(f"{scratch}/user_events.parquet")
    streamed, single = (jobs.streaming_funnel_users(spark, d) for d in (scratch, sf001))
    assert sorted(streamed.collect()) == sorted(single.collect()) != []


def test_ratio_with_a_negative_divisor(spark):
    row = spark.range(1).select(
        round_ratio(F.lit(Decimal("-50")), F.lit(-100)).alias("half"), round_ratio(F.lit(1), F.lit(-8)).alias("eighth"))
    assert tuple(row.first()) == (Decimal("0.50"), Decimal("-0.13"))


def test_text_files_are_replaced(spark, scratch):
    for text in ("one", "two"):
        tables.write_text(spark, f"{scratch}/pointer", text)
        assert tables.read_text(spark, f"{scratch}/pointer") == text
