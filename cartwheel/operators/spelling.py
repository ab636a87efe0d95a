"""One spelling for labels that differ only in case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.labels import TRIM_CHARS

LABEL_COLUMNS = (
    "event_type", "gender", "device_type", "traffic_source", "test_group", "product_category",
    "membership_type", "user_segment", "channel", "city", "payment_method",
)


def _trimmed(label: Column | str) -> Column:
    return F.btrim(label, F.lit(TRIM_CHARS))


def standard_labels(events: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Every stored spelling of every label column, the spelling that stands for it, and its rows.

    Labels equal once trimmed and lower-cased belong together; the trimmed
    spelling on most rows stands for them, of equally frequent ones the least.
    Each column is counted on its own, so every scan reads a single column and
    all later steps work on distinct labels instead of rows.
    """
    counted = reduce(DataFrame.union, [
        events.where(F.col(c).isNotNull()).groupBy(F.lit(c).alias("column_name"), F.col(c).alias("stored_label")).agg(F.count(F.lit(1)).alias("rows"))
        for c in columns
    ])
    spelled = counted.withColumns({"spelling": _trimmed("stored_label"), "same": F.lower(_trimmed("stored_label"))})
    votes = spelled.groupBy("column_name", "same", "spelling").agg(F.sum("rows").alias("votes"))
    chosen = votes.groupBy("column_name", "same").agg(F.min_by("spelling", F.struct(-F.col("votes"), F.col("spelling"))).alias("standard_label"))
    return spelled.join(chosen, ["column_name", "same"]).select("column_name", "stored_label", "standard_label", "rows")


def with_standard_labels(events: DataFrame, labels: DataFrame) -> DataFrame:
    """`events` with every label replaced by its standard label; nulls and labels not listed stay.

    Only spellings that change are joined, one join per column that has any. Read
    `labels` from a stored table: its measured size then decides between sending
    it to all tasks and shuffling.
    """
    changed = labels.where("stored_label <> standard_label")
    columns = [r.column_name for r in changed.select("column_name").distinct().collect()]  # a fixed set of columns
    out = events
    for c in columns:
        new = changed.where(F.col("column_name") == c).select(F.col("stored_label").alias("_stored"), F.col("standard_label").alias("_standard"))
        out = out.join(new, F.col(c) == F.col("_stored"), "left").withColumn(c, F.coalesce("_standard", c)).drop("_stored", "_standard")
    return out.select(*events.columns)


_SPACE = "' ' || chr(9) || chr(10) || chr(13)"

STANDARDISE_EVENT_LABELS_SQL = f"""
WITH c AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS stored_label, count(*) AS rows FROM user_events WHERE {c} IS NOT NULL GROUP BY 2" for c in LABEL_COLUMNS)}),
t AS (SELECT *, trim(stored_label, {_SPACE}) AS spelling, lower(trim(stored_label, {_SPACE})) AS same FROM c),
v AS (SELECT column_name, same, spelling, sum(rows) AS votes FROM t GROUP BY 1, 2, 3),
s AS (SELECT column_name, same, spelling AS standard_label FROM v
      QUALIFY row_number() OVER (PARTITION BY column_name, same ORDER BY votes DESC, spelling) = 1)
SELECT column_name, stored_label, standard_label, rows FROM t JOIN s USING (column_name, same)
"""
