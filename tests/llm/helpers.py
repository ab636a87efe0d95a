"""Small documents that the tests make up, with the odd rows that every operator has to stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, source: str | None = "s", first_id: int = 0) -> DataFrame:
    rows = [(first_id + i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names the operators use inside."""
    names = ["row_key", "kinds", "spans", "size", "component", "node", "words", "shard", "slot", "score", "kept", "copies"]
    return df.selectExpr("*", *[f"'x' AS {n}" for n in names if n not in df.columns])
