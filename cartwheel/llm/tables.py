"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.scratch import scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` (one Parquet file or folder) under `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once below the session's checkpoint folder and read it back.

    The result survives lost executors, has measured sizes for join planning and
    no inherited partitioning, so adaptive execution can split a hot key when
    the table is joined. The files stay there like other checkpoints do.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just `doc_id` and `text` of each row; whatever else the table holds cannot clash with later names."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
