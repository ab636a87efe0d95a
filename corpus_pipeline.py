"""From raw documents to training shards, one table per stage.

`run` reads the `documents` table of a folder and applies the stages in order:
drop junk and abuse, keep one document of each group of near-duplicates, drop
what repeats a benchmark, repeat or thin sources to their target weights, and
deal the rest into equal shards. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.decontamination import without_leaks
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.quality import keeps, score_quality
from cartwheel.llm.sharding import shard_documents
from cartwheel.llm.simhash import one_per_group
from cartwheel.llm.tables import materialize, read_corpus_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are prose and do not insult people."""
    return score_quality(docs, read_corpus_table(spark, data_dir, "labels")).where(keeps()).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat a benchmark item."""
    return without_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mix_sources(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return shard_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded training documents made from the `documents` table under `data_dir`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
