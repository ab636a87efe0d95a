"""The corpus operators with production settings over the tables of one folder: `documents`, `pages`, `embeddings`, ..."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.clusters import cluster_vectors
from cartwheel.llm.decontamination import find_leaks
from cartwheel.llm.embeddings import near_duplicate_vectors
from cartwheel.llm.html import main_text_report
from cartwheel.llm.mixing import mixing_report
from cartwheel.llm.personal_data import personal_data_report
from cartwheel.llm.quality import quality_report
from cartwheel.llm.secrets import secret_report
from cartwheel.llm.sharding import sharding_report
from cartwheel.llm.simhash import near_duplicate_report
from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.token_counts import count_tokens, read_definition


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = read_definition(os.path.join(folder, "byte_bpe_50k.json"))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), definition)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text_report(read_corpus_table(spark, data_dir, "pages"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors and their groups."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there."""
    return sharding_report(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junk and abuse scores of every document."""
    return quality_report(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_report(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing_report(read_corpus_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding and how tight it is."""
    return cluster_vectors(read_corpus_table(spark, data_dir, "embeddings"))
