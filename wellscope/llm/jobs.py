"""Corpus jobs over a data folder: each applies one operator to the whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wellscope.llm import (
    chat,
    clustering,
    decontamination,
    language_model,
    line_frequency,
    mixing,
    ranked_search,
    repeated_runs,
    secret_scan,
    set_join,
    simhash,
    token_counts,
    token_files,
)
from wellscope.session import work_dir
from wellscope.sources.tables import read_table

# Closes every text in token files.
END_ID = 2


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, from ``folder`` or else the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    return language_model.score(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lose passages of 50 words or more to earlier documents, with the text that is left."""
    return repeated_runs.delete_repeated_runs(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return line_frequency.judge(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Write the token ids of documents and read them back: where each document stands, its length and a checksum."""
    path = work_dir(docs.sparkSession, f"tokens-{uuid.uuid4().hex}")
    token_files.write_tokens(docs, path, tokenizer_json("byte_bpe_50k.json"), END_ID)
    return token_files.read_documents(docs.sparkSession.read.parquet(path))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the token files."""
    return encoded_documents(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered for training."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with similar shingles that every document belongs to."""
    return set_join.similar_documents(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and its distance to the centroid."""
    return clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
