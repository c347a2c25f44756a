"""Ready-made jobs over the text tables of a folder: each takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (
    chat,
    decontamination,
    embeddings,
    host_rules,
    licenses,
    line_dedup,
    quality,
    ranked_search,
    sentencepiece_bpe,
    sharding,
    simhash,
    suffix_dedup,
)
from tessera.sources.tables import load

TOKENIZER = "piece_bpe_32k.model"


def tokenizer_model(folder: str | None = None) -> bytes:
    """Contents of the SentencePiece model in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal size."""
    return sharding.shard_documents(load(spark, data_dir, "documents"), 8)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return embeddings.near_duplicate_vectors(load(spark, data_dir, "embeddings"), 0.98)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    return quality.score_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text that they decode to."""
    return sentencepiece_bpe.token_digests(sentencepiece_bpe.tokenized_documents(load(spark, data_dir, "documents"), tokenizer_model()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark."""
    return decontamination.contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when byte strings of earlier documents are removed."""
    return suffix_dedup.repeat_digests(load(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return chat.rotate_perspectives(load(spark, data_dir, "conversations"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier ones have."""
    return line_dedup.remove_repeated_lines(load(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def host_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source are good enough to keep."""
    return host_rules.judge_documents(load(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked_search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
