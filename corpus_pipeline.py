"""From raw documents to token ids: a corpus in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
one before it kept, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, line_dedup, quality, queries, sentencepiece_bpe, simhash
from tessera.session import new_run_dir
from tessera.sources.tables import load, materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not reject."""
    score = quality.quality_score(quality.fit_on_labels(docs, load(spark, data_dir, "labels")))
    return docs.filter(score(F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the runs of lines that earlier ones have; n_chars follows the text.

    A document that only repeats earlier ones has nothing left, and goes.
    """
    rest = line_dedup.remove_repeated_lines(docs).filter((F.col("lines_removed") == 0) | F.col("text").rlike("\\S"))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.decontaminate(docs, load(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids and the text that they decode to."""
    return sentencepiece_bpe.tokenized_documents(docs, queries.tokenizer_model())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents; every stage's table stays in a folder of this run."""
    docs, folder = load(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{i}-{name.replace(' ', '-')}")
    return docs
