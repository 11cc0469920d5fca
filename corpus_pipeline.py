"""Prepares a corpus for training: filter, de-duplicate, mix and pack documents.

Each stage takes the documents that the stage before kept, as written to
Parquet. The last stage returns the packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levelcast.llm.exact_copies import drop_exact_copies
from levelcast.llm.mixing import take_mix
from levelcast.llm.near_copies import drop_near_copies
from levelcast.llm.packing import packed_corpus
from levelcast.llm.toxicity import drop_toxic
from levelcast.session import new_output_dir
from levelcast.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return packed_corpus(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``; returns the packed pieces."""
    docs = read_table(spark, base, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
