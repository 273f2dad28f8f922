"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it back for the next, so a
lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precoflow.llm.byte_cnn import drop_poor_quality
from precoflow.llm.exact_dedup import drop_exact_duplicates
from precoflow.llm.packing import pack_documents
from precoflow.llm.queries import NEAR_DUPLICATE_BITS, NEAR_DUPLICATE_SHINGLE
from precoflow.llm.simhash import drop_near_duplicates
from precoflow.llm.sparse_suffix import drop_repeated_passages
from precoflow.session import new_work_path, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the byte-level classifier rejects."""
    return drop_poor_quality(docs, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_BITS, NEAR_DUPLICATE_SHINGLE)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts later occurrences of long repeated passages out of the texts."""
    return drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining texts into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct),
    ("near-duplicate dedup", keep_dissimilar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of ``<data_dir>/documents.parquet``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_work_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
