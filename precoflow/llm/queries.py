"""The operators over a folder of tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.llm import (
    bpe, byte_cnn, exact_dedup, packing, periodic, quality_rules, ranking, sharding, shingle_join, simhash, sparse_suffix,
    url_filter,
)
from precoflow.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
ALLOWED_ADDRESSES = ["com/", "www.example.com/en/"]
BLOCKED_ADDRESSES = ["example.com/en/", "net/es/", "net/fr/"]
NEAR_DUPLICATE_BITS = 2
NEAR_DUPLICATE_SHINGLE = 3


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text. The
    tokenizer file lies in the folder named by ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents"), path)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of 2,048 words."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by its address."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), ALLOWED_ADDRESSES, BLOCKED_ADDRESSES)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document on one of eight shards in two regions."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), sharding.even_tree(2))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_BITS, NEAR_DUPLICATE_SHINGLE)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the weakly supervised quality rules."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of documents whose words repeat elsewhere, 50 or more together."""
    return sparse_suffix.repeated_passages(read_table(spark, data_dir, "documents"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by the byte-level classifier."""
    return byte_cnn.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def rank_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, to see where its text may have leaked."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: how many periodic runs it has, the longest of them, and digests of all runs
    and of the text without their repeats."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = periodic.periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share nine tenths of their three-word runs."""
    groups = shingle_join.similar_documents(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("id", "doc_id")
