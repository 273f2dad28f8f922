"""Data-quality reports over the shared price table and the landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date, currency_price, plain_price
from precoflow.plans.quotes import read_quotes
from precoflow.session import read_table
from precoflow.sources.lines import file_quality


def unparseable_price_audit(quotes: DataFrame) -> DataFrame:
    """Per landed file: rows, missing prices and prices each cleaning rule rejects."""
    raw = F.col("price_raw")
    present = raw.isNotNull()
    return quotes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(raw.isNull()).alias("missing"),
        F.count_if(present & currency_price(raw).isNull()).alias("bad_currency"),
        F.count_if(present & plain_price(raw).isNull()).alias("bad_plain"),
    )


def arrival_manifest(quotes: DataFrame) -> DataFrame:
    """Per landed file: rows, landing times and the collection dates covered."""
    date = collection_date("collected_on")
    return quotes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min(date).alias("min_collected"),
        F.max(date).alias("max_collected"),
        F.count_if(date.isNull()).alias("bad_dates"),
    )


def text_digest(columns: list[str]) -> Column:
    """The SHA-256 digest of several text columns, in 32 bytes. Every text is written with its length
    and a null as a dash, so no two different rows are written alike."""
    written = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*written), 256))


def repeated_quote_rows(quotes: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equal to null), with their size.

    Nearly every row is a group of its own, and each task holds its groups, so they are kept narrow:
    texts that are compared but not returned are grouped by their digest."""
    shown = ["source_file", "station_tax_id", "product", "collected_on", "price_raw"]
    texts = [c for c, kind in quotes.dtypes if kind == "string" and c not in shown]
    others = [c for c in quotes.columns if c not in shown and c not in texts]
    copies = quotes.groupBy(*shown, *others, text_digest(texts).alias("texts")).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).select(*shown, "copies")


def run_unparseable_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: missing prices and prices each cleaning rule rejects."""
    return unparseable_price_audit(read_quotes(spark, data_dir))


def run_arrival_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, landing times and the collection dates it covers."""
    return arrival_manifest(read_quotes(spark, data_dir))


def run_repeated_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows that occur more than once, with their number of copies."""
    return repeated_quote_rows(read_quotes(spark, data_dir))


def run_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: byte-order mark, header check, repeated headers, blank, short and long lines."""
    return file_quality(read_table(spark, data_dir, "price_lines"))
