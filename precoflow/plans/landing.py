"""Landed price files: scans, header and length checks, and the bulk load
into the shared price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precoflow.session import new_work_path, read_table
from precoflow.sources.lines import (
    BOM, PRICE_COLUMNS, PRICE_HEADER, PRICE_HEADER_LABELS, bind_named, drop_header_rows, drop_short_rows, is_header,
    named_scan, positional_scan, with_fields,
)

# All-string schema of a landed price file, named by its header labels.
PRICE_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_HEADER_LABELS])


def _price_file_options(reader, encoding: str):
    return (
        reader.option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("pathGlobFilter", "*.[cC][sS][vV]")
    )


def _named_price_columns(raw: DataFrame) -> DataFrame:
    named = [F.col(f"`{label}`").alias(name) for label, name in zip(PRICE_HEADER_LABELS, PRICE_COLUMNS)]
    return raw.select(*named, F.col("_metadata.file_name").alias("file_name"))


def stream_price_files(
    spark: SparkSession, folder: str, encoding: str = "UTF-8", files_per_batch: int | None = None
) -> DataFrame:
    """Landed ``*.csv`` price files under ``folder`` as a stream, read like
    :func:`read_price_files`; each file is taken once per checkpoint. Partial
    downloads (``.crdownload``) never match and are not read."""
    reader = _price_file_options(spark.readStream.schema(PRICE_FILE_SCHEMA), encoding)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _named_price_columns(reader.csv(folder))


def read_price_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read every ``*.csv`` file (any case) under ``path`` as one price table.

    Fields are bound to an explicit all-string schema (no inference pass);
    ``enforceSchema=False`` makes a file whose header disagrees fail instead of
    being misread; ``escape='"'`` reads doubled quotes the way the files write
    them. Columns get the library's names; ``file_name`` is the source file's name.
    """
    return _named_price_columns(_price_file_options(spark.read.schema(PRICE_FILE_SCHEMA), encoding).csv(path))


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of every ``*.csv`` file (any case) in and below the folder ``path`` as
    ``(file_name, line)``: what the raw-line jobs read, whatever the files' headers say."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]")
    line = F.regexp_replace("value", "\r$", "")
    return reader.text(path).select(F.col("_metadata.file_name").alias("file_name"), line.alias("line"))


def read_landed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The price table held by a folder of landed files, headers left out wherever they stand."""
    fields = with_fields(read_raw_lines(spark, path)).where(~is_header(line="line"))
    return fields.select("file_name", *bind_named())


def bulk_load(lines: DataFrame, table_path: str) -> DataFrame:
    """Store every data line once in a price table partitioned by state at
    ``table_path``; return ``(file_name, data_rows, header_ok)`` per landed
    file, counting rows from what was stored.

    Rows are rebalanced by state before the write: adaptive execution merges
    small partitions and splits a state holding a large share of the rows
    across several tasks, so each task writes a few well-sized files instead
    of every task writing a small file per state.
    """
    rows = named_scan(lines)
    rows.hint("rebalance", "state").write.mode("errorifexists").partitionBy("state").parquet(table_path)
    stored = lines.sparkSession.read.schema(rows.schema).parquet(table_path)
    counts = stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    first = lines.where("line_no = 1").groupBy("file_name")
    headers = first.agg(F.max(F.regexp_replace("line", f"^{BOM}", "") == PRICE_HEADER).alias("header_ok"))
    return headers.join(counts, "file_name", "full").select(
        "file_name", F.coalesce("data_rows", F.lit(0)).alias("data_rows"), F.coalesce("header_ok", F.lit(False)).alias("header_ok")
    )


def run_csv_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of the landed price files bound to the header's sixteen named columns."""
    return named_scan(read_table(spark, data_dir, "price_lines"))


def run_csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its field count and fields c0..c15 by position."""
    return positional_scan(read_table(spark, data_dir, "price_lines"))


def run_drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines without header lines, wherever headers occur."""
    return drop_header_rows(read_table(spark, data_dir, "price_lines"))


def run_drop_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with at least 13 fields, with their field count."""
    return drop_short_rows(read_table(spark, data_dir, "price_lines"))


def run_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines into a fresh table under the shared folder."""
    return bulk_load(read_table(spark, data_dir, "price_lines"), new_work_path(spark, "price-table"))
