"""Jobs over landed ZIP archives: expansion, member lines and the prices
inside them, without writing expanded files first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import currency_price
from precoflow.operators.stats import exact_distribution
from precoflow.plans.family_means import state_family_mean, write_tsv
from precoflow.plans.quotes import MAIN_FUELS
from precoflow.session import new_work_path, read_table
from precoflow.sources.archives import archive_member_lines, expand_archives, landed_lines
from precoflow.sources.lines import bind_named, data_lines

ARCHIVE_PRICE_COLUMNS = ["state", "city", "station", "district", "product", "collected_on", "price_raw", "brand"]


def archive_price_rows(archives: DataFrame) -> DataFrame:
    """Named price rows from every CSV member of the landed ZIPs: each
    member's first line, repeated headers and blank lines are dropped."""
    lines = archive_member_lines(archives, ".csv")
    return data_lines(lines).select("archive", "idx", "line_no", *bind_named("fields", ARCHIVE_PRICE_COLUMNS))


def archive_product_stats(archives: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per fuel, over prices that arrived in archives: mean, exact lower median
    and sample deviation, with the report path's price rule."""
    rows = archive_price_rows(archives).where(F.col("product").isin(list(products)))
    rows = rows.withColumn("price", currency_price("price_raw"))
    stats = exact_distribution(rows, ["product"], "price", {"median_price": 0.5})
    return stats.select(
        "product", F.col("mean").alias("mean_price"), "median_price", F.col("stddev").alias("stddev_price")
    )


def zipped_state_family_mean(archives: DataFrame, **kw) -> DataFrame:
    """The SP diesel map-reduce mean straight from CSV members of the ZIPs."""
    lines = archive_member_lines(archives, ".csv")
    return state_family_mean(lines, **kw).select("key", "mean_text")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_archives")


def run_zip_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file member of every landed ZIP, with its new name; empty and broken archives reported."""
    return expand_archives(_archives(spark, data_dir))


def run_zip_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the CSV members of the landed ZIPs, without writing them out."""
    return archive_member_lines(_archives(spark, data_dir), ".csv")


def run_archive_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named price rows from every CSV member of the landed ZIP archives."""
    return archive_price_rows(_archives(spark, data_dir))


def run_archive_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fuel mean, exact lower median and deviation over prices that arrived in archives."""
    return archive_product_stats(_archives(spark, data_dir))


def run_zipped_state_family_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SP diesel mean computed straight from the CSV members of the landed ZIPs."""
    return zipped_state_family_mean(_archives(spark, data_dir))


def run_landed_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines of all landed price files, loose or zipped, as a table under the shared
    folder and return it. The SP diesel mean computed from it and the files that could not
    be read are stored beside it."""
    stored, mean, problems = (new_work_path(spark, name) for name in ("landed-lines", "landed-lines-mean", "landed-lines-problems"))
    landed_lines(_archives(spark, data_dir)).write.parquet(stored)
    rows = spark.read.parquet(stored)
    lines = rows.where("problem IS NULL").drop("problem")
    write_tsv(state_family_mean(lines), ["key", "mean_text"], mean)
    rows.where("problem IS NOT NULL").select("path", "file_name", "problem").write.parquet(problems)
    return lines
