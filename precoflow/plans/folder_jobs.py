"""Download-folder and download-log jobs (see ``operators.listings`` and
``operators.downloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precoflow.operators import downloads, listings
from precoflow.session import read_table


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listings")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "download_log")


def run_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that appeared in a folder since its previous snapshot, partial downloads left out."""
    return listings.new_files(_listing(spark, data_dir)).select("dir", "snapshot", "path")


def run_latest_new_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder snapshot: the newest file that appeared since the previous snapshot."""
    return listings.latest_new_file(_listing(spark, data_dir))


def run_settled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose size stopped changing, with the first snapshot where that was seen."""
    return listings.settled_files(_listing(spark, data_dir))


def run_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per download folder: partial downloads left at its latest snapshot."""
    return listings.batch_completeness(_listing(spark, data_dir))


def run_download_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder snapshot: new finished files, the newest of them and partial downloads left."""
    return listings.download_watch(_listing(spark, data_dir))


def run_download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog title: attempts, whether one finished, the file it left, whether it gave up."""
    return downloads.download_outcomes(_log(spark, data_dir))


def run_canonical_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ASCII file name each finished download receives from its catalog title."""
    return downloads.canonical_file_names(_log(spark, data_dir))


def run_canonical_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical file names that two or more finished downloads would receive."""
    return downloads.canonical_name_collisions(_log(spark, data_dir))
