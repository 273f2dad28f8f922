"""Streaming jobs over a data folder: each streams its table's files from
``data_dir``, runs to the end of what is available, restarts once from its
checkpoint (adding nothing), and returns the stored or published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.session import new_work_path, read_table
from precoflow.sources.lines import PRICE_COLUMNS
from precoflow.streaming import pipelines as P
from precoflow.streaming import watches
from precoflow.versions import latest_version


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table's files as a stream, whether it is one file or a folder of them."""
    schema = read_table(spark, data_dir, name).schema
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    if P.is_folder(spark, table):
        return P.file_stream(spark, table, schema)
    return P.file_stream(spark, data_dir, schema, glob=f"{name}.parquet")


def _run_twice(start) -> None:
    for _ in range(2):
        start().awaitTermination()


def run_streaming_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fuel running price statistics over a stream of quotes, across a restart."""
    work = new_work_path(spark, "stream-product-stats")
    result = f"{work}/result"
    _run_twice(lambda: P.start_product_stats(_table_stream(spark, data_dir, "fuel_quotes"), result, f"{work}/ckpt"))
    return latest_version(spark, result)


def run_streaming_state_family_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SP diesel mean kept up to date over a stream of raw lines, across a restart."""
    work = new_work_path(spark, "stream-family-mean")
    result = f"{work}/result"
    _run_twice(lambda: P.start_state_family_mean(_table_stream(spark, data_dir, "price_lines"), result, f"{work}/ckpt"))
    found = latest_version(spark, result)
    return spark.createDataFrame([], "key string, n bigint, mean_text string") if found is None else found


def run_streaming_zip_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archives expanded as they stream in, each archive once, across a restart."""
    work = new_work_path(spark, "stream-zip-expand")
    table = f"{work}/members"
    _run_twice(lambda: P.start_zip_expand(_table_stream(spark, data_dir, "landed_archives"), table, f"{work}/ckpt"))
    return spark.read.parquet(table).select("archive", "idx", "total", "member", "file_name", "content", "status")


def run_streaming_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly finished files emitted once as listing snapshots stream in, across a restart."""
    work = new_work_path(spark, "stream-new-files")
    result = f"{work}/new"
    _run_twice(lambda: P.start_new_files_watch(
        _table_stream(spark, data_dir, "file_listings"), result, f"{work}/history", f"{work}/ckpt"
    ))
    return spark.read.parquet(result).select("dir", F.col("snapshot").cast("int"), "path")


def run_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed price lines streamed into a stored price table, each file once, across a restart."""
    work = new_work_path(spark, "ingest")
    table = f"{work}/prices"
    _run_twice(lambda: P.start_incremental_ingest(
        _table_stream(spark, data_dir, "price_lines"), table, f"{work}/files", f"{work}/ckpt"
    ))
    return spark.read.parquet(table).select("file_name", "line_no", *PRICE_COLUMNS)


def run_stalled_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads that stopped growing before they finished, from folder listings as they stream in, across a restart."""
    work = new_work_path(spark, "stalled-downloads")
    result = f"{work}/stalled"
    _run_twice(lambda: watches.start_stalled_watch(
        _table_stream(spark, data_dir, "file_listings"), f"{work}/states", result, f"{work}/ckpt"
    ))
    return latest_version(spark, result).select("dir", "path", "stalled_since", "length")


def run_late_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean prices from quotes as they land, with what the late ones would change, across a restart."""
    work = new_work_path(spark, "weekly-prices")
    sums = f"{work}/sums"
    _run_twice(lambda: watches.start_weekly_prices(
        _table_stream(spark, data_dir, "fuel_quotes"), sums, f"{work}/published", f"{work}/ckpt"
    ))
    return watches.weekly_means(latest_version(spark, sums))
