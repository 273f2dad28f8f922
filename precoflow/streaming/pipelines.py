"""Streaming pipelines: each ``start_*`` function starts a query and returns
its ``StreamingQuery``; ``trigger`` defaults to processing what is available
and stopping, which suits scheduled runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from precoflow.functions.text import two_decimals
from precoflow.operators import listings
from precoflow.operators.joins import join_small, null_safe_join
from precoflow.plans.family_means import family_partials
from precoflow.plans.quotes import MAIN_FUELS, fuels
from precoflow.sources.archives import expand_archives, zip_inputs
from precoflow.session import checkpointed
from precoflow.sources.lines import named_scan
from precoflow.versions import write_version

AVAILABLE_NOW = {"availableNow": True}


def file_stream(
    spark: SparkSession, folder: str, schema, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with an explicit schema;
    each file is read once and whole."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _publisher(result_path: str):
    """foreachBatch sink publishing a complete result table after each batch, as a new version
    of the table at ``result_path``, so that readers always find a whole one."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, result_path, batch_id)

    return publish


def start_product_stats(
    quotes_stream: DataFrame, result_path: str, checkpoint: str, products=MAIN_FUELS, trigger: dict | None = None
) -> StreamingQuery:
    """Per-fuel rows, priced rows, mean and sample deviation kept up to date
    over a stream of price rows, republished to ``result_path`` after every
    batch. The aggregation buffers live in the checkpoint's state store."""
    stats = fuels(quotes_stream, products).groupBy("product").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("price").alias("priced"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )
    writer = stats.writeStream.outputMode("complete").foreachBatch(_publisher(result_path))
    return _start(writer, checkpoint, trigger)


def start_state_family_mean(
    lines_stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, **rule
) -> StreamingQuery:
    """The map-reduce family mean maintained over a stream of raw price lines:
    partial sums and counts per key are streaming state; each batch
    republishes ``(key, n, mean_text)``."""
    partials = family_partials(lines_stream, **rule)
    merged = partials.groupBy("key").agg(F.sum("total").alias("_total"), F.sum("n").alias("n"))
    result = merged.where(F.col("n") != 0).select(
        "key", "n", two_decimals(F.try_divide(F.col("_total"), F.col("n"))).alias("mean_text")
    )
    writer = result.writeStream.outputMode("complete").foreachBatch(_publisher(result_path))
    return _start(writer, checkpoint, trigger)


def start_zip_expand(
    archives_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Expand landed archives into a member table, each archive path once.

    A streaming de-duplication on ``path`` (state: one key per archive)
    drops archives delivered again; the Parquet file sink commits each batch
    exactly once through its metadata log."""
    once = zip_inputs(archives_stream).dropDuplicates(["path"])
    members = expand_archives(once)
    writer = members.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


def start_price_file_ingest(
    price_files_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append landed price files, read as a stream, to a Parquet price table.
    The file sink commits each batch once through its metadata log, and the
    source takes each landed file once, so stops, restarts and reruns neither
    lose nor repeat rows."""
    writer = price_files_stream.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _batch_name(tag: str, batch_id: int) -> str:
    return f"{tag}-{batch_id:012d}"


def _batch_folder(path: str, tag: str, batch_id: int) -> str:
    return f"{path}/batch={_batch_name(tag, batch_id)}"


def run_tag(checkpoint: str) -> str:
    """A short name stable across restarts of the query using ``checkpoint``;
    batch folders carry it so that a query with a fresh checkpoint never
    overwrites another's batches."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def _other_batches(spark: SparkSession, path: str, own: str) -> DataFrame | None:
    """Rows of every batch folder under ``path`` except ``own``, if any.

    A batch replayed after a failure rewrites its own folder, so it must not
    count its own earlier attempt as already done."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.option("basePath", path).parquet(path)
    return rows.where(F.col("batch") != own).drop("batch")


def _other_batches_with_name(spark: SparkSession, path: str, own: str) -> DataFrame | None:
    """Like ``_other_batches`` but keeping the ``batch`` column."""
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path).where(F.col("batch") != own)


def _each_line_once(lines: DataFrame) -> DataFrame:
    """``lines`` without repeats of a file's line numbers.

    A file that arrived once has as many lines as its numbers span, and their sums fit too.
    Only the lines of other files are shuffled to drop repeats; where there are none, no line is."""
    number = F.col("line_no").cast("decimal(38,0)")
    spans = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("rows"), F.min(number).alias("low"), F.max(number).alias("high"),
        F.sum(number).alias("total"), F.sum(number * number).alias("squares"),
    )
    upto = lambda n: f"{n} * ({n} + 1) * (2 * {n} + 1)"
    whole = f"high - low + 1 = rows AND 2 * total = rows * (low + high) AND 6 * squares = {upto('high')} - {upto('(low - 1)')}"
    repeated = checkpointed(spans.where(~F.coalesce(F.expr(whole), F.lit(False))).select("file_name"))
    if repeated.isEmpty():
        return lines
    again = join_small(lines, repeated, ["file_name"], "left_semi").dropDuplicates(["file_name", "line_no"])
    return join_small(lines, repeated, ["file_name"], "left_anti").unionByName(again)


def ingest_batch(table_path: str, files_path: str, tag: str):
    """foreachBatch body of the incremental ingest: parse the batch's lines of
    files not taken in before and write them into folders named by the batch,
    then the list of the files that gave lines."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = _batch_name(tag, batch_id)
        lines = _each_line_once(batch)
        seen = _other_batches(spark, files_path, own)
        if seen is not None:
            lines = join_small(lines, seen.distinct(), ["file_name"], "left_anti")
        stored = _batch_folder(table_path, tag, batch_id)
        named_scan(lines).write.mode("overwrite").parquet(stored)
        files = spark.read.parquet(stored).select("file_name").distinct()
        files.write.mode("overwrite").parquet(_batch_folder(files_path, tag, batch_id))

    return run


def start_incremental_ingest(
    lines_stream: DataFrame, table_path: str, files_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Take landed price lines into a stored price table, each landed file
    once: the file source reads each landed file once per checkpoint, and the
    stored file list keeps a file delivered again (or a rerun with a fresh
    checkpoint) from adding rows. One writer per table at a time."""
    writer = lines_stream.writeStream.foreachBatch(ingest_batch(table_path, files_path, run_tag(checkpoint)))
    return _start(writer, checkpoint, trigger)


def new_files_batch(result_path: str, history_path: str, index_path: str, tag: str):
    """foreachBatch body of the folder watch: new files of the batch's
    snapshots, against each dir's latest earlier snapshot seen before.

    A small index (dir, snapshot, batch) locates that earlier snapshot, and
    only its rows are read back from the history: the semi-join on the batch
    column lets dynamic partition pruning skip every other batch folder.
    Snapshots already in the index (delivered again) are skipped."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = _batch_name(tag, batch_id)
        current = listings.distinct_listing(batch).select("dir", "snapshot", "path")
        index = _other_batches_with_name(spark, index_path, own)
        if index is not None:
            current = null_safe_join(current, index.select("dir", "snapshot").distinct(), ["dir", "snapshot"], "left_anti")
        stored = _batch_folder(history_path, tag, batch_id)
        current.write.mode("overwrite").parquet(stored)
        current = combined = spark.read.parquet(stored)
        snapshots = current.select("dir", "snapshot").distinct()
        if index is not None:
            first = current.groupBy("dir").agg(F.min("snapshot").alias("_first"))
            earlier = index.join(first, "dir").where(F.col("snapshot") < F.col("_first"))
            last = earlier.groupBy("dir").agg(F.max(F.struct("snapshot", "batch")).alias("_l")).select(
                "dir", F.col("_l.snapshot").alias("snapshot"), F.col("_l.batch").alias("batch")
            )
            history = spark.read.option("basePath", history_path).parquet(history_path)
            known = history.join(last, ["dir", "snapshot", "batch"], "left_semi").drop("batch")
            combined = known.unionByName(current)
        fresh = listings.new_files(
            combined.withColumn("length", F.lit(None).cast("bigint")).withColumn("modified", F.lit(None).cast("timestamp"))
        )
        out = fresh.join(snapshots, ["dir", "snapshot"], "left_semi").select("dir", "snapshot", "path")
        out.write.mode("overwrite").parquet(_batch_folder(result_path, tag, batch_id))
        snapshots.write.mode("overwrite").parquet(_batch_folder(index_path, tag, batch_id))

    return run


def start_new_files_watch(
    listing_stream: DataFrame,
    result_path: str,
    history_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    index_path: str | None = None,
) -> StreamingQuery:
    """Emit each newly finished file once as listing snapshots stream in
    (each (dir, snapshot) arriving whole, after the dir's earlier ones)."""
    index_path = index_path or f"{history_path}-index"
    writer = listing_stream.writeStream.foreachBatch(
        new_files_batch(result_path, history_path, index_path, run_tag(checkpoint))
    )
    return _start(writer, checkpoint, trigger)
