"""Download-log bookkeeping: outcomes per title and canonical file names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.functions.text import canonical_stem, file_extension

MAX_ATTEMPTS = 3


def download_outcomes(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per (page_id, title): distinct attempts, whether one finished, the file
    left by the latest finished attempt (ties to the greatest path) and whether
    the downloader gave up after ``max_attempts`` tries."""
    finished = F.col("finished_at").isNotNull()
    out = log.groupBy("page_id", "title").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max(finished).alias("succeeded"),
        F.max(F.when(finished, F.struct(F.col("finished_at").alias("t"), F.col("path").alias("p")))).alias("_f"),
    )
    return out.select(
        "page_id",
        "title",
        "attempts",
        "succeeded",
        F.col("_f.p").alias("final_path"),
        (~F.col("succeeded") & (F.col("attempts") >= max_attempts)).alias("gave_up"),
    )


def canonical_file_names(log: DataFrame) -> DataFrame:
    """Per distinct (title, path) of a finished download: the ASCII file name
    the title gives, with the downloaded file's extension."""
    done = log.where(F.col("finished_at").isNotNull()).select("title", "path").distinct()
    return done.withColumn("file_name", F.concat(canonical_stem("title"), file_extension("path")))


def canonical_name_collisions(log: DataFrame) -> DataFrame:
    """Canonical names that two or more distinct finished paths would receive."""
    names = canonical_file_names(log)
    return (
        names.groupBy("file_name")
        .agg(F.count_distinct("path").alias("paths"), F.count_distinct("title").alias("titles"))
        .where(F.col("paths") >= 2)
    )
