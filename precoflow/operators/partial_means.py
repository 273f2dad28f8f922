"""Map-reduce means: per-key partial records and their merge.

A partial record is ``(key, total, n)``. Merging adds totals and counts per
key and divides, so the result does not depend on how records were split
among tasks. Spark's partial aggregation acts as the combiner the original
job lacked: a hot key costs one record per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.functions.text import two_decimals


def merge_partial_means(partials: DataFrame, key: str = "key", total: str = "total", n: str = "n") -> DataFrame:
    """Per key: ``n`` (summed counts), ``mean`` = sum of totals / sum of counts
    and ``mean_text`` (two decimals). Keys whose counts sum to 0 give no row.
    A total is added once whatever its count: it is a partial sum. ``n`` is null
    where the counts' sum is beyond a long."""
    # Counts are summed as decimals, so that a huge one does not end the job.
    merged = partials.groupBy(key).agg(F.sum(total).alias("_total"), F.sum(F.col(n).cast("decimal(20,0)")).alias("_n"))
    mean = F.try_divide(F.col("_total"), F.col("_n").cast("double"))
    return (
        merged.where(F.col("_n") != 0)
        .select(key, F.col("_n").try_cast("bigint").alias("n"), mean.alias("mean"))
        .withColumn("mean_text", two_decimals("mean"))
    )


def keyed_partials(rows: DataFrame, key, price: str = "price", keep=()) -> DataFrame:
    """One partial record per row: ``key``, the price as total and a count of
    1, after the ``keep`` columns."""
    return rows.select(*keep, key.alias("key"), F.col(price).alias("total"), F.lit(1).cast("bigint").alias("n"))
