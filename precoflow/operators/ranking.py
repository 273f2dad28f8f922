"""Rankings and top-k, globally and per group.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its k best rows and only those are
merged. Per-group top-k filters a ``row_number`` window, which Spark turns
into a partial ``WindowGroupLimit`` before the shuffle. Ties always break on
the group's keys so results repeat exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precoflow.session import checkpointed


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def competition_rank(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """``1 +`` the number of rows of the group ordered strictly before; equal
    values share a rank and the next rank skips."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w))


def positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    """Gap-free positions 1..N within each group in ``order`` (over the whole
    table when ``groups`` is empty). ``order`` must be a total order."""
    if not groups:
        return global_positions(df, order, rank_col)
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))


def global_positions(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Positions 1..N over the whole table without moving it into one task.

    The table is sorted (range-partitioned by Spark) and written to the
    shared folder, which fixes which rows each partition holds. Rows per
    partition give each partition's offset; that table has one row per
    partition, a bound known in advance, so it is broadcast. Each partition
    then numbers its own rows."""
    ordered = checkpointed(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(rank_col, F.col("_offset") + within)
    return numbered.drop("_part", "_offset")


def preview(df: DataFrame, order: Sequence[Column], lines: int = 20, line_col: str = "line") -> DataFrame:
    """The first ``lines`` rows in ``order``, numbered 1..lines in ``line_col``:
    what a console display of the report shows, with whole values. The
    numbering window runs over the ``lines`` rows the top-k keeps."""
    first = top_k(df, order, lines)
    numbered = number_bounded(first, order, line_col)
    return numbered.select(F.col(line_col).cast("int").alias(line_col), *df.columns)


def number_bounded(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Positions 1..N for a table whose size is bounded in advance (a top-k
    result, one row per listed fuel): a single ordered window is enough."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
