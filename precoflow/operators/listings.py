"""Download-folder bookkeeping over listing snapshots.

A listing table has one row per file present in a folder at a numbered
snapshot: ``dir, snapshot, path, length, modified``. These operators answer
what the downloader used to learn by polling one folder on one machine (which
files are new, which stopped growing, whether partial downloads remain) for
any number of folders at once.

Every window is keyed by a folder's *distinct snapshots* or by one path's
history, never by a whole folder, so a folder holding a third of all rows
does not become one task. Repeated listing rows are dropped with map-side
partial aggregation before any shuffle, so even a row copied a million times
costs one record per task. The snapshot index (one row per folder and
snapshot) is joined by broadcast when its counted size allows, so the listing
itself is shuffled only for de-duplication and for the per-path window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precoflow.operators.joins import join_small

PARTIAL_SUFFIX = ".crdownload"


def distinct_listing(listing: DataFrame) -> DataFrame:
    """One row per (dir, snapshot, path): repeated listing rows count once."""
    return listing.dropDuplicates(["dir", "snapshot", "path"])


def snapshot_index(listing: DataFrame) -> DataFrame:
    """Per (dir, snapshot): ``prev``, the dir's greatest earlier snapshot (null
    for its first). The window runs over distinct snapshots only."""
    snaps = listing.select("dir", "snapshot").distinct()
    w = Window.partitionBy("dir").orderBy("snapshot")
    return snaps.withColumn("prev", F.lag("snapshot").over(w))


def with_previous_listing(listing: DataFrame) -> DataFrame:
    """Distinct listing rows with ``prev`` (the dir's previous snapshot) and
    ``last_seen`` (the path's latest earlier snapshot). A path is new at a
    snapshot exactly when ``last_seen`` differs from ``prev``."""
    rows = distinct_listing(listing)
    per_path = Window.partitionBy("dir", "path").orderBy("snapshot")
    return join_small(rows, snapshot_index(listing), ["dir", "snapshot"]).withColumn(
        "last_seen", F.lag("snapshot").over(per_path)
    )


def _is_new() -> "F.Column":
    return (
        F.col("prev").isNotNull()
        & ~F.col("last_seen").eqNullSafe(F.col("prev"))
        & ~F.col("path").endswith(PARTIAL_SUFFIX)
    )


def new_files(listing: DataFrame) -> DataFrame:
    """Paths listed at a snapshot and not at the dir's previous snapshot,
    partial downloads left out; a dir's first snapshot gives none."""
    return with_previous_listing(listing).where(_is_new()).select(
        "dir", "snapshot", "path", "length", "modified"
    )


def _newest(path: str = "path", modified: str = "modified"):
    """Aggregate picking the row with the latest time (null lowest), then the
    greatest path, as a struct."""
    return F.max(
        F.struct(F.col(modified).isNotNull().alias("_has"), F.col(modified).alias("m"), F.col(path).alias("p"))
    )


def latest_new_file(listing: DataFrame) -> DataFrame:
    """Per (dir, snapshot) with a new file: the newest new path and its time."""
    best = new_files(listing).groupBy("dir", "snapshot").agg(_newest().alias("_b"))
    return best.select("dir", "snapshot", F.col("_b.p").alias("path"), F.col("_b.m").alias("modified"))


def settled_files(listing: DataFrame) -> DataFrame:
    """Paths whose length at a snapshot equals the length at their previous
    listing, with the first snapshot where that holds and the length there."""
    rows = distinct_listing(listing)
    per_path = Window.partitionBy("dir", "path").orderBy("snapshot")
    settled = rows.withColumn("_before", F.lag("length").over(per_path)).where(
        F.col("_before") == F.col("length")
    )
    first = settled.groupBy("dir", "path").agg(
        F.min(F.struct(F.col("snapshot").alias("s"), F.col("length").alias("l"))).alias("_f")
    )
    return first.select(
        "dir", "path", F.col("_f.s").alias("settled_snapshot"), F.col("_f.l").alias("length")
    )


def partial_counts(listing: DataFrame) -> DataFrame:
    """Per (dir, snapshot): distinct partial downloads listed there."""
    rows = distinct_listing(listing)
    return rows.groupBy("dir", "snapshot").agg(
        F.count_if(F.col("path").endswith(PARTIAL_SUFFIX)).alias("partial_files")
    )


def batch_completeness(listing: DataFrame) -> DataFrame:
    """Per dir, at its latest snapshot: partial downloads left and whether none is."""
    latest = partial_counts(listing).groupBy("dir").agg(
        F.max(F.struct("snapshot", "partial_files")).alias("_l")
    )
    return latest.select(
        "dir",
        F.col("_l.snapshot").alias("snapshot"),
        F.col("_l.partial_files").alias("partial_files"),
        (F.col("_l.partial_files") == 0).alias("complete"),
    )


def download_watch(listing: DataFrame) -> DataFrame:
    """Per (dir, snapshot) after a dir's first: number of new finished files,
    the newest of them, partial downloads left and whether none is."""
    annotated = with_previous_listing(listing)
    per_snapshot = annotated.where(F.col("prev").isNotNull()).groupBy("dir", "snapshot").agg(
        F.count_if(_is_new()).alias("new_files"),
        F.max(F.when(_is_new(), F.struct(
            F.col("modified").isNotNull().alias("_has"), F.col("modified").alias("m"), F.col("path").alias("p")
        ))).alias("_b"),
        F.count_if(F.col("path").endswith(PARTIAL_SUFFIX)).alias("partial_files"),
    )
    return per_snapshot.select(
        "dir",
        "snapshot",
        "new_files",
        F.col("_b.p").alias("latest_new"),
        "partial_files",
        (F.col("partial_files") == 0).alias("complete"),
    )
