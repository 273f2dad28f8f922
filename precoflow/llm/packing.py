"""Packing documents into training sequences of a fixed length.

Best fit with conflicts: bins are kept in order of the room they have left, each
with a bitmap of the sources and duplicate clusters in it. A document goes to the
tightest bin that has room and shares neither its source nor its cluster; the
search moves on to roomier bins until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.session import checkpointed

CAPACITY = 2048
# Pieces are packed in groups of about this many, all groups at once.
GROUP_PIECES = 4096


def best_fit(sizes: Sequence[int], marks: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item. Items are placed largest first; two whose ``marks``
    share a bit never meet in a bin."""
    bins: list[tuple[int, int]] = []  # (room left, bin), in order
    held: list[int] = []
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(bins, (sizes[i], -1))
        while at < len(bins) and held[bins[at][1]] & marks[i]:
            at += 1
        if at < len(bins):
            room, out[i] = bins.pop(at)
        else:
            room, out[i] = capacity, len(held)
            held.append(0)
        held[out[i]] |= marks[i]
        if room > sizes[i]:
            insort(bins, (room - sizes[i], out[i]))
    return out


def _bits(values: pd.Series, first: int) -> tuple[list[int], int]:
    """A one-bit mark per distinct value, from bit ``first`` on; none for nulls."""
    codes, known = pd.factorize(values)
    return [1 << (first + c) if c >= 0 else 0 for c in codes.tolist()], first + len(known)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every word of ``docs`` in a bin of at most ``capacity`` words: one row per piece
    of a document with ``doc_id``, ``piece``, ``first_word``, ``n_words``, ``bin``
    and ``slot``, its place in the bin.

    Documents longer than a bin are cut into full pieces, which fill bins of
    their own, and a rest. A bin holds at most one piece of a source and of
    a cluster of equal texts; a null source conflicts with none. Null and
    empty texts give one piece of no words. Repeated rows are packed each.
    An empty table gives an empty result."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.xxhash64(text).alias("cluster"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"), F.monotonically_increasing_id().alias("row"),
    )
    rows = checkpointed(rows)
    full = F.floor(F.greatest(F.col("words") - 1, F.lit(0)) / capacity).cast("int")
    pieces = rows.select("*", full.alias("last"), F.explode(F.sequence(F.lit(0), full)).alias("piece"))
    pieces = pieces.withColumn("first_word", F.col("piece") * capacity).withColumn(
        "n_words", F.least(F.col("words") - F.col("first_word"), F.lit(capacity))
    )
    groups = max(1, -(-rows.count() // group_pieces))
    alone = pieces.where(F.col("n_words") == capacity).select(
        "doc_id", "piece", "first_word", "n_words", F.concat_ws("-", F.lit("full"), "row", "piece").alias("bin"), F.lit(0).alias("slot")
    )
    rest = pieces.where(F.col("n_words") < capacity).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_words", "descending"), ("row", "ascending")])
        table = group.drop_columns(["doc_id"]).to_pandas()
        sources, used = _bits(table["source"], 0)
        clusters, _ = _bits(table["cluster"], used)
        table["bin"] = best_fit(table["n_words"].tolist(), [a | b for a, b in zip(sources, clusters, strict=True)], capacity)
        slots = pa.array(table.groupby("bin").cumcount(), pa.int32())
        names = pa.array([f"{g}-{b}" for g, b in zip(table["group"], table["bin"], strict=True)], pa.string())
        return group.select(["doc_id", "piece", "first_word", "n_words"]).append_column("bin", names).append_column("slot", slots)

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = rest.groupBy("group").applyInArrow(pack, f"doc_id {kind}, piece int, first_word int, n_words int, bin string, slot int")
    return alone.unionByName(packed)
