"""Placing documents on storage shards with a hierarchical weighted hash tree.

The tree's levels are regions, racks and shards. At each level every child draws
a number from a hash of the document's key and the child's name, scaled by the
weight below it, and the smallest draw wins, so a child receives documents
in proportion to its weight. A changed weight changes only that child's draws:
documents move into or out of it and stay put everywhere else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precoflow.session import checkpointed

Tree = Sequence[Sequence[Sequence[float]]]
SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2


def even_tree(regions: int, racks: int = RACKS_PER_REGION, shards: int = SHARDS_PER_RACK) -> Tree:
    """Regions of equal racks of shards with weight 1."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, which opens a region of its own: no older
    subtree's weight changes, so documents move only to the new shard."""
    return [*tree, [[weight]]]


def _winner(key: Column, names: Sequence[str], weights: Sequence[float]) -> Column:
    """The index of the child with the smallest weighted draw."""
    draws = []
    for i, (name, weight) in enumerate(zip(names, weights, strict=True)):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(i).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def _by_index(index: Column, choices: Sequence[Column]) -> Column:
    out = F.when(index == 0, choices[0])
    for i, choice in enumerate(choices[1:], 1):
        out = out.when(index == i, choice)
    return out


def with_shard(df: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``df`` with the shard of each row's ``key``. Shards are numbered from 0 in
    the tree's order; rows with a null key share one shard."""
    k, first = F.col(key), 0
    numbers = []
    for region in tree:
        numbers.append([])
        for rack in region:
            numbers[-1].append(first)
            first += len(rack)
    by_rack = [
        _by_index(
            F.col("_rack"),
            [_winner(k, [f"shard {r}.{c}.{s}" for s in range(len(rack))], rack) + numbers[r][c] if sum(rack) else F.lit(None).cast("int") for c, rack in enumerate(region)],
        )
        for r, region in enumerate(tree)
    ]
    racks = [
        _winner(k, [f"rack {r}.{c}" for c in range(len(region))], [sum(rack) for rack in region]) if sum(map(sum, region)) else F.lit(None).cast("int")
        for r, region in enumerate(tree)
    ]
    regions = _winner(k, [f"region {r}" for r in range(len(tree))], [sum(map(sum, region)) for region in tree])
    df = df.withColumn("_region", regions).withColumn("_rack", _by_index(F.col("_region"), racks))
    return df.withColumn(name, _by_index(F.col("_region"), by_rack)).drop("_region", "_rack")


def shard_documents(docs: DataFrame, tree: Tree, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard``, ``slot`` (its place on the shard, without gaps from 0)
    and ``grown_shard`` (its shard once one more is added).

    A null text counts as empty. Rows that repeat an id share its shard and have
    slots of their own. Rows are numbered within each input partition, after the
    counts of earlier partitions, so no shard is sorted in one task."""
    text_or_none = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text_or_none) + 1).cast("long").alias("size"),
        F.crc32(text_or_none).alias("text_crc32"), F.spark_partition_id().alias("_part"),
    )
    placed = checkpointed(with_shard(with_shard(rows, "doc_id", tree), "doc_id", grown(tree), "grown_shard"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("_row", within).join(offsets, ["shard", "_part"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_row") - 1).cast("long").alias("slot"), "grown_shard"
    )
