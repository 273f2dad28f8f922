"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.session import checkpointed


def _toward_least(links: DataFrame) -> DataFrame:
    """Each row's ``a`` with the least of ``a`` and its partners. Written out
    first, so that Spark can split a hub's rows in the join, which gathers neither side."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = checkpointed(least.select("a", F.least("a", "least").alias("least")))
    return links.join(least.hint("merge"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, two columns of
    ids; a component is named by its smallest node.

    Each round moves links toward smaller nodes from both ends (the
    large-star and small-star steps of Kiveris et al., 2014) until every node
    points at its component's smallest; the number of rounds grows with the
    logarithm of the components' size. Links to itself and repeated
    links do no harm. No component is ever gathered in one place."""
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = checkpointed(links.where(F.col("a") != F.col("b")).select(*ends).distinct())
    state = None
    while True:
        check = F.struct(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"))
        now = tuple(links.select(check.alias("s")).first()["s"])
        if now == state or now[0] == 0:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = checkpointed(large.distinct())
        small = _toward_least(large)
        moved = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = checkpointed(moved.unionByName(small.select("a", F.col("least").alias("b"))).distinct())
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
