"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Every distinct block gets an
integer name from its place in sorted order, then adjacent pairs of names are
named in turn, until one integer stands for each whole text. Equal names mean
equal texts: blocks and pairs are compared in full, never by a digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precoflow.session import checkpointed

BLOCK_BYTES = 4096
_BLANKS = r"[\x20\x09-\x0D]+"


def without_blanks(text: Column) -> Column:
    """``text`` without spaces, tabs, line ends and form feeds; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _BLANKS, "")


def _blocks(norm: str, size: int) -> Column:
    """The text's UTF-8 bytes in blocks of ``size``; an empty text is one empty block."""
    data = F.col(norm).cast("binary")
    last = F.floor(F.greatest(F.octet_length(norm) - 1, F.lit(0)) / size)
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)))


def _address(block: Column, salt: int) -> Column:
    """128 bits that stand for a block while rows are matched with names."""
    return F.struct(F.xxhash64(F.lit(2 * salt), block).alias("h1"), F.xxhash64(F.lit(2 * salt + 1), block).alias("h2"))


def _name_blocks(docs: DataFrame, text: str, size: int, salt: int) -> DataFrame:
    """``(h1, h2, name)`` for each distinct block: its number in sorted order
    within its partition, after all earlier partitions' numbers. Map tasks
    drop repeated blocks before anything is shuffled."""
    cut = docs.select(without_blanks(F.col(text)).alias("norm")).select(F.explode(_blocks("norm", size)).alias("block"))
    distinct = cut.select(_address(F.col("block"), salt).alias("at"), "block").distinct()
    return checkpointed(distinct.sortWithinPartitions("block").select("at.h1", "at.h2", F.monotonically_increasing_id().alias("name")))


def identities(docs: DataFrame, text: str = "text", id_col: str = "doc_id", size: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_points`` (code points of the text
    as given), ``sha256`` of the text without blanks, and the text's identity
    (``blocks``, ``name``), equal exactly where texts are equal without blanks."""
    salt = 0
    while True:
        names = _name_blocks(docs, text, size, salt)
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            break
        salt += 1  # two different blocks share an address: take other addresses
    norm = docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_points"), without_blanks(F.col(text)).alias("norm"))
    rows = norm.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_points", F.sha2("norm", 256).alias("sha256"),
        F.transform(_blocks("norm", size), lambda b: _address(b, salt)).alias("cut"),
    )
    rows = checkpointed(rows)
    parts = rows.select("row", F.size("cut").alias("blocks"), F.posexplode("cut").alias("at", "block"))
    parts = parts.select("row", "blocks", "at", "block.h1", "block.h2").join(names, ["h1", "h2"])
    parts = checkpointed(parts.select("row", "blocks", "at", "name"))
    done = parts.where("blocks = 1").select("row", "name")
    left, length = parts.where("blocks > 1").withColumn("left", F.col("blocks")), 1
    most = left.agg(F.max("blocks")).first()[0] or 1
    while length < most:
        length *= 2
        half = F.floor(F.col("at") / 2).cast("int")
        pairs = left.groupBy("row", "left", half.alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        pairs = checkpointed(pairs)
        named = pairs.select("first", "second").distinct().sortWithinPartitions("first", "second")
        named = checkpointed(named.withColumn("name", F.monotonically_increasing_id()))
        left = pairs.join(named, ["first", "second"]).select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), "at", "name")
        left = checkpointed(left)
        done = done.unionByName(left.where("left = 1").select("row", "name"))
        left = left.where("left > 1")
    return rows.select("row", "id", "n_points", "sha256", F.size("cut").alias("blocks")).join(done, "row").drop("row")


def exact_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", size: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id`` (the row of its group
    that stays), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are so without blanks; a null text is an empty one.
    Of the rows with an id, the one with the longest text as given stays, of
    those the smallest id; a group without any id is kept whole with a null
    ``keep_id``. Rows that repeat the kept id are all kept. An empty table
    gives an empty result."""
    rows = checkpointed(identities(docs, text, id_col, size))
    order = F.struct(-F.col("n_points"), F.col("id").alias("id"))
    with_id = F.min(F.when(F.col("id").isNotNull(), order))["id"]
    groups = checkpointed(rows.groupBy("blocks", "name").agg(with_id.alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull())
    return rows.join(groups, ["blocks", "name"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), F.col("sha256").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts. Rows without
    an id stay."""
    dropped = exact_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
