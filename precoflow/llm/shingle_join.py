"""Documents whose sets of word shingles are alike, joined through groups.

Equal sets are one class, of which one document takes part. A join of the classes then goes from coarse to fine:

* Two sets that are alike differ in few shingles. Parted by hash into more parts than
  that, they have the other parts in common, so only documents that share enough parts with
  others are looked at further.
* Each of these is compared with the most central document it shares a part with.
  Those alike form a group around it. For each group of several documents the union of their
  shingles is stored as a matrix of shingles and groups.
* A document can be alike to one in another group only if it has enough shingles in common
  with that group's union. Its rarest shingles lead to the groups in question, the
  overlap with their unions is counted, and only groups with enough are opened and
  their documents compared one by one. A document that is in no group with others is its own
  union, so it is compared at once, without a row for each shingle in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precoflow.operators.components import connected_components
from precoflow.llm.words import gram_hashes, texts, word_hashes
from precoflow.operators.joins import join_small
from precoflow.session import checkpointed

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(data: bytes, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``shingle`` words, A-Z lower-cased; a shorter text is one run."""
    words = word_hashes(data.lower())
    return np.unique(gram_hashes(words, min(shingle, max(len(words), 1))))


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys for the parts of a set, and how many of them it shares with any other set that is ``percent`` alike.

    Sets of up to ``n`` shingles then differ in at most ``2 * n * (100 - percent) / (100 + percent)``,
    so of somewhat more parts the rest are equal. ``n`` is the upper end of the larger set's
    class of size; a set near the end of its class gives keys for the next one too."""
    n, high, keys, needed = len(shingles), 1, [], []
    while high <= n * 100 // percent:
        high = max(high * 3 // 2, high * 100 // percent) + 1
        parts = 2 * (high - 1) * (100 - percent) // (100 + percent) * 8 // 7 + 1
        if high <= n or parts == 1:
            continue
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part.astype(np.int64), (shingles ^ (shingles >> np.uint64(31))) * _STEP)
        sums += (np.arange(parts).astype(np.uint64) + np.uint64(high << 24)) * np.uint64(0xD6E8FEB86659FD93)
        keys.append(sums ^ (sums >> np.uint64(32)))
        needed.append(parts - n * (100 - percent) // percent)
    return (np.unique(np.concatenate(keys)), max(1, min(needed))) if keys else (np.zeros(0, np.uint64), 1)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _outlines(docs: DataFrame, percent: int, shingle: int, text: str, id_col: str) -> DataFrame:
    """``(id, n, same, keys, needed)``: the set's size, a 128-bit digest of it, and its part keys with the number to share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, needed = [], [], [], []
            for data in texts(batch.column(1)):
                found = shingle_set(data, shingle)
                sizes.append(len(found))
                digests.append(xxhash.xxh128_digest(found.tobytes()))
                for values, value in zip((keys, needed), part_keys(found, percent)):
                    values.append(value)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys), pa.array(needed, pa.int64())]
            yield pa.record_batch(columns, ["id", "n", "same", "keys", "needed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, n long, same binary, keys array<long>, needed long")


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``(same, n, shingles)`` of ``docs(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(data, shingle) for data in texts(batch.column(0))]
            digests = pa.array([xxhash.xxh128_digest(f.tobytes()) for f in found], pa.binary())
            yield pa.record_batch([digests, pa.array([len(f) for f in found], pa.int64()), _lists(found)], ["same", "n", "shingles"])

    return docs.select("text").mapInArrow(run, "same binary, n long, shingles array<long>")


def _needed(a: str, b: str, percent: int) -> Column:
    """How many shingles sets of sizes ``a`` and ``b`` must share to be ``percent`` alike."""
    return F.expr(f"({percent} * ({a} + {b}) + {99 + percent}) div {100 + percent}")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets are alike."""
    left, right = (sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("common").alias(f"of_{c}")) for c in "ab")
    both = join_small(left, pairs, ["a"]).join(join_small(right, pairs.select("b").distinct(), ["b"]), "b")
    return both.where(F.size(F.array_intersect("of_a", "of_b")) >= _needed("n_a", "n_b", percent)).select("a", "b")


def _shared_keys(keys: DataFrame) -> DataFrame:
    """``(id, key, count)`` of the rows of ``keys(id, key)`` whose key occurs more than once."""
    often = checkpointed(keys.groupBy("key").count().where("count > 1"))
    return checkpointed(keys.join(often, "key"))


def _common_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, n, common)`` of the sets that may have a partner: all but a few of their
    shingles, listed in ``common`` with the rarest first, occur in other sets too."""
    shared = _shared_keys(sets.select("id", "n", F.explode("shingles").alias("key")))
    listed = shared.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("common"))
    enough = F.size("common") >= F.expr(f"({percent} * n + 99) div 100")
    return checkpointed(listed.where(enough).select("id", "n", F.col("common.key").alias("common")))


def _central_partners(shared: DataFrame) -> DataFrame:
    """``(a, b)``: each document of ``shared(id, key, count)`` with the most central of those it shares a key
    with, the one whose keys are shared most."""
    weights = checkpointed(shared.groupBy("id").agg(F.sum("count").alias("weight")))
    heads = checkpointed(shared.join(weights, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("head")))
    best = shared.join(heads, "key").groupBy("id").agg(F.max("head").alias("head"))
    return checkpointed(best.select(F.col("id").alias("a"), F.col("head.id").alias("b")))


def _groups_met(leads: DataFrame, index: DataFrame) -> DataFrame:
    """``(id, n, other, least)``: each document with the groups of ``index`` that its leading shingles lead to, and
    the size of the smallest document they lead to there."""
    least = index.groupBy("token", "other").agg(F.min("n_b").alias("least"))
    met = leads.join(least, "token").where("group != other AND least <= n")
    return checkpointed(met.groupBy("id", "n", "other").agg(F.min("least").alias("least")))


def _links_across(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between alike documents of different groups.

    Of two alike sets, each with its shingles in order of rarity, the first few
    have one in common; for the smaller set these are fewer. ``groups(id, group)`` names each document's group."""
    single = groups.groupBy("group").agg((F.count(F.lit(1)) == 1).alias("single"))
    grouped = checkpointed(sets.join(groups.join(single, "group"), "id"))
    # Shingles that no other document has come first and lead nowhere.
    alone = F.col("n") - F.size("common")
    probing = F.col("n") - F.expr(f"({percent} * n + 99) div 100") + 1 - alone
    indexed = F.col("n") - _needed("n", "n", percent) + 1 - alone
    first = F.posexplode(F.slice("common", 1, probing.cast("int"))).alias("place", "token")
    leads = grouped.select("id", "n", "group", "single", first, indexed.alias("indexed"))
    leads = checkpointed(leads.select("id", "n", "group", "single", "token", (F.col("place") < F.col("indexed")).alias("indexed")))
    index = leads.where("indexed").select("token", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("group").alias("other"), "single")
    singles, index = index.where("single").drop("single"), index.where("NOT single").drop("single")
    leads = leads.drop("single", "indexed")
    met = _groups_met(leads, index)
    matrix = join_small(grouped.select(F.col("group").alias("other"), "common"), met.select("other").distinct(), ["other"])
    matrix = matrix.select("other", F.explode("common").alias("token")).distinct()
    asked = join_small(grouped.select("id", "common"), met, ["id"]).select("id", "n", "other", "least", F.explode("common").alias("token"))
    overlap = asked.join(matrix, ["token", "other"]).groupBy("id", "n", "other", "least").count()
    overlap = overlap.withColumn("least", F.expr(f"greatest(least, ({percent} * n + 99) div 100)"))
    opened = checkpointed(overlap.where(F.col("count") >= _needed("n", "least", percent)).select("id", "other"))
    inside = leads.join(opened, "id").join(index, ["token", "other"])
    beside = leads.join(singles, "token").where("group != other")
    pairs = inside.select("id", "n", "b", "n_b").unionByName(beside.select("id", "n", "b", "n_b"))
    pairs = pairs.where(f"n_b <= n AND 100 * n_b >= {percent} * n").select(F.col("id").alias("a"), "b").distinct()
    return _alike(checkpointed(pairs), sets, percent)


def similar_documents(
    docs: DataFrame, percent: int = 90, shingle: int = 3, text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked where their sets of distinct ``shingle``-word runs, A-Z lower-cased,
    have ``percent`` of their union in common; a shorter text is one run. ``component_id``
    is the smallest id that links reach, the row's own included. Ids are integers.

    Null texts and those without words have an empty set and are linked with
    nothing. Rows that repeat an id or a text are each returned; a row without
    an id takes the component of its equals, null if none has an id. An empty
    table gives an empty result. Other columns don't matter, whatever their names.
    A set is held whole, eight bytes for each word of a text."""
    outlines = checkpointed(_outlines(docs, percent, shingle, text, id_col))
    classes = outlines.where("n > 0").groupBy("same").agg(F.min("id").alias("first"), F.first("needed").alias("needed"))
    known = checkpointed(classes.withColumn("node", F.monotonically_increasing_id()))
    heads = join_small(outlines.select("same", F.col("id").alias("first"), "keys"), known.select("same", "first", "node"), ["same", "first"])
    # Rows that repeat both id and text would share all their keys with each other.
    keys = heads.select(F.col("node").alias("id"), F.explode("keys").alias("key"))
    repeated = outlines.where("n > 0").groupBy("same", "id").count().where("count > 1").limit(1).count() > 0
    shared = _shared_keys(keys.distinct() if repeated else keys)
    often = shared.groupBy(F.col("id").alias("node")).agg(F.count(F.lit(1)).alias("often"))
    compared = checkpointed(known.join(often, "node").where("often >= needed"))
    named = docs.select(F.col(id_col).alias("first"), F.col(text).alias("text"))
    sets = _sets(join_small(named, compared.select("first").distinct(), ["first"]), shingle).dropDuplicates(["same"])
    sets = checkpointed(sets.join(compared.select("same", F.col("node").alias("id")), "same").select("id", "n", "shingles"))
    sets = _common_shingles(sets, percent)
    partners = _central_partners(checkpointed(shared.join(sets.select("id"), "id")))
    close = checkpointed(_alike(partners.where("a != b"), sets, percent))
    groups = sets.select("id").join(close.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("group"))
    joined = connected_components(close.unionByName(_links_across(sets, groups, percent)))
    known = checkpointed(known.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = checkpointed(known.groupBy("component").agg(F.min("first").alias("component_id")))
    found = outlines.join(checkpointed(known.join(least, "component").select("same", "component_id")), "same", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select("id", F.col("n").alias("n_shingles"), component.alias("component_id"))
