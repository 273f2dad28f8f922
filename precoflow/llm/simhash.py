"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it set, so documents with few differing words
differ in few bits. Close fingerprints are found through hash tables over
segments of the bits: two fingerprints at most ``d`` bits apart differ in few
bits in at least one segment, so looking up every value in a small Hamming
ball around each segment meets each close fingerprint, and the complete
distance is verified on what the tables return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precoflow.llm.components import connected_components
from precoflow.llm.words import texts, word_blocks
from precoflow.session import checkpointed

BITS = 64
SEGMENTS = 2
# A table bucket with more fingerprints than this is searched through whole
# neighbouring fingerprints instead of by comparing its members.
CROWDED = 256


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint(data: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of UTF-8 text: A-Z lower-cased, word shingles joined by a
    space, repeats counted; a shorter text is one shingle, one without words
    has fingerprint 0."""
    ones, total, carried = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks(data.lower()):
        words = carried + block
        grams = zip(*(words[i:] for i in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), seed) for g in grams], np.uint64)
        carried = words[len(hashes) :]
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if total == 0:
        return xxhash.xxh64_intdigest(b" ".join(carried), seed) if carried else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in texts(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, fingerprint long")


def _ball(width: int, radius: int) -> list[int]:
    """Every mask of ``width`` bits with at most ``radius`` set."""
    return [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]


def _segment(print_: Column, number: int, width: int) -> Column:
    return F.shiftrightunsigned(print_, number * width).bitwiseAND(F.lit((1 << width) - 1))


def close_links(prints: DataFrame, distance: int, segments: int = SEGMENTS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` of ids that connect exactly the fingerprints which
    chains of steps of at most ``distance`` bits connect.

    ``prints`` holds distinct fingerprints with their ids and should be
    written out already. Of ``segments`` segments, the first ``distance %
    segments + 1`` are searched within ``distance // segments`` bits and
    the others within one bit less, which covers every way to spread the bits.
    Of two values, the lower looks up the higher one; every value looks up itself.

    Where a bucket is crowded, comparing its members would cost the square of
    their number. Fingerprints that look into such a bucket are instead filed
    under every fingerprint in their own small ball: any two within the
    distance share such an entry, each entry holds at most a ball's size of
    them, and its members are linked through one of them."""
    width = BITS // segments
    code = F.col("fingerprint")
    tables = F.array(*[F.struct(F.lit(s).alias("segment"), _segment(code, s, width).alias("value")) for s in range(segments)])
    index = checkpointed(prints.select("id", "fingerprint", F.explode(tables).alias("key")).select("id", "fingerprint", "key.*"))
    full = checkpointed(index.groupBy("segment", "value").count().where(F.col("count") > crowded).drop("count"))
    radii = [distance // segments - (s > distance % segments) for s in range(segments)]

    def looked_up(segment: int, radius: int) -> Column:
        value = _segment(code, segment, width)
        masks = F.array(*[F.lit(m).cast("long") for m in _ball(width, radius)])
        upward = F.filter(masks, lambda m: value.bitwiseXOR(m) >= value)
        return F.transform(upward, lambda m: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(m).alias("value")))

    looks = [looked_up(s, radius) for s, radius in enumerate(radii) if radius >= 0]
    looked = prints.select(F.col("id").alias("by"), code.alias("seen"), F.explode(F.concat(*looks)).alias("key"))
    looked = looked.select("by", "seen", "key.*")
    roomy = index.join(full, ["segment", "value"], "left_anti")
    near = F.bit_count(F.col("seen").bitwiseXOR(code)) <= distance
    found = looked.join(roomy, ["segment", "value"]).where((F.col("by") != F.col("id")) & near)
    links = found.select(F.col("by").alias("a"), F.col("id").alias("b"))
    if full.isEmpty():
        return links
    packed = looked.join(full, ["segment", "value"], "left_semi").select("by", "seen").distinct()
    outer, inner = (distance + 1) // 2, distance // 2
    masks = F.array(*[F.struct(F.lit(_signed(m)).cast("long").alias("mask"), F.lit(m.bit_count() <= inner).alias("inner")) for m in _ball(BITS, outer)])
    filed = packed.select("by", "seen", F.explode(masks).alias("m"))
    entries = filed.groupBy(F.col("seen").bitwiseXOR(F.col("m.mask")).alias("entry")).agg(
        F.collect_list("by").alias("members"), F.min(F.when(F.col("m.inner"), F.col("by"))).alias("hub")
    )
    shared = entries.where((F.size("members") > 1) & F.col("hub").isNotNull())
    return links.unionByName(shared.select(F.explode("members").alias("a"), F.col("hub").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, distance: int = 2, shingle: int = 3, text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own
    included. Ids are integers. Null and empty texts have fingerprint 0 and are
    linked like others. Rows that repeat an id or a text are each returned.
    A row without an id joins its fingerprint's group, whose component is
    null if no row in it has an id. An empty table gives an empty result."""
    prints = checkpointed(fingerprints(docs, text, id_col, shingle))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    grouped = connected_components(close_links(distinct.where("id IS NOT NULL"), distance))
    named = distinct.join(grouped, distinct["id"] == grouped["node"], "left")
    named = checkpointed(named.select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest
    ``doc_id``. Rows that repeat a kept id stay, rows without an id stay."""
    groups = near_duplicate_groups(docs, distance, shingle)
    dropped = groups.where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
