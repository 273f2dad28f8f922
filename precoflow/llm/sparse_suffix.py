"""Repeated passages across documents, found with a sparse suffix array.

Of all places where a suffix of the corpus could begin, only content-selected
ones are kept: the smallest word run (minimiser) of every window, so that
equal passages keep the same places and every passage of the minimal length
has one. The kept suffixes are sorted, each is compared with the one before it
in that order, and a match is extended to the right and to the left. Where the
same words stand in different surroundings, the best partner may be anywhere in
the order; there, every stretch of the minimal length is looked up among all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precoflow.llm.words import gram_hashes, minimiser_positions, texts, word_hashes
from precoflow.operators.joins import join_small
from precoflow.session import checkpointed

MIN_WORDS = 50
SEED_WORDS = 8


def shared_places(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, places)``: the first words of each text's kept suffixes, as far as their first ``SEED_WORDS``
    words start another kept suffix too. The others have nothing to be compared with."""
    window = min_words - SEED_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, seeds = [], []
            for data in texts(batch.column(1)):
                words = word_hashes(data)
                grams = gram_hashes(words, SEED_WORDS) if len(words) >= min_words else words[:0]
                places.append(minimiser_positions(grams, window, SEED_WORDS))
                seeds.append(grams[places[-1]].view(np.int64))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places])))
            columns = [ids, pa.array(np.concatenate([*places, np.zeros(0, int)]), pa.int32()), pa.array(np.concatenate([*seeds, np.zeros(0, np.int64)]))]
            yield pa.record_batch(columns, ["doc_id", "at", "seed"])

    kept = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = checkpointed(kept.mapInArrow(run, "doc_id long, at int, seed long"))
    often = checkpointed(places.groupBy("seed").count().where("count > 1").drop("count"))
    return places.join(often, "seed").groupBy("doc_id").agg(F.collect_set("at").alias("places"))


def suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, at, seed, context)``: the suffixes that start at the ``places`` of
    ``docs(doc_id, text, places)``, by their first word ``at``.

    ``seed`` is a 64-bit hash of the first words. ``context`` has one byte for each
    of the ``min_words`` words from ``at`` on, then for each word before it,
    nearest first, as far as a passage can reach; zero stands for no word. So a
    suffix carries all that a comparison around it can need."""
    window = min_words - SEED_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, seeds, contexts = [], [], [], []
            for row, data in enumerate(texts(batch.column(1))):
                words = word_hashes(data)
                grams = gram_hashes(words, SEED_WORDS)
                at = np.sort(np.array(batch.column(2)[row].as_py(), np.int64))
                at = at[at < len(grams)]
                codes = np.zeros(len(words) + window - 1 + min_words, np.uint8)
                codes[window - 1 : window - 1 + len(words)] = (words >> np.uint64(40)) % np.uint64(255) + np.uint64(1)
                around = np.lib.stride_tricks.sliding_window_view(codes, window - 1 + min_words)[at]
                counts.append(len(at))
                places.append(at)
                seeds.append(grams[at].view(np.int64))
                contexts.append(np.concatenate([around[:, window - 1 :], around[:, window - 2 :: -1]], axis=1))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            flat = np.concatenate(contexts)
            binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(flat.shape[1]), len(flat), [None, pa.py_buffer(flat.tobytes())])
            columns = [ids, pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(seeds)), binary.cast(pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "at", "seed", "context"])

    return docs.select("doc_id", "text", "places").mapInArrow(run, "doc_id long, at int, seed long, context binary")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, how many leading codes of ``a`` and ``b`` are equal words."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _compare(seed, context, doc, at, pairs, min_words, spans, later) -> None:
    """Extends the matches of row pairs to both sides; those of ``min_words`` words
    or more widen the rows' spans, and for the later occurrence of the two also
    its span in ``later``."""
    i, j = pairs
    same = seed[i] == seed[j]
    i, j = i[same], j[same]
    right = _common(context[i, :min_words], context[j, :min_words])
    left = _common(context[i, min_words:], context[j, min_words:])
    apart = (doc[i] != doc[j]) | (np.abs(at[i] - at[j]) >= min_words)
    found = (left + right >= min_words) & apart
    i, j, left, right = i[found], j[found], left[found], right[found]
    j_later = (doc[j] > doc[i]) | ((doc[j] == doc[i]) & (at[j] > at[i]))
    for rows, chosen in ((i, ~j_later), (j, j_later)):
        for reach, some in ((spans, slice(None)), (later, chosen)):
            np.maximum.at(reach[0], rows[some], left[some])
            np.maximum.at(reach[1], rows[some], right[some])


def _with_places(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The texts of those documents that ``listed(doc_id, places)`` names. Its numbers are sent to
    the texts as long as they are few."""
    return join_small(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), listed, ["doc_id"]).select("doc_id", "text", "places")


def _stretches(docs: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, start, stretch)``: every stretch of ``min_words`` words that holds the suffix
    seed at one of ``places(doc_id, at)``, as a 64-bit hash of its whole words."""
    before = min_words - SEED_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(texts(batch.column(1))):
                hashes = gram_hashes(word_hashes(data), min_words)
                at = np.array(batch.column(2)[row].as_py(), np.int64)
                start = np.unique(at[:, None] - np.arange(before + 1))
                start = start[(start >= 0) & (start < len(hashes))]
                ids = batch.column(0).take(pa.array(np.full(len(start), row)))
                yield pa.record_batch([ids, pa.array(start.astype(np.int32)), pa.array(hashes[start].view(np.int64))], ["doc_id", "start", "stretch"])

    held = _with_places(docs, places.groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    return held.mapInArrow(run, "doc_id long, start int, stretch long")


def _neighbours(sorted_suffixes: DataFrame, min_words: int) -> DataFrame:
    """Spans ``start``, ``end`` of repeated words around each suffix that has a match
    and, where an earlier occurrence exists, ``later_start`` and ``later_end``.

    Rows come in suffix order, so copies with equal contexts follow each other. Of the rows with a shared
    seed, the first in each context is also returned with its place ``at`` alone, to be
    looked up among all partitions'. The first and last row of a partition are also
    returned with their contexts, to be compared across partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "later_start", "later_end", "at", "seed", "context"]
        edge, first = None, True

        def edge_row(row):
            return pa.record_batch([pa.array([row[0]], pa.int64()), *[pa.array([None], pa.int32())] * 4, *(pa.array([v], t) for v, t in zip(row[1:], (pa.int32(), pa.int64(), pa.binary()), strict=True))], names)

        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = [batch.column(c).to_pylist() if c == 3 else batch.column(c).to_numpy(zero_copy_only=False) for c in range(4)]
            if first:
                yield edge_row((int(rows[0][0]), int(rows[1][0]), int(rows[2][0]), rows[3][0]))
                first = False
            else:
                rows = [[edge[3], *rows[3]] if c == 3 else np.concatenate([[edge[c]], rows[c]]) for c in range(4)]
            doc, at, seed = (np.asarray(r, np.int64) for r in rows[:3])
            context = np.frombuffer(b"".join(rows[3]), np.uint8).reshape(len(doc), -1)
            edge = (int(doc[-1]), int(at[-1]), int(seed[-1]), rows[3][-1])
            shared = np.flatnonzero(np.concatenate([[False], seed[1:] == seed[:-1]]) | np.concatenate([seed[1:] == seed[:-1], [False]]))
            if len(shared) == 0:
                continue
            doc, at, seed, context = doc[shared], at[shared], seed[shared], context[shared]
            n = len(doc)
            spans, later = np.full((2, n), -1), np.full((2, n), -1)
            copy = np.flatnonzero((seed[1:] == seed[:-1]) & (context[1:] == context[:-1]).all(axis=1))
            _compare(seed, context, doc, at, (copy, copy + 1), min_words, spans, later)
            leading = np.flatnonzero(later[0] < 0)  # also those too near their copy in the same text
            spare = [pa.nulls(len(leading), t) for t in (*[pa.int32()] * 4, pa.int64(), pa.binary())]
            yield pa.record_batch([pa.array(doc[leading]), *spare[:4], pa.array(at[leading].astype(np.int32)), *spare[4:]], names)
            hit = spans[0] >= 0
            again = later[0][hit] >= 0
            columns = [at[hit] - spans[0][hit], at[hit] + spans[1][hit], at[hit] - later[0][hit], at[hit] + later[1][hit]]
            arrays = [pa.array(c.astype(np.int32), mask=~again if k > 1 else None) for k, c in enumerate(columns)]
            nulls = [pa.nulls(int(hit.sum()), t) for t in (pa.int32(), pa.int64(), pa.binary())]
            yield pa.record_batch([pa.array(doc[hit]), *arrays, *nulls], names)
        if edge is not None:
            yield edge_row(edge)

    schema = "doc_id long, start int, end int, later_start int, later_end int, at int, seed long, context binary"
    return sorted_suffixes.select("doc_id", "at", "seed", "context").mapInArrow(run, schema)


def _looked_up(stretches: DataFrame, min_words: int) -> DataFrame:
    """The spans of the stretches that occur again, apart from each other. Partial
    aggregates find the first and last occurrence of each over all partitions."""
    place = F.struct("doc_id", "start")
    ends = stretches.groupBy("stretch").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    ends = ends.where((F.col("first.doc_id") != F.col("last.doc_id")) | (F.col("last.start") - F.col("first.start") >= min_words))
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") - F.col("first.start") >= min_words)
    apart = later | (F.col("doc_id") != F.col("last.doc_id")) | (F.col("last.start") - F.col("start") >= min_words)
    end = F.col("start") + min_words
    return stretches.join(ends, "stretch").where(apart).select(
        "doc_id", "start", end.alias("end"), F.when(later, F.col("start")).alias("later_start"), F.when(later, end).alias("later_end")
    )


def _merged(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Overlapping and touching spans of a document joined into passages."""
    order = Window.partitionBy("doc_id").orderBy(start, end)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce((F.col(start) > reach).cast("int"), F.lit(1))
    marked = spans.where(F.col(start).isNotNull()).select("doc_id", start, end, fresh.alias("fresh"))
    parts = marked.withColumn("passage", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("doc_id", "passage").agg(F.min(start).alias("first_word"), F.max(end).alias("end_word")).drop("passage")


def _spans(docs: DataFrame, min_words: int) -> DataFrame:
    order = ["seed", "context", "doc_id", "at"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = _with_places(docs, shared_places(docs, min_words))
    ordered = suffixes(held, min_words).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = checkpointed(_neighbours(ordered, min_words))
    edges = found.where("context IS NOT NULL").coalesce(1).sortWithinPartitions(*order)  # two rows per partition
    found = found.unionByName(_neighbours(edges, min_words)).where("context IS NULL")
    stretches = checkpointed(_stretches(docs, found.where("at IS NOT NULL").select("doc_id", "at"), min_words))
    spans = found.where("at IS NULL").select("doc_id", "start", "end", "later_start", "later_end")
    return checkpointed(spans.unionByName(_looked_up(stretches, min_words)))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, first_word, end_word)``: every stretch of a document whose words
    belong to passages of ``min_words`` words or more that occur elsewhere too, in
    another document or apart in the same one. Words are counted from 0,
    ``end_word`` is not included.

    Documents without such a passage have no row, nor have null, empty and shorter
    texts and rows without an id. Rows that repeat an id count as one document."""
    return _merged(_spans(docs, min_words), "start", "end")


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later occurrences of repeated passages cut out of the texts;
    the earliest stays, by ``doc_id`` and place. ``n_chars``, where it is a column, follows
    the new text. A text that loses nothing is unchanged; one may become empty."""
    cuts = _merged(_spans(docs, min_words), "later_start", "later_end")
    name = "cuts" + "_" * max(map(len, docs.columns))  # longer than any column of the table
    cuts = cuts.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias(name))
    cuts = checkpointed(cuts)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1).to_pylist()
            new = [cut_words(t, [(c["first_word"], c["end_word"]) for c in cut]) for t, cut in zip(texts(batch.column(at)), lists, strict=True)]
            columns = batch.columns[:-1]
            columns[at] = pa.array([t.decode("utf-8", "replace") for t in new], pa.string())
            yield pa.record_batch(columns, batch.schema.names[:-1])

    joined = docs.join(cuts, "doc_id", "left").select(*docs.columns, F.coalesce(name, F.array()).alias(name))
    whole = joined.where(F.size(name) == 0).drop(name)
    cut = joined.where(F.size(name) > 0).mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(cut)


def cut_words(data: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """``data`` without the words of ``cuts``, each with the white space after it. Words beyond its end are ignored."""
    raw = np.frombuffer(data, np.uint8)
    blank = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13))])
    starts = np.append(np.flatnonzero(blank[:-1] & ~blank[1:]), len(data))
    kept, last = [], 0
    for first, end in cuts:
        if first >= len(starts) - 1:
            break
        kept.append(data[last : starts[first]])
        last = starts[min(end, len(starts) - 1)]
    return b"".join([*kept, data[last:]])
