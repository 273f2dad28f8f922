"""The best documents for each query text, grouped by the terms they hold.

Documents are read twice. The first reading keeps, for every document, its length
and how often it holds each term that some query asks for; the numbers of documents
and terms follow from that. The second goes through these counts query by query:
each of the query's terms has a bitmap of the documents that hold it, and together
the bitmaps give every document a mask of its matched terms. Documents with the
same mask can score no more than the mask's terms at their best, so masks are
opened from the highest such bound down, until the bound of the next is below the
worst document still on the list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precoflow.llm.words import text_blocks, texts
from precoflow.session import new_work_path

# Bytes of query text whose terms are looked for in one go.
QUERY_BLOCK_BYTES = 4 << 20
# Letters and digits of ASCII, A-Z lower-cased, and all bytes of other characters
# make up terms; everything else parts them.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(data: bytes) -> Iterator[list[bytes]]:
    """The terms of UTF-8 text in order, in one list per block."""
    return (block.split() for block in text_blocks(data.translate(_TERM_BYTES)))


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int], text: str, id_col: str) -> DataFrame:
    """``(id, n, terms, times)``: a document's number of terms, and which of the
    vocabulary it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for data in texts(batch.column(1)):
                n, found = 0, np.zeros(0, np.int32)
                for block in terms_of(data):
                    n += len(block)
                    numbers = np.fromiter((vocabulary.get(t, -1) for t in block), np.int32, len(block))
                    found = np.concatenate([found, numbers[numbers >= 0]])
                held, often = np.unique(found, return_counts=True)
                lengths.append(n)
                ends.append(ends[-1] + len(held))
                terms.append(held)
                times.append(often.astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(v))) for v in (terms, times) if v]
            if lists:
                yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, n long, terms array<int>, times array<int>")


class TopList:
    """The ``size`` best documents seen so far: highest score first, then lowest id, rows without one last."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.ids, self.unknown = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def least(self) -> int:
        """A document must score at least this much to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids, unknown = (np.concatenate(p) for p in (
            (self.scores, scores[good]), (self.ids, ids[good]), (self.unknown, unknown[good])))
        best = np.lexsort((ids, unknown, -scores))[: self.size]
        self.scores, self.ids, self.unknown = scores[best], ids[best], unknown[best]


class TermIndex:
    """Some documents' term counts, laid out by document and by term."""

    def __init__(self, ids, unknown, terms, times, sizes, norms, weights):
        self.ids, self.unknown, self.terms = ids, unknown, terms
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.holder = np.repeat(np.arange(len(ids)), sizes)
        self.gains = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * norms[self.holder]))
        self.by_term = np.argsort(terms, kind="stable")
        self.term_starts = np.searchsorted(terms[self.by_term], np.arange(len(weights) + 1))

    def masks(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every document's mask of the asked terms, eight to a byte, and each term's highest gain."""
        bits = np.zeros((len(self.ids), -(-len(asked) // 64) * 8), np.uint8)
        best = np.zeros(bits.shape[1] * 8, np.int64)
        for place, term in enumerate(asked):
            places = self.by_term[self.term_starts[term] : self.term_starts[term + 1]]
            bits[self.holder[places], place >> 3] |= 1 << (place & 7)
            best[place] = self.gains[places].max(initial=0)
        return bits, best

    def scores(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The documents' scores, given how often the query has each term of the vocabulary."""
        sizes = self.starts[members + 1] - self.starts[members]
        firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        places = np.arange(sizes.sum()) + np.repeat(self.starts[members] - firsts, sizes)
        return np.add.reduceat(self.gains[places] * repeats[self.terms[places]], firsts)

    def search(self, query: Counter, top: TopList, vocabulary_size: int) -> None:
        """Adds to ``top`` the documents that belong there."""
        asked = np.array(sorted(query), np.int64)
        times = np.array([query[t] for t in asked.tolist()], np.int64)
        bits, best = self.masks(asked)
        best[: len(asked)] *= times
        codes = bits.view(np.uint64)
        held = np.flatnonzero(codes.any(axis=1))
        if len(held) == 0:
            return
        key = codes[held, 0] if codes.shape[1] == 1 else codes[held].view(f"V{bits.shape[1]}").ravel()
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        bounds = np.unpackbits(bits[held[first]], axis=1, bitorder="little") @ best
        group = group.ravel()
        by_group = held[np.argsort(group, kind="stable")]
        ends = np.cumsum(np.bincount(group))
        order = np.argsort(-bounds, kind="stable")
        repeats = np.zeros(vocabulary_size, np.int64)
        repeats[asked] = times
        opened, step = 0, top.size
        while opened < len(order) and bounds[order[opened]] >= top.least():
            chosen = order[opened : opened + step]
            chosen = chosen[bounds[chosen] >= top.least()]
            members = np.concatenate([by_group[(ends[g - 1] if g else 0) : ends[g]] for g in chosen.tolist()])
            top.add(self.scores(members, repeats), self.ids[members], self.unknown[members])
            opened, step = opened + step, 2 * step


def _best_per_task(counts: DataFrame, queries: list[Counter], weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents that each task saw, ``top`` per query at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [TopList(top) for _ in queries]
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            terms, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            norms = 75 + (25 * documents * batch.column(1).to_numpy()) // length
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            index = TermIndex(ids.fill_null(0).to_numpy(), ~known, terms, times, sizes, norms, weights)
            for query, best in zip(queries, tops):
                if query:
                    index.search(query, best, len(weights))
        for number, best in enumerate(tops):
            columns = [np.full(len(best.ids), number), best.ids, best.scores]
            ids = pa.array(best.ids, pa.int64(), mask=best.unknown)
            yield pa.record_batch([pa.array(columns[0], pa.int64()), ids, pa.array(columns[2])], ["query", "doc_id", "score"])

    return counts.mapInArrow(run, "query long, doc_id long, score long")


def _rank_block(docs: DataFrame, items: list, top: int, text: str, id_col: str) -> DataFrame:
    spark = docs.sparkSession
    spoken = [Counter(t for block in terms_of((row["text"] or "").encode()) for t in block) for row in items]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*spoken)))}
    path = new_work_path(spark, "term-counts")
    _term_counts(docs, vocabulary, text, id_col).write.parquet(path)
    counts = spark.read.parquet(path).where("n > 0")
    documents, length = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries = [Counter({vocabulary[t]: n for t, n in s.items()}) for s in spoken]
    found = _best_per_task(counts, queries, weights, documents, length, top)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(items)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for each row of
    ``items(item_id, text)``, best first, equal scores by ascending id.

    A term found in few documents counts more, one repeated in a document counts
    less each time, and long documents are held back. Only scores above 0 are listed, so a
    query without terms gets no rows, nor does anything where ``docs`` is empty or has no terms. Null texts
    have no terms. Ids are integers; rows without one come last among equals, and repeated rows of
    ``docs`` are ranked each for itself. Equal rows of ``items`` count once. Further columns
    don't matter, whatever their names. A long text is read block by block.

    Queries are taken in blocks of about 4 MB of text, whose terms every task
    holds; a task passes on ``top`` documents per query at most."""
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BLOCK_BYTES + 1
    result = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ranked = _rank_block(docs, some, top, text, id_col)
        result = ranked if result is None else result.unionByName(ranked)
    return result
