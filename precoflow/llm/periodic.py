"""Stretches of a text that repeat the same words over and over.

Where a stretch has period ``q``, its words equal those ``q`` places on, along a
diagonal of the text compared with itself. A stretch that goes through its period
twice has at least ``q`` such equal places in a row, so a run of words half as long,
taken at every multiple of its own length, lies wholly on the diagonal. These
seeds are looked up among the runs of equal length further on in the same text, and
each pair found is extended both ways. A table of how far each lag is covered keeps
later seeds from extending the same diagonal again. Lags are taken in classes that
double, each with seeds of twice the length, so a text never gives more pairs than a
few times its length, however much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from precoflow.llm.words import gram_hashes, texts, word_blocks, word_hashes

SHORTEST = 12
SEED = SHORTEST // 4
# Words whose runs are looked for together.
CHUNK_WORDS = 1 << 20
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _doubled(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of ``2 * size`` words from those of ``size``."""
    if len(grams) <= size:
        return grams[:0]
    pairs = grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:]
    return (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _equal_from(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, forwards or backwards, equal those ``lag`` further."""
    done, reach = 0, 16
    room = len(words) - lag - place if step > 0 else place + 1
    while done < room:
        n = min(reach, room - done)
        at = place + done if step > 0 else place - done - n + 1
        same = words[at : at + n] == words[at + lag : at + lag + n]
        if not same.all():
            return done + int(np.argmin(same if step > 0 else same[::-1]))
        done, reach = done + n, 2 * reach
    return done


def _seed_pairs(grams: np.ndarray, size: int, first_lag: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(seeds, lags)`` of equal runs of ``size`` words at most ``4 * size - 1`` apart, in order
    of place, and which runs occur more than once. ``covered[i]`` is how far a stretch around
    ``i`` with a period within ``size`` is known to go; pairs inside it say nothing new."""
    n = len(grams)
    order = np.argsort(grams, kind="stable")
    in_order = grams[order]
    fresh = np.concatenate([[True], in_order[1:] != in_order[:-1]])
    repeated = np.zeros(n, bool)
    repeated[order] = ~(fresh & np.append(fresh[1:], True))
    seeds = np.arange(0, n, size)
    seeds = seeds[repeated[seeds] & (covered[seeds] < seeds + 5 * size)]
    kind = np.empty(n, np.int64)
    kind[order] = np.cumsum(fresh)
    keys = kind[order] * (n + 4 * size) + order
    own = kind[seeds] * (n + 4 * size) + seeds
    low, high = np.searchsorted(keys, own + first_lag), np.searchsorted(keys, own + 4 * size)
    count = high - low
    ends = np.cumsum(count)
    places = np.arange(count.sum()) + np.repeat(low - (ends - count), count)
    seeds = np.repeat(seeds, count)
    lags = order[places] - seeds
    new = covered[seeds] < seeds + lags + size
    return seeds[new], lags[new], repeated


def find_runs(documents: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each document, given as word hashes, its runs ``(start, length, period)``: the longest possible
    stretches of at least 12 words that go through their smallest period twice or more."""
    sizes = np.array([len(d) + 1 for d in documents], np.int64)
    # A value of its own ends each document, so that nothing matches across.
    words = np.concatenate([part for i, d in enumerate(documents) for part in (d, [np.uint64(i)])]).astype(np.uint64)
    alive, size, first_lag = np.arange(len(documents)), SEED, 1
    grams = gram_hashes(words, size)
    found: list[dict[tuple[int, int], int]] = [{} for _ in documents]
    while len(alive) and len(grams):
        starts = np.concatenate([[0], np.cumsum(sizes[alive])])
        covered = np.zeros(len(words), np.int64)
        for at, doc in zip(starts.tolist(), alive.tolist()):
            for (start, end), period in found[doc].items():
                if period <= size:
                    covered[at + start] = max(covered[at + start], at + end)
        covered = np.maximum.accumulate(covered)
        seeds, lags, repeated = _seed_pairs(grams, size, first_lag, covered)
        reached: dict[int, int] = {}
        for seed, lag, row in zip(seeds.tolist(), lags.tolist(), (np.searchsorted(starts, seeds, "right") - 1).tolist()):
            if seed < reached.get(lag, 0):
                continue
            end = seed + _equal_from(words, seed, lag, 1)
            start = seed - _equal_from(words, seed - 1, lag, -1)
            reached[lag] = end
            if end - start >= max(SHORTEST - lag, lag):
                runs, span = found[alive[row]], (start - int(starts[row]), end + lag - int(starts[row]))
                runs[span] = min(runs.get(span, lag), lag)
        # Longer periods need longer texts, in which runs of this size occur again.
        again = np.add.reduceat(np.append(repeated, np.zeros(len(words) - len(repeated), bool)), starts[:-1]) > 0
        keep = again & (sizes[alive] > 8 * size)
        kept = np.repeat(keep, sizes[alive])
        words, grams, alive = words[kept], grams[kept[: len(grams)]], alive[keep]
        grams = _doubled(grams, size)
        size, first_lag = 2 * size, 4 * size
    return [sorted((s, e - s, q) for (s, e), q in runs.items()) for runs in found]


def collapse(data: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of UTF-8 text joined by single spaces, without those that a run repeats."""
    if not runs:
        return b" ".join(b" ".join(words) for words in word_blocks(data) if words)
    drops = np.zeros(max(s + n for s, n, _ in runs) + 1, np.int64)
    for start, length, period in runs:
        drops[start + period] += 1
        drops[start + length] -= 1
    dropped, done, parts = np.cumsum(drops) > 0, 0, []
    for words in word_blocks(data):
        gone = dropped[done : done + len(words)].tolist()
        parts += [w for w, g in zip(words, gone) if not g] + words[len(gone) :]
        done += len(words)
    return b" ".join(parts)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], list[np.ndarray]]]:
    ids, data, hashes, size = [], [], [], 0
    for batch in batches:
        for id_, text in zip(batch.column(0), texts(batch.column(1))):
            ids.append(id_)
            data.append(text)
            hashes.append(word_hashes(text))
            size += len(hashes[-1])
            if size >= CHUNK_WORDS or len(ids) >= 10_000:
                yield ids, data, hashes
                ids, data, hashes, size = [], [], [], 0
    if ids:
        yield ids, data, hashes


def periodic_runs(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists the stretches of 12 words or more that go through their smallest period at
    least twice and can't be made longer, as ``start`` (the first word's number, from 0),
    ``length`` and ``period``, in order of start, then period. ``collapsed`` is the text
    with each run's first period only, its words joined by single spaces.

    Null and empty texts have no runs and collapse to an empty text. Repeated rows are each
    returned; an empty table gives an empty result. Other columns don't matter, whatever
    their names. Texts of any length are compared whole; a task holds eight bytes per word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, hashes in _chunks(batches):
            runs = find_runs(hashes)
            values = [[dict(zip(("start", "length", "period"), r)) for r in some] for some in runs]
            texts_left = pa.array([collapse(t, r) for t, r in zip(data, runs)], pa.binary()).cast(pa.string())
            column = pa.array([i.as_py() for i in ids], ids[0].type)
            yield pa.record_batch([column, pa.array(values, pa.list_(RUN_TYPE)), texts_left], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, runs {runs}, collapsed string")
