"""Words of a text as arrays, shared by the word-based operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return in the text's UTF-8 form, which is how
``bytes.split()`` cuts. Long texts are cut block by block, so the
Python objects held at once stay bounded; only eight bytes per word remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
_SPACES = b" \t\n\x0b\x0c\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow string column as UTF-8 bytes, null as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def text_blocks(data: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """``data`` in blocks of about ``block_bytes`` that end at white space. A single
    word longer than that stays whole."""
    start = 0
    while len(data) - start > block_bytes:
        end = start + block_bytes
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_blocks(data: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``data`` in order, in one list per block."""
    return (block.split() for block in text_blocks(data, block_bytes))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``data``, in order."""
    blocks = [
        np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(data)
    ]
    return np.concatenate(blocks)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, from their hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, size):
        out *= _STEP
        out += words[j : j + n]
    out ^= out >> _HALF
    out *= _MIX
    out ^= out >> _HALF
    return out


def minimiser_positions(grams: np.ndarray, window: int, size: int) -> np.ndarray:
    """Positions such that every ``window`` consecutive entries of ``grams``, hashes of ``size`` words,
    hold a chosen one, picked by content: the smallest entry of each window.

    Equal texts therefore choose the same positions wherever they stand. Only where
    equal smallest entries overlap or touch, so that the same few words repeat on and on, are
    those between the first and the last thinned to as many as the windows need. A text shorter than one window
    keeps its smallest entry."""
    n = len(grams)
    if n == 0:
        return np.empty(0, np.int64)
    window = min(window, n)
    low, reach = grams, 1
    while reach < window:
        step = min(reach, window - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    # The largest of the window minima that cover a position is the position's
    # own value exactly where it is the smallest of some window.
    high, reach = np.concatenate([np.zeros(window - 1, np.uint64), low, np.zeros(window - 1, np.uint64)]), 1
    while reach < window:
        step = min(reach, window - reach)
        high = np.maximum(high[:-step], high[step:])
        reach += step
    chosen = np.flatnonzero(high == grams)
    value = grams[chosen]
    tied = np.flatnonzero((value[1:] == value[:-1]) & (np.diff(chosen) <= size))
    if len(tied) == 0:
        return chosen
    keep = np.ones(len(chosen), bool)
    last = -1
    for i in tied:
        # chosen[i + 1] repeats chosen[i]; drop chosen[i] while its kept
        # predecessor and successor still leave no window without one.
        if i == 0 or value[i - 1] != value[i] or chosen[i] - chosen[i - 1] > size:
            last = chosen[i]
        elif chosen[i + 1] - last <= window:
            keep[i] = False
        else:
            last = chosen[i]
    return chosen[keep]
