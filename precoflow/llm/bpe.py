"""Byte-pair encoding and decoding as a stream.

Encoding merges adjacent symbols by the rank of their merge. A symbol far enough
from the end of what has been read can no longer be affected by what
follows; how far is a property of the merge list. The encoder therefore reads a
bounded window, hands out the tokens that are settled and goes on from
there, however long a word is. Decoding keeps only the bytes of a character
that is not complete yet.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from precoflow.llm.words import text_blocks, texts

WORD_END = "</w>"
# A merge is kept as its rank above the id it makes, so that the smallest is the one to apply.
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62
# Runs of text up to this long are remembered with their ids, and as many runs of ids with their text.
CACHED_BYTES = 128
CACHED_RUNS = 1 << 19
# White space as Unicode defines it, without the control characters that str.isspace() adds.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes are themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """How many symbols before the end of the read text tokens are settled,
    whatever follows.

    New text can undo or cause a merge ``(u, v)`` only where ``v`` begins at a place
    already affected, and then affects the text from where ``u`` begins. Further
    left only a later merge can react, one whose right part starts with ``u``.
    So the reach of a merge is the length of ``u`` plus the farthest reach
    among such later merges, and the answer is the farthest reach of all."""
    reach_by_start: dict[str, int] = {}
    most = 0
    for left, right in reversed(merges):
        reach = len(left) + reach_by_start.get(left, 0)
        most = max(most, reach)
        for end in range(1, len(right) + 1):
            if reach_by_start.get(right[:end], 0) < reach:
                reach_by_start[right[:end]] = reach
    return most


def _remember(known: dict, key: str | bytes, value: bytes) -> bytes:
    if len(key) <= CACHED_BYTES:
        if len(known) >= CACHED_RUNS:
            known.clear()
        known[key] = value
    return value


class WordBpe:
    """A BPE vocabulary whose words end in a marked symbol, read from a tokenizer
    file with lower-casing normalisation and a splitting pattern."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: t for t, i in self.ids.items()}
        self.tokens = [strings.get(i, "") for i in range(max(strings) + 1)]
        self.token_bytes = [t.encode() + b" " for t in self.tokens]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): rank << ID_BITS | self.ids[a + b] for rank, (a, b) in enumerate(pairs)}
        lone = lambda t: t if not t.endswith(WORD_END) else t[: -len(WORD_END) - 1] + chr(ord(t[-len(WORD_END) - 1]) + 0x10000)
        plain = [(lone(a), lone(b)) for a, b in pairs]
        self.lengths = [len(lone(t)) if t else 0 for t in self.tokens]
        self.reach = max([sufficient_lookahead(plain), *(len(a + b) for a, b in plain)])
        self.inner = [self.ids[c] for c in byte_letters()]
        self.final = [self.ids[c + WORD_END] for c in byte_letters()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_of = regex.compile(split.replace(r"\s", SPACE)).findall
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.runs_of = regex.compile(f"[^{SPACE}]+").findall
        self.odd_space = re.compile("[\x1c-\x1f]").search  # white space for str.split(), not for Unicode
        self.encoded: dict[str, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}

    def _merge(self, symbols: list[int]) -> list[int]:
        """``symbols`` merged until no merge applies, lowest rank first, from the left."""
        find = self.merges.get
        found = [find(p, NO_MERGE) for p in zip(symbols, symbols[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            symbols[i] = merged = best & ID_MASK
            del symbols[i + 1], found[i]
            if i:
                found[i - 1] = find((symbols[i - 1], merged), NO_MERGE)
            if i < len(found):
                found[i] = find((merged, symbols[i + 1]), NO_MERGE)
        return symbols

    def stream_word(self, word: bytes) -> Iterator[int]:
        """The tokens of one word, each handed out once nothing can change it."""
        start, window = 0, 2 * self.reach
        while len(word) - start > window:
            settled = 0
            for token in self._merge([self.inner[b] for b in word[start : start + window]]):
                if settled + self.lengths[token] > window - self.reach:
                    break
                settled += self.lengths[token]
                yield token
            start += settled
        yield from self._merge([*(self.inner[b] for b in word[start:-1]), self.final[word[-1]]])

    def _run(self, run: str) -> bytes:
        """The packed ids of a normalised run of text without white space."""
        ids: list[int] = []
        for word in self.words_of(run):
            data = word.encode()
            if len(data) <= self.reach:
                ids += self._merge([*[self.inner[b] for b in data[:-1]], self.final[data[-1]]])
            else:
                ids.extend(self.stream_word(data))
        return _remember(self.encoded, run, np.array(ids, "<u4").tobytes())

    def encode_stream(self, text: bytes) -> Iterator[list[bytes]]:
        """The token ids of a UTF-8 text, in lists of runs of ids packed as
        little-endian 32-bit integers. Runs end at white space, which no token spans."""
        encoded, make = self.encoded, self._run
        for block in text_blocks(text):
            for i, part in enumerate(self.special_split(block.decode("utf-8", "replace"))):
                if i % 2:
                    yield [self.special[part].to_bytes(4, "little")]
                elif part:
                    # A capital sigma is lower-cased alike in every place of a word.
                    plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    runs = self.runs_of(plain) if self.odd_space(plain) else plain.split()
                    found = [encoded.get(r) for r in runs]
                    if None in found:
                        found = [make(r) if f is None else f for r, f in zip(runs, found, strict=True)]
                    yield found

    def _strings(self, ids: bytes) -> bytes:
        return _remember(self.decoded, ids, b"".join([self.token_bytes[i] for i in np.frombuffer(ids, "<u4").tolist()]))

    def decode_stream(self, runs: Iterable[list[bytes]]) -> Iterator[str]:
        """The token strings with a space between them, as text, from packed ids.
        Held back are only bytes of an unfinished character and the last space."""
        state, decoded, make = codecs.getincrementaldecoder("utf-8")("replace"), self.decoded, self._strings
        held = b""
        for ids in runs:
            found = [decoded.get(r) for r in ids]
            if None in found:
                found = [make(r) if f is None else f for r, f in zip(ids, found, strict=True)]
            if data := b"".join(found):
                yield state.decode(held + data[:-1])
                held = data[-1:]
        yield state.decode(b"", final=True)

    def restore_stream(self, runs: Iterable[list[bytes]]) -> Iterator[str]:
        """The encoded words themselves, a space after each, from packed ids: token
        letters go back to bytes and bytes to characters as these are complete."""
        letters = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in runs:
            for i in np.frombuffer(b"".join(ids), "<u4").tolist():
                token = self.tokens[i]
                if token in self.special:
                    yield token + " "
                    continue
                ended = token.endswith(WORD_END)
                yield state.decode(b"".join(letters[c] for c in (token[: -len(WORD_END)] if ended else token)))
                if ended:
                    yield " "
        yield state.decode(b"", final=True)


@cache
def load(path: str) -> WordBpe:
    """The tokenizer of a file, read once per Python process."""
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the
    packed ids and ``decoded_sha256`` of the decoded text. ``tokenizer`` is the
    path of a tokenizer file that every executor can open. A null text counts
    as empty; it has no tokens and decodes to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            rows = []
            for text in texts(batch.column(1)):
                ids, decoded, tokens = hashlib.sha256(), hashlib.sha256(), 0

                def counted(text=text, ids=ids):
                    nonlocal tokens
                    for runs in bpe.encode_stream(text):
                        packed = b"".join(runs)
                        ids.update(packed)
                        tokens += len(packed) // 4
                        yield runs

                for part in bpe.decode_stream(counted()):
                    decoded.update(part.encode())
                rows.append((tokens, ids.hexdigest(), decoded.hexdigest()))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
