"""Quality filtering by weak supervision.

Simple rules each vote that a text is good or bad, or abstain. Expectation
maximisation over how often each combination of votes occurs estimates the
rules' accuracies without labels, and a text is kept when its posterior
probability of being good is at least one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precoflow.llm.words import gram_hashes, texts, word_hashes
from precoflow.session import checkpointed

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Distinct words are counted in equal parts of at most this many words, as their share falls with length.
VARIETY_WORDS = 1000
# What is held of a rule before any vote is seen: how often it passes a good text, and faults a bad one.
PASSES_GOOD = 0.99
FAULTS_BAD = 0.3
# The share of good texts expected before any vote is seen.
MOSTLY_GOOD = 0.9
# How much these two expectations count against the votes of all texts.
PRIOR_WEIGHT = 0.1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_distinct_words"]


def text_counts(data: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` over a whole UTF-8 text."""
    raw = np.frombuffer(data, np.uint8)
    blank = np.count_nonzero((raw == 32) | ((raw >= 9) & (raw <= 13)))
    points = np.count_nonzero((raw & 0xC0) != 0x80)
    capitals = np.count_nonzero((raw >= 65) & (raw <= 90))
    words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    grams = gram_hashes(words, REPEAT_WINDOW)
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    repeated = 0
    if len(times) < len(grams):
        starts = np.flatnonzero(times[which] > 1)
        change = np.zeros(len(words) + 1, np.int64)
        change[starts] += 1
        change[starts + REPEAT_WINDOW] -= 1
        repeated = np.count_nonzero(np.cumsum(change))
    parts = np.array_split(words, max(1, -(-len(words) // VARIETY_WORDS)))
    return (
        len(words), points - blank, sum(map(data.count, (bytes([s]) for s in SYMBOLS))),
        len(lines) - len(set(lines)), repeated, len(lines), capitals, sum(len(np.unique(p)) for p in parts),
    )


def with_text_counts(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and the counts of every row's text; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t) for t in texts(batch.column(1))], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column(0), *map(pa.array, counts.T.copy())], ["doc_id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, -1 to abstain (also where ``value`` is null)."""
    return F.when(value.isNull(), -1).when(bad, 0).when(good, 1).otherwise(-1)


def rule_votes() -> list[Column]:
    """One column of votes per rule, over the counts of a text."""
    part = lambda a, b: F.col(a) / F.when(F.col(b) > 0, F.col(b))
    symbols, lines = part("n_symbols", "n_words"), part("n_dup_lines", "n_lines")
    capitals = part("n_capitals", "word_chars")
    length, variety = part("word_chars", "n_words"), part("n_distinct_words", "n_words")
    return [
        _vote(symbols, symbols < 0.02, symbols > 0.1),
        _vote(F.when(F.col("n_lines") >= 5, lines), lines < 0.1, lines > 0.3),
        _vote(capitals, capitals < 0.15, capitals > 0.4),
        _vote(length, length.between(3, 10), ~length.between(2, 15)),
        _vote(variety, variety > 0.3, variety < 0.2),
    ]


def estimate_posteriors(votes: np.ndarray, times: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """For each combination of votes, seen ``times`` times, the probability that
    its texts are good; and each rule's accuracy on good and on bad texts.

    An abstention says nothing about the text. Each rule looks for one kind of fault, so
    it may pass most bad texts but is written to fault few good ones. Priors that weigh a tenth
    of the texts start that accuracy at ``PASSES_GOOD`` and the share of
    good texts at ``MOSTLY_GOOD``, which tells the good texts from the bad.
    Everything else follows from the votes."""
    right = np.tile([PASSES_GOOD, FAULTS_BAD], (votes.shape[1], 1))
    good, cast, total = MOSTLY_GOOD, votes >= 0, times.sum()
    prior = PRIOR_WEIGHT * total
    for _ in range(rounds):
        on_good = np.where(votes == 1, right[:, 0], 1 - right[:, 0])
        on_bad = np.where(votes == 0, right[:, 1], 1 - right[:, 1])
        odds = np.log(good) - np.log(1 - good) + np.where(cast, np.log(on_good) - np.log(on_bad), 0).sum(axis=1)
        posterior = 1 / (1 + np.exp(-odds))
        on_side = posterior * times, (1 - posterior) * times
        right[:, 0] = (on_side[0] @ (votes == 1) + PASSES_GOOD * prior) / (on_side[0] @ cast + prior + 1e-9)
        right[:, 1] = (on_side[1] @ (votes == 0) + 10 * FAULTS_BAD) / (on_side[1] @ cast + 10)
        right = np.clip(right, 0.001, 0.999)
        good = np.clip((on_side[0].sum() + MOSTLY_GOOD * prior) / (total + prior), 0.01, 0.99) if total else MOSTLY_GOOD
    return posterior, right


def judge_quality(docs: DataFrame, text: str = "text", id_col: str = "doc_id", min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, the counts of its text,
    ``base_failed`` (too few words, or too many in repeated five-word windows),
    ``kept`` and ``good_probability``, the posterior probability of a good text.

    The rules' accuracies are estimated over the texts that pass the base checks.
    A null text has no words and so fails. Repeated rows are each judged. Only the
    number of times each combination of votes occurs, at most three to the power of the
    number of rules, reaches the driver."""
    votes = [v.cast("int").alias(f"v{i}") for i, v in enumerate(rule_votes())]
    names = [f"v{i}" for i in range(len(votes))]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = checkpointed(with_text_counts(docs, text, id_col).select("*", failed.alias("base_failed"), *votes))
    seen = rows.groupBy(*names).agg(F.count_if(~F.col("base_failed"))).collect()
    table = np.array([tuple(r) for r in seen], np.int64).reshape(-1, len(names) + 1)
    posterior, _ = estimate_posteriors(table[:, :-1], table[:, -1].astype(float))
    known = docs.sparkSession.createDataFrame(
        [(*map(int, r[:-1]), float(p)) for r, p in zip(table, posterior, strict=True)],
        ", ".join(f"{n} int" for n in names) + ", good_probability double",
    )
    kept = ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    judged = rows.join(F.broadcast(known), names)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", kept.alias("kept"), "good_probability")
