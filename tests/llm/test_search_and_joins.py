"""Ranking, periodic runs and the shingle join against plain Python, on small invented documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from precoflow.llm import periodic, ranking, shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranks(docs, items, top):
    """The list that scoring every document gives."""
    held = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    length = sum(n for _, _, n in held)
    found = []
    for item, text in items:
        scores = []
        for i, counts, n in held:
            norm = 75 + 25 * n * len(held) // length
            score = 0
            for term in TERM.findall(lowered(text)):
                holders = sum(term in c for _, c, _ in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * norm))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [1, 5, 200])
def test_ranking_equals_scoring_every_document(spark, top):
    rng = random.Random(top)
    vocabulary = [f"{a}{b}" for a in "abcdéß日" for b in "xyzÀ12"] + ["The", "the", "x-y", "q_r", "\x85"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 200])))) for i in range(150)]
    docs += [(150, None), (151, " .,; "), (152, docs[3][1]), (153, docs[3][1]), (154, "The the THE " * 100_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 30, 150])] + [(9, None), (10, "none of these")]
    items.append((11, " ".join(f"w{i}" for i in range(100)) + " " + docs[5][1]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = ranking.rank_documents(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), top)
        assert sorted(map(tuple, got.collect())) == ranks(docs, items, top)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_queries_in_several_blocks_rank_alike(spark, monkeypatch):
    docs = [(i, f"a{i % 3} b{i % 5} c") for i in range(40)]
    items = [(i, f"a{i % 3} b{i}") for i in range(6)]
    monkeypatch.setattr(ranking, "QUERY_BLOCK_BYTES", 10)
    got = ranking.rank_documents(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(map(tuple, got.collect())) == ranks(docs, items, 3)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(12, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_comparing_the_text_at_every_lag():
    rng = random.Random(4)
    hashes = np.random.default_rng(4).integers(1 << 40, 1 << 62, 50).astype(np.uint64)
    for _ in range(300):
        docs = []
        for _ in range(rng.randint(1, 4)):
            n, kinds = rng.choice([0, 1, 12, 40, 150]), rng.choice([1, 2, 3, 50])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n > 20:
                start = rng.randrange(n)
                period = 1 + rng.randrange(max(1, (n - start) // 2))
                words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
            docs.append(rng.choice([words, 2 * (words + words[:-1])]))
        assert periodic.find_runs([hashes[np.array(d, int)] for d in docs]) == [plain_runs(d) for d in docs]


def test_repeats_collapse_to_their_first_period(spark):
    """Made-up texts, one of them over a megabyte."""
    period = " ".join(f"w{i}" for i in range(70_000))
    docs = [(1, "a  b\n" * 6 + "c"), (2, None), (3, "x\ty"), (4, f"{period} {period} {period}"), (5, "no " * 11)]
    found = {r["id"]: (list(map(tuple, r["runs"])), r["collapsed"]) for r in periodic.periodic_runs(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == {
        1: ([(0, 12, 2)], "a b c"), 2: ([], ""), 3: ([], "x y"), 4: ([(0, 210_000, 70_000)], period), 5: ([], " ".join(["no"] * 11)),
    }


def plain_components(docs, percent):
    sets = []
    for _, text in docs:
        words = WORD.findall(lowered(text))
        sets.append({" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(docs)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(docs)}


@pytest.mark.parametrize("percent", [70, 90])
def test_groups_equal_comparing_all_pairs(spark, percent):
    """Made-up texts copied from each other with a few words changed, dropped or added each time."""
    rng = random.Random(percent)
    texts = []
    for size in (8, 11, 25, 60, 60, 200):
        family = [[f"{size}w{rng.randrange(3 * size)}" for _ in range(size)]]
        for _ in range(30):
            words = list(rng.choice(family))
            for _ in range(rng.choice([0, 1, 1, 2, max(1, size // 60)])):
                at = rng.randrange(len(words))
                words[at : at + rng.choice([0, 1, 1])] = rng.choice([[], [f"n{rng.randrange(50)}"]])
            family.append(words)
        texts += [" ".join(words) for words in family]
    texts += [None, "", " \n", "One", "one", "one two", "one  TWO", texts[40].upper(), "long " + " ".join(map(str, range(200_000)))]
    rng.shuffle(texts)
    docs = [(3 * i + 5, t) for i, t in enumerate(texts)]
    got = shingle_join.similar_documents(spark.createDataFrame(docs, SCHEMA), percent).collect()
    want = plain_components(docs, percent)
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert len({c for _, c in want.values()}) < len(docs) - 60


def test_a_group_is_not_counted_against_single_documents_nearby(spark, monkeypatch):
    """Made-up texts: many copies of one with a word changed, and a few with too many words changed to be linked."""
    rng = random.Random(4)
    whole, counted = [f"w{i}" for i in range(300)], []

    def changed(n):
        words = list(whole)
        for at in rng.sample(range(0, 300, 15), n):
            words[at] = f"n{at}"
        return " ".join(words)

    docs = list(enumerate([" ".join(whole), *(changed(1) for _ in range(40)), *(changed(7) for _ in range(5))]))
    groups_met = shingle_join._groups_met
    monkeypatch.setattr(shingle_join, "_groups_met", lambda *tables: counted.append(groups_met(*tables)) or counted[-1])
    got = shingle_join.similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_components(docs, 90)
    assert counted[0].count() <= 5


def test_equal_texts_without_an_id_join_their_group(spark):
    docs = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (7, "e f g h"), (None, "x")]
    got = shingle_join.similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None)], key=str)
