"""The corpus operators against plain Python on small invented documents."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from precoflow.llm import (
    bpe, byte_cnn, exact_dedup, packing, quality_rules, sharding, simhash, sparse_suffix,
    url_filter, words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that the operators use for columns of their own.
CLASHING = [
    "a", "at", "b", "bin", "block", "fingerprint", "first_word", "group", "held_out", "host", "keep_id", "kept", "label", "last", "n", "name", "node",
    "path", "piece", "row", "rule", "score", "seed", "shard", "size", "slot", "suffix", "words", "_cuts", "_part",
]


def documents(spark, texts, first=0):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, a shared passage, odd and very long ones."""
    rng = random.Random(5)
    plain = [prose(rng, rng.randint(60, 200)) for _ in range(20)]
    shared = prose(rng, 60)
    near = plain[0].split()
    near[30] = "changed"
    return [
        *plain, plain[1], plain[1].replace(" ", "\n\t"), " ".join(near), f"{prose(rng, 40)} {shared} {prose(rng, 30)}",
        f"{shared} {prose(rng, 80)}", None, "", " \n ", "one", "a b", "é" * 9000, prose(rng, 6000), "spam " * 400,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts)


def some_labels(spark):
    return spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")


def test_exact_duplicates_match_plain_grouping(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join(WORD.findall(t or ""))].append(i)
    want = {}
    for key, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(key.encode()).hexdigest()) for i in ids}
    for size in (7, exact_dedup.BLOCK_BYTES):
        got = {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs, size=size).collect()}
        assert got == want


def test_fingerprints_and_links_match_brute_force(spark, docs, texts):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    got = {r["id"]: r["fingerprint"] % (1 << 64) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("crowded", [0, 3, 1000])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_links_connect_what_comparing_all_pairs_does(spark, crowded, distance):
    rng = random.Random(distance)
    codes = {rng.getrandbits(64) for _ in range(20)}
    for code in list(codes):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                code ^= 1 << bit
            codes.add(code)
    codes = sorted(codes)
    prints = spark.createDataFrame([(i, c - (c >> 63 << 64)) for i, c in enumerate(codes)], "id long, fingerprint long")

    def groups(links):
        root = list(range(len(codes)))

        def find(i):
            return i if root[i] == i else find(root[i])

        for a, b in links:
            low, high = sorted((find(a), find(b)))
            root[high] = low
        return [find(i) for i in range(len(codes))]

    near = [(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes[:i]) if (a ^ b).bit_count() <= distance]
    assert groups(map(tuple, simhash.close_links(prints, distance, crowded=crowded).collect())) == groups(near)


def test_only_the_lower_of_two_close_values_looks_up_the_other(spark):
    prints = spark.createDataFrame([(1, 5 << 32 | 7), (2, 4 << 32 | 5), (3, -1), (4, -2 - (1 << 40)), (5, 0)], "id long, fingerprint long")
    assert sorted(map(tuple, simhash.close_links(prints, 2).collect())) == [(2, 1), (4, 3)]
    assert simhash.close_links(prints.limit(0), 2).count() == 0


def test_cutting_keeps_the_first_occurrence(docs, texts):
    left = {r["doc_id"]: r["text"] for r in sparse_suffix.drop_repeated_passages(docs).collect()}
    assert left[1] == texts[1] and left[20] == "" and left[23] == texts[23]
    assert len(left[24].split()) in (79, 80, 81)
    assert sparse_suffix.cut_words(b" a b\n c d ", [(1, 3)]) == b" a d "


def test_equal_passages_choose_a_common_place_whatever_stands_before():
    passage = np.random.default_rng(3).integers(1, 1 << 60, 49).astype(np.uint64)
    passage[[5, 20, 45]] = 0
    around = np.arange(1 << 61, (1 << 61) + 30).astype(np.uint64)
    repeated = around.copy()
    repeated[[11, 20]] = 0
    plain, other = (set((words.minimiser_positions(np.concatenate([a, passage, a]), 43, 8) - 30).tolist()) for a in (around, repeated))
    assert {5, 20, 45} <= plain & other


def test_every_later_copy_is_cut_whatever_surrounds_it(spark):
    """Made-up texts share one passage, and eight of its words stand in an earlier text by themselves."""
    rng = random.Random(11)
    shared = prose(rng, 50).split()
    pieces = [f"{prose(rng, 30)} {' '.join(shared[i : i + 20])} {prose(rng, 30)}" for i in range(0, 31, 5)]
    copies = [tuple(" ".join(f"{side}{i}x{k}" for k in range(40)) for side in "ab") for i in range(200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        docs = documents(spark, [*pieces, *(f"{a} {' '.join(shared)} {b}" for a, b in copies)])
        left = {r["doc_id"]: r["text"] for r in sparse_suffix.drop_repeated_passages(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert " ".join(shared) in left[len(pieces)]
    assert [left[i] for i in range(len(pieces) + 1, len(left))] == [f"{a} {b}" for a, b in copies[1:]]


def test_encoding_equals_the_tokenizers_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = tokenizers.Tokenizer.from_file(path), bpe.load(path)
    rng = random.Random(3)
    odd = ["x" * 5000, "the" * 2000, "ΑΣ İ ẞ <|endoftext|>b's", "\x1c\x1da\x85b", "日本語 😀 ½", "".join(rng.choices(["th", "in", "er", "a"], k=3000))]
    for text in [*odd, *(t or "" for t in texts)]:
        runs = list(own.encode_stream(text.encode()))
        ids = np.frombuffer(b"".join(r for part in runs for r in part), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode_stream(runs)) == library.decode(ids, skip_special_tokens=False)
    runs = own.encode_stream("Été à la plage".encode())
    assert "".join(own.restore_stream(runs)) == "été à la plage "


def test_bins_hold_their_words_without_conflicts(docs, texts):
    rows = packing.pack_documents(docs, capacity=300).toPandas()
    assert rows.groupby("bin").n_words.sum().max() <= 300
    assert rows.groupby("doc_id").n_words.sum().to_dict() == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    shared = rows[~rows.bin.str.startswith("full")].assign(source=lambda r: r.doc_id % 3)
    assert shared.groupby(["bin", "source"]).size().max() == 1


def test_a_new_shard_takes_rows_only_into_itself(spark):
    placed = sharding.shard_documents(documents(spark, ["a"] * 4000), sharding.even_tree(2)).toPandas()
    moved = placed[placed["shard"] != placed.grown_shard]
    assert set(moved.grown_shard) == {8} and 300 < len(moved) < 600
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots))) and 400 < len(slots) < 600


def test_rules_decide_before_the_trees(spark):
    urls = ["http://a.com/x", "https://EXAMPLE.com/en/1", "http://www.example.com/en/2", "http://b.net/es/", "c.net/es/", None, "http://b.org?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None]
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert got[5]["host"] == got[4]["path"] == "" and got[6]["host"] == "b.org"


def test_suffixes_are_counted_over_all_labelled_addresses(spark, monkeypatch):
    counted, plain = [], url_filter._with_suffix_statistics
    monkeypatch.setattr(url_filter, "_with_suffix_statistics", lambda urls, labelled: counted.append(labelled.count()) or plain(urls, labelled))
    urls = [f"http://h{i}.{'com' if i % 2 else 'net'}/{i}" for i in range(200)] + ["http://h.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert url_filter.judge_urls(pages, ["com/"], ["net/"], training_rows=50).count() == 201
    assert counted == [200, 200]


def test_few_addresses_repeated_often_are_learnt_from(spark):
    urls = ["http://a.com/x", "http://b.net/y", "http://c.org/z"] * 300
    got = url_filter.judge_urls(spark.createDataFrame([(1, u) for u in urls], "page_id long, url string"), ["com/"], ["net/"], training_rows=20)
    assert got.groupBy("host", "verdict").count().count() == 3 and got.count() == 900


def test_few_words_over_and_over_are_faulted_at_any_length(spark):
    """Made-up junk drawn from twenty words, and prose."""
    rng = random.Random(12)
    few = prose(rng, 20).split()
    docs = documents(spark, [" ".join(rng.choices(few, k=n)) for n in (900, 1500, 20000)] + [prose(rng, 3000)])
    votes = quality_rules.with_text_counts(docs).select("doc_id", quality_rules.rule_votes()[4].alias("vote")).collect()
    assert [r["vote"] for r in sorted(votes)] == [0, 0, 0, 1]


def test_estimated_rules_part_good_from_bad():
    rng = np.random.default_rng(1)
    good = rng.random(4000) < 0.85
    votes = np.where(rng.random((4000, 5)) < np.where(good, 0.005, 0.4)[:, None], 0, 1)
    kinds, which, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, _ = quality_rules.estimate_posteriors(kinds, times.astype(float))
    faults = (votes == 0).sum(axis=1)
    known_rates = 0.85 * 0.005**faults * 0.995 ** (5 - faults) > 0.15 * 0.4**faults * 0.6 ** (5 - faults)
    best = (known_rates == good).mean()
    assert ((posterior[which.ravel()] >= 0.5) == good).mean() > best - 0.03


def test_a_rule_that_is_often_wrong_is_found_out():
    """Invented votes of five rules; the first faults three good texts in ten."""
    rng = np.random.default_rng(2)
    good = rng.random(20000) < 0.9
    passes = np.where(good[:, None], [0.7, 0.98, 0.98, 0.98, 0.98], [0.3, 0.2, 0.2, 0.2, 0.2])
    votes, times = np.unique((rng.random(passes.shape) < passes).astype(int), axis=0, return_counts=True)
    _, right = quality_rules.estimate_posteriors(votes, times.astype(float))
    assert abs(right[0, 0] - 0.7) < 0.05 and (right[1:, 0] > 0.95).all()


def test_classifier_learns_and_scores_whole_texts():
    rng = random.Random(2)
    good = [prose(rng, 80).encode() for _ in range(80)]
    bad = [re.sub(r"\b", "$", prose(rng, 60)).encode() for _ in range(80)]
    net = byte_cnn.train([(t, 1) for t in good[:60]] + [(t, 0) for t in bad[:60]], epochs=6)
    assert min(map(net.probability, good[60:])) > max(map(net.probability, bad[60:]))
    long = b" ".join(good * 3)
    assert net.probability(long) > 0.5 > net.probability(long + b" " + bad[70])
    assert 0 <= net.probability(b"") <= 1


def test_classifier_parts_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = byte_cnn.score_quality(docs, labels).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").toPandas()
    good, bad = (scored[scored.quality == q] for q in (1, 0))
    assert len(good) > 20 and len(bad) > 5
    assert (good.predicted == 1).mean() >= 0.95 and (bad.predicted == 0).mean() >= 0.7


def test_long_texts_are_learnt_from_too(spark):
    """Made-up texts: all good ones are longer than a training piece, all junk is short."""
    rng = random.Random(13)
    good, bad = [prose(rng, 4000) for _ in range(12)], [re.sub(r"\b", "$", prose(rng, 60)) for _ in range(12)]
    assert min(map(len, good)) > byte_cnn.TRAINING_CHARS
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(24)], "doc_id long, quality int")
    score = {r["doc_id"]: r["score"] for r in byte_cnn.score_quality(docs, labels).collect()}
    assert min(score[i] for i in range(12)) > 0.5 > max(score[i] for i in range(12, 24))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_passages_cover_what_comparing_all_windows_finds(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").where("doc_id IS NOT NULL")
    places = defaultdict(list)
    for doc, text in docs.collect():
        split = WORD.findall(text or "")
        for i in range(len(split) - 49):
            places[hash(tuple(split[i : i + 50]))].append((doc, i))
    want = set()
    for found in places.values():
        (low, first), (high, last) = min(found), max(found)
        for doc, i in found if low != high or last - first >= 50 else ():
            if low != high or i - first >= 50 or last - i >= 50:
                want |= {(doc, k) for k in range(i, i + 50)}
    spans = sparse_suffix.repeated_passages(docs).collect()
    got = {(r["doc_id"], k) for r in spans for k in range(r["first_word"], r["end_word"])}
    assert len(got & want) >= 0.98 * len(want) > 1000 and len(got - want) <= 0.01 * len(want)


def test_texts_that_share_an_id_are_cut_without_harm(spark):
    rng = random.Random(14)
    shared = prose(rng, 60)
    docs = documents(spark, [shared, f"{prose(rng, 200)} {shared}", "short"])
    docs = docs.withColumn("doc_id", F.least("doc_id", F.lit(1)))
    assert {r["text"] for r in sparse_suffix.drop_repeated_passages(docs).collect()} >= {shared, "short"}


def test_pipeline_packs_what_every_stage_keeps(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.limit(0).select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    # 21 is the longest of the equal texts 1, 20 and 21, 27 that of the blank ones; 22 nearly equals 0.
    assert set(packed.doc_id) - {0, 22} == {*range(2, 20), 21, 23, 24, *range(27, len(texts))}
    assert packed.groupby("bin").n_words.sum().max() <= packing.CAPACITY


def test_pipeline_takes_an_empty_table(spark, docs, scratch):
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    docs.limit(0).select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
