"""Streams that publish what they know after each batch, however they are cut."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from precoflow.streaming import pipelines, watches
from precoflow.versions import latest_version
from tests.plain import FUELS, day, differing, price


def stream(spark, rows, schema, folder, cuts):
    """Lands ``rows`` in files, cut at ``cuts``, and yields after each."""
    for number, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[low:high], schema).coalesce(1).write.mode("append").parquet(folder)
        yield number, pipelines.file_stream(spark, folder, spark.createDataFrame([], schema).schema)


@pytest.mark.parametrize("seed", [1, 2])
def test_stalled_downloads_do_not_depend_on_the_cuts(spark, scratch, seed):
    rng, rows = random.Random(seed), []
    lengths = defaultdict(int)
    for snapshot in range(1, 9):
        for folder in "ab":
            for name in (f"{folder}/{i}.zip" for i in range(12)):
                lengths[name] += rng.choice([0, 0, 5])
                for path, odds in ((f"{name}.crdownload", 0.8), (name, 0.15)):
                    if rng.random() < odds:
                        rows += [(folder, snapshot, path, lengths[name])] * rng.choice([1, 1, 2])
    history, latest = defaultdict(dict), {}
    for folder, snapshot, path, length in rows:
        history[folder, path][snapshot] = length
        latest[folder] = snapshot
    want = {}
    for (folder, path), seen in history.items():
        shown = sorted(seen, reverse=True)
        series = next((i for i, s in enumerate(shown) if seen[s] != seen[shown[0]]), len(shown))
        finished = latest[folder] in history.get((folder, path.removesuffix(".crdownload")), {})
        if path.endswith(".crdownload") and shown[0] == latest[folder] and series > 1 and not finished:
            want[folder, path] = (seen[shown[0]], shown[series - 1])
    paths = [f"{scratch}/{p}" for p in ("states", "stalled", "ckpt")]
    schema = "dir string, snapshot int, path string, length long"
    for _, listings in stream(spark, rows, schema, f"{scratch}/in", sorted(rng.sample(range(len(rows)), 3))):
        watches.start_stalled_watch(listings, *paths).awaitTermination()
    got = {(r.dir, r.path): (r.length, r.stalled_since) for r in latest_version(spark, paths[1]).collect()}
    assert got == want and len(want) > 3


def test_weeks_are_published_once_closed(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/fuel_quotes.parquet").select(
        "product", "collected_on", "price_raw", "landed_at").orderBy("landed_at").collect()
    prices = defaultdict(lambda: ([], []))
    for r in rows:
        value, on = price(r.price_raw), day(r.collected_on)
        if r["product"] in FUELS and value and value > 0 and on:
            week = on - dt.timedelta(days=on.weekday())
            late = r.landed_at >= dt.datetime.combine(week, dt.time()) + dt.timedelta(days=240)
            prices[r["product"], week][late].append(value)
    want = {k: (len(a), len(b), sum(a) / len(a) if a else None, sum(a + b) / len(a + b)) for k, (a, b) in prices.items()}
    sums, published, checkpoint = (f"{scratch}/{p}" for p in ("sums", "published", "ckpt"))
    schema = "product string, collected_on string, price_raw string, landed_at timestamp"
    closed = []
    for _, quotes in stream(spark, rows, schema, f"{scratch}/in", [len(rows) // 2]):
        for _ in range(2):
            watches.start_weekly_prices(quotes, sums, published, checkpoint).awaitTermination()
        closed.append({r.week for r in latest_version(spark, published).collect()})
    got = {(r.product, r.week): tuple(r[2:]) for r in watches.weekly_means(latest_version(spark, sums)).collect()}
    assert not differing(got, want)
    assert closed[0] < closed[1] <= {week for _, week in want}
