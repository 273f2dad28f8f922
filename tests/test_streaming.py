"""Streaming jobs: results independent of batching, restarts add nothing,
files delivered again are taken once."""

import os
import time

import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from precoflow.operators.listings import new_files
from precoflow.plans.family_means import state_family_mean
from precoflow.sources.archives import expand_archives
from precoflow.sources.lines import named_scan
from precoflow.streaming import pipelines as P
from precoflow.versions import latest_version
from tests.compare import diff


def land(table, folder, name):
    """Write an Arrow table as one Parquet file, with a later time than earlier ones."""
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    final = os.path.join(folder, name)
    os.replace(tmp, final)
    t = time.time() + len(os.listdir(folder))
    os.utime(final, (t, t))
    return final


def chunks(table, n):
    size = (table.num_rows + n - 1) // n
    return [table.slice(i * size, size) for i in range(n)]


def run(query):
    query.awaitTermination()


def test_product_stats_over_batches_and_restarts(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.01/fuel_quotes.parquet")
    parts = chunks(table, 4)
    landing, result, ckpt = (os.path.join(scratch, x) for x in ("landing", "result", "ckpt"))
    schema = spark.read.parquet(f"{data_root}/sf0.01/fuel_quotes.parquet").schema
    for i, part in enumerate(parts[:2]):
        land(part, landing, f"part-{i}.parquet")
    def start():
        return P.start_product_stats(P.file_stream(spark, landing, schema, files_per_batch=1), result, ckpt)

    from precoflow.plans.quotes import fuels

    def batch_stats(quotes):
        rows = fuels(quotes).groupBy("product").agg(
            F.count(F.lit(1)), F.count("price"), F.avg("price"), F.stddev_samp("price")
        ).collect()
        return [tuple(r) for r in rows]

    run(start())
    published = [tuple(r) for r in latest_version(spark, result).collect()]
    extra, missing = diff(published, batch_stats(spark.read.parquet(*[os.path.join(landing, f"part-{i}.parquet") for i in range(2)])), digits=9)
    assert not extra and not missing
    for i, part in enumerate(parts[2:], start=2):
        land(part, landing, f"part-{i}.parquet")
    run(start())
    run(start())
    got = [tuple(r) for r in latest_version(spark, result).collect()]
    quotes = spark.read.parquet(f"{data_root}/sf0.01/fuel_quotes.parquet")
    extra, missing = diff(got, batch_stats(quotes), digits=9)
    assert not extra and not missing


def test_family_mean_stream_equals_batch(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.01/price_lines.parquet")
    landing, result, ckpt = (os.path.join(scratch, x) for x in ("landing", "result", "ckpt"))
    names = sorted(set(table.column("file_name").to_pylist()))
    for i, name in enumerate(names):
        land(table.filter(pc.equal(table["file_name"], name)), landing, f"f{i}.parquet")
    schema = spark.read.parquet(f"{data_root}/sf0.01/price_lines.parquet").schema
    run(P.start_state_family_mean(P.file_stream(spark, landing, schema, files_per_batch=2), result, ckpt))
    got = [tuple(r) for r in latest_version(spark, result).collect()]
    expect = state_family_mean(spark.read.parquet(f"{data_root}/sf0.01/price_lines.parquet")).collect()
    assert got == [tuple(r) for r in expect]


def test_incremental_ingest_takes_each_file_once(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.01/price_lines.parquet")
    landing = os.path.join(scratch, "landing")
    table_path, files_path, ckpt = (os.path.join(scratch, x) for x in ("prices", "files", "ckpt"))
    names = sorted(set(table.column("file_name").to_pylist()))
    schema = spark.read.parquet(f"{data_root}/sf0.01/price_lines.parquet").schema

    def start():
        return P.start_incremental_ingest(
            P.file_stream(spark, landing, schema, files_per_batch=2), table_path, files_path, ckpt
        )

    half = len(names) // 2
    for i, name in enumerate(names[:half]):
        land(table.filter(pc.equal(table["file_name"], name)), landing, f"f{i}.parquet")
    run(start())
    for i, name in enumerate(names[half:], start=half):
        land(table.filter(pc.equal(table["file_name"], name)), landing, f"f{i}.parquet")
    # The first file lands a second time under another name.
    land(table.filter(pc.equal(table["file_name"], names[0])), landing, "again.parquet")
    run(start())
    run(start())
    stored = spark.read.parquet(table_path).drop("batch")
    expect = named_scan(spark.read.parquet(f"{data_root}/sf0.01/price_lines.parquet"))
    assert stored.count() == expect.count()
    assert stored.exceptAll(expect.select(*stored.columns)).count() == 0
    # A fresh checkpoint over the same table and landing folder adds nothing.
    run(P.start_incremental_ingest(
        P.file_stream(spark, landing, schema), table_path, files_path, os.path.join(scratch, "ckpt2")
    ))
    assert spark.read.parquet(table_path).count() == expect.count()


def test_zip_stream_expands_each_archive_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.01/landed_archives.parquet"
    table = pq.read_table(src)
    landing, members, ckpt = (os.path.join(scratch, x) for x in ("landing", "members", "ckpt"))
    schema = spark.read.parquet(src).schema
    halves = chunks(table, 2)
    land(halves[0], landing, "a.parquet")
    def start():
        return P.start_zip_expand(P.file_stream(spark, landing, schema, files_per_batch=1), members, ckpt)

    run(start())
    land(halves[1], landing, "b.parquet")
    land(halves[0], landing, "a-again.parquet")
    run(start())
    got = [tuple(r) for r in spark.read.parquet(members).select(
        "archive", "idx", "total", "member", "file_name", "content", "status").collect()]
    expect = [tuple(r) for r in expand_archives(spark.read.parquet(src)).collect()]
    extra, missing = diff(got, expect)
    assert not extra and not missing


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_new_files_watch_equals_batch(spark, data_root, scratch, files_per_batch):
    src = f"{data_root}/odd/file_listings.parquet"
    table = pq.read_table(src)
    landing = os.path.join(scratch, "landing")
    result, history, ckpt = (os.path.join(scratch, x) for x in ("new", "history", "ckpt"))
    for s in sorted(set(table.column("snapshot").to_pylist())):
        land(table.filter(pc.equal(table["snapshot"], s)), landing, f"snap-{s:04d}.parquet")
    schema = spark.read.parquet(src).schema
    def start():
        return P.start_new_files_watch(
            P.file_stream(spark, landing, schema, files_per_batch=files_per_batch), result, history, ckpt
        )

    run(start())
    # The second snapshot is delivered once more after everything else.
    land(table.filter(pc.equal(table["snapshot"], 2)), landing, "snap-again.parquet")
    run(start())
    got = [tuple(r) for r in spark.read.parquet(result).select("dir", "snapshot", "path").collect()]
    expect = [tuple(r) for r in new_files(spark.read.parquet(src)).select("dir", "snapshot", "path").collect()]
    assert sorted(got) == sorted(expect)


def test_price_file_ingest_takes_landed_csv_files_once(spark, scratch):
    from precoflow.plans.landing import stream_price_files
    from tests.fixtures import PRICE_CSV

    from precoflow.sources.lines import PRICE_HEADER

    # The fixture's records keep the landed files' positions for the named fields.
    records = PRICE_CSV.split("\n")[1:]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch, "prices"), os.path.join(scratch, "ckpt")

    def write(name, lines):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join([PRICE_HEADER] + lines) + "\n")

    def start():
        return P.start_price_file_ingest(stream_price_files(spark, landing), table, ckpt)

    write("first.csv", records[:9])
    write("second.csv.crdownload", records[9:])
    run(start())
    assert spark.read.parquet(table).count() == 9
    write("second.CSV", records[9:])
    run(start())
    run(start())
    stored = spark.read.parquet(table)
    assert stored.count() == 18
    assert sorted(r.file_name for r in stored.select("file_name").distinct().collect()) == ["first.csv", "second.CSV"]
    poc = stored.where("station = 'POSTO C; LTDA'").collect()
    assert len(poc) == 1 and (poc[0].district, poc[0].price_raw) == ("GONZAGA", "7,00")
