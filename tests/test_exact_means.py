"""Means that decide ranks, partly quoted fields, tables of several files and empty loads."""

import pytest
from pyspark.sql import functions as F

from precoflow.operators.stats import exact_mean
from precoflow.plans.family_means import state_family_mean, state_family_means_all
from precoflow.plans.landing import bulk_load
from precoflow.sources.lines import PRICE_HEADER
from precoflow.streaming import jobs


def test_equal_means_are_equal_in_any_order_and_number(spark):
    prices = {"a": [5.1, 5.2, 5.3, 0.1, 0.2], "b": [0.2, 0.1, 5.3, 5.2, 5.1], "c": [5.3, 5.1, 0.2, 5.2, 0.1] * 3, "d": [None]}
    rows = spark.createDataFrame([(k, p) for k, v in prices.items() for p in v], "k string, price double")
    got = dict(rows.groupBy("k").agg(exact_mean("price")).collect())
    assert got["a"] == got["b"] == got["c"] == pytest.approx(3.18) and got["d"] is None


def test_mean_of_prices_too_large_for_decimals(spark):
    rows = spark.createDataFrame([(1e30,), (3e30,)], "price double")
    assert rows.select(exact_mean("price")).first()[0] == pytest.approx(2e30)


def test_partly_quoted_products_count_in_every_family_mean(spark):
    line = 'SE;SP;X;Y;1;R;1;;B;0;"DIE"SEL;01/01/2024;5,50;BRANCA;;R$ / litro'
    lines = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no long, line string")
    one = state_family_mean(lines).first()
    every = state_family_means_all(lines).where("key = 'diesel_sp'").first()
    assert one is not None and (one["key"], one["n"], one["mean_text"]) == (every["key"], every["n"], every["mean_text"])


def test_bulk_load_of_files_with_only_a_header(spark, scratch):
    lines = spark.createDataFrame([("a.csv", 1, PRICE_HEADER), ("b.csv", 1, "x")], "file_name string, line_no long, line string")
    loaded = bulk_load(lines.where("file_name = 'a.csv'"), f"{scratch}/table")
    assert [tuple(r) for r in loaded.collect()] == [("a.csv", 0, True)]


def test_streams_read_tables_of_several_files(spark, data_root, scratch):
    for table in ("fuel_quotes", "price_lines", "landed_archives", "file_listings"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for run in (jobs.run_streaming_product_stats, jobs.run_streaming_state_family_mean, jobs.run_incremental_ingest, jobs.run_streaming_zip_expand, jobs.run_streaming_new_files):
        whole, parts = (run(spark, folder) for folder in (f"{data_root}/sf0.001", scratch))
        kinds = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in whole.dtypes]
        assert whole.count() > 0 and whole.select(kinds).exceptAll(parts.select(kinds)).count() == 0, run.__name__
        assert whole.count() == parts.count()
