"""Sketch-based jobs stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from precoflow.plans import reports
from precoflow.plans.quotes import fuels


def _ranks(rows, keys):
    """Per group: sorted prices, to locate a returned value's rank range."""
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list("price")).alias("v"))


def _rank_range(values, x):
    lo = next(i for i, v in enumerate(values) if v == x) + 1
    hi = len(values) - next(i for i, v in enumerate(reversed(values)) if v == x)
    return lo, hi


def test_approx_distinct_within_five_percent(spark, data_root):
    quotes = spark.read.parquet(f"{data_root}/sf0.01/fuel_quotes.parquet")
    got = {r.state: (r.rows, r.stations_approx) for r in reports.approx_distinct_stations(quotes).collect()}
    exact = {r.state: (r.rows, r.s) for r in quotes.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("station_tax_id").alias("s")).collect()}
    assert got.keys() == exact.keys()
    for state, (rows, approx) in got.items():
        n_rows, n = exact[state]
        assert rows == n_rows
        assert abs(approx - n) <= (1 if n < 20 else 0.05 * n)
        assert (approx == 0) == (n == 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartile_sketch_within_rank_bound(spark, data_root, folder):
    quotes = spark.read.parquet(f"{data_root}/{folder}/fuel_quotes.parquet")
    got = reports.state_product_quantiles_approx(quotes, accuracy=100_000).collect()
    rows = fuels(quotes).where(F.col("price").isNotNull())
    values = {(r.state, r.product): r.v for r in _ranks(rows, ["state", "product"]).collect()}
    for r in got:
        v = values[(r.state, r.product)]
        assert r.priced == len(v)
        assert r.p25 <= r.p50 <= r.p75
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = _rank_range(v, x)
            target = math.ceil(q * len(v))
            assert lo - len(v) / 1000 <= target <= hi + len(v) / 1000


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_median_sketch_within_rank_bound(spark, data_root, folder):
    quotes = spark.read.parquet(f"{data_root}/{folder}/fuel_quotes.parquet")
    got = reports.product_price_stats_approx(quotes, accuracy=100_000).collect()
    rows = fuels(quotes).where(F.col("price").isNotNull())
    values = {r.product: r.v for r in _ranks(rows, ["product"]).collect()}
    for r in got:
        v = values[r.product]
        lo, hi = _rank_range(v, r.median_price)
        target = math.ceil(len(v) / 2)
        assert lo - len(v) / 10000 <= target <= hi + len(v) / 10000


def test_group_median_approx_within_rank_bound(spark, data_root):
    from precoflow.plans.operator_jobs import run_group_median_approx

    got = run_group_median_approx(spark, f"{data_root}/odd").collect()
    quotes = spark.read.parquet(f"{data_root}/odd/fuel_quotes.parquet")
    rows = fuels(quotes).where(F.col("price").isNotNull())
    values = {r.product: r.v for r in _ranks(rows, ["product"]).collect()}
    for r in got:
        v = values[r.product]
        lo, hi = _rank_range(v, r.median_price)
        target = math.ceil(len(v) / 2)
        assert lo - len(v) / 10000 <= target <= hi + len(v) / 10000
