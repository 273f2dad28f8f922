"""The seven reports and the map-reduce mean on the 18-record fixture file."""

import pytest

from precoflow.plans import family_means, reports
from tests.fixtures import price_lines_df, quotes_df


def rounded(rows, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def quotes(spark):
    return quotes_df(spark)


def test_product_price_stats(quotes):
    got = rounded(reports.product_price_stats(quotes).orderBy("product").collect())
    assert got == [
        ("DIESEL", 5.916667, 6.0, 1.32916),
        ("DIESEL S10", 7.25, 7.0, 0.661438),
        ("ETANOL", 3.5, 3.0, 0.707107),
        ("GASOLINA", 6.5, 6.0, 0.707107),
    ]


def test_product_price_stats_approx_agrees_on_small_groups(quotes):
    exact = rounded(reports.product_price_stats(quotes).orderBy("product").collect())
    approx = rounded(reports.product_price_stats_approx(quotes).orderBy("product").collect())
    assert approx == exact


def test_top_stations_pools_products_and_cities(quotes):
    assert rounded(reports.top_stations(quotes).collect()) == [
        ("POSTO C; LTDA", 7.0), ("POSTO B", 6.25), ("POSTO A", 5.25)
    ]


def test_top_state_product_is_one_row(quotes):
    assert rounded(reports.top_state_product(quotes).collect()) == [("SP", "DIESEL S10", 8.0)]


def test_brand_max_price_keeps_all_null_brand_last(quotes):
    assert rounded(reports.brand_max_price(quotes).collect()) == [
        ("GAMA", 7.0), ("BETA", 6.25), ("ALFA", 6.0), ("DELTA", None)
    ]


def test_brand_max_price_preview_numbers_lines(quotes):
    got = reports.brand_max_price_preview(quotes).collect()
    assert [tuple(r) for r in got] == [
        (1, "GAMA", 7.0), (2, "BETA", 6.25), (3, "ALFA", 6.0), (4, "DELTA", None)
    ]


def test_city_extremes_merge_namesakes(quotes):
    assert rounded(reports.most_expensive_city(quotes).collect()) == [("RECIFE", 6.25)]
    assert rounded(reports.cheapest_city(quotes).collect()) == [("BOM JESUS", 5.5)]


def test_top_districts_ranks_pairs(quotes):
    assert rounded(reports.top_districts(quotes).collect()) == [
        ("PINA", "DIESEL S10", 7.0), (None, "DIESEL S10", 6.75), ("PINA", "DIESEL", 6.5)
    ]


def test_every_group_variants_contain_the_single_reports(quotes):
    per_state = reports.top_stations_per_state(quotes).where("state = 'SP'").orderBy("rank")
    assert [(r.station, r.mean_price) for r in per_state.collect()] == [
        ("POSTO C; LTDA", 7.0), ("POSTO B", 6.25), ("POSTO A", 5.25)
    ]
    per_city = reports.top_districts_per_city(quotes).where("city = 'RECIFE'").orderBy("rank")
    assert [(r.district, r.product, r.mean_price) for r in per_city.collect()] == [
        ("PINA", "DIESEL S10", 7.0), (None, "DIESEL S10", 6.75), ("PINA", "DIESEL", 6.5)
    ]
    ranking = {r.city: (r.rank_high, r.rank_low) for r in reports.diesel_city_ranking(quotes).collect()}
    assert ranking["RECIFE"][0] == 1 and ranking["BOM JESUS"][1] == 1


def test_state_family_mean_from_raw_lines(spark):
    lines = price_lines_df(spark)
    got = family_means.state_family_mean(lines).select("key", "mean_text").collect()
    assert [tuple(r) for r in got] == [("diesel_sp", "6.12")]


def test_state_family_mean_without_matches_gives_no_row(spark):
    lines = price_lines_df(spark)
    assert family_means.state_family_mean(lines, state="AC").count() == 0


def test_fuel_report_suite_holds_the_seven_reports(quotes):
    suite = reports.fuel_report_suite(quotes)
    counts = {r.report: r["count"] for r in suite.groupBy("report").count().collect()}
    assert counts == {
        "product_price_stats": 4, "top_stations": 3, "top_state_product": 1, "brand_max_price": 4,
        "most_expensive_city": 1, "cheapest_city": 1, "top_districts": 3,
    }
    first = suite.where("report = 'top_stations' AND line = 1").collect()[0]
    assert first.station == "POSTO C; LTDA" and first.mean_price == 7.0


def test_report_values_name_every_figure(quotes):
    got = {(r.report, r.name, r.product): r.value for r in reports.report_values(quotes).collect()}
    assert len(got) == 3 * 4 + 3 + 4 + 1 + 1 + 1 + 3
    assert got["product_median", None, "ETANOL"] == 3.0
    assert got["top_stations", "POSTO C; LTDA", None] == 7.0
    assert got["dearest_city", "RECIFE", None] == 6.25 and got["top_state", "SP", "DIESEL S10"] == 8.0


def test_reports_over_the_bulk_loaded_table(spark, scratch):
    """Lines loaded into the state-partitioned table answer the reports like
    the rows they came from."""
    import os

    from precoflow.plans.landing import bulk_load

    table = os.path.join(scratch, "prices")
    bulk_load(price_lines_df(spark), table).collect()
    loaded = spark.read.parquet(table)
    assert rounded(reports.product_price_stats(loaded).orderBy("product").collect()) == [
        ("DIESEL", 5.916667, 6.0, 1.32916),
        ("DIESEL S10", 7.25, 7.0, 0.661438),
        ("ETANOL", 3.5, 3.0, 0.707107),
        ("GASOLINA", 6.5, 6.0, 0.707107),
    ]
    assert rounded(reports.top_districts(loaded).collect()) == [
        ("PINA", "DIESEL S10", 7.0), (None, "DIESEL S10", 6.75), ("PINA", "DIESEL", 6.5)
    ]
    sp_only = reports.top_stations(loaded.where("state = 'SP'"))
    assert "PartitionFilters: [isnotnull(state" in sp_only._jdf.queryExecution().executedPlan().toString()
    assert rounded(sp_only.collect()) == [("POSTO C; LTDA", 7.0), ("POSTO B", 6.25), ("POSTO A", 5.25)]
