"""The price reports: statistics per fuel, rankings of stations, states,
cities, districts and brands, and their every-group generalisations.

Each report is a filter on raw columns (pushed to the scan), one aggregation
with partial aggregation before its shuffle, and at most a window over the
aggregated groups. Ordering ties always break on the group keys, ascending,
nulls last, so results repeat exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precoflow.operators.ranking import (
    competition_rank, number_bounded, positions, preview, top_k, top_k_per_group,
)
from precoflow.operators.stats import approx_distribution, exact_distribution, exact_mean, summary
from precoflow.plans.quotes import DIESELS, MAIN_FUELS, STATION_FUELS, base_quotes, fuels, read_quotes
from precoflow.session import checkpointed

MEDIAN = {"median_price": 0.5}


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def _asc(c: str):
    return F.col(c).asc_nulls_last()


def product_price_stats(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per fuel: mean, exact lower median and sample standard deviation."""
    stats = exact_distribution(fuels(quotes, products), ["product"], "price", MEDIAN)
    return stats.select(
        "product", F.col("mean").alias("mean_price"), "median_price", F.col("stddev").alias("stddev_price")
    )


def product_price_stats_approx(quotes: DataFrame, products=MAIN_FUELS, accuracy: int = 10000) -> DataFrame:
    """Per fuel: exact mean and deviation, median from a quantile sketch."""
    stats = approx_distribution(fuels(quotes, products), ["product"], "price", MEDIAN, accuracy)
    return stats.select(
        "product", F.col("mean").alias("mean_price"), "median_price", F.col("stddev").alias("stddev_price")
    )


def product_price_stats_by_state(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (state, fuel): mean, exact lower median and sample standard deviation."""
    stats = exact_distribution(fuels(quotes, products), ["state", "product"], "price", MEDIAN)
    return stats.select(
        "state", "product", F.col("mean").alias("mean_price"), "median_price",
        F.col("stddev").alias("stddev_price"),
    )


def _group_mean(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(exact_mean("price").alias("mean_price"))


def top_stations(quotes: DataFrame, state: str = "SP", products=STATION_FUELS, k: int = 3) -> DataFrame:
    """The ``k`` station names of ``state`` with the highest mean over the
    pooled ``products``; stations sharing a name merge."""
    rows = fuels(quotes, products).where(F.col("state") == state)
    return top_k(_group_mean(rows, ["station"]), [_desc("mean_price"), _asc("station")], k)


def top_state_product(quotes: DataFrame, products=DIESELS, k: int = 1) -> DataFrame:
    """The ``k`` (state, product) pairs with the highest mean, over all pairs."""
    means = _group_mean(fuels(quotes, products), ["state", "product"])
    return top_k(means, [_desc("mean_price"), _asc("state"), _asc("product")], k)


def brand_max_price(quotes: DataFrame, state: str = "SP", products=STATION_FUELS) -> DataFrame:
    """Highest price per brand in ``state``, every brand, highest first."""
    rows = fuels(quotes, products).where(F.col("state") == state)
    maxima = rows.groupBy("brand").agg(F.max("price").alias("max_price"))
    return maxima.orderBy(_desc("max_price"), _asc("brand"))


def brand_max_price_preview(quotes: DataFrame, lines: int = 20, **kw) -> DataFrame:
    """The first ``lines`` lines of the brand report as displayed, numbered."""
    return preview(brand_max_price(quotes, **kw), [_desc("max_price"), _asc("brand")], lines)


def _diesel_city_means(quotes: DataFrame, product: str = "DIESEL") -> DataFrame:
    rows = fuels(quotes, [product]).where(F.col("price").isNotNull())
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("quotes"), exact_mean("price").alias("mean_price"))


def most_expensive_city(quotes: DataFrame, product: str = "DIESEL") -> DataFrame:
    """The city name (namesakes of all states merged) with the highest mean."""
    means = _diesel_city_means(quotes, product).select("city", "mean_price")
    return top_k(means, [_desc("mean_price"), _asc("city")], 1)


def cheapest_city(quotes: DataFrame, product: str = "DIESEL") -> DataFrame:
    """The city name with the lowest mean over rows that have a price."""
    means = _diesel_city_means(quotes, product).select("city", "mean_price")
    return top_k(means, [_asc("mean_price"), _asc("city")], 1)


def diesel_city_ranking(quotes: DataFrame, product: str = "DIESEL") -> DataFrame:
    """Every city ranked by mean from both ends, gap-free. The windows run over
    one row per city, whose number is bounded by the country's map."""
    means = _diesel_city_means(quotes, product)
    ranked = positions(means, [], [_desc("mean_price"), _asc("city")], "rank_high")
    ranked = positions(ranked, [], [_asc("mean_price"), _asc("city")], "rank_low")
    return ranked.select(
        "city", "quotes", "mean_price", F.col("rank_high").cast("int"), F.col("rank_low").cast("int")
    )


def top_districts(quotes: DataFrame, city: str = "RECIFE", products=DIESELS, k: int = 3) -> DataFrame:
    """The ``k`` (district, product) pairs of ``city`` with the highest mean."""
    rows = fuels(quotes, products).where(F.col("city") == city)
    means = _group_mean(rows, ["district", "product"])
    return top_k(means, [_desc("mean_price"), _asc("district"), _asc("product")], k)


def station_product_mean(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (station registry number, fuel): rows, priced rows and mean."""
    return fuels(quotes, products).groupBy("station_tax_id", "product").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("price").alias("priced"), exact_mean("price").alias("mean_price")
    )


def state_product_mean(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (state as written, fuel): rows and mean."""
    return fuels(quotes, products).groupBy("state", "product").agg(
        F.count(F.lit(1)).alias("quotes"), exact_mean("price").alias("mean_price")
    )


def city_product_mean(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (state, city, fuel): rows, mean, lowest and highest price."""
    return fuels(quotes, products).groupBy("state", "city", "product").agg(
        F.count(F.lit(1)).alias("quotes"),
        exact_mean("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def state_product_median(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (state, fuel): priced rows and the exact lower median."""
    stats = exact_distribution(fuels(quotes, products), ["state", "product"], "price", MEDIAN)
    return stats.select("state", "product", F.col("n").alias("priced"), "median_price")


def station_price_spread(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (station registry number, fuel): priced rows, deviation and range."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    stats = summary(rows, ["station_tax_id", "product"], "price")
    return stats.select(
        "station_tax_id", "product", F.col("n").alias("priced"), F.col("stddev").alias("stddev_price"),
        F.col("min").alias("min_price"), F.col("max").alias("max_price"),
    )


def state_brand_max_price(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Highest price per (state, brand); brands without prices stay, null."""
    return fuels(quotes, products).groupBy("state", "brand").agg(F.max("price").alias("max_price"))


def top_stations_per_state(quotes: DataFrame, products=STATION_FUELS, k: int = 3) -> DataFrame:
    """For every state, the ``k`` station names with the highest pooled mean."""
    means = _group_mean(fuels(quotes, products), ["state", "station"])
    top = top_k_per_group(means, ["state"], [_desc("mean_price"), _asc("station")], k)
    return top.select("state", F.col("rank").cast("int"), "station", "mean_price")


def cheapest_stations_per_city(quotes: DataFrame, products=MAIN_FUELS, k: int = 3) -> DataFrame:
    """For every (state, city, fuel), the ``k`` cheapest stations by registry number."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    means = _group_mean(rows, ["state", "city", "product", "station_tax_id"])
    top = top_k_per_group(
        means, ["state", "city", "product"], [_asc("mean_price"), _asc("station_tax_id")], k
    )
    return top.select("state", "city", "product", F.col("rank").cast("int"), "station_tax_id", "mean_price")


def station_rank_in_state(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Every station ranked within its (state, fuel), most expensive first,
    equal means sharing a rank."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    means = _group_mean(rows, ["state", "product", "station_tax_id"])
    ranked = competition_rank(means, ["state", "product"], [F.col("mean_price").desc()])
    count = F.count(F.lit(1)).over(Window.partitionBy("state", "product"))
    return ranked.select(
        "state", "product", "station_tax_id", "mean_price", F.col("rank").cast("int"), count.alias("stations")
    )


def cheapest_city_per_state(quotes: DataFrame, product: str = "DIESEL") -> DataFrame:
    """For every state, the city with the lowest mean ``product`` price."""
    rows = fuels(quotes, [product]).where(F.col("price").isNotNull())
    means = _group_mean(rows, ["state", "city"])
    top = top_k_per_group(means, ["state"], [_asc("mean_price"), _asc("city")], 1)
    return top.select("state", "city", "mean_price")


def top_districts_per_city(quotes: DataFrame, products=DIESELS, k: int = 3) -> DataFrame:
    """For every city name, the ``k`` (district, product) pairs with the highest mean."""
    means = _group_mean(fuels(quotes, products), ["city", "district", "product"])
    top = top_k_per_group(
        means, ["city"], [_desc("mean_price"), _asc("district"), _asc("product")], k
    )
    return top.select("city", F.col("rank").cast("int"), "district", "product", "mean_price")


def brand_price_ranking(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Brands ranked nationally per fuel by mean, most expensive first."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    means = rows.groupBy("product", "brand").agg(
        F.count(F.lit(1)).alias("quotes"), exact_mean("price").alias("mean_price")
    )
    ranked = competition_rank(means, ["product"], [F.col("mean_price").desc()])
    return ranked.select("product", "brand", "quotes", "mean_price", F.col("rank").cast("int"))


def state_ranking_by_product(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """States ranked per fuel by mean, most expensive first."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    means = _group_mean(rows, ["product", "state"])
    ranked = competition_rank(means, ["product"], [F.col("mean_price").desc()])
    return ranked.select("product", "state", "mean_price", F.col("rank").cast("int"))


def approx_distinct_stations(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact rows and a HyperLogLog++ count of distinct registry
    numbers (relative standard deviation ``rsd``)."""
    return quotes.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("station_tax_id", rsd).alias("stations_approx"),
    )


def state_product_quantiles_approx(quotes: DataFrame, products=MAIN_FUELS, accuracy: int = 10000) -> DataFrame:
    """Per (state, fuel): priced rows and sketched quartiles."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    q = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    stats = approx_distribution(rows, ["state", "product"], "price", q, accuracy)
    return stats.select("state", "product", F.col("n").alias("priced"), "p25", "p50", "p75")


def _seven_reports(quotes: DataFrame) -> dict[str, DataFrame]:
    """The report run's seven reports. The quotes are scanned and cleaned once; the reports
    read the stored base (main fuels, seven columns, numeric price)."""
    base = checkpointed(base_quotes(quotes))
    return {
        "product_price_stats": product_price_stats(base),
        "top_stations": top_stations(base),
        "top_state_product": top_state_product(base),
        "brand_max_price": brand_max_price(base),
        "most_expensive_city": most_expensive_city(base),
        "cheapest_city": cheapest_city(base),
        "top_districts": top_districts(base),
    }


def report_values(quotes: DataFrame) -> DataFrame:
    """The seven reports as ``(report, name, product, value)``, one row per figure."""
    frames = _seven_reports(quotes)
    shown = [
        ("product_mean", "product_price_stats", None, "mean_price"), ("product_median", "product_price_stats", None, "median_price"),
        ("product_stddev", "product_price_stats", None, "stddev_price"), ("top_stations", "top_stations", "station", "mean_price"),
        ("brand_max", "brand_max_price", "brand", "max_price"), ("top_state", "top_state_product", "state", "mean_price"),
        ("dearest_city", "most_expensive_city", "city", "mean_price"), ("cheapest_city", "cheapest_city", "city", "mean_price"),
        ("top_districts", "top_districts", "district", "mean_price"),
    ]
    parts = []
    for report, source, name, value in shown:
        frame = frames[source]
        product = F.col("product") if "product" in frame.columns else F.lit(None).cast("string")
        named = F.col(name) if name else F.lit(None).cast("string")
        parts.append(frame.select(F.lit(report).alias("report"), named.alias("name"), product.alias("product"), F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def fuel_report_suite(quotes: DataFrame) -> DataFrame:
    """The report run: all seven reports in one long table.

    Columns: ``report`` (its name), ``line`` (display order), the group keys a
    report uses (others null) and its measures."""
    frames = _seven_reports(quotes)
    orders = {
        "product_price_stats": [_asc("product")],
        "top_stations": [_desc("mean_price"), _asc("station")],
        "top_state_product": [_desc("mean_price"), _asc("state"), _asc("product")],
        "brand_max_price": [_desc("max_price"), _asc("brand")],
        "most_expensive_city": [_desc("mean_price"), _asc("city")],
        "cheapest_city": [_asc("mean_price"), _asc("city")],
        "top_districts": [_desc("mean_price"), _asc("district"), _asc("product")],
    }
    columns = {
        "state": "string", "city": "string", "district": "string", "station": "string",
        "brand": "string", "product": "string", "mean_price": "double",
        "median_price": "double", "stddev_price": "double", "max_price": "double",
    }
    # Every report but the all-brands one is bounded in advance (a top-k or one
    # row per listed fuel); the brand report is numbered without one task.
    parts = []
    for name, frame in frames.items():
        if name == "brand_max_price":
            numbered = positions(frame, [], orders[name], "line")
        else:
            numbered = number_bounded(frame, orders[name], "line")
        parts.append(
            numbered.select(
                F.lit(name).alias("report"),
                F.col("line").cast("int"),
                *[
                    (F.col(c) if c in frame.columns else F.lit(None)).cast(t).alias(c)
                    for c, t in columns.items()
                ],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _runner(fn, **kw):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_quotes(spark, data_dir), **kw)

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read ``fuel_quotes`` from ``data_dir`` and run :func:`{fn.__name__}`."
    return run


run_product_price_stats = _runner(product_price_stats)
# Spark's sketch can miss its nominal n/accuracy rank bound by one rank on groups
# of a few thousand prices; ten times the nominal accuracy keeps the median
# within n/10000 with room to spare.
run_product_price_stats_approx = _runner(product_price_stats_approx, accuracy=100_000)
run_product_price_stats_by_state = _runner(product_price_stats_by_state)
run_top_stations = _runner(top_stations)
run_top_state_product = _runner(top_state_product)
run_brand_max_price = _runner(brand_max_price)
run_brand_max_price_preview = _runner(brand_max_price_preview)
run_most_expensive_city = _runner(most_expensive_city)
run_cheapest_city = _runner(cheapest_city)
run_diesel_city_ranking = _runner(diesel_city_ranking)
run_top_districts = _runner(top_districts)
run_station_product_mean = _runner(station_product_mean)
run_state_product_mean = _runner(state_product_mean)
run_city_product_mean = _runner(city_product_mean)
run_state_product_median = _runner(state_product_median)
run_station_price_spread = _runner(station_price_spread)
run_state_brand_max_price = _runner(state_brand_max_price)
run_top_stations_per_state = _runner(top_stations_per_state)
run_cheapest_stations_per_city = _runner(cheapest_stations_per_city)
run_station_rank_in_state = _runner(station_rank_in_state)
run_cheapest_city_per_state = _runner(cheapest_city_per_state)
run_top_districts_per_city = _runner(top_districts_per_city)
run_brand_price_ranking = _runner(brand_price_ranking)
run_state_ranking_by_product = _runner(state_ranking_by_product)
run_approx_distinct_stations = _runner(approx_distinct_stations)
run_state_product_quantiles_approx = _runner(state_product_quantiles_approx, accuracy=100_000)

run_fuel_report_suite = _runner(fuel_report_suite)


# Brand name the price files give unbranded (independent) stations.
UNBRANDED = "BRANCA"


def brand_unbranded_gap(quotes: DataFrame, products=MAIN_FUELS, unbranded: str = UNBRANDED) -> DataFrame:
    """Per (state, fuel): priced rows and mean price of branded stations and of
    unbranded ones, and the gap between the two means (branded minus
    unbranded; null when either side has no price). Rows without a brand are
    left out. One aggregation with conditional averages."""
    rows = fuels(quotes, products).where(F.col("price").isNotNull() & F.col("brand").isNotNull())
    branded = F.col("brand") != unbranded
    out = rows.groupBy("state", "product").agg(
        F.count_if(branded).alias("branded_quotes"),
        F.avg(F.when(branded, F.col("price"))).alias("branded_mean"),
        F.count_if(~branded).alias("unbranded_quotes"),
        F.avg(F.when(~branded, F.col("price"))).alias("unbranded_mean"),
    )
    return out.withColumn("gap", F.col("branded_mean") - F.col("unbranded_mean"))


run_brand_unbranded_gap = _runner(brand_unbranded_gap)
