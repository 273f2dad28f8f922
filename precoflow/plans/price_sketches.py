"""Small daily summaries of prices and stations, kept in a table, from which quartiles
and station counts for any period follow without reading quotes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date, currency_price
from precoflow.plans.quotes import MAIN_FUELS, read_quotes
from precoflow.session import new_work_path
from precoflow.versions import latest_version, write_version

# Larger sketches are more exact: these give ranks within about 0.3% and station counts within about 1%.
PRICE_SKETCH_SIZE = 1000
STATION_SKETCH_BITS = 14
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize_days(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """``(product, day, quotes, prices, stations)``: per fuel and day the number of priced quotes, a
    sketch of their prices and one of their stations."""
    rows = quotes.where(F.col("product").isin(list(products))).select(
        "product", collection_date("collected_on").alias("day"), currency_price("price_raw").alias("price"), "station_tax_id"
    ).where("day IS NOT NULL AND price IS NOT NULL")
    return rows.groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("quotes"), F.kll_sketch_agg_double("price", PRICE_SKETCH_SIZE).alias("prices"),
        F.hll_sketch_agg("station_tax_id", STATION_SKETCH_BITS).alias("stations"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per group of ``keys``, as if all its quotes had been summarized together."""
    return summaries.groupBy(*keys).agg(
        F.sum("quotes").alias("quotes"), F.kll_merge_agg_double("prices", PRICE_SKETCH_SIZE).alias("prices"),
        F.hll_union_agg("stations").alias("stations"),
    )


def add_quotes(spark: SparkSession, path: str, quotes: DataFrame, number: int) -> None:
    """Takes newly landed quotes into the summaries stored at ``path``: of the quotes stored before,
    only the summaries are read. ``number`` counts the deliveries from 0; giving one again replaces it."""
    fresh = summarize_days(quotes)
    stored = latest_version(spark, path, before=number)
    if stored is not None:
        fresh = merge_summaries(stored.unionByName(fresh), "product", "day")
    write_version(fresh, path, number)


def period_statistics(summaries: DataFrame) -> DataFrame:
    """Per fuel and pair of years with quotes: the number of quotes from the first year to the last, their
    quartiles and about how many stations they come from, all from the daily summaries."""
    yearly = merge_summaries(summaries.withColumn("year", F.year("day")), "product", "year")
    periods = yearly.select("product", F.col("year").alias("from_year")).join(
        yearly.select("product", F.col("year").alias("to_year")), "product"
    ).where("from_year <= to_year")
    covered = periods.join(yearly, "product").where("year BETWEEN from_year AND to_year")
    merged = merge_summaries(covered, "product", "from_year", "to_year")
    quartiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUARTILES.items()]
    return merged.select(
        "product", "from_year", "to_year", "quotes", *quartiles, F.hll_sketch_estimate("stations").alias("stations")
    )


def run_stored_price_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes summarized in two deliveries, by when they landed, then every span of years from the summaries."""
    quotes = read_quotes(spark, data_dir)
    path = new_work_path(spark, "price-summaries")
    middle = quotes.agg(F.timestamp_micros(F.avg(F.unix_micros("landed_at")).cast("long"))).first()[0]
    early = F.coalesce(F.col("landed_at") <= F.lit(middle), F.lit(True))
    for number, part in enumerate((quotes.where(early), quotes.where(~early))):
        add_quotes(spark, path, part, number)
    return period_statistics(latest_version(spark, path))
