"""Price series over collection dates: yearly and monthly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date
from precoflow.operators.stats import exact_distribution, exact_mean
from precoflow.plans.quotes import MAIN_FUELS, fuels, read_quotes


def _dated(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    return fuels(quotes, products).withColumn("_date", collection_date("collected_on"))


def yearly_product_stats(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (collection year, fuel): rows, mean, exact lower median and sample
    deviation. Rows without a readable date form the null year."""
    rows = _dated(quotes, products).withColumn("year", F.year("_date"))
    stats = exact_distribution(rows, ["year", "product"], "price", {"median_price": 0.5})
    return stats.select(
        F.col("year").cast("int"), "product", F.col("rows").alias("quotes"), F.col("mean").alias("mean_price"),
        "median_price", F.col("stddev").alias("stddev_price"),
    )


def monthly_state_product_mean(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (state, fuel, month): priced rows and mean; undated rows left out."""
    rows = _dated(quotes, products).where(F.col("price").isNotNull() & F.col("_date").isNotNull())
    return rows.groupBy("state", "product", F.trunc("_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("quotes"), exact_mean("price").alias("mean_price")
    )


def product_yearly_change(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (fuel, year): mean, the previous calendar year's mean and the change."""
    rows = _dated(quotes, products).where(F.col("price").isNotNull() & F.col("_date").isNotNull())
    means = rows.groupBy("product", F.year("_date").alias("year")).agg(exact_mean("price").alias("mean_price"))
    w = Window.partitionBy("product").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("mean_price").over(w))
    out = means.withColumn("prev_mean", prev)
    return out.select(
        "product", F.col("year").cast("int"), "mean_price", "prev_mean",
        (F.col("mean_price") - F.col("prev_mean")).alias("change"),
    )


def run_yearly_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and fuel: rows, mean, exact lower median and deviation."""
    return yearly_product_stats(read_quotes(spark, data_dir))


def run_monthly_state_product_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean price per state and fuel over the collection period."""
    return monthly_state_product_mean(read_quotes(spark, data_dir))


def run_product_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel and year: mean price beside the previous year's mean and the change."""
    return product_yearly_change(read_quotes(spark, data_dir))


def station_price_changes(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per station registry number and fuel, each collection day whose mean
    price differs from the station's previous collection day: the price, the
    previous day and price, the change and the days between.

    Quotes are first averaged per (station, fuel, day), so the window runs
    over at most one row per calendar day of a station's history, however
    many quotes a busy station has."""
    rows = _dated(quotes, products).where(
        F.col("price").isNotNull() & F.col("_date").isNotNull() & F.col("station_tax_id").isNotNull()
    )
    daily = rows.groupBy("station_tax_id", "product", F.col("_date").alias("collected")).agg(
        exact_mean("price").alias("price")
    )
    w = Window.partitionBy("station_tax_id", "product").orderBy("collected")
    with_prev = daily.select(
        "*", F.lag("collected").over(w).alias("prev_collected"), F.lag("price").over(w).alias("prev_price")
    )
    changed = with_prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        "station_tax_id", "product", "collected", "price", "prev_collected", "prev_price",
        (F.col("price") - F.col("prev_price")).alias("change"),
        F.datediff("collected", "prev_collected").alias("days"),
    )


def run_station_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and fuel: each collection day whose price differs from the previous one."""
    return station_price_changes(read_quotes(spark, data_dir))


def weekly_state_price_index(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per state and week (starting Monday): a fixed-basket price index of the
    main fuels, 100 in the state's base week.

    A fuel's weight is its share of the state's priced quotes over the whole
    period; the basket cost of a week is the weighted sum of the fuels'
    weekly mean prices. Only weeks in which every fuel has a price get an
    index, and the base week is the earliest such week. The input is scanned
    and aggregated once; weights, basket and base come from windows over the
    per-week table (one row per state, week and fuel)."""
    fuel_count = len(list(products))
    rows = _dated(quotes, products).where(F.col("price").isNotNull() & F.col("_date").isNotNull())
    monday = F.date_sub(F.col("_date"), (F.dayofweek("_date") + 5) % 7)
    weekly = rows.groupBy("state", monday.alias("week"), "product").agg(
        exact_mean("price").alias("mean_price"), F.count(F.lit(1)).alias("quotes")
    )
    per_state = Window.partitionBy("state")
    weight = F.sum("quotes").over(Window.partitionBy("state", "product")) / F.sum("quotes").over(per_state)
    basket = weekly.withColumn("weight", weight).groupBy("state", "week").agg(
        F.count(F.lit(1)).alias("_fuels"),
        F.sum(F.col("weight") * F.col("mean_price")).alias("basket_cost"),
        F.sum("quotes").alias("quotes"),
    ).where(F.col("_fuels") == fuel_count)
    base = F.min_by("basket_cost", "week").over(per_state)
    return basket.select(
        "state", "week", "quotes", "basket_cost", (F.lit(100.0) * F.col("basket_cost") / base).alias("price_index")
    )


def run_weekly_state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fixed-basket price index per state, 100 in its base week."""
    return weekly_state_price_index(read_quotes(spark, data_dir))


def state_price_dispersion(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per (state, fuel, month): priced quotes, the 10th and 90th percentile
    prices (observed values, rank ceil(q * n)) and the spread between them,
    a view of where competition keeps prices close together."""
    rows = _dated(quotes, products).where(F.col("price").isNotNull() & F.col("_date").isNotNull())
    rows = rows.withColumn("month", F.trunc("_date", "month"))
    stats = exact_distribution(rows, ["state", "product", "month"], "price", {"p10": 0.1, "p90": 0.9})
    return stats.select(
        "state", "product", "month", F.col("n").alias("priced"), "p10", "p90",
        (F.col("p90") - F.col("p10")).alias("spread"),
    )


def run_state_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, fuel and month: 10th and 90th percentile prices and their spread."""
    return state_price_dispersion(read_quotes(spark, data_dir))


def station_competition_index(quotes: DataFrame, products=MAIN_FUELS, margin: float = 0.01) -> DataFrame:
    """Per (state, city, fuel, week starting Monday): stations quoting, the
    cheapest station's weekly mean price and how many stations' weekly means
    lie within ``margin`` (one cent) of it, a measure of local competition.

    Quotes are first averaged per station and week, so the window holds one
    row per station of a city-week."""
    rows = _dated(quotes, products).where(
        F.col("price").isNotNull() & F.col("_date").isNotNull() & F.col("station_tax_id").isNotNull()
    )
    monday = F.date_sub(F.col("_date"), (F.dayofweek("_date") + 5) % 7)
    weekly = rows.groupBy("state", "city", "product", monday.alias("week"), "station_tax_id").agg(
        exact_mean("price").alias("mean_price")
    )
    cheapest = F.min("mean_price").over(Window.partitionBy("state", "city", "product", "week"))
    marked = weekly.withColumn("cheapest", cheapest)
    # A hair of tolerance so that a price exactly one cent above counts despite binary rounding.
    close = F.col("mean_price") - F.col("cheapest") <= F.lit(margin + 1e-9)
    return marked.groupBy("state", "city", "product", "week").agg(
        F.count(F.lit(1)).alias("stations"),
        F.min("cheapest").alias("cheapest_price"),
        F.count_if(close).alias("near_cheapest"),
    )


def run_station_competition_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, fuel and week: stations quoting and how many are within a cent of the cheapest."""
    return station_competition_index(read_quotes(spark, data_dir))
