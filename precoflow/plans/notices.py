"""What notices of price changes tell about a market: which stations move first, and
which cities' prices move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precoflow.functions.prices import strip_outer_whitespace
from precoflow.operators.components import connected_components
from precoflow.operators.joins import join_small
from precoflow.operators.stats import exact_distribution
from precoflow.session import checkpointed, read_table

# Moves further apart than this many days belong to different waves.
WAVE_GAP_DAYS = 3
MIN_CORRELATION = 0.7
MIN_SHARED_MONTHS = 24
# Cities whose price series every task may hold; there are under 6,000 in the country.
MAX_CITIES = 50_000
_MICROS_PER_DAY = 86_400_000_000


def price_notices(notices: DataFrame) -> DataFrame:
    """Each notice once, with place and fuel in upper case without outer white space. Notices without a
    price above 0, a place, a fuel or a station are left out.

    Copies of a notice are equal, so they are found among one station's notices for one fuel. The
    rows come out together by station and fuel, and windows over these need no further shuffle."""
    plain = {c: F.upper(strip_outer_whitespace(c)) for c in ("state", "city", "product")}
    rows = notices.withColumns(plain).where((F.col("price") > 0) & ~F.isnan("price"))
    filled = [F.col(c) != "" for c in ("state", "city", "product")] + [strip_outer_whitespace("station_tax_id") != ""]
    for condition in filled:
        rows = rows.where(condition)
    return rows.repartition("station_tax_id", "product").dropDuplicates(["station_tax_id", "product", "notice_id"])


def price_leaders(notices: DataFrame, gap_days: int = WAVE_GAP_DAYS) -> DataFrame:
    """Per state, city, fuel and station: the waves of price changes it took part in (``waves``), those
    it began (``led``) and how long it waited on average (``mean_lag_hours``).

    A wave is a run of rises, or of falls, of one fuel in one city, each at most ``gap_days`` after the
    one before, in which two stations or more take part; stations that move first together all
    lead. Waves are parted on a table of days, so a big city's changes are never sorted in one task.
    That table grows with the notices, so it is merged with the changes and never broadcast."""
    station = Window.partitionBy("station_tax_id", "product").orderBy("sent_at", "notice_id")
    moves = price_notices(notices).withColumn("change", F.signum(F.col("price") - F.lag("price").over(station))).where("change != 0")
    market = ["state", "city", "product", "change"]
    at = F.unix_micros("sent_at")
    moves = checkpointed(moves.select(*market, "station_tax_id", at.alias("at"), F.floor(at / _MICROS_PER_DAY).alias("day")))
    days = moves.groupBy(*market, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("moves"))
    by_day = Window.partitionBy(*market).orderBy("day")
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_day) > gap_days * _MICROS_PER_DAY, F.lit(True))
    days = days.withColumn("begins", begins).withColumn("began", F.max(F.when(F.col("begins"), F.col("first"))).over(by_day))
    days = days.select(*market, "day", "began", F.sum("moves").over(Window.partitionBy(*market, "began")).alias("all_moves"))
    part = join_small(moves.hint("merge"), days, [*market, "day"], max_rows=0)
    own = part.groupBy(*market, "began", "all_moves", "station_tax_id").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("moves"))
    # A station that made all moves of a wave was alone in it.
    return own.where("moves < all_moves").groupBy("state", "city", "product", "station_tax_id").agg(
        F.count(F.lit(1)).alias("waves"), F.count_if(F.col("at") == F.col("began")).alias("led"),
        (F.avg(F.col("at") - F.col("began")) / 3_600_000_000).alias("mean_lag_hours"),
    )


def monthly_city_prices(notices: DataFrame) -> DataFrame:
    """``(state, city, month, price)``: the lower median, over a city's stations, of each one's latest
    price at the month's end, from the city's first notice to the last month of all. ``month`` counts months from year 0."""
    month = F.year("sent_at") * 12 + F.month("sent_at")
    place = ["state", "city", "station_tax_id"]
    latest = notices.groupBy(*place, month.alias("month")).agg(F.max(F.struct("sent_at", "notice_id", "price")).alias("last"))
    latest = checkpointed(latest.select(*place, "month", F.col("last.price").alias("price")))
    end = latest.agg(F.max("month")).first()[0]
    following = F.lead("month").over(Window.partitionBy(*place).orderBy("month"))
    held = latest.withColumn("until", F.coalesce(following - 1, F.lit(end)))
    held = held.select("state", "city", "price", F.explode(F.sequence("month", "until")).alias("month"))
    return exact_distribution(held, ["state", "city", "month"], "price", {"median": 0.5}).select(
        "state", "city", "month", F.col("median").alias("price")
    )


def correlated(series: np.ndarray, others: np.ndarray, least: float, shared: int) -> np.ndarray:
    """Which rows of ``series`` and ``others``, with NaN where a value is missing, correlate at ``least`` or more
    over at least ``shared`` common places. A row that doesn't vary correlates with nothing."""
    known, known_others = (~np.isnan(s) for s in (series, others))
    a, b, m, k = np.nan_to_num(series), np.nan_to_num(others), known.astype(float), known_others.astype(float)
    n, sum_a, sum_b = m @ k.T, a @ k.T, m @ b.T
    spread_a, spread_b = n * ((a * a) @ k.T) - sum_a**2, n * (m @ (b * b).T) - sum_b**2
    together = n * (a @ b.T) - sum_a * sum_b
    varies = (spread_a > 1e-12) & (spread_b > 1e-12)
    return varies & (n >= shared) & (together >= least * np.sqrt(np.where(varies, spread_a * spread_b, 1.0)))


def price_regions(notices: DataFrame, fuel: str = "GASOLINA", least: float = MIN_CORRELATION, shared: int = MIN_SHARED_MONTHS) -> DataFrame:
    """``(state, city, region, cities)``: cities whose monthly changes of the ``fuel`` price correlate, directly or
    through others, form a region, named by its first ``STATE/CITY``.

    A city's series has one number a month, so all of them together are small; each
    task compares its share of the cities with all."""
    prices = monthly_city_prices(price_notices(notices).where(F.col("product") == fuel))
    before = F.lag("price").over(Window.partitionBy("state", "city").orderBy("month"))
    changes = prices.withColumn("change", F.col("price") - before)
    listed = F.sort_array(F.collect_list(F.when(F.col("change").isNotNull(), F.struct("month", "change"))))
    cities = checkpointed(changes.groupBy("state", "city").agg(listed.alias("changes")).withColumn("name", F.concat_ws("/", "state", "city")))
    if cities.count() > MAX_CITIES:
        raise ValueError(f"more than {MAX_CITIES} cities")
    rows = cities.orderBy("name").select("name", "changes").collect()
    months = sorted({c["month"] for r in rows for c in r["changes"]})
    column = {month: i for i, month in enumerate(months)}
    table = np.full((len(rows), len(months)), np.nan)
    for row, city in enumerate(rows):
        for change in city["changes"]:
            table[row, column[change["month"]]] = change["change"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["id"].to_numpy()
            a, b = np.nonzero(correlated(table[own], table, least, shared))
            yield pd.DataFrame({"a": own[a], "b": b})

    spark = notices.sparkSession
    joined = connected_components(spark.range(len(rows)).mapInPandas(links, "a long, b long"))
    names = spark.createDataFrame([(i, r["name"]) for i, r in enumerate(rows)], "node long, name string")
    regions = names.join(joined, "node", "left").select("name", F.coalesce("component", "node").alias("component"))
    regions = regions.groupBy("component").agg(F.min("name").alias("region"), F.count(F.lit(1)).alias("cities"), F.collect_list("name").alias("names"))
    named = regions.select("region", "cities", F.explode("names").alias("name"))
    return join_small(cities.select("state", "city", "name"), named, ["name"]).select("state", "city", "region", "cities")


def run_price_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each station leads its city's price changes, and how far it lags."""
    return price_leaders(read_table(spark, data_dir, "price_notices"))


def run_price_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities grouped by gasoline prices that move together."""
    return price_regions(read_table(spark, data_dir, "price_notices"))
