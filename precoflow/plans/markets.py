"""Market questions beyond price levels: ethanol against gasoline, retail
margins, the register of stations and what happens when stations change brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date, currency_price, strip_outer_whitespace
from precoflow.operators.stats import exact_mean
from precoflow.plans.quotes import MAIN_FUELS, read_quotes
from precoflow.session import read_table

# Ethanol carries about 70 percent of gasoline's energy, so it pays below this price ratio.
ETHANOL_PAYS_BELOW = 0.7


def _filled(text: str) -> Column:
    """The text without outer white space, null where nothing is left."""
    return F.nullif(strip_outer_whitespace(text), F.lit(""))


def ethanol_parity(quotes: DataFrame, pays_below: float = ETHANOL_PAYS_BELOW) -> DataFrame:
    """Per state, city and month with both fuels priced: the mean prices of gasoline and
    ethanol, their ratio and whether ethanol is the better buy."""
    rows = quotes.where(F.col("product").isin("GASOLINA", "ETANOL")).select(
        F.upper(_filled("state")).alias("state"), F.upper(_filled("city")).alias("city"), "product",
        F.trunc(collection_date("collected_on"), "month").alias("month"), currency_price("price_raw").alias("price"),
    )
    rows = rows.where("price > 0 AND month IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL")
    mean = lambda fuel: exact_mean(F.when(F.col("product") == fuel, F.col("price")))
    means = rows.groupBy("state", "city", "month").agg(mean("GASOLINA").alias("gasoline_price"), mean("ETANOL").alias("ethanol_price"))
    both = means.where("gasoline_price IS NOT NULL AND ethanol_price IS NOT NULL")
    both = both.withColumn("ratio", F.col("ethanol_price") / F.col("gasoline_price"))
    return both.withColumn("ethanol_pays", F.col("ratio") < pays_below)


def retail_margin(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per state, fuel and year: mean sale and purchase price over the quotes that give
    both, the margin in percent and the share of quotes sold at a loss."""
    rows = quotes.where(F.col("product").isin(list(products)) & F.col("purchase_raw").isNotNull()).select(
        F.upper(_filled("state")).alias("state"), "product", F.year(collection_date("collected_on")).alias("year"),
        currency_price("price_raw").alias("price"), currency_price("purchase_raw").alias("purchase"),
    )
    rows = rows.where("price > 0 AND purchase > 0 AND year IS NOT NULL AND state IS NOT NULL")
    stats = rows.groupBy("state", "product", "year").agg(
        F.count(F.lit(1)).alias("quotes"), exact_mean("price").alias("mean_price"), exact_mean("purchase").alias("mean_purchase"),
        F.avg((F.col("price") < F.col("purchase")).cast("double")).alias("loss_share"),
    )
    margin = 100 * (F.col("mean_price") - F.col("mean_purchase")) / F.col("mean_purchase")
    return stats.select("state", "product", "year", "quotes", "mean_price", "mean_purchase", margin.alias("margin_pct"), "loss_share")


def station_register(quotes: DataFrame) -> DataFrame:
    """One row per registry number: each detail's latest known value (of several on one day the
    greatest), the fuels sold, and the first and last day seen. Undated rows are left out."""
    details = ["station", "street", "street_no", "district", "zip_code", "city", "state", "brand"]
    clean = {c: F.upper(_filled(c)) if c in ("city", "state") else _filled(c) for c in details}
    rows = quotes.select(
        "station_tax_id", collection_date("collected_on").alias("day"), F.upper(_filled("product")).alias("product"),
        *[v.alias(c) for c, v in clean.items()],
    ).where(F.col("day").isNotNull() & _filled("station_tax_id").isNotNull())
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("day", c)))[c].alias(c) for c in details]
    return rows.groupBy("station_tax_id").agg(
        *latest, F.sort_array(F.collect_set("product")).alias("fuels"), F.min("day").alias("first_seen"), F.max("day").alias("last_seen")
    )


def brand_switches(visits: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Each day on which a station shows another brand than on its previous day with one clear
    brand, and its mean price before and after over the fuels priced on both days.

    Prices are first averaged per station and day, so a station's history has one row a day."""
    rows = visits.select(
        "station_tax_id", "product", collection_date("collected_on").alias("day"),
        F.upper(_filled("brand")).alias("brand"), currency_price("price_raw").alias("price"),
    ).where("station_tax_id IS NOT NULL AND day IS NOT NULL")
    means = F.array(*[exact_mean(F.when(F.col("product") == p, F.col("price"))) for p in products])
    days = rows.groupBy("station_tax_id", "day").agg(F.min("brand").alias("brand"), F.max("brand").alias("other"), means.alias("prices"))
    history = Window.partitionBy("station_tax_id").orderBy("day")
    before = {"last_old_day": "day", "old_brand": "brand", "old_prices": "prices"}
    days = days.where("brand = other").select("*", *[F.lag(c).over(history).alias(n) for n, c in before.items()])
    pairs = F.filter(F.arrays_zip("old_prices", "prices"), lambda p: p["old_prices"].isNotNull() & p["prices"].isNotNull())
    switched = days.where("brand != old_brand").withColumn("pairs", pairs).withColumn("fuels", F.size("pairs").cast("bigint"))
    mean = lambda c: F.aggregate("pairs", F.lit(0.0), lambda total, p: total + p[c]) / F.nullif(F.col("fuels"), F.lit(0))
    priced = switched.withColumn("price_before", mean("old_prices")).withColumn("price_after", mean("prices"))
    change = F.col("price_after") - F.col("price_before")
    return priced.select(
        "station_tax_id", "last_old_day", F.col("day").alias("switched_on"), "old_brand", F.col("brand").alias("new_brand"),
        "fuels", "price_before", "price_after", F.when(F.abs(change) <= 1e-9, 0.0).otherwise(change).alias("price_change"),
    )


def run_ethanol_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ethanol is worth buying, per city and month."""
    return ethanol_parity(read_quotes(spark, data_dir))


def run_retail_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail margins per state, fuel and year."""
    return retail_margin(read_quotes(spark, data_dir))


def run_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of stations with their latest known details."""
    return station_register(read_quotes(spark, data_dir))


def run_brand_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand changes of the panel's stations and the prices around them."""
    return brand_switches(read_table(spark, data_dir, "panel_quotes"))
