"""The named price table and the cleaned base every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import currency_price, plain_price
from precoflow.session import read_table

# The four fuels the reports cover, as written in the price files.
MAIN_FUELS = ["GASOLINA", "ETANOL", "DIESEL", "DIESEL S10"]
# The fuels pooled by the station and brand reports (no DIESEL S10).
STATION_FUELS = ["GASOLINA", "ETANOL", "DIESEL"]
# The diesel products compared by the state and district reports.
DIESELS = ["DIESEL", "DIESEL S10"]

BASE_COLUMNS = ["state", "city", "station", "district", "product", "price", "brand"]


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named price table ``fuel_quotes``."""
    return read_table(spark, data_dir, "fuel_quotes")


def with_price(quotes: DataFrame) -> DataFrame:
    """Add ``price``, the sale price under the report path's currency rule,
    unless the table already carries it (a cleaned base written earlier)."""
    if "price" in quotes.columns:
        return quotes
    return quotes.withColumn("price", currency_price("price_raw"))


def fuels(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Priced rows whose product is exactly one of ``products``. The product
    test is on a raw column, so it reaches the Parquet scan."""
    return with_price(quotes.where(F.col("product").isin(list(products))))


def base_quotes(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """The cleaned base table: the seven named columns of the main fuels."""
    return fuels(quotes, products).select(*BASE_COLUMNS)


def clean_prices_currency(quotes: DataFrame) -> DataFrame:
    """Every row with ``price`` under the currency rule (null if unreadable)."""
    return quotes.select(
        "source_file", "station_tax_id", "product", "collected_on", "price_raw",
        currency_price("price_raw").alias("price"),
    )


def clean_prices_plain(quotes: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Rows whose price reads under the stricter plain rule, with ``price``.

    Rows that fail are dropped silently; pass an ``Observation`` to learn, once
    the result has been computed, how many were read (``rows``) and dropped
    (``dropped``), counted in the same pass."""
    priced = quotes.select(
        "source_file", "station_tax_id", "product", "collected_on", "price_raw",
        plain_price("price_raw").alias("price"),
    )
    if observation is not None:
        priced = priced.observe(
            observation, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("price").isNull()).alias("dropped")
        )
    return priced.where(F.col("price").isNotNull())


def run_base_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned base of the reports: main fuels, seven named columns, numeric price."""
    return base_quotes(read_quotes(spark, data_dir))


def run_clean_prices_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with its price under the currency rule (null when unreadable)."""
    return clean_prices_currency(read_quotes(spark, data_dir))


def run_clean_prices_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose price reads under the strict plain rule; the rest are dropped."""
    return clean_prices_plain(read_quotes(spark, data_dir))
