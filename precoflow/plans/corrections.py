"""The current price per station, fuel and day, where later files correct earlier ones.

Every merged file adds the prices it states to a stored history. What is current is read
off the history by the time a price landed, so files can be merged in any order, and
merging one again adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date, currency_price, strip_outer_whitespace
from precoflow.plans.quotes import read_quotes
from precoflow.session import new_work_path

PRICE_KEY = ["station_tax_id", "product", "day"]
HISTORY_SCHEMA = "station_tax_id string, product string, day date, price double, landed_at timestamp, source_file string, file string"


def stated_prices(quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``price``, ``day``, the tidied ``product`` and ``reason``: why a row can't
    be merged, null where it can."""
    rows = quotes.withColumns({
        "price": currency_price("price_raw"), "day": collection_date("collected_on"),
        "product": F.upper(strip_outer_whitespace("product")),
    })
    reason = (
        F.when(F.col("station_tax_id").isNull(), "no station").when(F.col("day").isNull(), "no valid date")
        .when(F.coalesce("product", F.lit("")) == "", "no product").when(F.col("price").isNull(), "no readable price")
    )
    return rows.withColumn("reason", reason)


def merge_price_files(quotes: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Adds the rows of landed files to the history at ``history_path``, and those that can't
    be merged to ``quarantine_path`` with the reason.

    Both tables have a folder per file, which is replaced when the file is merged again."""
    rows = stated_prices(quotes)
    stated = rows.where("reason IS NULL").select(*PRICE_KEY, "price", "landed_at", "source_file").distinct()
    aside = rows.where("reason IS NOT NULL").select(*quotes.columns, "reason")
    for table, path in ((stated, history_path), (aside, quarantine_path)):
        # Gathering a file's rows first keeps every task from writing a small file for each landed one.
        by_file = table.withColumn("file", F.col("source_file")).hint("rebalance", "file")
        by_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, empty if no file has given it a row."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def current_prices(history: DataFrame) -> DataFrame:
    """One row per station, fuel and day: the price that landed last, the first one, and
    how many different prices there have been."""
    version = F.struct("landed_at", "source_file", "price")
    merged = history.groupBy(*PRICE_KEY).agg(
        F.max(version).alias("now"), F.min(version)["price"].alias("first_price"), F.count_distinct("price").alias("versions")
    )
    return merged.select(*PRICE_KEY, "now.price", "first_price", "versions", "now.source_file", "now.landed_at")


def run_corrected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into a fresh price table under the shared folder and return it."""
    history, table = new_work_path(spark, "price-history"), new_work_path(spark, "current-prices")
    merge_price_files(read_quotes(spark, data_dir), history, new_work_path(spark, "price-quarantine"))
    current_prices(read_history(spark, history)).write.parquet(table)
    return spark.read.parquet(table)
