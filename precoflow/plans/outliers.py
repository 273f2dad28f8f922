"""Price outliers: quotes far from their group's median, measured in median
absolute deviations (MAD), the robust way to catch typing slips such as
59,90 for 5,99 or a price entered per m3 instead of per litre.

Both medians are computed from the quotes counted per (group, price), never
from the quotes themselves: the deviation of every distinct price from its
group's median, weighted by how often the price occurs, has the same median
as the deviations of all quotes. That counted table is written once to the
shared folder and every later step reads it; the quotes are read once more
at the end and joined with the per-group table (median and MAD), broadcast
when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.operators.joins import join_small, null_safe_join
from precoflow.operators.stats import exact_distribution, value_counts
from precoflow.plans.quotes import MAIN_FUELS, fuels, read_quotes
from precoflow.session import checkpointed

# Price resolution of the price files: a MAD below one cent counts as one cent.
MIN_MAD = 0.01


def group_median_mad(rows: DataFrame, keys, value: str = "price") -> DataFrame:
    """Per group: the lower median of ``value`` and the lower median of the
    absolute deviations from it (MAD)."""
    keys = list(keys)
    counts = checkpointed(value_counts(rows.where(F.col(value).isNotNull()), keys, value))
    medians = exact_distribution(counts, keys, value, {"median_price": 0.5}, weight="_c", counted=True).select(
        *keys, "median_price"
    )
    deviations = join_small(counts, medians, keys).select(
        *keys, F.abs(F.col(value) - F.col("median_price")).alias("deviation"), F.col("_c").alias("_w")
    )
    mads = exact_distribution(deviations, keys, "deviation", {"mad": 0.5}, weight="_w").select(*keys, "mad")
    return null_safe_join(medians, mads, keys)


def price_outlier_quotes(
    quotes: DataFrame, products=MAIN_FUELS, threshold: float = 5.0, keys=("state", "product")
) -> DataFrame:
    """Quotes whose price is more than ``threshold`` MADs from the median of
    their (state, fuel) group, with the group's median, its MAD and the
    quote's score (deviation over MAD, the MAD floored at one cent)."""
    keys = list(keys)
    rows = fuels(quotes, products).where(F.col("price").isNotNull())
    stats = group_median_mad(rows, keys)
    scored = join_small(rows, stats, keys).withColumn(
        "score", F.abs(F.col("price") - F.col("median_price")) / F.greatest(F.col("mad"), F.lit(MIN_MAD))
    )
    return scored.where(F.col("score") > threshold).select(
        "source_file", "station_tax_id", "state", "city", "product", "collected_on", "price_raw", "price",
        "median_price", "mad", "score",
    )


def run_price_outlier_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes more than five MADs from their state and fuel median price."""
    return price_outlier_quotes(read_quotes(spark, data_dir))
