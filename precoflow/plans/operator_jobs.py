"""Each building block of the reports applied on its own to the named price
table: the filters, per-group aggregates, orderings and price-cleaning steps
the reports are composed of, plus the TSV sink and the report preview.
They run over the whole table, so each can be inspected, timed and tested
separately from the reports that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import (
    CURRENCY_SIGN, INNER_WHITESPACE, parse_number, plain_price, strip_outer_whitespace,
)
from precoflow.operators.partial_means import keyed_partials
from precoflow.operators.ranking import preview, top_k
from precoflow.operators.stats import approx_distribution, exact_mean
from precoflow.plans.family_means import family_partials, read_tsv, write_tsv
from precoflow.plans.quotes import MAIN_FUELS, STATION_FUELS, fuels, read_quotes
from precoflow.session import new_work_path, read_table

ROW_COLUMNS = ["source_file", "station_tax_id", "state", "city", "product", "price_raw"]


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quotes(spark, data_dir)


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def _asc(c: str):
    return F.col(c).asc_nulls_last()


# Filters

def run_filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose product is exactly one of the four main fuels."""
    return _quotes(spark, data_dir).where(F.col("product").isin(MAIN_FUELS)).select(*ROW_COLUMNS)


def run_filter_equals_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of state exactly 'SP' and one of gasoline, ethanol and diesel."""
    q = _quotes(spark, data_dir)
    return q.where((F.col("state") == "SP") & F.col("product").isin(STATION_FUELS)).select(*ROW_COLUMNS)


def run_filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-fuel rows whose sale price reads under the currency rule."""
    rows = fuels(_quotes(spark, data_dir)).where(F.col("price").isNotNull())
    return rows.select(*ROW_COLUMNS, "price")


def run_filter_normalized_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose state, outer whitespace removed and upper-cased, is 'SP'."""
    q = _quotes(spark, data_dir)
    return q.where(F.upper(strip_outer_whitespace("state")) == "SP").select(*ROW_COLUMNS)


def run_filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose upper-cased product contains 'DIESEL'."""
    q = _quotes(spark, data_dir)
    return q.where(F.upper("product").contains("DIESEL")).select(*ROW_COLUMNS)


def run_drop_unparseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sale price reads under the plain rule; the others vanish."""
    q = _quotes(spark, data_dir).withColumn("price", plain_price("price_raw"))
    return q.where(F.col("price").isNotNull()).select(*ROW_COLUMNS, "price")


def run_project_keyed_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SP diesel row with a plain-rule price as a partial record
    ``(key, total, n=1)``, next to the row's file and station."""
    q = _quotes(spark, data_dir).where(
        (F.upper(strip_outer_whitespace("state")) == "SP") & F.upper("product").contains("DIESEL")
    ).withColumn("price", plain_price("price_raw")).where(F.col("price").isNotNull())
    return keyed_partials(q, F.lit("diesel_sp"), keep=["source_file", "station_tax_id"])


# Aggregates

def run_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale price per main fuel."""
    return fuels(_quotes(spark, data_dir)).groupBy("product").agg(exact_mean("price").alias("mean_price"))


def run_group_mean_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale price per (state, fuel); a null state is a group."""
    return fuels(_quotes(spark, data_dir)).groupBy("state", "product").agg(exact_mean("price").alias("mean_price"))


def run_group_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median per main fuel, always an observed price."""
    stats = approx_distribution(fuels(_quotes(spark, data_dir)), ["product"], "price", {"median_price": 0.5}, 100_000)
    return stats.select("product", "median_price")


def run_group_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the sale price per main fuel."""
    return fuels(_quotes(spark, data_dir)).groupBy("product").agg(F.stddev_samp("price").alias("stddev_price"))


def run_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest sale price per brand over the main fuels."""
    return fuels(_quotes(spark, data_dir)).groupBy("brand").agg(F.max("price").alias("max_price"))


# Orderings

def run_sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand's highest price, highest first, ties by brand."""
    return run_group_max(spark, data_dir).orderBy(_desc("max_price"), _asc("brand"))


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three (state, fuel) pairs with the highest mean price."""
    means = run_group_mean_multi_key(spark, data_dir)
    return top_k(means, [_desc("mean_price"), _asc("state"), _asc("product")], 3)


def run_bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three (state, fuel) pairs with the lowest mean price."""
    means = run_group_mean_multi_key(spark, data_dir).where(F.col("mean_price").isNotNull())
    return top_k(means, [_asc("mean_price"), _asc("state"), _asc("product")], 3)


# Price-cleaning steps

def run_strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale price with every 'R$' and every whitespace character deleted."""
    q = _quotes(spark, data_dir)
    stripped = F.translate(F.replace(F.col("price_raw"), F.lit(CURRENCY_SIGN), F.lit("")), INNER_WHITESPACE, "")
    return q.select("source_file", "station_tax_id", "price_raw", stripped.alias("price_text"))


def run_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stripped sale price with each comma turned into a dot."""
    stripped = run_strip_currency(spark, data_dir)
    return stripped.withColumn("price_text", F.translate("price_text", ",", "."))


def run_cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned text as a number when it is a plain number, else null."""
    cleaned = run_decimal_comma(spark, data_dir)
    return cleaned.withColumn("price", parse_number("price_text"))


# Sink and display

def run_tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map step's partial records written as headerless ``key TAB total
    TAB n`` lines to a fresh folder, and read back from it."""
    out = new_work_path(spark, "partials-tsv")
    write_tsv(family_partials(read_table(spark, data_dir, "price_lines")), ["key", "total", "n"], out)
    back = read_tsv(spark, out, ["key", "total", "n"])
    return back.select("key", F.col("total").cast("double"), F.col("n").cast("bigint"))


def run_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 lines of the per-(state, fuel) mean report as displayed:
    highest mean first, numbered, values whole."""
    means = run_group_mean_multi_key(spark, data_dir)
    return preview(means, [_desc("mean_price"), _asc("state"), _asc("product")], 20)
