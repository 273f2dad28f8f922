"""The map-reduce mean of a fuel family in a state, from raw price lines.

The map step turns each raw line into a partial record ``(key, price, 1)``
when it is a data line of at least 13 fields whose state (field 1, stripped,
upper-cased) matches and whose product (field 10, upper-cased) contains the
family name, and whose price (field 12, stripped, decimal comma to dot) is a
plain number. The reduce step sums totals and counts per key. In Spark both
steps are one filter and one aggregation; partial aggregation plays the
combiner, so a hot key sends one record per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import plain_price, strip_outer_whitespace
from precoflow.operators.partial_means import keyed_partials, merge_partial_means
from precoflow.session import new_work_path, read_table
from precoflow.sources.lines import (
    MIN_FIELDS, PRICE_FIELD, PRODUCT_FIELD, STATE_FIELD, field, is_header, with_fields,
)
from precoflow.sources.partials import scan_partials

# Fuel families in the order they are tested against a product name.
FAMILIES = ["DIESEL", "GASOLINA", "ETANOL", "GNV"]


def _mapped(lines: DataFrame) -> DataFrame:
    """Data records of at least 13 fields with normalised state, product and price."""
    f = with_fields(lines).where(~is_header(line="line") & (F.col("n_fields") >= MIN_FIELDS))
    return f.withColumn("_state", F.upper(strip_outer_whitespace(field(STATE_FIELD)))).withColumn(
        "_product", F.upper(field(PRODUCT_FIELD))
    ).withColumn("price", plain_price(field(PRICE_FIELD)))


def family_partials(lines: DataFrame, state: str = "SP", family: str = "DIESEL", key: str = "diesel_sp") -> DataFrame:
    """The map step: one ``(key, total, n=1)`` record per matching line.

    A line whose product contains the family name contains it in its upper-cased
    text without quotes too, so that cheap test runs first and only candidate
    lines are split."""
    plain = F.replace(F.upper("line"), F.lit('"'), F.lit(""))
    candidates = lines.where(plain.contains(family.upper()))
    rows = _mapped(candidates).where(
        (F.col("_state") == state.upper()) & F.col("_product").contains(family.upper()) & F.col("price").isNotNull()
    )
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    return keyed_partials(rows, F.lit(key), keep=keep)


def state_family_mean(lines: DataFrame, state: str = "SP", family: str = "DIESEL", key: str = "diesel_sp") -> DataFrame:
    """``(key, n, mean_text)`` for the family in the state; no row without matches."""
    merged = merge_partial_means(family_partials(lines, state, family, key))
    return merged.select("key", "n", "mean_text")


def family_of(product: Column) -> Column:
    """The first family whose name the upper-cased product contains, else null."""
    out = F.lit(None).cast("string")
    for fam in reversed(FAMILIES):
        out = F.when(product.contains(fam), F.lit(fam)).otherwise(out)
    return out


def state_family_means_all(lines: DataFrame) -> DataFrame:
    """The map-reduce mean for every (family, state) key in one pass."""
    rows = _mapped(lines).withColumn("_family", family_of(F.col("_product"))).where(
        F.col("_family").isNotNull() & (F.col("_state") != "") & F.col("price").isNotNull()
    )
    key = F.concat(F.lower("_family"), F.lit("_"), F.lower("_state"))
    return merge_partial_means(keyed_partials(rows, key)).select("key", "n", "mean_text")


def state_family_mean_quotes(
    quotes: DataFrame, state: str = "SP", family: str = "DIESEL", key: str = "diesel_sp"
) -> DataFrame:
    """The map-reduce rule applied to the named price table."""
    rows = quotes.where(
        (F.upper(strip_outer_whitespace("state")) == state.upper())
        & F.upper("product").contains(family.upper())
    ).withColumn("price", plain_price("price_raw")).where(F.col("price").isNotNull())
    return merge_partial_means(keyed_partials(rows, F.lit(key))).select("key", "n", "mean_text")


def write_tsv(df: DataFrame, columns: list[str], path: str) -> None:
    """Write rows as headerless TAB-separated text lines, no quoting."""
    df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headerless TAB-separated text lines back into string columns."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(c) for i, c in enumerate(columns)])


def merge_partial_lines(partial_lines: DataFrame) -> DataFrame:
    """The reduce step over stored partial lines: ``(key, mean_text)``."""
    return merge_partial_means(scan_partials(partial_lines)).select("key", "mean_text")


def run_state_family_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SP diesel mean from raw lines, write it as ``key TAB
    mean_text`` lines to a fresh folder under the shared folder and return
    what the folder holds."""
    out = new_work_path(spark, "state-family-mean")
    result = state_family_mean(read_table(spark, data_dir, "price_lines"))
    write_tsv(result, ["key", "mean_text"], out)
    return read_tsv(spark, out, ["key", "mean_text"])


def run_state_family_means_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map-reduce mean for every fuel family and state key in one pass over the lines."""
    return state_family_means_all(read_table(spark, data_dir, "price_lines"))


def run_state_family_mean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SP diesel map-reduce mean applied to the named price table."""
    return state_family_mean_quotes(read_table(spark, data_dir, "fuel_quotes"))


def run_sp_diesel_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map step: one (diesel_sp, price, 1) record per SP diesel line with a readable price."""
    return family_partials(read_table(spark, data_dir, "price_lines"))


def run_partials_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial-aggregate lines parsed into (key, total, n), malformed lines skipped."""
    return scan_partials(read_table(spark, data_dir, "partial_lines"))


def run_merge_partial_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reduce step over stored partial lines: one two-decimal mean per key."""
    return merge_partial_lines(read_table(spark, data_dir, "partial_lines"))


def run_partial_means_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged means as the job's TSV output folder and return its lines."""
    out = new_work_path(spark, "partial-means")
    write_tsv(merge_partial_lines(read_table(spark, data_dir, "partial_lines")), ["key", "mean_text"], out)
    return spark.read.text(out).select(F.col("value").alias("line"))


