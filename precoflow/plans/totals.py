"""Mean prices for every mix of state, city and fuel, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import currency_price, strip_outer_whitespace
from precoflow.plans.quotes import MAIN_FUELS, read_quotes

# What price_totals returns, in DuckDB SQL over fuel_quotes; ``priced`` adds each row's price.
PRICE_TOTALS_SQL = r"""
WITH priced AS (
  SELECT upper(trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS state,
         upper(trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS city, product,
         replace(regexp_replace(replace(price_raw, 'R$', ''), '[ \t\n\v\f\r]', '', 'g'), ',', '.') AS text
  FROM fuel_quotes WHERE product IN ('GASOLINA', 'ETANOL', 'DIESEL', 'DIESEL S10')
)
SELECT state, city, product, CAST(GROUPING(state, city, product) AS INT) AS summed_over,
       count(*) AS quotes, avg(CAST(text AS DOUBLE)) AS mean_price
FROM priced
WHERE regexp_matches(text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  AND CAST(text AS DOUBLE) > 0 AND state <> '' AND city <> ''
GROUP BY CUBE (state, city, product)
"""


def price_totals(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """``(state, city, product, summed_over, quotes, mean_price)`` for every combination and every subtotal.

    A key that a row sums over is null, and ``summed_over`` says which ones are: 4 for the state, 2 for the city, 1
    for the fuel, added up. The quotes are summed up once, and all subtotals follow from those sums."""
    tidy = {c: F.upper(strip_outer_whitespace(c)) for c in ("state", "city")}
    rows = quotes.where(F.col("product").isin(list(products))).withColumns({**tidy, "price": currency_price("price_raw")})
    rows = rows.where("price > 0 AND state <> '' AND city <> ''")
    sums = rows.groupBy("state", "city", "product").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    return sums.cube("state", "city", "product").agg(
        F.grouping_id("state", "city", "product").cast("int").alias("summed_over"), F.sum("n").alias("quotes"),
        (F.sum("total") / F.sum("n")).alias("mean_price"),
    )


def run_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices with subtotals for every mix of state, city and fuel."""
    return price_totals(read_quotes(spark, data_dir))
