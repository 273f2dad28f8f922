"""Monthly price forecasts for the main fuels, half a year ahead.

A fuel's months are few however many quotes there are, so Spark reduces the quotes to
monthly medians and each fuel's short series is fitted in one small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date
from precoflow.operators.stats import exact_distribution
from precoflow.plans.quotes import MAIN_FUELS, fuels, read_quotes
from precoflow.session import checkpointed, new_work_path

HORIZON = 6
MIN_MONTHS = 24
# How much of last month's trend goes on into the next; the best on the past is taken.
DAMPINGS = (0.0, 0.3, 0.5, 0.7, 0.85)
FORECAST_SCHEMA = "product string, month date, forecast double, actual double"


def monthly_medians(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """``(product, month, median_price)`` over quotes with a price and a valid date."""
    month = F.trunc(collection_date("collected_on"), "month")
    rows = fuels(quotes, products).withColumn("month", month).where("price IS NOT NULL AND month IS NOT NULL")
    return exact_distribution(rows, ["product", "month"], "price", {"median_price": 0.5}).select("product", "month", "median_price")


def _ahead(values: np.ndarray, damping: float, steps: int) -> np.ndarray:
    """The last value moved on by the last quarter's trend, which fades."""
    slope = (values[-1] - values[-4]) / 3
    return values[-1] + slope * np.cumsum(damping ** np.arange(1, steps + 1))


def project(values: np.ndarray, steps: int = HORIZON) -> np.ndarray:
    """The next ``steps`` values of a monthly series, with the damping that would have
    forecast the series' own past best."""

    def past_error(damping: float) -> float:
        ends = range(12, len(values) - steps + 1)
        return float(np.mean([np.abs(_ahead(values[:end], damping, steps) - values[end : end + steps]).mean() for end in ends]))

    return _ahead(values, min(DAMPINGS, key=past_error), steps)


def forecast_prices(medians: DataFrame, horizon: int = HORIZON, min_months: int = MIN_MONTHS) -> DataFrame:
    """``(product, month, forecast, actual)`` for the last ``horizon`` months known in
    ``medians`` and as many after them.

    The known months are forecast from the months before them alone, the later ones
    from all. Fuels priced in fewer than ``min_months`` months before the tested ones
    are left out. Series are fitted on logarithms, so a forecast is above 0."""
    latest = medians.agg(F.max("month")).first()[0]
    if latest is None:
        return medians.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    last = pd.Period(latest, "M")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        known = pd.Series(group["median_price"].to_numpy(), pd.PeriodIndex(group["month"], freq="M")).sort_index()
        if (known.index <= last - horizon).sum() < min_months:
            return pd.DataFrame(columns=["product", "month", "forecast", "actual"], dtype=object)
        filled = np.log(known.clip(lower=0.001)).reindex(pd.period_range(known.index[0], last, freq="M"))
        before = filled[: last - horizon].ffill().to_numpy()
        months = pd.period_range(last - horizon + 1, last + horizon, freq="M")
        return pd.DataFrame({
            "product": group["product"].iloc[0], "month": months.to_timestamp().date,
            "forecast": np.exp(np.concatenate([project(before, horizon), project(filled.ffill().to_numpy(), horizon)])),
            "actual": known.reindex(months).to_numpy(),
        })

    return medians.groupBy("product").applyInPandas(fit, FORECAST_SCHEMA).withColumn("actual", F.nanvl("actual", F.lit(None)))


def forecast_errors(forecasts: DataFrame, medians: DataFrame) -> DataFrame:
    """Per fuel, over the months with a price now and a year earlier: the forecast's mean
    absolute error and that of repeating the year-earlier price."""
    earlier = medians.select("product", F.add_months("month", 12).alias("month"), F.col("median_price").alias("earlier"))
    tested = forecasts.where("actual IS NOT NULL").join(earlier, ["product", "month"])
    return tested.groupBy("product").agg(
        F.count(F.lit(1)).alias("months"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("earlier") - F.col("actual"))).alias("year_earlier_error"),
    )


def run_fuel_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main fuel's monthly price, forecast for the last six months known and six more; the
    errors beside those of the year-earlier price go to a table in the shared folder."""
    medians = checkpointed(monthly_medians(read_quotes(spark, data_dir)))
    forecasts = checkpointed(forecast_prices(medians))
    forecast_errors(forecasts, medians).write.parquet(new_work_path(spark, "forecast-errors"))
    return forecasts
