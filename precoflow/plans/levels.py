"""Shifts in price levels: days on which a station's prices part from the market's,
and how much of a change in purchase prices reaches the pump."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precoflow.functions.prices import collection_date, currency_price
from precoflow.operators.joins import join_small
from precoflow.operators.stats import exact_distribution, exact_mean
from precoflow.plans.quotes import MAIN_FUELS
from precoflow.session import read_table

# What a further period must save in squared differences to be worth it.
PERIOD_COST = 0.1


def cut_periods(levels: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """``(start, end)`` of the periods that ``levels`` is cut into so that the squared differences from each
    period's mean, plus ``cost`` a period, are least in all.

    The best cut up to each place follows from the best ones before it. A last
    period that already costs more than the best cut can't win later on and is dropped."""
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (levels, levels * levels))
    best, previous = np.zeros(len(levels) + 1), np.zeros(len(levels) + 1, int)
    best[0], starts = -cost, np.zeros(1, int)
    for end in range(1, len(levels) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = best[starts] + np.maximum(spread, 0.0)
        chosen = int(np.argmin(totals))
        best[end], previous[end] = totals[chosen] + cost, starts[chosen]
        starts = np.append(starts[totals <= best[end] + 1e-9], end)
    found, end = [], len(levels)
    while end:
        found.append((int(previous[end]), end))
        end = int(previous[end])
    return found[::-1]


def price_breaks(quotes: DataFrame, cost: float = PERIOD_COST, products=MAIN_FUELS) -> DataFrame:
    """Per station, the periods in which its prices kept one distance from the market: first, last and number of
    days seen, that distance (``level``) and its change from the period before (``shift``).

    The distance is a price less the month's mean for the fuel, averaged per day. A
    station has one row per day when it is cut, so the longest series is bounded by the calendar."""
    rows = quotes.where(F.col("product").isin(list(products)) & F.col("station_tax_id").isNotNull()).select(
        "station_tax_id", "product", currency_price("price_raw").alias("price"), collection_date("collected_on").alias("day")
    ).where("price > 0 AND day IS NOT NULL").withColumn("month", F.trunc("day", "month"))
    market = rows.groupBy("product", "month").agg(exact_mean("price").alias("mean"))
    gaps = join_small(rows, market, ["product", "month"]).withColumn("gap", F.col("price") - F.col("mean"))
    daily = gaps.groupBy("station_tax_id", "day").agg(F.avg("gap").alias("level"))

    def cut(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("day")
        days, levels = station["day"].to_numpy(), station["level"].to_numpy()
        periods = cut_periods(levels, cost)
        means = np.array([levels[a:b].mean() for a, b in periods])
        shifts = np.concatenate([[np.nan], np.diff(means)])
        near_zero = lambda v: np.where(np.abs(v) < 1e-9, 0.0, v)
        return pd.DataFrame({
            "station_tax_id": station["station_tax_id"].iloc[0], "from_day": [days[a] for a, _ in periods],
            "to_day": [days[b - 1] for _, b in periods], "days": [b - a for a, b in periods], "level": near_zero(means),
            "shift": pd.Series(near_zero(shifts)).astype(object).where(~np.isnan(shifts), None),
        })

    return daily.groupBy("station_tax_id").applyInPandas(
        cut, "station_tax_id string, from_day date, to_day date, days bigint, level double, shift double"
    )


def price_pass_through(quotes: DataFrame, products=MAIN_FUELS) -> DataFrame:
    """Per fuel, which part of a rise (``pass_up``) and of a fall (``pass_down``) in purchase prices the sale price
    follows within the month, by least squares over the monthly changes of both medians.

    Both are null unless purchase prices rose, fell and changed by three different amounts or more."""
    rows = quotes.where(F.col("product").isin(list(products)) & F.col("purchase_raw").isNotNull()).select(
        "product", F.trunc(collection_date("collected_on"), "month").alias("month"),
        currency_price("price_raw").alias("price"), currency_price("purchase_raw").alias("purchase"),
    ).where("price > 0 AND purchase > 0 AND month IS NOT NULL")
    medians = [
        exact_distribution(rows, ["product", "month"], c, {"median": 0.5}).select("product", "month", F.col("median").alias(c))
        for c in ("price", "purchase")
    ]

    def fit(fuel: pd.DataFrame) -> pd.DataFrame:
        fuel = fuel.sort_values("month")
        month = pd.to_datetime(fuel["month"]).dt.year * 12 + pd.to_datetime(fuel["month"]).dt.month
        after = (month.diff() == 1).to_numpy()
        price, purchase = (fuel[c].diff().round(6).to_numpy()[after] for c in ("price", "purchase"))
        up, down = np.maximum(purchase, 0.0), np.minimum(purchase, 0.0)
        passed = [None, None]
        if len(set(purchase)) >= 3 and up.any() and down.any():
            passed = np.linalg.lstsq(np.column_stack([np.ones(len(up)), up, down]), price, rcond=None)[0][1:].tolist()
        row = [fuel["product"].iloc[0], len(purchase), int((purchase > 0).sum()), int((purchase < 0).sum()), *passed]
        return pd.DataFrame([row], columns=["product", "months", "rises", "falls", "pass_up", "pass_down"])

    both = medians[0].join(medians[1], ["product", "month"])
    return both.groupBy("product").applyInPandas(
        fit, "product string, months bigint, rises bigint, falls bigint, pass_up double, pass_down double"
    )


def run_price_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of one price level for every panel station."""
    return price_breaks(read_table(spark, data_dir, "panel_quotes"))


def run_price_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a change in purchase prices reaches the pump, per fuel."""
    return price_pass_through(read_table(spark, data_dir, "fuel_quotes"))
