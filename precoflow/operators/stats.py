"""Distribution statistics per group, exact and sketched.

``exact_distribution`` gives exact lower quantiles (an observed value, never
interpolated) without gathering a group's rows anywhere: rows are first
counted per (group, value) with map-side partial aggregation, so a hot group
is reduced before it is shuffled; the running count that locates a quantile's
rank then runs over the distinct values of each group only. Prices are
written with at most three decimals, so a group's distinct values are bounded
by the price range, not by the number of rows. Mean and sample standard
deviation come from the same counted table (two-pass, around the exact mean),
so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean(value: Column | str) -> Column:
    """The mean of a column of prices, summed as decimals, so that equal means are equal
    whatever the order of their rows. Where a value is too large for a decimal, the
    group's mean is the plain one."""
    value = F.col(value) if isinstance(value, str) else value
    decimal = value.try_cast("decimal(28,10)")
    mean = (F.sum(decimal) / F.count(decimal)).cast("double")
    return F.when(F.count(decimal) == F.count(value), mean).otherwise(F.avg(value))


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per (group, value) as ``_c``: the compact
    form every exact statistic here is computed from."""
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys, value).agg(count.alias("_c"))


def exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] | None = None,
    weight: str | None = None,
    counted: bool = False,
) -> DataFrame:
    """Per group of ``keys``: ``rows`` (all rows, null values included), ``n``
    (non-null values), ``mean``, ``stddev`` (sample, null below two values),
    ``min``, ``max`` and, for each ``name -> q``, the value at 1-based rank
    ``ceil(q * n)`` in ascending order (``0.5`` is the lower median).

    With ``weight``, each input row stands for that many rows (for instance a
    table already counted per value); with ``counted``, ``df`` already holds
    one row per (group, value) and is not aggregated again."""
    keys = list(keys)
    quantiles = dict(quantiles or {})
    v = F.col(value)
    if counted:
        counts = df.select(*keys, value, F.col(weight).alias("_c"))
    else:
        counts = value_counts(df, keys, value, weight)
    present = F.when(v.isNotNull(), F.col("_c")).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(v.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys,
        value,
        "_c",
        F.sum("_c").over(group).alias("_rows"),
        F.sum(present).over(group).alias("_n"),
        F.try_divide(F.sum(present * v).over(group), F.sum(present).over(group)).alias("_mean"),
        F.sum(present).over(running).alias("_cum"),
    )
    dev = v - F.col("_mean")
    ranked = ranked.withColumn("_ss", F.sum(F.col("_c") * dev * dev).over(group))
    aggs = [
        F.max("_rows").alias("rows"),
        F.max("_n").alias("n"),
        F.max("_mean").alias("mean"),
        F.max("_ss").alias("_ss"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    for name, q in quantiles.items():
        # ceil(q * n) in decimal arithmetic, exact for any fraction q written in decimal.
        fraction = F.lit(Decimal(str(q)))
        target = F.ceil(F.col("_n").cast("decimal(20,0)") * fraction)
        aggs.append(F.min(F.when(F.col("_cum") >= target, v)).alias(name))
    out = ranked.groupBy(*keys).agg(*aggs)
    stddev = F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    return out.withColumn("stddev", stddev).drop("_ss")


def summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``rows``, ``n``, ``mean``, ``stddev``, ``min``, ``max`` in one
    hash aggregation (partial then final, one shuffle)."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def approx_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact ``rows``, ``n``, ``mean``, ``stddev`` and sketched
    quantiles (Greenwald-Khanna, rank error at most ``n / accuracy``). All
    quantiles of a group come from one sketch, so they are ordered."""
    v = F.col(value)
    names = list(quantiles)
    qs = F.percentile_approx(v, [float(quantiles[n]) for n in names], accuracy)
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        qs.alias("_q"),
    )
    return out.select(
        *[c for c in out.columns if c != "_q"],
        *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)],
    )
