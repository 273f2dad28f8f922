"""Partial aggregates written by map tasks: ``key TAB total TAB count`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.functions.prices import NUMBER_PATTERN, strip_outer_whitespace

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def scan_partials(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse partial lines into ``key string, total double, n bigint``.

    The line is stripped of outer whitespace first, then split on TAB. Lines
    that are empty, lack exactly three fields, or carry a total or count that
    is not a plain number / integer are skipped. Other input columns (such as
    ``task_id``) are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    stripped = strip_outer_whitespace(line_col)
    parts = F.split(stripped, "\t", -1)
    return (
        lines.select(*keep, parts.alias("_p"), stripped.alias("_s"))
        .where(
            (F.col("_s") != "")
            & (F.size("_p") == 3)
            & F.get("_p", 1).rlike(NUMBER_PATTERN)
            & F.get("_p", 2).rlike(INTEGER_PATTERN)
        )
        .select(
            *keep,
            F.get("_p", 0).alias("key"),
            F.get("_p", 1).try_cast("double").alias("total"),
            F.get("_p", 2).try_cast("bigint").alias("n"),
        )
        .where(F.col("n").isNotNull())
    )
