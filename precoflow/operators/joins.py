"""Joining a large table with a small per-group table.

The small side (one row per group: per state and fuel, per folder snapshot)
is written once to the shared checkpoint folder, which cuts its lineage and
gives its exact size. It is broadcast when its rows and their text are within
bounds, so the large side is never shuffled for the join; beyond the bound
the join falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.session import checkpointed

# Per-group tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` on ``keys``, a null key matching a null
    key; keys appear once. The right side's keys are renamed first, so the
    two sides may share lineage."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``big`` joined with ``small`` on ``keys`` compared null-safely (a null
    key matches a null key), keeping ``big``'s columns and ``small``'s others.

    ``small`` is checkpointed (eagerly) before its rows are counted."""
    small = checkpointed(small)
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in small.columns), F.lit(0))
    rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    side = F.broadcast(small) if rows <= max_rows and size <= BROADCAST_MAX_BYTES else small
    return null_safe_join(big, side, keys, how)
