"""Helpers comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["fuel_quotes", "price_lines", "partial_lines", "file_listings", "download_log",
          "catalog_pages", "landed_archives"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a: tuple, b: tuple, digits: int) -> bool:
    """Whether two rounded rows differ by no more than one unit in a number's last digit."""
    unit = 1.01 * 10.0**-digits
    return all(abs(x - y) <= unit if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def diff(spark_rows, duck_rows, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows that only one side has. A number halfway between two roundings may go either way."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    extra, missing = a - b, b - a
    for row in list(extra):
        for other in list(missing):
            if _close(row, other, digits) and (n := min(extra[row], missing[other])):
                extra[row] -= n
                missing[other] -= n
    return +extra, +missing
