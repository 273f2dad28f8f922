"""Jobs over quotes, notices, forms and files with changing columns, against plain Python
on the regular tables and on the small copy with nulls and repeats."""

import bisect
import csv
import datetime as dt
import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from precoflow.plans import layouts, levels, notices, price_sketches, totals
from precoflow.sources.lines import PRICE_HEADER_LABELS
from precoflow.versions import latest_version
from tests.compare import diff, duckdb_rows
from tests.plain import FUELS, day, differing, price

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def keyed(df, width):
    return {tuple(r[:width]): tuple(r[width:]) for r in df.collect()}


@FOLDERS
def test_columns_follow_each_header(spark, data_root, folder):
    def plain(name):
        return "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).strip().upper()

    files, want = defaultdict(list), {}
    for row in spark.read.parquet(f"{data_root}/{folder}/layout_lines.parquet").collect():
        files[row.file_name].append((row.line_no, row.line.removeprefix("﻿")))
    for name, lines in files.items():
        places = None
        for number, line in sorted(lines):
            fields = next(csv.reader([line], delimiter=";"), [])
            names = [plain(f) for f in fields]
            if "ESTADO - SIGLA" in names:
                places = [names.index(n.upper()) if n.upper() in names else len(line) + 1 for n in PRICE_HEADER_LABELS]
            elif places and line.strip():
                want[name, number] = tuple((fields[p] or None) if p < len(fields) else None for p in places)
    assert keyed(layouts.run_price_files_by_header(spark, f"{data_root}/{folder}"), 2) == want


def test_a_later_header_changes_the_order(spark):
    lines = ["x;y", "Estado - Sigla;PRODUTO;Produto", "SP;a;b", "", '"Preço";" Válor de Venda ";"estado - sigla"', ";5,1;RJ;z"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows = layouts.read_by_headers(table).select("line_no", "state", "product", "price_raw").collect()
    assert sorted(map(tuple, rows)) == [(2, "SP", "a", None), (5, "RJ", None, "5,1")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def notice_rows(spark, path):
    rows = {r.notice_id: r for r in spark.read.parquet(f"{path}/price_notices.parquet").collect()}
    found = []
    for r in rows.values():
        place = [(r[c] or "").strip(" \t\n\r\f\v").upper() for c in ("state", "city", "product")]
        if all(place) and (r.station_tax_id or "").strip() and r.price is not None and r.price > 0:
            found.append((r.sent_at, r.notice_id, *place, r.station_tax_id, r.price))
    return sorted(found)


@FOLDERS
def test_leaders_equal_following_every_wave(spark, data_root, folder):
    last, moves = {}, defaultdict(list)
    for at, _, *market, station, value in notice_rows(spark, f"{data_root}/{folder}"):
        before = last.get((station, market[2]), value)
        if before != value:
            moves[*market, value > before].append((at, station))
        last[station, market[2]] = value
    lags = defaultdict(list)
    for (*market, _), found in moves.items():
        starts = [0] + [i for i in range(1, len(found)) if found[i][0] - found[i - 1][0] > dt.timedelta(days=3)] + [len(found)]
        for low, high in zip(starts, starts[1:]):
            first = {}
            for at, station in found[low:high]:
                first.setdefault(station, at)
            for station, at in first.items() if len(first) > 1 else ():
                lags[*market, station].append((at - found[low][0]).total_seconds() / 3600)
    want = {k: (len(v), v.count(0), sum(v) / len(v)) for k, v in lags.items()}
    assert len(want) > 100 and not differing(keyed(notices.run_price_leaders(spark, f"{data_root}/{folder}"), 4), want)


def test_leaders_of_few_notices_are_found_without_a_broadcast_and_in_one_shuffle_by_station(spark):
    """The notices are made up: copies, blank and unusable ones, a wave of one station and two that start together."""
    day = dt.datetime(2024, 1, 1)
    rows, prices = [], [(0, "A", 5.0), (0, "B", 5.0), (0, "C", 5.0), (10, "A", 6.0), (10, "B", 6.0), (13, "C", 6.0), (16.5, "A", 7.0), (20, "C", 5.5), (21, "A", 6.5)]
    for number, (after, station, price) in enumerate(prices):
        rows.append((number, day + dt.timedelta(days=after), "sp", " Itu ", station, "Etanol", price))
    rows += rows[3:5] + [(90 + i, day + dt.timedelta(days=12), *r) for i, r in enumerate([
        (None, "ITU", "A", "ETANOL", 9.0), ("SP", " ", "A", "ETANOL", 9.0), ("SP", "ITU", None, "ETANOL", 9.0), ("SP", "ITU", "A", None, 9.0),
        ("SP", "ITU", "A", "ETANOL", None), ("SP", "ITU", "A", "ETANOL", 0.0), ("SP", "ITU", "A", "ETANOL", float("nan")),
    ])]
    schema = "notice_id long, sent_at timestamp, state string, city string, station_tax_id string, product string, price double"
    table = spark.createDataFrame(rows, schema)
    found = notices.price_leaders(table)
    market = ("SP", "ITU", "ETANOL")
    assert keyed(found, 4) == {(*market, "A"): (2, 1, 12.0), (*market, "B"): (1, 1, 0.0), (*market, "C"): (2, 1, 36.0)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert notices.price_leaders(table.limit(0)).count() == 0
    earlier = F.lag("price").over(Window.partitionBy("station_tax_id", "product").orderBy("sent_at"))
    plan = notices.price_notices(table).withColumn("earlier", earlier)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@FOLDERS
def test_regions_equal_correlating_all_cities(spark, data_root, folder):
    seen = defaultdict(lambda: defaultdict(dict))
    for at, _, state, city, fuel, station, value in notice_rows(spark, f"{data_root}/{folder}"):
        if fuel == "GASOLINA":
            seen[state, city][station][12 * at.year + at.month] = value
    end = max(m for city in seen.values() for months in city.values() for m in months)
    changes = {}
    for city, by_station in seen.items():
        now, prices = {}, []
        for month in range(min(min(m) for m in by_station.values()), end + 1):
            now |= {s: months[month] for s, months in by_station.items() if month in months}
            prices.append(sorted(now.values())[(len(now) - 1) // 2])
        changes[city] = np.diff(prices)
    region = {c: "/".join(c) for c in changes}
    for a in changes:
        for b in changes:
            n = min(len(changes[a]), len(changes[b]))
            x, y = (changes[c][len(changes[c]) - n :] for c in (a, b))
            if n >= 24 and x.std() > 0 and y.std() > 0 and np.corrcoef(x, y)[0, 1] >= 0.7:
                new, old = sorted((region[a], region[b]))
                region = {c: new if r == old else r for c, r in region.items()}
    sizes = list(region.values())
    want = {c: (r, sizes.count(r)) for c, r in region.items()}
    assert keyed(notices.run_price_regions(spark, f"{data_root}/{folder}"), 2) == want


def test_periods_cost_least():
    rng = np.random.default_rng(2)
    for n in (1, 2, 30, 200):
        values = np.repeat(rng.normal(0, 0.4, 10), 20)[:n] + rng.normal(0, 0.1, n)
        cost = [0.0] + [math.inf] * n
        for end in range(1, n + 1):
            cost[end] = min(cost[s] + ((values[s:end] - values[s:end].mean()) ** 2).sum() + 0.1 for s in range(end))
        periods = levels.cut_periods(values, 0.1)
        assert [s for s, _ in periods] == [0] + [e for _, e in periods][:-1] and periods[-1][1] == n
        assert sum(((values[s:e] - values[s:e].mean()) ** 2).sum() + 0.1 for s, e in periods) == pytest.approx(cost[n])


@FOLDERS
def test_breaks_cover_every_day_of_a_station(spark, data_root, folder):
    rows, market = [], defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{folder}/panel_quotes.parquet").collect():
        value, on = price(r.price_raw), day(r.collected_on)
        if r["product"] in FUELS and value and value > 0 and on and r.station_tax_id is not None:
            rows.append((r.station_tax_id, on, value, (r["product"], on.year, on.month)))
            market[rows[-1][3]].append(value)
    daily = defaultdict(lambda: defaultdict(list))
    for station, on, value, month in rows:
        daily[station][on].append(value - sum(market[month]) / len(market[month]))
    found = defaultdict(list)
    for r in levels.run_price_breaks(spark, f"{data_root}/{folder}").collect():
        found[r[0]].append(tuple(r[1:]))
    assert found.keys() == daily.keys() and max(map(len, found.values())) > 1
    for station, periods in found.items():
        days, start, before = sorted(daily[station]), 0, None
        gaps = np.array([np.mean(daily[station][d]) for d in days])
        for first, last, n, level, shift in sorted(periods):
            assert (first, last) == (days[start], days[start + n - 1])
            assert level == pytest.approx(gaps[start : start + n].mean(), abs=2e-9)
            assert shift is None if before is None else shift == pytest.approx(level - before, abs=4e-9)
            start, before = start + n, level
        assert start == len(days)


def test_pass_through_finds_the_shares_behind_a_series(spark):
    purchase = np.round(4 + np.cumsum([0, 0.1, -0.2, 0.3, 0.05, -0.15, 0.2, -0.1]), 2)
    change = np.diff(purchase)
    sale = 6 + np.concatenate([[0], np.cumsum(0.01 + 0.8 * np.maximum(change, 0) + 0.5 * np.minimum(change, 0))])
    rows = [("ETANOL", f"2023-{m:02d}-15", f"{s:.5f}", f"{p:.2f}") for m, (s, p) in enumerate(zip(sale, purchase), 1)]
    rows += [("DIESEL", "2023-01-01", "5", "4"), ("DIESEL", "2023-03-01", "6", "5"), ("GNV", "2023-01-01", "5", "4")]
    table = spark.createDataFrame(rows, "product string, collected_on string, price_raw string, purchase_raw string")
    got = keyed(levels.price_pass_through(table), 1)
    assert got["DIESEL",] == (0, 0, 0, None, None) and got["ETANOL",][:3] == (7, 4, 3) and len(got) == 2
    assert got["ETANOL",][3:] == pytest.approx((0.8, 0.5), abs=1e-3)


@FOLDERS
def test_any_period_follows_from_the_daily_summaries(spark, data_root, folder):
    rows = defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{folder}/fuel_quotes.parquet").collect():
        value, on = price(r.price_raw), day(r.collected_on)
        if r["product"] in FUELS and value is not None and on:
            rows[r["product"], on.year].append((value, r.station_tax_id))
    got = keyed(price_sketches.run_stored_price_sketches(spark, f"{data_root}/{folder}"), 3)
    assert got.keys() == {(f, a, b) for f, a in rows for g, b in rows if f == g and a <= b}
    for (fuel, first, last), (quotes, *quartiles, count) in got.items():
        covered = [r for (f, year), some in rows.items() if f == fuel and first <= year <= last for r in some]
        prices = sorted(v for v, _ in covered)
        assert quotes == len(prices) and quartiles == sorted(quartiles)
        for share, value in zip((0.25, 0.5, 0.75), quartiles):
            low, high = bisect.bisect_left(prices, value) + 1, bisect.bisect_right(prices, value)
            rank, slack = math.ceil(share * quotes), max(1, quotes / 100)
            assert low <= high and low - slack <= rank <= high + slack
        known = len({s for _, s in covered if s is not None})
        assert abs(count - known) <= max(1, 0.05 * known)


def test_a_delivery_given_again_replaces_itself(spark, scratch):
    def quotes(*prices):
        rows = [("ETANOL", "2024-01-02", p, "1") for p in prices]
        return spark.createDataFrame(rows, "product string, collected_on string, price_raw string, station_tax_id string")

    for number, delivery in ((0, quotes("4", "5")), (1, quotes("6")), (1, quotes("6"))):
        price_sketches.add_quotes(spark, f"{scratch}/days", delivery, number)
    (row,) = latest_version(spark, f"{scratch}/days").collect()
    assert row.quotes == 3


@FOLDERS
def test_totals_match_their_sql(spark, data_root, folder):
    got = totals.run_price_totals(spark, f"{data_root}/{folder}")
    columns, want = duckdb_rows(f"{data_root}/{folder}", totals.PRICE_TOTALS_SQL)
    assert got.columns == columns and diff([tuple(r) for r in got.collect()], want) == ({}, {})
