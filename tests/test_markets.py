"""Market reports over a few quotes with answers worked out by hand."""

import datetime as dt

import pytest

from precoflow.plans import markets

COLUMNS = (
    "state string, city string, station string, station_tax_id string, street string, street_no string, district string, "
    "zip_code string, product string, collected_on string, price_raw string, purchase_raw string, brand string"
)


def quotes(spark, *rows):
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return spark.createDataFrame([tuple({"state": "SP", "city": "X", "station_tax_id": "1"}.get(n) if n not in r else r[n] for n in names) for r in rows], COLUMNS)


def test_ethanol_parity(spark):
    day = {"collected_on": "05/03/2024"}
    table = quotes(
        spark, {**day, "product": "GASOLINA", "price_raw": "6,00"}, {**day, "product": "ETANOL", "price_raw": "R$ 4,00"},
        {"collected_on": "2024-03-30", "product": "ETANOL", "price_raw": "4,10", "city": " x ", "state": "sp"},
        {**day, "product": "GASOLINA", "price_raw": "5,00", "city": "Y"}, {**day, "product": "ETANOL", "price_raw": "-1", "city": "Y"},
    )
    (row,) = markets.ethanol_parity(table).collect()
    assert tuple(row) == ("SP", "X", dt.date(2024, 3, 1), 6.0, pytest.approx(4.05), pytest.approx(0.675), True)


def test_retail_margin(spark):
    fuel = {"product": "DIESEL", "collected_on": "05/03/2024"}
    table = quotes(
        spark, {**fuel, "price_raw": "6,00", "purchase_raw": "5,00"}, {**fuel, "price_raw": "4,00", "purchase_raw": "5,00"},
        {**fuel, "price_raw": "9,00"}, {**fuel, "price_raw": "9,00", "purchase_raw": "0"},
    )
    assert [tuple(r) for r in markets.retail_margin(table).collect()] == [("SP", "DIESEL", 2024, 2, 5.0, 5.0, 0.0, 0.5)]


def test_station_register_takes_each_latest_value(spark):
    table = quotes(
        spark, {"station": "OLD", "brand": "B", "product": "etanol ", "collected_on": "01/01/2024"},
        {"station": " NEW ", "brand": " ", "product": "DIESEL", "collected_on": "02/01/2024", "city": "y"},
        {"station": "MEW", "product": None, "collected_on": "02/01/2024"}, {"station": "LOST", "collected_on": "31/02/2024"},
    )
    (row,) = markets.station_register(table).collect()
    assert (row.station, row.brand, row.city, row.street, row.fuels) == ("NEW", "B", "Y", None, ["DIESEL", "ETANOL"])
    assert (row.first_seen, row.last_seen) == (dt.date(2024, 1, 1), dt.date(2024, 1, 2))


def test_brand_switches_pass_over_unclear_days(spark):
    def visit(day, brand, product, price):
        return {"collected_on": f"{day:02}/01/2024", "brand": brand, "product": product, "price_raw": price}

    table = quotes(
        spark, visit(1, "A", "ETANOL", "4,00"), visit(1, " a", "DIESEL", "6,00"), visit(2, "A", "ETANOL", "9,00"), visit(2, "B", "ETANOL", "9,00"),
        visit(3, "B", "ETANOL", "4,20"), visit(3, None, "GASOLINA", "5,00"), visit(4, "C", "GNV", "5,00"),
    )
    got = [tuple(r) for r in markets.brand_switches(table).orderBy("switched_on").collect()]
    day = lambda d: dt.date(2024, 1, d)
    assert got == [
        ("1", day(1), day(3), "A", "B", 1, 4.0, 4.2, pytest.approx(0.2)), ("1", day(3), day(4), "B", "C", 0, None, None, None),
    ]
