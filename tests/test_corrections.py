"""Merging corrected price files, with answers worked out by hand."""

import datetime as dt
import os

from precoflow.plans.corrections import current_prices, merge_price_files, read_history

COLUMNS = "station_tax_id string, product string, collected_on string, price_raw string, source_file string, landed_at timestamp"


def test_merge_order_and_repeats_do_not_matter(spark, scratch):
    def file(name, day, *rows):
        return spark.createDataFrame([(*r, name, dt.datetime(2024, 1, day)) for r in rows], COLUMNS)

    first = file("a.csv", 1, ("1", "ETANOL", "01/01/2024", "4,00"), ("1", " etanol", "2024-01-01", "4,10"), ("1", "GNV", "01/01/2024", "n/d"))
    fixed = file("a-fixed.csv", 9, ("1", "ETANOL", "01/01/2024", "R$ 4,00"), (None, "GNV", "01/01/2024", "3"), ("1", " ", "01/01/2024", "3"), ("1", "GNV", "31/02/2024", "3"))
    for name, files in (("forward", [first, fixed]), ("back", [fixed, first, fixed])):
        history, aside = (os.path.join(scratch, name, kind) for kind in ("history", "aside"))
        for landed in files:
            merge_price_files(landed, history, aside)
        (row,) = current_prices(read_history(spark, history)).collect()
        assert tuple(row) == ("1", "ETANOL", dt.date(2024, 1, 1), 4.0, 4.0, 2, "a-fixed.csv", dt.datetime(2024, 1, 9))
        assert {r.reason for r in spark.read.parquet(aside).collect()} == {"no readable price", "no station", "no product", "no valid date"}
        assert (read_history(spark, history).count(), spark.read.parquet(aside).count()) == (3, 4)


def test_files_without_a_usable_row_leave_an_empty_history(spark, scratch):
    history, aside = (os.path.join(scratch, kind) for kind in ("history", "aside"))
    merge_price_files(spark.createDataFrame([], COLUMNS), history, aside)
    assert current_prices(read_history(spark, history)).count() == 0
