"""Quote-aware splitting and the line-table scans, checked against Python's
csv module, plus the CSV-file reader."""

import csv
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from precoflow.plans.landing import bulk_load, read_price_files
from precoflow.sources.lines import (
    PRICE_COLUMNS, PRICE_HEADER, data_lines, drop_header_rows, drop_short_rows, file_quality, named_scan,
    positional_scan,
)
from tests.fixtures import price_lines_df


def py_fields(line):
    return next(csv.reader([line], delimiter=";")) if line else []


def test_split_matches_python_csv(spark):
    lines = [
        "", " ", "a", "a;", ";", 'S;"a;""b""";c', '"q"z;1', 'x;"";y', '"";""', '"a""";b',
        '"POSTO ""C""; LTDA";2', "\tSP\t;x", "a;b;c;d;e;f;g;h;i;j;k;l;m;n;o;p;q;r",
    ]
    df = spark.createDataFrame([("f", i, ln) for i, ln in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in positional_scan(df, width=18).collect()}
    for i, ln in enumerate(lines):
        expect = py_fields(ln)
        row = got[i]
        assert row.n_fields == len(expect), ln
        assert [row[f"c{j}"] for j in range(18)] == expect + [None] * (18 - len(expect)), ln


field_text = st.text(alphabet=st.sampled_from(list('ab ;"\t,1')), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=8))
def test_written_records_split_back(spark, records):
    """Records written with csv's own quoting split back into the same fields."""
    lines = []
    for rec in records:
        import io

        buf = io.StringIO()
        csv.writer(buf, delimiter=";", lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([("f", i, ln) for i, ln in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in positional_scan(df, width=6).collect()}
    for i, ln in enumerate(lines):
        expect = py_fields(ln)
        assert got[i].n_fields == len(expect)
        assert [got[i][f"c{j}"] for j in range(len(expect))] == expect


def test_header_short_and_quality(spark):
    lines = price_lines_df(spark)
    assert drop_header_rows(lines).count() == 18
    kept = drop_short_rows(lines).collect()
    assert len(kept) == 18 and all(r.n_fields == 14 for r in kept)
    q = file_quality(lines).collect()[0]
    assert (q.lines, q.has_bom, q.header_ok, q.blank_lines, q.short_lines) == (19, False, False, 0, 1)


def test_data_lines_drop_bom_headers_blanks_and_line_one(spark):
    rows = [
        ("f", 1, "﻿" + PRICE_HEADER),
        ("f", 2, "N;AC;X;" + ";" * 12),
        ("f", 3, "  "),
        ("f", 4, PRICE_HEADER),
        ("f", 5, "N;AC;Y"),
        ("g", 1, "N;AC;first-line-is-header-position"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((r.file_name, r.line_no, r.state, r.city, r.unit) for r in named_scan(df).collect())
    assert got == [("f", 2, "AC", "X", None), ("f", 5, "AC", "Y", None)]


def test_csv_reader_on_files_equals_line_scan(spark, data_root, scratch):
    """Landed files written out as text (header plus their 16-field records)
    read back through Spark's CSV reader give the line scan's rows."""
    lines = spark.read.parquet(f"{data_root}/sf0.001/price_lines.parquet")
    records = data_lines(lines).where(F.size("fields") == 16).select("file_name", "line_no", "line")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", "line_no", F.regexp_replace("line", "^\ufeff", "").alias("line"))
    kept = headers.unionByName(records)
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    by_file = {}
    for r in kept.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, text in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(text) + "\n")
    with open(os.path.join(folder, "stray.zip"), "wb") as fh:
        fh.write(b"not a price file")
    from_files = read_price_files(spark, folder).select("file_name", *PRICE_COLUMNS)
    from_lines = named_scan(kept).select("file_name", *PRICE_COLUMNS)
    assert from_files.count() == records.count() > 0
    assert from_files.exceptAll(from_lines).count() == 0
    assert from_lines.exceptAll(from_files).count() == 0


def test_bulk_load_partitions_by_state_and_counts(spark, scratch):
    lines = price_lines_df(spark)
    path = os.path.join(scratch, "table")
    got = bulk_load(lines, path).collect()
    assert [tuple(r) for r in got] == [("fixture.csv", 18, False)]
    states = sorted(d for d in os.listdir(path) if d.startswith("state="))
    assert "state=SP" in states and "state=PE" in states
    pruned = spark.read.parquet(path).where("state = 'PE'")
    assert "PartitionFilters: [isnotnull(state" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.count() == 4


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding) as fh:
        fh.write(text)


def test_reader_decodes_latin1_when_told(spark, scratch):
    from precoflow.sources.lines import PRICE_HEADER

    record = "NE;PE;RECIFE;POSTO I;;;;;GRAÇAS;;DIESEL;;;6,00;BETA;;"
    folder = os.path.join(scratch, "latin1")
    _write(folder, "p.csv", PRICE_HEADER + "\n" + record + "\n", encoding="latin-1")
    assert read_price_files(spark, folder, encoding="ISO-8859-1").collect()[0].district == "GRAÇAS"
    assert read_price_files(spark, folder).collect()[0].district != "GRAÇAS"


def test_reader_rejects_reordered_columns(spark, scratch):
    import pytest

    from precoflow.sources.lines import PRICE_HEADER_LABELS

    labels = list(PRICE_HEADER_LABELS)
    labels[1], labels[2] = labels[2], labels[1]
    folder = os.path.join(scratch, "reordered")
    _write(folder, "p.csv", ";".join(labels) + "\nN;RECIFE;PE" + ";" * 13 + "\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_price_files(spark, folder).collect()


def test_positional_scan_matches_csv_module_on_landed_lines(spark, data_root):
    import pytest

    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(f"{data_root}/{folder}/price_lines.parquet")
        got = {(r.file_name, r.line_no): r for r in positional_scan(lines).collect()}
        mismatches = []
        for r in lines.collect():
            expect = py_fields(r.line)
            row = got[(r.file_name, r.line_no)]
            fields = [row[f"c{j}"] for j in range(16)]
            if row.n_fields != len(expect) or fields != (expect + [None] * 16)[:16]:
                mismatches.append(r.line)
        if mismatches:
            pytest.fail(f"{folder}: {len(mismatches)} lines differ, e.g. {mismatches[:3]!r}")


def test_byte_order_mark_is_not_part_of_a_value(spark):
    from precoflow.sources.lines import PRICE_HEADER

    bom = "﻿"
    rows = [("f", 1, bom + PRICE_HEADER), ("f", 2, bom + "N;AC;RIO BRANCO;POSTO X" + ";" * 12)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = named_scan(df).collect()
    assert [(r.region, r.state, r.city) for r in got] == [("N", "AC", "RIO BRANCO")]
