"""Price, date, partial-line and file-name rules on small cases."""

import pytest

from precoflow.functions.prices import collection_date, currency_price, plain_price
from precoflow.functions.text import canonical_stem, file_extension, path_stem, two_decimals
from precoflow.plans.family_means import merge_partial_lines
from precoflow.sources.partials import scan_partials

PRICE_CASES = [
    ("5,49", 5.49, 5.49),
    (" 5.499 ", 5.499, 5.499),
    ("R$ 6,25", 6.25, None),
    ("5, 49", 5.49, None),
    ("1.234,56", None, None),
    ("-1,5", -1.5, -1.5),
    ("1e2", 100.0, 100.0),
    ("", None, None),
    ("n/d", None, None),
    ("nan", None, None),
    ("NaN", None, None),
    ("inf", None, None),
    ("5d", None, None),
    ("6,49 R$", 6.49, None),
    (".5", 0.5, 0.5),
    ("5.", 5.0, 5.0),
    ("\t7,10\t", 7.1, 7.1),
    (None, None, None),
]


def test_price_profiles(spark):
    df = spark.createDataFrame([(c[0],) for c in PRICE_CASES], "price_raw string")
    got = df.select(currency_price("price_raw"), plain_price("price_raw")).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in PRICE_CASES]


def test_collection_dates(spark):
    cases = ["05/10/2022", "2022-10-05", "31/02/2022", "5/10/2022", " 05/10/2022", None, "2022/10/05"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    got = [r[0] for r in df.select(collection_date("d").cast("string")).collect()]
    assert got == ["2022-10-05", "2022-10-05", None, None, None, None, None]


def test_two_decimals_rounds_the_binary_value_half_even(spark):
    values = [2.675, 0.125, 6.125, 5.0, 1234567.891, -1.005, 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == [f"{v:.2f}" for v in values]


PARTIAL_CASES = [
    (["a\t10.0\t2", "a\t5.0\t1"], [("a", "5.00")]),
    (["b\t2.675\t1"], [("b", "2.67")]),
    (["c\t3.0\t0"], []),
    (["", "d\t1.0", "d\t1.0\t1\tx"], []),
    (["e\t1,5\t1", "e\t1.5\t1.0"], []),
    (["\t1.0\t1", "f\t1.0\t1\t"], [("f", "1.00")]),
]


@pytest.mark.parametrize("lines,expected", PARTIAL_CASES)
def test_partial_merge_cases(spark, lines, expected):
    df = spark.createDataFrame([(0, ln) for ln in lines], "task_id bigint, line string")
    got = sorted(tuple(r) for r in merge_partial_lines(df).collect())
    assert got == expected


def test_partials_scan_keeps_task_and_repeats(spark):
    df = spark.createDataFrame([(1, " k\t1.5\t2 "), (2, " k\t1.5\t2 "), (3, "k\t1.5\t2.0")], "task_id bigint, line string")
    got = sorted(tuple(r) for r in scan_partials(df).collect())
    assert got == [(1, "k", 1.5, 2), (2, "k", 1.5, 2)]


@pytest.mark.parametrize(
    "title,stem",
    [
        ("1º Sem 2020 - Combustíveis Automotivos", "1o_Sem_2020__Combustiveis_Automotivos"),
        (" 2021/2022: preço? ", "2021_2022__preco_"),
        ("Straße (v1.2)", "Strae_v1.2"),
        ("ﬁnal", "final"),
        ('a<b>c:d"e/f\\g|h?i*j', "a_b_c_d_e_f_g_h_i_j"),
    ],
)
def test_canonical_stem(spark, title, stem):
    df = spark.createDataFrame([(title,), (None,)], "t string")
    assert [r[0] for r in df.select(canonical_stem("t")).collect()] == [stem, None]


def test_extensions_follow_splitext(spark):
    import os

    paths = ["d/x.tar.gz", "d/LEIAME", "d/.bashrc", "v1.2.zip", "a.", "dir.v2/file", "..x", "x.ZIP"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(file_extension("p"), path_stem("p")).collect()
    expect = [(os.path.splitext(os.path.basename(p))[1], os.path.splitext(os.path.basename(p))[0]) for p in paths]
    assert [tuple(r) for r in got] == expect
