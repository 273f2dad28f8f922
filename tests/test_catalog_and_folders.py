"""Catalog headings, canonical names, download-folder listings and download logs."""

import datetime as dt

from precoflow.operators import downloads, listings

# A catalog page made up for the test.
PAGE = (
    "<div><h4>1º Sem 2020 - Combustíveis Automotivos</h4><button>Acessar o recurso</button></div>"
    "<div><h4>2021/2022 Combustíveis Automotivos</h4><p><button><b>Acessar o recurso</b></button></p></div>"
    "<div><h4>2025 Combustíveis Automotivos</h4></div>"
    "<div><h4>2026 Combustíveis Automotivos</h4><button>Acessar o recurso</button></div>"
    "<div><h4>2020 GLP</h4><button>Acessar o recurso</button></div>"
)


def _listing(spark):
    def t(m):
        return dt.datetime(2024, 1, 1, 10, m)

    rows = [
        ("d", 1, "a.csv", 100, t(0)),
        ("d", 2, "a.csv", 100, t(0)), ("d", 2, "b.csv", 40, t(1)), ("d", 2, "c.zip", 70, t(2)),
        ("d", 2, "d.csv.crdownload", 5, t(3)), ("d", 2, "c.zip", 70, t(2)),
        ("d", 3, "a.csv", 100, t(0)), ("d", 3, "b.csv", 90, t(4)), ("d", 3, "c.zip", 70, t(2)),
        ("d", 3, "d.csv.crdownload", 9, t(4)),
    ]
    return spark.createDataFrame(rows, "dir string, snapshot int, path string, length bigint, modified timestamp")


def test_listing_operators(spark):
    df = _listing(spark)
    assert sorted((r.snapshot, r.path) for r in listings.new_files(df).collect()) == [(2, "b.csv"), (2, "c.zip")]
    assert [(r.snapshot, r.path) for r in listings.latest_new_file(df).collect()] == [(2, "c.zip")]
    assert sorted((r.path, r.settled_snapshot, r.length) for r in listings.settled_files(df).collect()) == [
        ("a.csv", 2, 100), ("c.zip", 3, 70)
    ]
    done = listings.batch_completeness(df).collect()[0]
    assert (done.snapshot, done.partial_files, done.complete) == (3, 1, False)
    watch = {r.snapshot: (r.new_files, r.latest_new, r.partial_files) for r in listings.download_watch(df).collect()}
    assert watch == {2: (2, "c.zip", 1), 3: (0, None, 1)}


def test_download_outcomes_and_names(spark):
    # Download attempts made up for the test.
    t = dt.datetime(2024, 5, 1)
    rows = [
        (1, "1º Sem 2020 - Combustíveis Automotivos", "dl/x.csv.crdownload", 1, None),
        (1, "1º Sem 2020 - Combustíveis Automotivos", "dl/x.csv", 2, t),
        (1, "1º Sem 2020 - Combustíveis Automotivos", "dl/x.csv", 2, t),
        (2, "Straße (v1.2)", "dl/y.tar.gz", 1, None),
        (2, "Straße (v1.2)", "dl/y.tar.gz", 2, None),
        (2, "Straße (v1.2)", "dl/y.tar.gz", 3, None),
        (3, "1º Sem 2020 – Combustíveis Automotivos", "dl/z.csv", 1, t),
    ]
    log = spark.createDataFrame(rows, "page_id bigint, title string, path string, attempt int, finished_at timestamp")
    out = {r.page_id: (r.attempts, r.succeeded, r.final_path, r.gave_up) for r in downloads.download_outcomes(log).collect()}
    assert out == {1: (2, True, "dl/x.csv", False), 2: (3, False, None, True), 3: (1, True, "dl/z.csv", False)}
    names = {r.path: r.file_name for r in downloads.canonical_file_names(log).collect()}
    assert names == {"dl/x.csv": "1o_Sem_2020__Combustiveis_Automotivos.csv",
                     "dl/z.csv": "1o_Sem_2020__Combustiveis_Automotivos.csv"}
    clash = downloads.canonical_name_collisions(log).collect()
    assert [tuple(r) for r in clash] == [("1o_Sem_2020__Combustiveis_Automotivos.csv", 2, 2)]


def test_titles_become_ascii_names(spark):
    done = dt.datetime(2024, 1, 1)
    names = {
        "2ª Sem 2022 - GLP": "2a_Sem_2022__GLP",
        " Preços: diesel/etanol? ": "Precos__diesel_etanol_",
        "ﬁm de ½ mês": "fim_de_12_mes",
        "a  b\xa0": "a__b",
        "日本": "",
        'x<1>"y"|*\\': "x_1__y____",
    }
    log = spark.createDataFrame(
        [(1, title, f"dl/{i}.v2.Zip", 1, done) for i, title in enumerate(names)],
        "page_id bigint, title string, path string, attempt int, finished_at timestamp",
    )
    assert {r.title: r.file_name for r in downloads.canonical_file_names(log).collect()} == {t: f"{n}.Zip" for t, n in names.items()}
