"""ZIP expansion, member lines and the prices inside archives."""

import io
import os
import zipfile

from precoflow.plans.archive_jobs import archive_price_rows, archive_product_stats, zipped_state_family_mean
from precoflow.sources.archives import archive_member_lines, expand_archives, landed_lines
from tests.fixtures import PRICE_CSV


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


INNER = _zip([("q.csv", b"x")])


def _archives(spark):
    """Archives made up for the test, including a corrupt one."""
    inner = INNER
    rows = [
        ("in/one.zip", _zip([("d/", b""), ("d/x.csv", b"1")])),
        ("in/many.ZIP", _zip([("z.csv", b"a"), ("d/", b""), ("d/a.txt", b"b"), ("LEIAME", b"c")])),
        ("in/v1.2.zip", _zip([("x.tar.gz", b"g")])),
        ("in/outer.zip", _zip([("in.zip", inner), ("x.csv", b"y")])),
        ("in/dirs.zip", _zip([("d/", b"")])),
        ("in/bad.zip", b"this is not a zip archive"),
        ("in/loose.csv", b"a;b"),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_zip_expand_names_and_statuses(spark):
    got = {(r.archive, r.idx): (r.total, r.file_name, r.status, r.content) for r in expand_archives(_archives(spark)).collect()}
    assert got == {
        ("in/one.zip", 1): (1, "one.csv", "ok", b"1"),
        ("in/many.ZIP", 1): (3, "many_1.csv", "ok", b"a"),
        ("in/many.ZIP", 2): (3, "many_2.txt", "ok", b"b"),
        ("in/many.ZIP", 3): (3, "many_3", "ok", b"c"),
        ("in/v1.2.zip", 1): (1, "v1.2.gz", "ok", b"g"),
        ("in/outer.zip", 1): (2, "outer_1.zip", "ok", INNER),
        ("in/outer.zip", 2): (2, "outer_2.csv", "ok", b"y"),
        ("in/dirs.zip", 0): (0, None, "empty", None),
        ("in/bad.zip", 0): (0, None, "error", None),
    }


def test_zip_expand_matches_zipfile_on_landed_archives(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/landed_archives.parquet")
    got = {(r.archive, r.idx): (r.member, bytes(r.content) if r.content is not None else None, r.status)
           for r in expand_archives(table).collect()}
    expect = {}
    for r in table.collect():
        if not r.path.lower().endswith(".zip"):
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(r.content)) as zf:
                infos = [i for i in zf.infolist() if not i.is_dir()]
                for k, info in enumerate(infos, start=1):
                    expect[(r.path, k)] = (info.filename, zf.read(info), "ok")
                if not infos:
                    expect[(r.path, 0)] = (None, None, "empty")
        except zipfile.BadZipFile:
            expect[(r.path, 0)] = (None, None, "error")
    assert got == expect


def test_member_lines_and_prices(spark):
    text = PRICE_CSV.replace("\n", "\r\n").encode("utf-8") + b"\r\n"
    rows = [("a/prices.zip", _zip([("LEIAME", b"x\n"), ("p.CSV", text)])), ("a/b.zip", b"junk")]
    archives = spark.createDataFrame(rows, "path string, content binary")
    lines = archive_member_lines(archives).orderBy("line_no").collect()
    assert len(lines) == 19 and lines[0].idx == 2 and lines[0].member == "p.CSV"
    assert lines[1].line == "1;SP;SAO PAULO;POSTO A;;;;;CENTRO;;GASOLINA;;6,00;ALFA"
    priced = archive_price_rows(archives)
    assert priced.count() == 18
    mean = zipped_state_family_mean(archives).collect()
    assert [tuple(r) for r in mean] == [("diesel_sp", "6.12")]
    stats = {r.product: round(r.mean_price, 6) for r in archive_product_stats(archives).collect()}
    assert stats == {"DIESEL": 5.916667, "DIESEL S10": 7.25, "ETANOL": 3.5, "GASOLINA": 6.5}


def test_member_lines_match_python_on_landed_archives(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/landed_archives.parquet")
    got = sorted((r.archive, r.idx, r.line_no, r.line) for r in archive_member_lines(table).collect())
    expect = []
    for r in table.collect():
        if not r.path.lower().endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:
            continue
        infos = [i for i in zf.infolist() if not i.is_dir()]
        for k, info in enumerate(infos, start=1):
            if not info.filename.lower().endswith(".csv"):
                continue
            text = zf.read(info).decode("utf-8")
            pieces = text.split("\n")
            if pieces and pieces[-1] == "":
                pieces.pop()
            for n, p in enumerate(pieces, start=1):
                expect.append((r.path, k, n, p[:-1] if p.endswith("\r") else p))
    assert got == sorted(expect)
    assert os.path.basename(got[0][0]).endswith(".zip")


def _python_member_records(table):
    """Every CSV member line of every readable .zip, split by the csv module."""
    import csv

    out = []
    for r in table.collect():
        if not r.path.lower().endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:
            continue
        for k, info in enumerate([i for i in zf.infolist() if not i.is_dir()], start=1):
            if not info.filename.lower().endswith(".csv"):
                continue
            pieces = zf.read(info).decode("utf-8").split("\n")
            if pieces and pieces[-1] == "":
                pieces.pop()
            for n, line in enumerate(pieces, start=1):
                line = line[:-1] if line.endswith("\r") else line
                fields = next(csv.reader([line], delimiter=";")) if line else []
                out.append((r.path, k, n, line, fields))
    return out


def test_archive_price_rows_match_python(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/landed_archives.parquet")
    got = sorted((r.archive, r.idx, r.line_no, r.state, r.product, r.price_raw)
                 for r in archive_price_rows(table).collect())
    expect = []
    for path, k, n, line, f in _python_member_records(table):
        if n == 1 or not line.strip() or (len(f) > 1 and f[1] == "Estado - Sigla"):
            continue
        def get(i, f=f):
            return (f[i] or None) if i < len(f) else None

        expect.append((path, k, n, get(1), get(10), get(12)))
    assert got == sorted(expect)


def test_zipped_family_mean_matches_python(spark, data_root):
    import re

    table = spark.read.parquet(f"{data_root}/odd/landed_archives.parquet")
    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    total, count = 0.0, 0
    for _, _, _, _, f in _python_member_records(table):
        if len(f) < 13 or f[1] == "Estado - Sigla":
            continue
        if f[1].strip().upper() != "SP" or "DIESEL" not in f[10].upper():
            continue
        p = f[12].strip().replace(",", ".")
        if number.match(p):
            total, count = total + float(p), count + 1
    got = [tuple(r) for r in zipped_state_family_mean(table).collect()]
    assert got == ([("diesel_sp", f"{total / count:.2f}")] if count else [])


def test_read_archives_from_a_folder(spark, scratch):
    from precoflow.sources.archives import read_archives

    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    # Landed files made up for the test: two archives, a loose CSV and a partial download.
    for name, data in [("a.zip", _zip([("x.csv", b"1")])), ("B.ZIP", _zip([("y.txt", b"2"), ("z.csv", b"3")])),
                       ("c.csv", b"not an archive"), ("d.zip.crdownload", b"partial")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    archives = read_archives(spark, folder)
    got = sorted((os.path.basename(r.archive), r.file_name, r.content) for r in expand_archives(archives).collect())
    assert got == [("B.ZIP", "B_1.txt", b"2"), ("B.ZIP", "B_2.csv", b"3"), ("a.zip", "a.csv", b"1")]


def _spoilt(kind: str) -> bytes:
    """A made-up archive of a.csv, b.csv and c.csv whose second member cannot be read."""
    data = bytearray(_zip([("a.csv", b"a1\na2\n"), ("b.csv", b"b1\n" * 500), ("c.csv", b"c1\n")]))
    local = data.index(b"b.csv")
    entry = data.index(b"b.csv", local + 5) - 46
    if kind == "checksum":
        data[entry + 16] ^= 255
    elif kind == "encrypted":
        data[entry + 8] |= 1
        data[local - 30 + 6] |= 1
    else:
        data[local + 5 : local + 9] = b"\xff\xff\xff\xff"
    return bytes(data)


def test_one_unreadable_member_leaves_the_others(spark):
    archives = spark.createDataFrame([(f"in/{k}.zip", _spoilt(k)) for k in ("checksum", "encrypted", "corrupt")], "path string, content binary")
    got = {(r.archive, r.idx): (r.file_name, r.status, r.content) for r in expand_archives(archives).collect()}
    for kind in ("checksum", "encrypted", "corrupt"):
        assert got[f"in/{kind}.zip", 1] == (f"{kind}_1.csv", "ok", b"a1\na2\n")
        assert got[f"in/{kind}.zip", 2] == (f"{kind}_2.csv", "error", None)
        assert got[f"in/{kind}.zip", 3] == (f"{kind}_3.csv", "ok", b"c1\n")
    lines = [(r.archive, r.member, r.line) for r in archive_member_lines(archives).collect()]
    assert sorted(lines) == sorted((f"in/{k}.zip", f"{m}.csv", t) for k in ("checksum", "encrypted", "corrupt") for m, t in (("a", "a1"), ("a", "a2"), ("c", "c1")))


def test_landed_lines_read_loose_and_zipped_files_and_name_what_is_broken(spark):
    def zipped(**members):
        held = io.BytesIO()
        with zipfile.ZipFile(held, "w") as zf:
            for name, text in members.items():
                zf.writestr(name.replace("_", "."), text)
        return held.getvalue()

    damaged = zipped(a_csv="first\n", b_CSV="x\r\n\ny", c_txt="no").replace(b"first", b"fIrst")
    rows = [
        ("/in/loose.CSV", b"\xef\xbb\xbfa;b\r\nc\n"), ("/in/one.zip", zipped(only_csv="z")), ("/in/two.ZIP", damaged),
        ("/in/bad.zip", b"not an archive"), ("/in/other.txt", b"a"), ("/in/empty.csv", b""),
    ]
    got = {tuple(r)[1:] for r in landed_lines(spark.createDataFrame(rows, "path string, content binary")).collect()}
    assert got == {
        ("loose.CSV", 1, "\ufeffa;b", None), ("loose.CSV", 2, "c", None), ("one.csv", 1, "z", None),
        ("two_1.csv", None, None, "unreadable member"), ("two_2.CSV", 1, "x", None), ("two_2.CSV", 2, "", None),
        ("two_2.CSV", 3, "y", None), (None, None, None, "unreadable archive"),
    }


def test_a_carriage_return_at_the_very_end_belongs_to_the_line(spark):
    landed = spark.createDataFrame([("in/a.csv", b"x\r\ny\r")], "path string, content binary")
    assert [row["line"] for row in landed_lines(landed).orderBy("line_no").collect()] == ["x", "y\r"]
