"""Landed ZIP archives, expanded on the executors.

Archives arrive as rows of ``path`` and ``content`` (the bytes a binary-file
reader returns). Spark has no ZIP reader, so each partition of archives is
expanded with Python's ``zipfile`` inside ``mapInPandas``: the work spreads
over archives, members are read one at a time and output leaves in Arrow
batches bounded by rows and bytes, and nothing passes through the driver. A
ZIP file cannot be split, so one archive is the unit of parallelism.
"""

from __future__ import annotations

import io
import os
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = (
    "archive string, idx int, total int, member string, file_name string, "
    "content binary, status string"
)
LINE_SCHEMA = "archive string, idx int, member string, line_no bigint, line string"
LANDED_LINE_SCHEMA = "path string, file_name string, line_no bigint, line string, problem string"

# Flush an output batch once it holds this many rows or bytes.
_BATCH_ROWS = 8192
_BATCH_BYTES = 32 << 20


def read_archives(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Landed ZIP files (``.zip`` in any case) under ``folder`` as rows of
    ``path, modification_time, length, content``, the shape the expansion
    functions take. Spark sizes partitions by bytes, so a task holds a bounded
    amount of archive data; a single file above 2 GiB cannot be read this way.
    Zero-byte files are not listed by the binary-file reader."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .option("recursiveFileLookup", recursive)
        .load(folder)
    )


def zip_inputs(archives: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Rows whose path ends in '.zip' in any case, reduced to path and bytes."""
    return archives.where(F.lower(F.col(path_col)).endswith(".zip")).select(
        F.col(path_col).alias("path"), F.col(content_col).alias("content")
    )


def _splitext(name: str) -> tuple[str, str]:
    return os.path.splitext(name)


def _file_members(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [info for info in zf.infolist() if not info.is_dir()]


# RuntimeError is what an encrypted member raises.
_READ_ERRORS = (
    zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError,
)


def _status_row(path: str, status: str) -> dict:
    return {"archive": path, "idx": 0, "total": 0, "member": None, "file_name": None,
            "content": None, "status": status}


def _member_name(stem: str, member: str, idx: int, total: int) -> str:
    """The file name of member ``idx`` of ``total`` in the archive called ``stem``."""
    ext = _splitext(os.path.basename(member))[1]
    return f"{stem}{ext}" if total == 1 else f"{stem}_{idx}{ext}"


def _expand_one(path: str, content: bytes) -> Iterator[dict]:
    """Rows for one archive, member by member: its file members, or one
    'empty'/'error' row. A damaged or encrypted member gives an 'error' row with
    its name and no content; the members after it are still read."""
    stem = _splitext(os.path.basename(path))[0]
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = _file_members(zf)
    except _READ_ERRORS:
        yield _status_row(path, "error")
        return
    with zf:
        total = len(members)
        if total == 0:
            yield _status_row(path, "empty")
            return
        for idx, info in enumerate(members, start=1):
            name = _member_name(stem, info.filename, idx, total)
            try:
                data = zf.read(info)
                status = "ok"
            except _READ_ERRORS:
                data, status = None, "error"
            yield {"archive": path, "idx": idx, "total": total, "member": info.filename,
                   "file_name": name, "content": data, "status": status}


def _emit(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "idx", "total", "member", "file_name", "content", "status"]
    out: list[dict] = []
    size = 0
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for row in _expand_one(path, bytes(content)):
                out.append(row)
                size += len(row["content"] or b"")
                if len(out) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield _emit(out, columns)
                    out, size = [], 0
    if out:
        yield _emit(out, columns)


def expand_archives(archives: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per file member of every landed '.zip' (any case).

    Members are the non-directory entries in archive order, numbered ``idx``
    1..``total``. ``file_name`` is the archive stem plus the member's
    extension when the archive holds one file, else ``<stem>_<idx><ext>``;
    inner folders are dropped from names and nested ZIPs stay members. An
    archive without file members gives one row with status 'empty', one that
    cannot be read gives one row with status 'error', both with idx and total
    0. A member that cannot be read keeps its row, with status 'error' and null
    content. None of these stops the others.
    """
    return zip_inputs(archives, path_col, content_col).mapInPandas(_expand_batches, MEMBER_SCHEMA)


def _member_lines(path: str, content: bytes, suffix: str) -> Iterator[tuple]:
    """Text lines of the members ending in ``suffix``, streamed one line at a
    time. An archive that cannot be opened gives nothing, nor does a member that
    cannot be read to its end: each is read through once before any line leaves."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = _file_members(zf)
    except _READ_ERRORS:
        return
    with zf:
        for idx, info in enumerate(members, start=1):
            if not info.filename.lower().endswith(suffix):
                continue
            if not _is_whole(zf, info):
                continue
            with zf.open(info) as stream:
                for line_no, line in _text_lines(stream):
                    yield (path, idx, info.filename, line_no, line)


def _text_lines(stream: IO[bytes], last_return: bool = False) -> Iterator[tuple[int, str]]:
    """Numbered lines of UTF-8 text, without their line ends. With ``last_return``, a carriage
    return that ends the text without a line feed belongs to its line."""
    for line_no, raw in enumerate(stream, start=1):
        line = raw.removesuffix(b"\n")
        if len(line) < len(raw) or not last_return:
            line = line.removesuffix(b"\r")
        yield line_no, line.decode("utf-8", errors="replace")


def _landed_file_lines(path: str, content: bytes, suffix: str) -> Iterator[tuple]:
    """Lines of one landed file, loose or zipped, or a row naming what can't be read."""
    base = os.path.basename(path)
    if base.lower().endswith(suffix):
        for line_no, line in _text_lines(io.BytesIO(content), last_return=True):
            yield (path, base, line_no, line, None)
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = _file_members(zf)
    except _READ_ERRORS:
        yield (path, None, None, None, "unreadable archive")
        return
    with zf:
        for idx, info in enumerate(members, start=1):
            if not info.filename.lower().endswith(suffix):
                continue
            name = _member_name(_splitext(base)[0], info.filename, idx, len(members))
            if not _is_whole(zf, info):
                yield (path, name, None, None, "unreadable member")
                continue
            with zf.open(info) as stream:
                for line_no, line in _text_lines(stream, last_return=True):
                    yield (path, name, line_no, line, None)


def _is_whole(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member can be read to its end and matches its checksum."""
    try:
        with zf.open(info) as stream:
            while stream.read(1 << 20):
                pass
    except _READ_ERRORS:
        return False
    return True


def _line_batches(suffix: str, columns: list[str], lines_of: Callable[[str, bytes, str], Iterator[tuple]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for row in lines_of(path, bytes(content), suffix):
                    out.append(row)
                    if len(out) >= _BATCH_ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    return run


def archive_member_lines(
    archives: DataFrame, suffix: str = ".csv", path_col: str = "path", content_col: str = "content"
) -> DataFrame:
    """Text lines of the members of landed ZIPs whose name ends in ``suffix``
    (any case), without writing members out.

    Lines are split at '\\n' with one trailing '\\r' removed and decoded as
    UTF-8; ``idx`` numbers the member among the archive's file members and
    ``line_no`` counts from 1. Unreadable archives contribute nothing.
    """
    return zip_inputs(archives, path_col, content_col).mapInPandas(
        _line_batches(suffix.lower(), ["archive", "idx", "member", "line_no", "line"], _member_lines), LINE_SCHEMA
    )


def landed_lines(landed: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Text lines of landed files whose name ends in ``suffix`` (any case), loose or in a ZIP:
    ``path``, ``file_name``, ``line_no`` from 1 and ``line``. Members are named as in
    :func:`expand_archives`; archives within archives stay closed.

    An archive or member that can't be read whole has one row with a ``problem``
    instead of lines."""
    name = F.lower("path")
    files = landed.where(name.endswith(suffix) | name.endswith(".zip")).select("path", "content")
    columns = ["path", "file_name", "line_no", "line", "problem"]
    return files.mapInPandas(_line_batches(suffix, columns, _landed_file_lines), LANDED_LINE_SCHEMA)
