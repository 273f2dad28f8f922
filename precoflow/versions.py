"""Tables that are replaced as a whole, read safely while they are.

Every version has a folder of its own, numbered, and counts only once it is complete, so a
reader always finds the newest whole one and a writer that failed can write its version again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _folder(path: str, number: int) -> str:
    return f"{path}/version={number:012d}"


def write_version(table: DataFrame, path: str, number: int) -> None:
    """Writes ``table`` as version ``number`` of the table at ``path``."""
    table.write.mode("overwrite").parquet(_folder(path, number))


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the table at ``path``, of those below ``before`` if given; None without one."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None
    names = sorted((entry.getPath().getName() for entry in files.listStatus(root)), reverse=True)
    for name in names:
        number = name.removeprefix("version=")
        if not number.isdigit() or (before is not None and int(number) >= before):
            continue
        if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")):
            return spark.read.parquet(f"{path}/{name}")
    return None
