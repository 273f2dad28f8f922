"""Price files whose columns stand in another order from year to year, read by
each file's own headers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precoflow.functions.prices import strip_outer_whitespace
from precoflow.functions.text import split_fields
from precoflow.operators.joins import join_small
from precoflow.session import read_table
from precoflow.sources.lines import BOM, PRICE_COLUMNS, PRICE_HEADER_LABELS, STATE_LABEL, is_blank

# Accented Latin letters with their plain ones; combining accents have no counterpart and are dropped.
_LETTERS = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)}
_ACCENTED = {letter: plain for letter, plain in _LETTERS.items() if plain.isascii()}
_FROM = "".join(_ACCENTED) + "".join(map(chr, range(0x300, 0x370)))
_TO = "".join(_ACCENTED.values())


def plain_name(text: Column) -> Column:
    """A column name without accents and outer white space, in upper case."""
    return F.upper(strip_outer_whitespace(F.translate(text, _FROM, _TO)))


def read_by_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, <16 price columns>)`` for every data line of ``lines(file_name, line_no, line)``.

    A header is a line with a field named like the state column. It holds for the lines after it, up to the file's next
    header; lines before the first one are left out, as are blank ones. Names match whatever
    their case, accents and outer white space; of a name given twice the first counts, and
    columns the header lacks are null. Values stay as written, empty ones become null.

    Headers are few, so they are sent to every task and the lines are never shuffled, however many a single file has."""
    clean = lines.select("file_name", "line_no", F.regexp_replace("line", f"^{BOM}", "").alias("line"))
    state = STATE_LABEL.upper()
    # Only lines that hold the state column's name at all are split to see whether they are headers.
    named = plain_name(F.col("line")).contains(state)
    names = F.transform(split_fields("line"), plain_name)
    is_header = F.coalesce(named & F.array_contains(names, state), F.lit(False))
    places = F.array(*[F.array_position("names", label.upper()).cast("int") for label in PRICE_HEADER_LABELS])
    headers = clean.where(is_header).select("file_name", F.col("line_no").alias("after"), names.alias("names"))
    in_file = Window.partitionBy("file_name").orderBy("after")
    headers = headers.select("file_name", "after", F.lead("after").over(in_file).alias("before"), places.alias("places"))
    data = join_small(clean.where(~is_blank("line") & ~is_header), headers, ["file_name"])
    data = data.where("line_no > after AND (before IS NULL OR line_no < before)").withColumn("fields", split_fields("line"))
    values = [F.nullif(F.get("fields", F.get("places", F.lit(i)) - 1), F.lit("")).alias(c) for i, c in enumerate(PRICE_COLUMNS)]
    return data.select("file_name", "line_no", *values)


def run_price_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price files with changing columns as one price table."""
    return read_by_headers(read_table(spark, data_dir, "layout_lines"))
