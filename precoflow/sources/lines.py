"""Landed price files as text lines.

A landed price file is ';'-separated text with a header line. The line table
has one row per line (``file_name``, ``line_no``, ``line``); these functions
split the lines the way Python's csv module does (double quotes honoured,
``""`` an escaped quote) and bind fields by position or by the header's names.
All of it is built from Spark SQL expressions, so it runs inside whole-stage
codegen and parallelises over lines, not files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precoflow.functions.text import field_count, split_fields

# The header of a price file, in column order.
PRICE_HEADER_LABELS = [
    "Regiao - Sigla", "Estado - Sigla", "Municipio", "Revenda", "CNPJ da Revenda",
    "Nome da Rua", "Numero Rua", "Complemento", "Bairro", "Cep", "Produto",
    "Data da Coleta", "Valor de Venda", "Bandeira", "Valor de Compra", "Unidade de Medida",
]
PRICE_HEADER = ";".join(PRICE_HEADER_LABELS)

# Our names for the header's columns, in the same order.
PRICE_COLUMNS = [
    "region", "state", "city", "station", "station_tax_id", "street", "street_no",
    "complement", "district", "zip_code", "product", "collected_on", "price_raw",
    "brand", "purchase_raw", "unit",
]

# Field 1 of a header line; it marks headers repeated inside a file.
STATE_LABEL = PRICE_HEADER_LABELS[1]

# Positions the map-reduce job reads: state, product and sale price.
STATE_FIELD, PRODUCT_FIELD, PRICE_FIELD = 1, 10, 12

MIN_FIELDS = 13
BOM = "﻿"


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (the quote-aware split) and ``n_fields`` to a line table."""
    return lines.withColumn("fields", split_fields(line_col)).withColumn(
        "n_fields", field_count("fields")
    )


def field(i: int, fields: str = "fields") -> Column:
    """Field ``i`` (0-based) of a split line; null past the end."""
    return F.get(F.col(fields), i)


def is_header(fields: str = "fields", line: str | None = None) -> Column:
    """True for a header line: field 1 equals the state label (never null).

    With ``line``, a substring test on the line without quotes runs first, so the split
    is only consulted for lines that can be headers."""
    exact = F.coalesce(field(STATE_FIELD, fields) == STATE_LABEL, F.lit(False))
    return exact if line is None else F.replace(F.col(line), F.lit('"'), F.lit("")).contains(STATE_LABEL) & exact


def is_blank(line: str = "line") -> Column:
    """True for an empty or whitespace-only line."""
    return F.col(line).rlike(r"^\s*$")


def positional_scan(lines: DataFrame, width: int = 16) -> DataFrame:
    """One row per line with its field count and fields ``c0..c{width-1}``.

    Fields keep their text exactly (quotes removed, nothing trimmed); an empty
    field is '' and a field past the line's end is null."""
    f = with_fields(lines)
    cols = [field(i).alias(f"c{i}") for i in range(width)]
    return f.select("file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"), *cols)


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every line that is not a header, wherever headers occur in a file."""
    return with_fields(lines).where(~is_header(line="line")).select("file_name", "line_no", "line")


def drop_short_rows(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Lines with at least ``min_fields`` fields, with their field count."""
    return (
        with_fields(lines)
        .where(F.col("n_fields") >= min_fields)
        .select("file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "line")
    )


def data_lines(lines: DataFrame, line_no_col: str = "line_no") -> DataFrame:
    """Data lines of a line table, with ``fields`` added.

    Dropped: line 1 of each file, any line whose field 1 is the state label
    (headers repeated inside a file) and empty or whitespace-only lines."""
    unbommed = lines.withColumn("_text", F.regexp_replace("line", f"^{BOM}", ""))
    return (
        unbommed.where((F.col(line_no_col) != 1) & ~is_blank("_text"))
        .withColumn("fields", split_fields("_text"))
        .where(~is_header(line="_text"))
        .drop("_text")
    )


def bind_named(fields: str = "fields", columns: list[str] | None = None) -> list[Column]:
    """Columns binding split fields to the header's names by position; empty
    and missing fields are null and extra fields are ignored."""
    names = columns or PRICE_COLUMNS
    index = {name: i for i, name in enumerate(PRICE_COLUMNS)}
    return [F.nullif(field(index[n], fields), F.lit("")).alias(n) for n in names]


def named_scan(lines: DataFrame) -> DataFrame:
    """Data lines bound to the 16 named price columns, all as written."""
    return data_lines(lines).select("file_name", "line_no", *bind_named())


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file: line count, byte-order mark, header check, repeated headers,
    blank, short and over-long lines. One aggregation, one shuffle."""
    f = with_fields(lines)
    first = F.col("line_no") == 1
    blank = is_blank("line")
    header_text = F.regexp_replace("line", f"^{BOM}", "")
    return f.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(F.when(first, F.col("line").startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.coalesce(F.max(F.when(first, header_text == PRICE_HEADER)), F.lit(False)).alias("header_ok"),
        F.count_if(~first & is_header(line="line")).alias("repeated_headers"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & (F.col("n_fields") < MIN_FIELDS)).alias("short_lines"),
        F.count_if(F.col("n_fields") > len(PRICE_COLUMNS)).alias("long_lines"),
    )
