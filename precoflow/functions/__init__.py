"""Column expressions shared by the jobs (all JVM-side unless noted)."""

from precoflow.functions.prices import (
    NUMBER_PATTERN,
    collection_date,
    currency_price,
    parse_number,
    plain_price,
    strip_outer_whitespace,
)
from precoflow.functions.text import (
    canonical_stem,
    field_count,
    file_extension,
    path_base_name,
    path_stem,
    split_fields,
    two_decimals,
)

__all__ = [
    "NUMBER_PATTERN",
    "canonical_stem",
    "collection_date",
    "currency_price",
    "field_count",
    "file_extension",
    "parse_number",
    "path_base_name",
    "path_stem",
    "plain_price",
    "split_fields",
    "strip_outer_whitespace",
    "two_decimals",
]
