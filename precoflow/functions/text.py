"""Text rules: quote-aware field splitting, file names and number formatting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field of a ';'-separated record, preceded by its ';'. A field that starts
# with '"' runs to the matching closing quote ('""' inside is an escaped quote,
# ';' inside is text); anything after the closing quote up to the next ';' is
# kept, as Python's csv module does. Possessive quantifiers keep the Java regex
# engine from backtracking on long names.
_FIELD = r';("(?:[^"]++|"")*+"[^;]*+|[^;]*+)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)"'
_QUOTED_TAIL = r'^"(?:[^"]++|"")*+"(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _QUOTED_TAIL, 1)
    return F.when(field.rlike(_QUOTED_TAIL), F.concat(body, tail)).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """Split a ';'-separated line into its fields, honouring double quotes.

    Returns ``array<string>``; an empty line gives an empty array, and empty
    fields are empty strings. Lines without a quote (nearly all) take a plain
    split on ';'; only quoted lines pay for the field-by-field pattern.
    """
    ln = _col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(";"), ln), F.lit(_FIELD), 1)
    quoted = F.transform(raw, lambda f: F.when(f.startswith('"'), _unquote(f)).otherwise(f))
    return (
        F.when(ln == "", F.array().cast("array<string>"))
        .when(~ln.contains('"'), F.split(ln, ";", -1))
        .otherwise(quoted)
    )


def field_count(fields: Column | str) -> Column:
    """Number of fields of a split line (0 for an empty line)."""
    return F.size(_col(fields))


def two_decimals(x: Column | str) -> Column:
    """A double written with exactly two decimals, rounded half-to-even on its
    binary value (2.675 -> '2.67', 6.125 -> '6.12'), without grouping commas."""
    return F.call_function("format_number", _col(x), F.lit("0.00"))


def path_base_name(path: Column | str) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_extension(path: Column | str) -> Column:
    """Extension of a path's base name from its last dot, dot included.

    Leading dots of the base name do not start an extension ('.bashrc' has
    none); 'x.tar.gz' gives '.gz' and a name without a dot gives ''."""
    return F.regexp_extract(path_base_name(path), r"^\.*[^.].*(\.[^.]*)$", 1)


def path_stem(path: Column | str) -> Column:
    """Base name of a path without its last extension ('v1.2.zip' -> 'v1.2')."""
    base = path_base_name(path)
    ext = file_extension(path)
    return F.substring(base, F.lit(1), F.length(base) - F.length(ext))


# Characters that file systems do not take in a name.
FORBIDDEN_IN_NAMES = '<>:"/\\|?*'
# White space as Python's str.strip() sees it.
_EDGE_SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def strip_spaces(c: Column | str) -> Column:
    """Remove outer white space of any kind, no-break spaces included."""
    return F.regexp_replace(_col(c), f"^{_EDGE_SPACE}|{_EDGE_SPACE}$", "")


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition (NFKD), which Spark lacks."""
    return names.str.normalize("NFKD")


def canonical_stem(title: Column | str) -> Column:
    """ASCII file stem for a catalog title: forbidden characters and inner spaces
    become underscores, accents and every other character outside
    ``[a-zA-Z0-9_.]`` go. Underscores are not collapsed."""
    named = F.translate(_col(title), FORBIDDEN_IN_NAMES, "_" * len(FORBIDDEN_IN_NAMES))
    return F.regexp_replace(_decomposed(F.translate(strip_spaces(named), " ", "_")), "[^a-zA-Z0-9_.]", "")


def plain_label(text: Column | str) -> Column:
    """A text's ASCII letters and digits in upper case, accents taken off; null gives an empty text."""
    return F.upper(F.regexp_replace(_decomposed(F.coalesce(_col(text), F.lit(""))), "[^a-zA-Z0-9]", ""))
