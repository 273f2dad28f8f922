"""Sale-price and collection-date parsing.

Two cleaning profiles exist because the project's two processing paths treat
written prices differently:

* the *currency* profile (report path) deletes every ``R$`` and every
  whitespace character, turns commas into dots and keeps the row, nulling a
  price that does not parse;
* the *plain* profile (map-reduce path) only strips outer whitespace and turns
  commas into dots; callers drop the rows whose price does not parse.

Both accept a text only when it matches ``NUMBER_PATTERN``, so ``nan``,
``inf``, ``5d`` and thousands separators such as ``1.234,56`` never become
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters removed by an outer-whitespace strip (space, tab, LF, CR, FF, VT).
OUTER_WHITESPACE = " \t\n\r\f\u000b"

# The currency profile deletes every "R$" and every whitespace character
# (space, tab, LF, VT, FF, CR) in the text.
CURRENCY_SIGN = "R$"
INNER_WHITESPACE = " \t\n\u000b\f\r"

_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs included (``F.trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def parse_number(text: Column | str) -> Column:
    """The double a text spells when it matches ``NUMBER_PATTERN``, else null."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def currency_price(raw: Column | str) -> Column:
    """Report-path price: drop ``R$`` and all whitespace, decimal comma to dot, parse."""
    # A literal replace then a character deletion: the same single left-to-right
    # pass as the pattern R\$|\s, without a regular expression per row.
    no_sign = F.replace(_col(raw), F.lit(CURRENCY_SIGN), F.lit(""))
    cleaned = F.translate(F.translate(no_sign, INNER_WHITESPACE, ""), ",", ".")
    return parse_number(cleaned)


def plain_price(raw: Column | str) -> Column:
    """Map-task price: strip outer whitespace, decimal comma to dot, parse."""
    return parse_number(F.translate(strip_outer_whitespace(raw), ",", "."))


def collection_date(text: Column | str) -> Column:
    """A ``dd/mm/yyyy`` or ``yyyy-mm-dd`` text as a date; null for any other form
    or for an impossible calendar date.

    The day-first form is rearranged into ISO order and both go through
    Spark's date cast, which is cheaper than a pattern-based parser; the
    patterns above admit only the exact two-digit forms."""
    t = _col(text)
    iso = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return F.when(t.rlike(_DMY), iso.try_cast("date")).when(t.rlike(_ISO), t.try_cast("date"))
