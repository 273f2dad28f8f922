"""Written prices and dates read in plain Python, and comparing rows by key."""

import datetime as dt
import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FUELS = ("GASOLINA", "ETANOL", "DIESEL", "DIESEL S10")


def price(text):
    text = re.sub(r"[ \t\n\x0b\f\r]", "", (text or "").replace("R$", "")).replace(",", ".")
    return float(text) if NUMBER.fullmatch(text) else None


def day(text):
    for pattern, form in (("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"), ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if text and re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def differing(got, want):
    """Keys whose rows differ, numbers up to rounding."""
    return [k for k in got.keys() | want.keys() if k not in got or k not in want or not all(map(same, got[k], want[k]))]
