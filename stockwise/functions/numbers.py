"""Lenient number parsing for quantities and money exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.functions.text import _col, strip_ws

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A money amount with a decimal comma: optional minus, digits, optional ",d" or ",dd".
COMMA_AMOUNT = r"^-?[0-9]+(,[0-9]{1,2})?$"


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number that ``lenient_int`` reads."""
    return F.coalesce(strip_ws(c).rlike(DECIMAL_NUMBER), F.lit(False))


def lenient_int(c: Column | str) -> Column:
    """Integer value of a quantity text, truncated toward zero; anything else is 0.

    No locale rules apply: ``1,5`` and ``1d`` are 0 and ``1.234`` is 1. The regex
    guard matters because Spark's own cast accepts ``1d`` as a double. Plain
    decimals are cut at the point, which is exact at any length that fits; only
    numbers with an exponent go through double precision. Whole numbers, nearly
    all texts, are cast without any pattern; the cast alone would forgive control
    characters at the ends.
    """
    t = strip_ws(c)
    plain = F.when((t >= "+") & (F.substring(t, -1, 1) >= "0"), t.try_cast("long"))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0).try_cast("long")
    value = F.when(t.rlike("[eE]"), t.try_cast("double").try_cast("long")).otherwise(whole)
    return F.coalesce(plain, F.when(t.rlike(DECIMAL_NUMBER), value), F.lit(0).cast("long"))


def comma_amount(c: Column | str) -> Column:
    """A decimal-comma money text as ``decimal(18,2)``; anything else is 0."""
    t = strip_ws(_col(c))
    value = F.regexp_replace(t, ",", ".").try_cast("decimal(18,2)")
    return F.coalesce(F.when(t.rlike(COMMA_AMOUNT), value), F.lit(0).cast("decimal(18,2)"))
