"""Day-first date parsing, month buckets and the report calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.functions.text import _col

# Day/month/year with one- or two-digit day and month.
SALES_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
LOTS_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
# Two-digit years from this value up belong to the 1900s (69 -> 1969), below it to the 2000s.
TWO_DIGIT_PIVOT = 69

_MICROS_PER_DAY = 86_400_000_000


def parse_sales_date(c: Column | str) -> Column:
    """Parse ``d/m/yyyy`` (exactly four year digits); impossible dates are null.

    The whole text must match: no trimming, no other layouts. The anchored
    pattern fixes the digit counts; the strict date parser rejects impossible days.
    """
    c = _col(c)
    return F.when(c.rlike(SALES_DATE), F.try_to_date(c, "d/M/yyyy"))


def parse_lots_date(c: Column | str) -> Column:
    """Parse ``d/m/yy`` (exactly two year digits): 69-99 are 19xx, 00-68 are 20xx."""
    c = _col(c)
    d = F.when(c.rlike(LOTS_DATE), F.try_to_date(c, "d/M/yy"))
    return F.when(F.year(d) >= 2000 + TWO_DIGIT_PIVOT, F.add_months(d, -1200)).otherwise(d)


def parse_date(c: Column | str, rule: str) -> Column:
    """Parse a date text under ``rule``: ``'sales'`` (four-digit year) or ``'lots'``."""
    if rule == "sales":
        return parse_sales_date(c)
    if rule == "lots":
        return parse_lots_date(c)
    raise ValueError(f"unknown date rule {rule!r}")


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def month_label(c: Column | str) -> Column:
    """English month name, a comma, a space and the year: ``March, 2024``."""
    return F.date_format(_col(c), "MMMM, yyyy")


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def month_calendar(as_of: dt.date, months: int) -> list[dt.date]:
    """First days of the ``months`` calendar months ending with ``as_of``'s month, oldest first.

    The current month counts whole, so lines dated later in that month still count.
    """
    y, m = as_of.year, as_of.month
    out = []
    for back in range(months - 1, -1, -1):
        total = y * 12 + (m - 1) - back
        out.append(dt.date(total // 12, total % 12 + 1, 1))
    return out


def month_column(month: dt.date) -> str:
    """Column name of a month in wide layouts: ``m_2024_03``."""
    return f"m_{month.year:04d}_{month.month:02d}"
