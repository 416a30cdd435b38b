"""Yes/no flags exported as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.functions.text import _col, strip_ws

# Inactive-flag texts meaning "inactive", after trimming and lower-casing.
INACTIVE_TEXTS = ("1", "inativo", "sim")
# Substring that marks an order line as in transit, after lower-casing.
IN_TRANSIT_MARK = "sim"
# Purchase-order statuses that count as open, compared exactly.
OPEN_STATUSES = ("Pendente", "Parcialm. Atend.")


def inactive_flag(c: Column | str) -> Column:
    """True when the trimmed, lower-cased text is ``1``, ``inativo`` or ``sim``; null is active."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*INACTIVE_TEXTS), F.lit(False))


def transit_flag(c: Column | str) -> Column:
    """True when the lower-cased text contains ``sim`` anywhere (so ``assim`` counts)."""
    return F.coalesce(F.lower(_col(c)).contains(IN_TRANSIT_MARK), F.lit(False))


def is_open_status(c: Column | str, statuses: tuple[str, ...] = OPEN_STATUSES) -> Column:
    """Exact status match, no trimming or case folding; null is not open."""
    return F.coalesce(_col(c).isin(*statuses), F.lit(False))
