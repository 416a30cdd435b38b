"""Text cleaning expressions for product codes, brands and free text.

Every function takes and returns a ``Column`` and runs inside the JVM, so it
stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of codes and brands, as a set of characters:
# tab, line feed, vertical tab, form feed, carriage return, the information
# separators U+001C to U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space U+1680, the spaces U+2000 to U+200A, line and paragraph
# separators U+2028 and U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000 (Python's str.strip set).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Brand texts that stand for "no brand" once trimmed, compared case-insensitively.
MISSING_BRAND_TEXTS = ("nan",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, null when nothing remains. Case and inner spaces are kept."""
    return blank_to_null(strip_ws(c))


def normalize_key(c: Column | str) -> Column:
    """The product join key: trimmed, upper-cased, blank treated as missing.

    Leading zeros and punctuation are kept, so ``007`` stays ``007``.
    """
    return blank_to_null(F.upper(strip_ws(c)))


def clean_brand(c: Column | str) -> Column:
    """Trimmed brand; null, blank and the text ``nan`` in any case are missing."""
    t = strip_ws(c)
    return F.when((t != "") & ~F.lower(t).isin(*MISSING_BRAND_TEXTS), t)


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text."""
    return clean_text(c).isNull()
