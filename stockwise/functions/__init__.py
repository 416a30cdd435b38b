"""Column expressions: cleaning, parsing, flags and ABC cuts."""

from stockwise.functions.abc import ABC_PRESETS, abc_class, preset_cuts
from stockwise.functions.dates import (
    month_calendar,
    month_column,
    month_label,
    month_start,
    parse_date,
    parse_lots_date,
    parse_sales_date,
    utc_date,
)
from stockwise.functions.flags import OPEN_STATUSES, inactive_flag, is_open_status, transit_flag
from stockwise.functions.numbers import comma_amount, is_number, lenient_int
from stockwise.functions.text import blank_to_null, clean_brand, clean_text, is_blank, normalize_key, strip_ws

__all__ = [
    "ABC_PRESETS",
    "OPEN_STATUSES",
    "abc_class",
    "blank_to_null",
    "clean_brand",
    "clean_text",
    "comma_amount",
    "inactive_flag",
    "is_blank",
    "is_number",
    "is_open_status",
    "lenient_int",
    "month_calendar",
    "month_column",
    "month_label",
    "month_start",
    "normalize_key",
    "parse_date",
    "parse_lots_date",
    "parse_sales_date",
    "preset_cuts",
    "strip_ws",
    "transit_flag",
    "utc_date",
]
