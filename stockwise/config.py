"""Report parameters.

One frozen object carries every knob of the replenishment report, so a run is
reproducible from its config alone. ``as_of`` is required: the report window
never follows the wall clock.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from stockwise.functions.dates import month_calendar
from stockwise.functions.flags import OPEN_STATUSES

# Report date used by the standard December 2024 jobs.
REPORT_DATE = dt.date(2024, 12, 15)
# Date of the report before it, which month-to-month comparisons start from.
PREVIOUS_REPORT_DATE = dt.date(2024, 11, 15)


@dataclasses.dataclass(frozen=True)
class ReportConfig:
    as_of: dt.date
    # Months shown in the report and used for mean demand.
    months: int = 12
    # Months of history kept by the long demand history.
    history_months: int = 36
    # A product is a buy when its cover in months is below this.
    buy_below: int = 6
    # Reorder quantity brings the balance up to this many months of mean demand.
    target_months: int = 12
    open_statuses: tuple[str, ...] = OPEN_STATUSES
    # ABC presets of the three class columns.
    abc_presets: tuple[tuple[str, str], ...] = (
        ("abc_qty", "geral"),
        ("abc_value", "marca_valor"),
        ("abc_brand", "marca"),
    )
    # 'line': one row per stock row x open line x brand pair; 'product': one row per product.
    grain: str = "line"
    # Incoming stock: 'transit' counts the 0/1 transit flag, 'ordered_qty' sums ordered quantities.
    incoming: str = "transit"
    # Also flag products with demand whose balance is zero or negative.
    buy_on_stockout: bool = False

    def __post_init__(self):
        if not isinstance(self.as_of, dt.date):
            raise TypeError("as_of must be a datetime.date")
        if self.grain not in ("line", "product"):
            raise ValueError(f"grain must be 'line' or 'product', not {self.grain!r}")
        if self.incoming not in ("transit", "ordered_qty"):
            raise ValueError(f"incoming must be 'transit' or 'ordered_qty', not {self.incoming!r}")

    @property
    def window(self) -> list[dt.date]:
        """First days of the report months, oldest first."""
        return month_calendar(self.as_of, self.months)

    @property
    def history(self) -> list[dt.date]:
        return month_calendar(self.as_of, self.history_months)

    def replace(self, **changes) -> "ReportConfig":
        return dataclasses.replace(self, **changes)
